"""The stages of the corpus pipeline on small made-up documents."""

import corpus_pipeline as pipeline

NAMES = ["score", "lang_pred", "kept", "n_words", "size", "target", "copies"]
ENGLISH = "The miller {} walked to the old mill by the river and the birds were quiet while it rained over the hills and all the fields around the town."
GERMAN = "Der Bauer {} ging mit seinem Hund zur alten Brücke und die Kinder sahen ihm nach, während es über den Hügeln und auf den Feldern leise regnete."


def test_stages_keep_a_corpus_own_columns(spark):
    rows = [(i, (ENGLISH, GERMAN)[i % 2].format(f"number{i}"), ("en", "de")[i % 2], ("web", "books")[i % 3 == 0], *[f"own {i}"] * len(NAMES))
            for i in range(60)] + [(60, None, None, None, *["none"] * len(NAMES)), (61, "12 34", "en", "web", *["none"] * len(NAMES))]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *NAMES])
    whole = {tuple(r) for r in docs.collect()}
    for name, stage in pipeline.STAGES[:2] + pipeline.STAGES[3:4]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns, name
        found = [tuple(r) for r in kept.collect()]
        assert set(found) <= whole, name
        if name != "mixing":
            assert sorted(r[0] for r in found) == list(range(60)), name
        else:
            words = {source: sum(len(r[1].split()) for r in found if r[3] == source) for source in ("books", "web")}
            total = sum(len(r[1].split()) for r in rows if r[1])
            # Books weigh 1 and web 2 of 3; whole documents of at most 27 words are taken.
            assert abs(words["books"] - total / 3) < 60 and abs(words["web"] - total * 2 / 3) < 60
