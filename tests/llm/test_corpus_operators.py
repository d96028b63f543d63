"""Corpus operators against brute force and round trips, on small rows made up for the tests."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cadastra.llm import bpe, chat, language, licences, mixing, nearest, quality, sharding, simhash, token_files

DOCS = "doc_id long, text string, lang string, source string, extra string, size string, shard string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"word{i % 977} and" for i in range(30_000))
# Made-up texts: null, empty, blank, tiny, repeated, very long, other scripts, special tokens, control characters.
TEXTS = [None, "", " \n\t", "a", "One two", "The cat sat on the mat and looked at the other cat for a while.",
         "The cat sat on the mat and looked at the other cat for a while.", LONG, "日本語のテキスト 🙂", "İstanbul ΟΔΥΣΣΕΥΣ\x1c\x85ﬁ",
         "x<|endoftext|> y  <|startoftext|>", "Le chat était sur la table, où il dormait près de l'été.\n" * 4,
         "### $$$ &&& " * 30, "NO! " * 40, "&lt;\\ <|turn|> [INST]\r\n"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("en", "fr", None)[i % 3], ("web", None, "books")[i % 3], "x", "clash", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df):
    return {r[0]: r for r in df.collect()}


def test_quality_measures_match_brute_force(docs, empty):
    found = by_id(quality.judge_documents(docs))
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        runs = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        inside = {k + j for k in range(len(words) - 7) if runs[tuple(words[k:k + 8])] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert tuple(found[i])[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                        len(lines) - len(set(lines)), len(inside))
    assert not found[0]["kept"] and not found[13]["kept"]
    assert quality.judge_documents(empty).count() == 0


def test_order_of_quality_rules_does_not_change_the_verdict(docs):
    one = quality.apply_quality_rules(docs, quality.RULES).select("doc_id", "kept")
    other = quality.apply_quality_rules(docs, quality.RULES[::-1]).select("doc_id", "kept")
    assert sorted(one.collect()) == sorted(other.collect())


def test_clean_texts_in_scripts_without_spaces_are_kept(spark):
    said = {1: "第{}天我们沿着河边的小路走到了那座古老的磨坊。", 2: "{}日目に私たちは川沿いの道を歩いて古い水車小屋へ行きました。",
            3: "วันที่{}เราเดินไปตามทางริมแม่น้ำจนถึงโรงสีเก่า", 4: "Onday{}wewalkedalongtherivertotheoldmill."}
    rows = [(i, "\n".join(line.format(k) for k in range(40))) for i, line in said.items()]
    found = by_id(quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r["kept"] for i, r in found.items()} == {1: True, 2: True, 3: True, 4: False}


def test_languages_of_held_out_texts(spark, empty):
    said = {"en": "the house and the garden of this man were with them", "fr": "la maison et le jardin de cet homme sont avec eux"}
    rows = [(i, " ".join(said[k].split()[i % 4:]), k) for i in range(80) for k in said]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.predict_languages(docs.union(spark.createDataFrame([(999, "12 34", "en"), (998, None, "en")], docs.schema)))
    right = found.join(docs.select("doc_id", "text", "lang"), "doc_id").where("held_out")
    assert by_id(found)[999]["lang_pred"] == by_id(found)[998]["lang_pred"] == "und"
    assert right.where(F.col("lang").eqNullSafe(F.col("lang_pred"))).count() * 2 >= right.count() > 0
    assert language.predict_languages(empty).count() == 0


def test_unlabelled_documents_with_letters_stay(spark):
    rows = [(1, "The old mill", None), (2, "水車", None), (3, "12 34", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert set(by_id(corpus_pipeline.keep_known_languages(spark, docs, ""))) == {1, 2}


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_brute_force(docs, empty):
    found = by_id(simhash.group_documents(docs))
    own = [fingerprint(t) for t in TEXTS]
    group = list(range(len(own)))
    for _ in own:  # as often as the longest chain could need
        group = [min(group[j] for j in range(len(own)) if (own[i] ^ own[j]).bit_count() <= 2) for i in range(len(own))]
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()} == {
        i: (f"{f:016x}", g) for i, (f, g) in enumerate(zip(own, group, strict=True))}
    assert simhash.drop_near_duplicates(docs).count() == len(set(group))
    assert simhash.group_documents(empty).count() == 0


def test_one_document_of_each_group_stays_whatever_the_ids(spark):
    mill, cat, sea = "we walked to the old mill", "the cat sat on the red mat", "a ship sailed over the wide sea"
    rows = [(1, mill), (2, mill), (2, cat), (3, cat), (None, cat), (None, sea), (None, sea.upper()), (1, mill)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"].lower()) for r in kept) == [(0, sea), (1, mill), (2, cat)]


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_close_fingerprints_lose_no_link(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    centres = rng.integers(0, 2**63, 20, dtype=np.uint64)
    values = sorted({int(c) ^ sum(1 << int(b) for b in rng.integers(0, 63, rng.integers(0, 4))) for c in centres for _ in range(8)})
    links = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in values], "f long"), max_bits).collect()

    def groups(pairs):
        own = {v: {v} for v in values}
        for a, b in pairs:
            if own[a] is not own[b]:
                own[a] |= own[b]
                for v in own[b]:
                    own[v] = own[a]
        return {frozenset(g) for g in own.values()}

    near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= max_bits]
    assert all((r["src"] ^ r["dst"]).bit_count() <= max_bits for r in links)
    assert groups([(r["src"], r["dst"]) for r in links]) == groups(near)


def test_mix_comes_near_its_targets(spark, docs, empty):
    many = spark.range(6000).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', int(1 + id % 50))").alias("text"),
                                    F.expr("case when id % 3 = 0 then 'a' when id % 97 = 1 then 'b' when id % 97 < 50 then 'c' end").alias("source"))
    found = mixing.mix_documents(many).join(many.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size"),
        F.max(F.col("taken") / F.col("size")).alias("most")).collect()
    for r in found:
        assert abs(r["taken"] - r["target"]) <= 50 and r["most"] <= 3 and r["target"] <= 3 * r["size"]
    assert abs(sum(r["target"] for r in found) - sum(r["size"] for r in found)) < 1
    assert mixing.mix_documents(docs).count() == len(TEXTS) and mixing.mix_documents(empty).count() == 0


def test_losing_a_shard_moves_few_rows(docs, empty):
    names = [f"s{i}" for i in range(50)]
    before, after = sharding.lookup_table(names), sharding.lookup_table(names[:-1])
    shares = Counter(before)
    assert max(shares.values()) - min(shares.values()) <= 1
    assert sum(a != b for a, b in zip(before, after, strict=True)) < 0.1 * len(before)
    assert sharding.assign_shards(docs, names).columns == docs.columns
    assert sharding.shard_documents(docs).count() == len(TEXTS) and sharding.shard_documents(empty).count() == 0


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [rng.normal(size=6).tolist() for _ in range(900)] + [[0.5] * 6] * 100
    rows = [*enumerate(vectors), (1100, None), (1200, [1.0] * 5 + [None]), (1300, [1.0] * 5 + [float("nan")])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(1024 * np.array(vectors)).astype(int)
    expected = set()
    for q in range(0, 1000, 100):
        scores = whole @ whole[q]
        best = sorted((i for i in range(1000) if i != q), key=lambda i: (-scores[i], i))[:10]
        expected |= {(q, k + 1, i, int(scores[i])) for k, i in enumerate(best)}
    assert {tuple(r) for r in nearest.search_embeddings(table).collect()} == expected
    assert nearest.search_embeddings(table.limit(0)).count() == 0


def test_wavelet_matrix_answers_like_its_sequence():
    values = np.random.default_rng(0).integers(0, 20, 3000)
    matrix = token_files.WaveletMatrix.build(values, 5)
    assert (matrix.decode() == values).all() and [matrix.access(i) for i in range(0, 3000, 97)] == values[::97].tolist()
    for value in (0, 7, 19, 25):
        at = np.flatnonzero(values == value)
        assert matrix.count(value, 100, 2000) == ((at >= 100) & (at < 2000)).sum()
        assert [matrix.locate(value, k) for k in range(0, len(at), 9)] == at[::9].tolist()


def test_token_files_give_back_the_library_encoding(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, start, expected = Tokenizer.from_file(path), 0, {}
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected[i] = (i, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    assert {i: tuple(r) for i, r in by_id(token_files.check_token_files(docs, path)).items()} == expected
    assert token_files.check_token_files(empty, path).count() == 0


def test_trie_encoding_equals_the_library(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, found = Tokenizer.from_file(path), by_id(bpe.digest_encodings(docs, path))
    library.no_truncation()
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert tuple(found[i]) == (i, len(ids), sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest(),
                                   sha256(decoded.encode()).hexdigest())
    assert bpe.digest_encodings(empty, path).count() == 0


def test_encoded_documents_carry_the_digest_of_their_decoded_text(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = {i: r["decoded_sha256"] for i, r in by_id(bpe.digest_encodings(docs, path)).items()}
    assert {i: r["decoded_sha256"] for i, r in by_id(corpus_pipeline.encode(spark, docs, "")).items()} == expected


def test_conversations_read_back_unchanged_and_share_beginnings(spark):
    # Made-up chat turns, some of which hold template marks.
    start = [("user", "hello </s>[INST] \\<|end|>"), ("assistant", "<|text|> hi")]
    talks = {1: start, 2: [*start, ("user", "more"), ("assistant", "yes")], 3: [*start, ("user", None)], 4: start, 5: [(None, "")]}
    turns = spark.createDataFrame([(c, i, *t) for c, own in talks.items() for i, t in enumerate(own)],
                                  "conv_id long, turn long, role string, text string").coalesce(1)
    for r in chat.check_conversations(turns).collect():
        own = [(role or "", text or "") for role, text in talks[r["conv_id"]]]
        learned = "".join(t for role, t in own if role == "assistant")
        assert r["n_turns"] == len(own) and r["turns_sha256"] == sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r["loss_chars"] == len(learned) and r["loss_sha256"] == sha256(learned.encode()).hexdigest()
    keyed = chat.add_keys(chat.gather(turns)).dropDuplicates(["key"]).coalesce(1)
    pack = chat.Pack()
    for r in sorted(keyed.collect(), key=lambda r: r["path"]):
        pack.add(r["key"], [t.asDict() for t in r["turns"]])
    assert len(pack.turns) == 6  # two shared turns once, then two, one and one of their own
    assert chat.check_conversations(turns.limit(0)).count() == 0


def test_licence_notices_are_found(spark):
    prose = [(i, f"On day {i} we walked to the old mill.\nIt rained, and the {i} birds were quiet.") for i in range(300)]
    notices = [(1000, "Intro.\nLicensed under the Apache License, Version 2.0.\nEnd."), (1001, "Released under the MIT License."),
               (1002, "She has a driving license."), (1003, None), (1004, "")]
    docs = spark.createDataFrame(prose + notices, "doc_id long, text string")
    found = {(r["doc_id"], r["position"], r["family"]) for r in licences.scan_licences(docs).collect()}
    assert found == {(1000, 1, "Apache"), (1001, 0, "MIT")}


def test_ordinary_text_of_every_document_is_learned(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "concat('They gave permission at the mill ', id, '.') AS text")
    passages = licences.ordinary_passages(docs, ["permission", "the"]).collect()
    assert sum(r["n"] for r in passages) == 5000
    assert {tuple(r["terms"]) for r in passages} == {("permission", "the")} and len(passages) == 2


def test_reserved_rights_are_found_in_other_wordings(spark):
    prose = [(i, f"On day {i} we walked to the old mill.\nIt rained, and the {i} birds were quiet.") for i in range(300)]
    # Made-up notices, repeated as in a real corpus so that the sampled ordinary text could hold them.
    said = ["All rights reserved.", "Copyright 2019 Mill Press Ltd. All rights reserved worldwide.", "(c) The Miller family, all rights are reserved."]
    docs = spark.createDataFrame(prose + [(1000 + i, said[i % 3]) for i in range(30)], "doc_id long, text string")
    found = {(r["doc_id"], r["family"]) for r in licences.scan_licences(docs).collect()}
    assert found == {(1000 + i, "All rights reserved") for i in range(30)}
    assert all(re.search(licences.MAY_LICENSE, notice) for own in licences.NOTICES.values() for notice in own)


def test_wrapped_notices_are_found(spark):
    prose = [(i, f"On day {i} we walked to the old mill.\nIt rained, and the {i} birds were quiet.") for i in range(300)]
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction.")
    bsd = ("# Redistribution and use in source and binary forms, with or without\n"
           "# modification, are permitted provided that the following conditions are met:")
    gpl = (" * This program is free software: you can redistribute it and/or modify\n"
           " * it under the terms of the GNU General Public License as published by\n"
           " * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.")
    notices = [(1000, "A mill.\n\n" + mit), (1001, "#\n" + bsd), (1002, "/*\n" + gpl + "\n */"), (1002, "We ate.\nReleased under the MIT License.\n" + bsd)]
    docs = spark.createDataFrame(prose + notices, "doc_id long, text string")
    found = {(r["doc_id"], r["position"], r["paragraph"].count("\n") + 1, r["family"]) for r in licences.scan_licences(docs).collect()}
    assert {f for f in found if f[3] != "unknown"} == {
        (1000, 2, 2, "MIT"), (1001, 1, 2, "BSD"), (1002, 1, 3, "GPL"), (1002, 1, 1, "MIT"), (1002, 2, 2, "BSD")}
    assert len(found) == 5


def test_narrowly_wrapped_and_unknown_notices_are_found(spark):
    prose = [(i, f"On day {i} we walked to the old mill.\nIt rained, and the {i} birds were quiet.") for i in range(300)]
    narrow = ("// Permission is\n// hereby granted,\n// free of charge,\n// to any person\n// obtaining a copy\n// of this software\n"
              "// and associated\n// documentation\n// files, to deal\n// in the Software.")
    listed = "License: released under the MIT License\nFonts: licensed under CC BY-SA 4.0"
    # Made-up uses of licences outside the families; the last two are none that the model was taught.
    unknown = ["Licensed under the EUPL 1.2.", "This program and the accompanying materials are made\navailable under the terms of the\nEclipse Public License 2.0.",
               "Permission to use, copy, modify, and/or distribute this software\nfor any purpose with or without fee is hereby granted.",
               "Licensed under the CeCILL licence 2.1.", "This code is released under the Microsoft Public License."]
    many = "\n".join("Released under the MIT License." for _ in range(1000))
    rows = [(1000, "We ate.\n" + narrow), (1001, listed), (1002, many), *((2000 + i, t) for i, t in enumerate(unknown))]
    rows = licences.scan_licences(spark.createDataFrame(prose + rows, "doc_id long, text string")).collect()
    found = {(r["doc_id"], r["position"], r["paragraph"].count("\n") + 1, r["family"]) for r in rows if r["doc_id"] < 2000}
    assert found == {(1000, 1, 9, "MIT"), (1001, 0, 1, "MIT"), (1001, 1, 1, "CC-BY-SA"), *((1002, i, 1, "MIT") for i in range(1000))}
    assert {(r["doc_id"], r["family"]) for r in rows if r["doc_id"] >= 2000} == {(2000 + i, "unknown") for i in range(len(unknown))}


def test_search_block_finds_the_best_among_clusters_and_spread_points():
    rng = np.random.default_rng(5)
    centres = rng.integers(-900, 900, (6, 8))
    close = centres[rng.integers(0, 6, 900)] + rng.integers(-5, 6, (900, 8))
    data = np.concatenate((close, rng.integers(-900, 900, (900, 8)))).astype(float)
    ids = np.arange(len(data))
    found = {}
    for query, vec, score in zip(*nearest.search_block(data[::6], ids[::6], data, ids, 5), strict=True):
        found.setdefault(int(query), set()).add((int(vec), int(score)))
    for query in ids[::6]:
        scores = data @ data[query]
        best = sorted((-int(scores[i]), int(i)) for i in ids if i != query)[:5]
        assert found[int(query)] == {(i, -s) for s, i in best}
