"""From raw documents to the token ids of a training mix, in five stages.

Each stage takes the documents that its predecessor kept and is stored before
the next one starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.bpe import encode_and_decode
from cadastra.llm.jobs import tokenizer_file
from cadastra.llm.language import UNDETERMINED, held_out, identify_language, learn_profiles
from cadastra.llm.mixing import mix_sources
from cadastra.llm.quality import apply_quality_rules
from cadastra.llm.simhash import drop_near_duplicates
from cadastra.sources.work import save_work

#: Texts less like every learned language than this are in none of them.
#: Texts in a learned language score above 0.35, short ones included.
MIN_LANGUAGE_SCORE = 0.2
#: The columns that stages read.
READ = ("doc_id", "text", "lang", "source")


def _keep_columns(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``choose`` returns, with the columns of ``docs`` as they
    were, also where ``choose`` adds columns of the same names."""
    aside = {c: c if c in READ else f"own_{c}" for c in docs.columns}
    return choose(docs.withColumnsRenamed(aside)).select(*[F.col(f"`{name}`").alias(c) for c, name in aside.items()])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in no learned language.

    If no language could be learned, as in a corpus without labels, every
    document with letters stays.
    """
    profiles = learn_profiles(docs.where(~held_out()))
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return _keep_columns(docs, lambda rows: identify_language(rows, profiles).where(known))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base check or a quality rule."""
    return _keep_columns(docs, lambda rows: apply_quality_rules(rows).where("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources have their target shares."""
    each_copy = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return _keep_columns(docs, lambda rows: mix_sources(rows).where(F.col("copies") > 0).withColumn("copies", each_copy))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and the digest of the text decoded from
    them: ``doc_id``, ``source``, ``n_tokens``, ``ids``, ``decoded_sha256``."""
    return encode_and_decode(docs, tokenizer_file("word_bpe_49k.json"), keep=["doc_id", "source"]).select(
        "doc_id", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("mixing", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on ``documents`` in ``sf_dir``; returns the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save_work(stage(spark, docs, sf_dir), name.replace(" ", "-")).frame
    return docs
