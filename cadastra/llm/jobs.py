"""The corpus operators as jobs on stored tables.

Each function takes the session and the folder that holds the tables as
``<name>.parquet``, and returns its result for every row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm import bpe, collocations, language, licences, mixing, nearest, quality, routing, sharding, simhash, token_files


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    return sharding.shard_documents(_documents(spark, root))


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    return nearest.search_embeddings(spark.read.parquet(f"{root}/embeddings.parquet"))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    return quality.judge_documents(_documents(spark, root))


def check_token_files(spark: SparkSession, root: str) -> DataFrame:
    return token_files.check_token_files(_documents(spark, root), tokenizer_file("byte_bpe_50k.json"))


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    return simhash.group_documents(_documents(spark, root))


def scan_licences(spark: SparkSession, root: str) -> DataFrame:
    return licences.scan_licences(_documents(spark, root))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    return mixing.mix_documents(_documents(spark, root))


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    return language.predict_languages(_documents(spark, root))


def digest_encodings(spark: SparkSession, root: str) -> DataFrame:
    return bpe.digest_encodings(_documents(spark, root), tokenizer_file("word_bpe_49k.json"))


def mine_phrases(spark: SparkSession, root: str) -> DataFrame:
    return collocations.mine_collocations(_documents(spark, root))


def find_near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Neighbours of every fiftieth embedding."""
    return routing.find_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
