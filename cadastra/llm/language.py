"""Language identification by rank-order n-gram profiles.

Follows Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994): a
language's profile is its most frequent character n-grams in order of
frequency, and a document belongs to the language whose profile its own most
frequent n-grams disagree with least, by the sum of out-of-place distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cadastra.llm.batches import SMALL_SLICE_BYTES, slices, with_text_columns

#: What a text without letters, or one seen before any language was learned, is given.
UNDETERMINED = "und"
PROFILE_SIZE = 300
SPACE = 32


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ngrams(text: str) -> np.ndarray:
    """Codes of all letter n-grams of lengths 1 to 3 in a lower-cased text.

    Whatever is not a letter counts as one space between words.  An n-gram may
    begin or end with a space but not span one.  Each character takes 21 bits,
    so different n-grams have different codes.
    """
    c = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    c = np.where(_letters()[c], c, SPACE).astype(np.uint64)
    space = c == SPACE
    c = c[~(space & np.concatenate(([False], space[:-1])))]
    if len(c) < 3:
        return np.zeros(0, dtype=np.uint64)
    pairs = c[:-1] << np.uint64(21) | c[1:]
    triples = (pairs[:-1] << np.uint64(21) | c[2:])[c[1:-1] != SPACE]
    return np.concatenate((c[c != SPACE], pairs, triples))


def counted(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in ascending order, and how often each occurs."""
    codes = np.sort(codes)
    starts = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1]))) if len(codes) else np.zeros(0, int)
    return codes[starts], np.diff(np.append(starts, len(codes)))


def most_frequent(codes: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent codes, most frequent first, ties by code."""
    values, counts = counted(codes)
    order = np.sort((counts.max(initial=0) - counts.astype(np.int64) << 32) | np.arange(len(counts)))
    return values[order[:size] & 0xFFFFFFFF]


def learn_profiles(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text", lang: str = "lang",
                   size: int = PROFILE_SIZE, max_docs: int = 20_000) -> dict[str, list[int]]:
    """Each language's most frequent n-grams, most frequent first.

    Learns from rows with a text and a language.  A language with more than
    ``max_docs`` of them is learned from about that many, chosen by a hash of
    the id, so its profile costs the same at any corpus size.  Only the
    profiles, ``size`` codes per language, come to the driver.
    """
    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return {}
    steps = 1_000_000
    share: Column = F.lit(steps)
    for name, n in counts.items():
        if n > max_docs:
            share = F.when(F.col("lang") == name, max(1, steps * max_docs // n)).otherwise(share)
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(steps)) < share).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SMALL_SLICE_BYTES):
                by_lang: dict[str, list[np.ndarray]] = {}
                for name, value in zip(part.column("lang").to_pylist(), part.column("text").to_pylist(), strict=True):
                    by_lang.setdefault(name, []).append(ngrams(value))
                for name, found in by_lang.items():
                    values, n = counted(np.concatenate(found))
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([name] * len(n), pa.string()), "gram": values.astype(np.int64),
                        "n": n.astype(np.int64)})

    grams = chosen.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))
    ranked = grams.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {name: [] for name in sorted(counts)}
    for r in sorted(ranked.select("lang", "rank", "gram").collect()):
        profiles[r["lang"]].append(r["gram"])
    return {name: grams for name, grams in profiles.items() if grams}


class RankOrderClassifier:
    """Compares documents with language profiles by out-of-place distance."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.names, self.size = sorted(profiles), size
        self.grams = np.array(sorted({g for p in profiles.values() for g in p}), dtype=np.uint64)
        self.ranks = np.full((len(self.grams), len(self.names)), -1, dtype=np.int64)
        for k, name in enumerate(self.names):
            self.ranks[np.searchsorted(self.grams, np.array(profiles[name], dtype=np.uint64)), k] = \
                np.arange(len(profiles[name]))

    def classify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and one minus its distance over the largest
        possible; ties go to the first name."""
        own = most_frequent(ngrams(text), self.size) if text else ()
        if not len(own) or not self.names:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == own)[:, None], self.ranks[at], -1)
        away = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(away.argmin())
        return self.names[best], float(1 - away[best] / (self.size * len(own)))


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], *, text: str = "text",
                      keep: list[str] | None = None, size: int = PROFILE_SIZE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from the whole text of each row.

    A null or empty text, and one without letters, is ``und`` with score 0.
    Equal texts get equal results.  Other columns pass through unchanged.
    """
    classifier = RankOrderClassifier(profiles, size)

    def classify(texts: pa.Array) -> list[pa.Array]:
        found = [classifier.classify(t) for t in texts.to_pylist()]
        return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

    schema = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return with_text_columns(docs, schema, classify, text=text, keep=keep)


def held_out(id_column: str = "doc_id") -> Column:
    """True for the quarter of documents that profiles are never learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predict_languages(docs: DataFrame) -> DataFrame:
    """Learn from three quarters of the labelled documents and predict all:
    ``doc_id``, ``held_out``, ``lang_pred``, ``score``."""
    profiles = learn_profiles(docs.where(~held_out()))
    return identify_language(docs.select("doc_id", "text", held_out().alias("held_out")), profiles,
                             keep=["doc_id", "held_out"])
