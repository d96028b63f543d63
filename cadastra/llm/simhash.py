"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles (Charikar, "Similarity Estimation Techniques from
Rounding Algorithms", 2002).  Documents whose fingerprints differ in few bits
belong to one group.

Close fingerprints are found through an embedding: a fingerprint is cut into 32
segments of two bits, and the number of ones in each segment makes a point on a
grid.  The Manhattan distance of two points is never more than the number of
bits in which their fingerprints differ.  So each fingerprint registers at all
grid points within half the allowed distance of its own; any two that are close
enough meet at some point, where their bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from cadastra.llm.batches import free_name, with_text_columns
from cadastra.operators.graph import connected_components
from cadastra.sources.work import save_work

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
SEGMENTS = 32
LOW_BITS = np.uint64(0x5555555555555555)


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 of every run of ``words`` words, repeats included; of all words
    together if there are fewer.  Only A to Z are lower-cased, and only ASCII
    white space separates words."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return []
    joined = b" ".join(parts)
    if len(parts) <= words:
        return [xxh64_intdigest(joined, HASH_SEED)]
    gaps = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    return [xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[words - 1:], strict=False)]


def majority(hashes: Sequence[int]) -> int:
    """The 64-bit number whose bits are each set in over half the hashes."""
    ones = np.zeros(64, dtype=np.int64)
    block = 1 << 16
    for i in range(0, len(hashes), block):
        part = np.array(hashes[i:i + block], dtype="<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, *, text: str = "text", shingle_words: int = SHINGLE_WORDS,
                     keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``fingerprint``, the 64 bits as a signed long.  Texts without words,
    null ones among them, get 0."""
    def make(texts: pa.Array) -> list[np.ndarray]:
        return [np.array([majority(shingle_hashes(t, shingle_words)) for t in texts.to_pylist()],
                         dtype=np.uint64).view(np.int64)]

    return with_text_columns(docs, StructType([StructField("fingerprint", LongType())]), make, text=text, keep=keep)


def grid_points(fingerprints: np.ndarray) -> np.ndarray:
    """The ones in each two-bit segment, packed into the same two bits."""
    a, b = fingerprints & LOW_BITS, fingerprints >> np.uint64(1) & LOW_BITS
    return a ^ b | (a & b) << np.uint64(1)


def grid_steps(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All grid points next to the given ones, and for each the index of the
    point it is next to."""
    near, of = [], []
    for segment in range(SEGMENTS):
        shift = np.uint64(2 * segment)
        ones = points >> shift & np.uint64(3)
        for ok, change in ((ones < 2, 1), (ones > 0, 3)):  # 0 and 1 differ in the low bit, 1 and 2 in both
            at = np.flatnonzero(ok)
            near.append(points[at] ^ np.uint64(change) << shift)
            of.append(at)
    return np.concatenate(near), np.concatenate(of)


def register(fingerprints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of grid point and fingerprint, for all points within ``radius``."""
    points, owners = grid_points(fingerprints), fingerprints
    pairs = np.stack((points, owners))
    for _ in range(radius):
        near, of = grid_steps(pairs[0])
        pairs = np.unique(np.concatenate((pairs, np.stack((near, pairs[1][of]))), axis=1), axis=1)
    return pairs[0], pairs[1]


def link(fingerprints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints which are connected by steps of at most
    ``max_bits`` bits: one fewer than the members of each connected group."""
    links, left = [], fingerprints
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            close = np.bitwise_count(left ^ one) <= max_bits
            found, left = left[close], left[~close]
            links += [(int(one), int(f)) for f in found]
            reached += list(found)
    return links


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def close_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``src``, ``dst`` that connect all fingerprints within ``max_bits``
    of each other.  ``distinct`` has one column of distinct fingerprints."""
    name = distinct.columns[0]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for i in range(0, len(own), 2000):
                points, owners = register(own[i:i + 2000], (max_bits + 1) // 2)
                yield pa.RecordBatch.from_pydict({"point": _signed(points), "fingerprint": _signed(owners)})

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by point; a point may go on in the next batch."""
        points = owners = np.zeros(0, dtype=np.uint64)

        def links(points: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero(np.concatenate(([True], points[1:] != points[:-1], [True])))
            shared = np.flatnonzero(np.diff(cuts) > 1)
            found = {x for k in shared for x in link(owners[cuts[k]:cuts[k + 1]], max_bits)}
            out = np.array(list(found), dtype=np.uint64).reshape(-1, 2)
            return pa.RecordBatch.from_pydict({"src": _signed(out[:, 0]), "dst": _signed(out[:, 1])})

        for batch in batches:
            if not batch.num_rows:
                continue
            new = [batch.column(i).to_numpy(zero_copy_only=False).view(np.uint64) for i in (0, 1)]
            points, owners = np.concatenate((points, new[0])), np.concatenate((owners, new[1]))
            if points[0] != points[-1]:
                done = np.flatnonzero(points != points[-1])[-1] + 1
                yield links(points[:done], owners[:done])
                points, owners = points[done:], owners[done:]
        if len(points):
            yield links(points, owners)

    return (distinct.select(F.col(name).alias("fingerprint"))
            .mapInArrow(spread, "point bigint, fingerprint bigint")
            .repartition("point").sortWithinPartitions("point")
            .mapInArrow(meet, "src bigint, dst bigint"))


def _groups(own: DataFrame, id_column: str, max_bits: int) -> DataFrame:
    """The group of every distinct ``fingerprint``: ``component``, which is
    never null, and ``component_id``, the smallest id in it."""
    spark = own.sparkSession
    firsts = save_work(own.groupBy("fingerprint").agg(F.min(id_column).alias("first")), "distinct-fingerprints").frame
    links = save_work(close_fingerprints(firsts.select("fingerprint"), max_bits).distinct(), "fingerprint-links")
    ends = links.frame.select(F.col("src").alias("id")).unionByName(links.frame.select(F.col("dst").alias("id")))
    groups = connected_components(spark, ends, links.frame)
    members = firsts.join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    members = save_work(members, "fingerprint-groups").frame
    named = members.groupBy("component").agg(F.min("first").alias("component_id"))
    # Written, so that the documents of one fingerprint can be split over several tasks in a later join.
    return save_work(members.join(named, "component").select("fingerprint", "component", "component_id"), "group-labels").frame


def near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of every row: its id, ``fingerprint`` and ``component_id``,
    the smallest id among the documents that chains of close fingerprints
    connect it with, itself included.

    Equal fingerprints are reduced to one before any comparison, so copies cost
    no pairs.  Rows without an id join a group but never name it; the group's
    id is null if no member has one.
    """
    own = save_work(add_fingerprints(docs.select(F.col(id_column), F.col(text).alias(free_name([id_column], "text"))),
                                     text=free_name([id_column], "text"), shingle_words=shingle_words,
                                     keep=[id_column]), "fingerprints").frame
    labels = _groups(own, id_column, max_bits).select("fingerprint", "component_id")
    return own.join(labels, "fingerprint").select(id_column, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one row of each group: the one with the smallest id, and of rows
    that repeat it, the one whose text has the smallest hash.  Rows without an
    id come last.  Ids may repeat, also in different groups."""
    own = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    own = save_work(add_fingerprints(own, shingle_words=shingle_words, keep=["id", "text_hash"]), "fingerprints").frame
    order = [F.col("id").asc_nulls_last(), F.col("text_hash")]

    def first_of(rows: DataFrame, group: str) -> DataFrame:
        return rows.withColumn("n", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where("n = 1").drop("n")

    labels = _groups(own, "id", max_bits).select("fingerprint", "component")
    best = first_of(first_of(own, "fingerprint").join(labels, "fingerprint"), "component")
    best = save_work(best.select(F.col("id").alias("best_id"), F.col("text_hash").alias("best_hash")), "kept-documents").frame
    chosen = docs.join(best, docs[id_column].eqNullSafe(best["best_id"]) & (F.xxhash64(docs[text]) == best["best_hash"]), "left_semi")
    # Rows may also repeat as a whole.
    n = free_name(docs.columns, "n")
    same = Window.partitionBy(id_column, F.xxhash64(text)).orderBy(id_column)
    return chosen.withColumn(n, F.row_number().over(same)).where(F.col(n) == 1).drop(n)


def group_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` as 16 hexadecimal digits, ``component_id``."""
    return near_duplicates(docs.select("doc_id", "text")).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
