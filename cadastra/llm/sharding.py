"""Placing rows on shards through a permutation-filled lookup table.

Follows the table of Eisenbud et al., "Maglev: A Fast and Reliable Software
Network Load Balancer" (2016).  Each shard prefers the slots of a prime-sized
table in an order of its own; the shards take turns claiming their next free
slot.  A row's slot is a hash of its key modulo the table's size.  Shards get
nearly equal shares, and adding or removing one moves few other rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cadastra.llm.batches import free_name
from cadastra.sources.work import work_folder

#: Slots for each shard at least, so that shares differ by about one percent; and in all.
SLOTS_A_SHARD, LEAST_SLOTS = 100, 65537


def table_size(shards: int) -> int:
    """The smallest prime with enough slots for this many shards."""
    size = max(LEAST_SLOTS, SLOTS_A_SHARD * shards) | 1
    while any(size % d == 0 for d in range(3, isqrt(size) + 1, 2)):
        size += 2
    return size


def lookup_table(shards: Sequence[str], size: int | None = None) -> list[int]:
    """The index of the shard that holds each slot.  ``size`` must be prime."""
    size = size or table_size(len(shards))
    if len(set(shards)) != len(shards) or not 0 < len(shards) <= size:
        raise ValueError("shards must be distinct names, at least one and at most one per slot")
    seeds = [blake2b(s.encode(), digest_size=16).digest() for s in shards]
    at = [int.from_bytes(d[:8]) % size for d in seeds]
    step = [int.from_bytes(d[8:]) % (size - 1) + 1 for d in seeds]
    table, free = [-1] * size, size
    while True:
        for i in range(len(shards)):
            while table[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % size
            table[at[i]] = i
            free -= 1
            if not free:
                return table


def assign_shards(rows: DataFrame, shards: Sequence[str], keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Add the column ``shard``: the name of the shard that each row goes to.

    Rows with equal keys go to the same shard, nulls included; with a key that
    repeats often, add further columns to ``keys``.  The size of the broadcast
    table depends on the number of shards alone: see ``table_size``.  An existing
    column ``shard`` is replaced.
    """
    slot, own = free_name([*rows.columns, "shard"], "slot"), free_name([*rows.columns, "shard"], "own_slot")
    slots = lookup_table(shards)
    table = rows.sparkSession.createDataFrame(
        [(i, shards[k]) for i, k in enumerate(slots)], f"{own} int, shard string")
    kept = [c for c in rows.columns if c.lower() != "shard"]
    # Casting to text makes null differ from a missing column and keeps placement equal across integer types.
    placed = rows.select(*[rows[f"`{c}`"] for c in kept], F.pmod(F.xxhash64(
        *[F.coalesce(F.col(k).cast("string"), F.lit("\0")) for k in keys]), F.lit(len(slots))).cast("int").alias(slot))
    return placed.join(F.broadcast(table), F.col(slot) == F.col(own)).select(*kept, "shard")


def write_shards(rows: DataFrame, path: str, shards: Sequence[str], keys: Sequence[str] = ("doc_id",)) -> None:
    """Replace ``path`` with one folder of Parquet files per shard."""
    assign_shards(rows, shards, keys).hint("rebalance", "shard").write.mode("overwrite").partitionBy("shard").parquet(path)


def shard_documents(docs: DataFrame, shards: int = 256) -> DataFrame:
    """Write the documents to shards under the session's checkpoint folder, and
    return ``doc_id`` and ``shard`` of every document as found there."""
    path = work_folder(docs.sparkSession, "shards")
    write_shards(docs, path, [f"shard-{i:05d}" for i in range(shards)])
    schema = StructType([docs.schema["doc_id"], StructField("shard", StringType())])
    return docs.sparkSession.read.schema(schema).parquet(path)
