"""Mixing sources to target weights with hash thresholds.

Every document has a position between 0 and 1 from a hash of its id.  A source
that shall give a share of its words gives the documents below a threshold, so
choosing them needs neither a sort nor a shuffle of texts, and a smaller budget
always takes a subset of a larger one.  A source's threshold is found from a
histogram of its words by position: the bucket in which the budget ends is
split again, and only its documents are counted anew, until it holds one
document.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.llm.batches import free_name
from cadastra.sources.work import save_work

POSITION_BITS = 60
BUCKET_BITS = 12
#: With more sources than this, tables with a row for each are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def _per_source(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table with one row per source, sent to all tasks if it is small enough."""
    table = spark.createDataFrame(rows, schema)
    return F.broadcast(table) if len(rows) <= BROADCAST_SOURCES else table


def cycle_weights(sources: Sequence[str | None]) -> list[int]:
    """Weights 1, 2, 3, 1, 2, 3, … for the sources in order."""
    return [1 + i % 3 for i in range(len(sources))]


def word_count(text: str | Column) -> Column:
    """Words ``[^\\x20\\x09-\\x0D]+`` in a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: dict[str | None, int], weights: dict[str | None, int], max_repeats: int) -> dict[str | None, Fraction]:
    """Share the sum of all sizes by weight; no source gets more than
    ``max_repeats`` times its size, and the others share what it leaves."""
    targets: dict[str | None, Fraction] = {}
    rest, open_ = Fraction(sum(sizes.values())), dict(sizes)
    while open_:
        total = sum(weights[s] for s in open_)
        full = [s for s in open_ if rest * weights[s] > max_repeats * open_[s] * total]
        if not full:
            return targets | {s: rest * weights[s] / total for s in open_}
        for s in full:
            targets[s] = Fraction(max_repeats * open_.pop(s))
            rest -= targets[s]
    return targets


def _boundaries(rows: DataFrame, remainders: dict[str | None, Fraction]) -> dict[str | None, int]:
    """Per source, the position below which its documents hold about the
    remaining words.  ``rows`` has ``source``, ``size`` and ``position``."""
    spark = rows.sparkSession
    found: dict[str | None, int] = {}
    # Per source: the prefix of the bucket being split, and the words wanted from inside it.
    at = {s: (0, r) for s, r in remainders.items() if r > 0}
    for bits in range(BUCKET_BITS, POSITION_BITS + 1, BUCKET_BITS):
        if not at:
            break
        state = _per_source(spark, [(s, p, float(w)) for s, (p, w) in at.items()], "of string, inside bigint, wanted double")
        own = (F.col("source").eqNullSafe(F.col("of"))) & (
            F.shiftright("position", POSITION_BITS - bits + BUCKET_BITS) == F.col("inside"))
        buckets = (rows.join(state, own)
                   .groupBy("source", "wanted", F.shiftright("position", POSITION_BITS - bits).alias("bucket"))
                   .agg(F.sum("size").alias("words"), F.count("*").alias("docs")))
        order = Window.partitionBy("source").orderBy("bucket")
        ends = (buckets.withColumn("below", F.sum("words").over(order) - F.col("words"))
                .where((F.col("below") < F.col("wanted")) & (F.col("below") + F.col("words") >= F.col("wanted"))))
        rest = at
        at = {}
        for r in ends.collect():
            wanted = rest[r["source"]][1] - r["below"]
            if r["docs"] > 1 and bits < POSITION_BITS:
                at[r["source"]] = (r["bucket"], wanted)
            else:  # take the last bucket if that comes nearer than leaving it
                found[r["source"]] = r["bucket"] + (2 * wanted >= r["words"]) << POSITION_BITS - bits
    return found


def mix_sources(docs: DataFrame, weigh: Callable[[Sequence[str | None]], Sequence[int]] = cycle_weights, *,
                id_column: str = "doc_id", text: str = "text", source: str = "source",
                max_repeats: int = 3) -> DataFrame:
    """Add how often a mix of all sources takes each document.

    The mix has as many words as ``docs``, shared by the weights that ``weigh``
    gives to the source names in code-point order, null last.  Adds ``size``
    (the document's words), ``source_size``, ``target`` (words wanted from its
    source) and ``copies`` (0 to ``max_repeats``): whole copies of the source,
    and one more of the documents below its threshold.  Rows with equal ids,
    null ones among them, stand or fall together.  Null texts have size 0.
    One row per source passes through the driver.  Added columns replace
    existing ones of the same name.
    """
    position = F.shiftright(F.xxhash64(F.col(id_column).cast("string"), F.lit("mix")), 4).bitwiseAND((1 << POSITION_BITS) - 1)
    # Words are counted once for all histograms, and once more with the result.
    rows = save_work(docs.select(F.col(source).cast("string").alias("source"), word_count(text).alias("size"),
                                 position.alias("position")), "mix-sizes").frame
    sizes = {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s))
    targets = share_out(sizes, dict(zip(names, weigh(names), strict=True)), max_repeats)
    whole = {s: int(targets[s] // sizes[s]) if sizes[s] else 0 for s in names}
    limits = _boundaries(rows, {s: targets[s] - whole[s] * sizes[s] for s in names})

    own = {n: free_name([*docs.columns, "size", "source_size", "target", "copies"], n) for n in ("mix_source", "mix_whole", "mix_limit")}
    plan = _per_source(
        docs.sparkSession, [(s, sizes[s], float(targets[s]), whole[s], limits.get(s, 0)) for s in names],
        f"{own['mix_source']} string, source_size bigint, target double, {own['mix_whole']} int, {own['mix_limit']} bigint")
    kept = [c for c in docs.columns if c.lower() not in ("size", "source_size", "target", "copies")]
    key = free_name([*docs.columns, *own.values()], "mix_key")
    spot = free_name([*docs.columns, *own.values()], "mix_position")
    sized = docs.select(*[docs[f"`{c}`"] for c in kept], word_count(text).alias("size"),
                        F.col(source).cast("string").alias(key), position.alias(spot))
    return (sized.join(plan, F.col(key).eqNullSafe(F.col(own["mix_source"])))
            .withColumn("copies", F.col(own["mix_whole"]) + (F.col(spot) < F.col(own["mix_limit"])).cast("int"))
            .select(*kept, "size", "source_size", "target", "copies"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """What a mix of all sources takes of each document: ``doc_id``, ``size``,
    ``source_size``, ``target``, ``taken`` (words, repeats counted)."""
    return mix_sources(docs.select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
