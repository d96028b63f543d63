"""Laying a table out in files so that filters on any of several columns skip most of them.

The rows are cut in two by one column, each half by another, and so on, until
there is one part for each file.  Every cut falls where it leaves the files about
equally full, so a state or an activity with many rows is cut by the other columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The cuts are placed by this many rows at most, whatever the size of the table.
SAMPLE = 100_000


@dataclass
class Cuts:
    """A tree of cuts: rows with a ``value`` below the cut in column ``axis`` go to
    ``below``, others to ``above``; negative numbers stand for files."""

    axis: list[int] = field(default_factory=list)
    value: list[str] = field(default_factory=list)
    below: list[int] = field(default_factory=list)
    above: list[int] = field(default_factory=list)
    depth: int = 0
    files: int = 0

    def grow(self, rows: Sequence[tuple[str, ...]], files: int, uses: tuple[int, ...], depth: int = 0) -> int:
        """Cut ``rows`` for ``files`` files, preferring columns with few ``uses`` so far."""
        self.depth = max(self.depth, depth)
        best = None
        for axis in sorted(range(len(uses)), key=lambda a: uses[a]) if files > 1 else ():
            values = sorted(r[axis] for r in rows)
            starts = [i for i in range(1, len(values)) if values[i] != values[i - 1]]
            for i in sorted(starts, key=lambda i: abs(2 * i - len(values)))[:64]:
                left = min(max(round(files * i / len(values)), 1), files - 1)
                # How much fuller than average the files of the fuller side get, and how uneven the cut is.
                crowded = max(i / left, (len(values) - i) / (files - left)) * files / len(values) - 1
                cost = (round(max(crowded - 0.1, 0), 2), uses[axis], crowded + abs(i / len(values) - 0.5))
                if best is None or cost < best[0]:
                    best = cost, axis, values[i], left
        if best is None:
            self.files += 1
            return -self.files
        _, axis, value, left = best
        node = len(self.axis)
        for held, x in ((self.axis, axis), (self.value, value), (self.below, 0), (self.above, 0)):
            held.append(x)
        uses = tuple(u + (a == axis) for a, u in enumerate(uses))
        self.below[node] = self.grow([r for r in rows if r[axis] < value], left, uses, depth + 1)
        self.above[node] = self.grow([r for r in rows if r[axis] >= value], files - left, uses, depth + 1)
        return node

    def file_of(self, columns: Sequence[Column]) -> Column:
        """The number of the file that a row belongs to, from 0."""
        if not self.axis:
            return F.lit(0)
        tree = [F.lit(x) for x in (self.axis, self.value, self.below, self.above)]

        def step(node: Column, _: Column) -> Column:
            axis, value, below, above = (F.get(t, node) for t in tree)
            return F.when(node < 0, node).when(F.get(F.array(*columns), axis) < value, below).otherwise(above)

        return -F.aggregate(F.sequence(F.lit(1), F.lit(self.depth)), F.lit(0), step) - 1


def write_for_filters(df: DataFrame, path: str, columns: Sequence[str], files: int = 64) -> None:
    """Replace the table at ``path`` by ``df`` in ``files`` files of about equally
    many rows, each holding a narrow range of every one of ``columns``.

    Dates and text order alike as text.  Nulls go with the smallest values.  A
    table with fewer different rows than files gets fewer files.
    """
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    sample = df.select(*texts, F.xxhash64(*df.columns).alias("draw")).orderBy("draw").limit(SAMPLE).collect()
    cuts = Cuts()
    cuts.grow([tuple(r)[:-1] for r in sample], files, (0,) * len(columns))
    df.repartitionById(cuts.files, cuts.file_of(texts)).write.mode("overwrite").parquet(path)


def read_shares(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """How much a filter on one value has to read: per column the number of
    ``files``, and the mean share of them whose range includes a value.

    Files that begin at or before a value, less those that end before it, are
    those that may hold it, so sorted values are enough to count them.
    """
    table = spark.read.parquet(path)
    ranges = table.groupBy(F.input_file_name().alias("file")).agg(*[f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.min, F.max)])
    files = ranges.count()
    parts = []
    for c in columns:
        text = F.col(c).cast("string")
        marks = (table.where(F.col(c).isNotNull()).select(text.alias("value"), F.lit(1).alias("kind"), F.lit(0).alias("change")).distinct()
                 .union(ranges.select(F.col(f"min_{c}").cast("string"), F.lit(0), F.lit(1)))
                 .union(ranges.select(F.col(f"max_{c}").cast("string"), F.lit(2), F.lit(-1))))
        parts.append(marks.where("value is not null").select(F.lit(c).alias("column"), "value", "kind", "change"))
    both = parts[0]
    for part in parts[1:]:
        both = both.union(part)
    held = both.withColumn("held", F.sum("change").over(Window.partitionBy("column").orderBy("value", "kind")))
    return held.where("kind = 1").groupBy("column").agg(F.lit(files).cast("int").alias("files"), (F.avg("held") / files).alias("read_share"))
