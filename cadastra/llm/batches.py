"""Running a function over the texts of a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

SLICE_BYTES = 4 << 20
#: Less for work whose arrays take many times the room of its texts, and which gains nothing from longer runs.
SMALL_SLICE_BYTES = 1 << 20


def free_name(taken: Sequence[str], name: str) -> str:
    """``name``, with underscores appended until no column in ``taken`` has it."""
    used = {c.lower() for c in taken}
    while name.lower() in used:
        name += "_"
    return name


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most`` bytes
    together; a longer text makes a run of its own."""
    texts = batch.column(column)
    sizes = np.nan_to_num(texts.cast(pa.large_binary()).to_pandas().str.len().to_numpy(dtype=float)) \
        if texts.nbytes > most else np.zeros(0)
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def with_text_columns(docs: DataFrame, schema: StructType, make: Callable[[pa.Array], Sequence], *,
                      text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add columns computed from a text column.

    ``make`` gets an Arrow array of texts (nulls included) and returns one
    array per field of ``schema``, in that order.  ``keep`` names the columns
    to carry over, by default all; new columns replace kept ones of the same
    name.  Rows never leave their partition.
    """
    new = {f.name.lower() for f in schema}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    out = StructType([docs.schema[c] for c in kept] + list(schema))
    # A text that is not carried over travels under a name of its own.
    carried = text in kept and docs.schema[text].dataType == StringType()
    source = text if carried else free_name(docs.columns, "text_in")
    names = out.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, source, SMALL_SLICE_BYTES):
                made = [a if isinstance(a, pa.Array) else pa.array(a) for a in make(part.column(source))]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + made, names=names)

    sent = [docs[f"`{c}`"] for c in kept] + ([] if carried else [docs[text].cast("string").alias(source)])
    return docs.select(*sent).mapInArrow(run, out)
