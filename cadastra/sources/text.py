"""Raw registry extracts: headerless, ``;``-separated, ISO-8859-1 text shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cadastra.tables import TableSpec

# Wire format of the raw extracts.  ``escape='"'`` makes a doubled quote an
# escaped quote and leaves a trailing backslash as text.
RAW_TEXT_OPTIONS = {
    "sep": ";",
    "encoding": "ISO-8859-1",
    "quote": '"',
    "escape": '"',
    "header": "false",
}


def raw_text_schema(width: int) -> StructType:
    """All-text schema with positional names ``_c0 … _c{width-1}``."""
    return StructType([StructField(f"_c{i}", StringType(), True) for i in range(width)])


def shard_glob(folder: str, suffix: str) -> str:
    """Every file ending in ``.<suffix>`` directly inside ``folder``."""
    return f"{folder.rstrip('/')}/*.{suffix}"


def read_raw_text(spark: SparkSession, folder: str, spec: TableSpec, *,
                  infer_types: bool = False, multi_line: bool = False) -> DataFrame:
    """Read one raw table as the union of its shards, selected by suffix.

    Columns are text named by position.  When the table's width is known each
    line must have exactly that many fields, otherwise the read fails instead
    of padding or truncating rows; when it is not, the first line sets it.
    ``infer_types`` takes the column types from the data instead; it strips
    leading zeros from codes, so it is opt-in.
    ``multi_line`` allows quoted newlines at the cost of file splitting.  The
    glob lives in the path, so a suffix without files fails the read.
    """
    reader = spark.read.options(**RAW_TEXT_OPTIONS).option("multiLine", str(multi_line).lower())
    path = shard_glob(folder, spec.suffix)
    if infer_types:
        # The inferred types are read back under the table's own width, so that no line loses or gains a field.
        types = [f.dataType for f in reader.option("inferSchema", "true").csv(path).schema]
        if spec.width is not None:
            types = (types + [StringType()] * spec.width)[:spec.width]
        schema = StructType([StructField(f"_c{i}", t, True) for i, t in enumerate(types)])
        return reader.option("inferSchema", "false").option("mode", "FAILFAST").schema(schema).csv(path)
    if spec.width is None:
        return reader.option("mode", "FAILFAST").schema(reader.csv(path).schema).csv(path)
    return reader.option("mode", "FAILFAST").schema(raw_text_schema(spec.width)).csv(path)


# One field of a record and the separator before it; quotes only count at a field's start.
_FIELD = r'(?:\A|;)(?:"[^"]*+(?:""[^"]*+)*+"[^;]*+|[^;]*+)'


def read_raw_records(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read one raw table without failing on damaged records.

    Beside the text columns named by position, ``record`` holds the whole text
    of each record that has another number of ``fields`` than the table, and is
    NULL for the others.
    """
    schema = raw_text_schema(spec.width).add("record", "string")
    # Fields are only counted if all of them are parsed, whatever columns are asked for.
    reader = spark.read.options(**RAW_TEXT_OPTIONS).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "record").option("columnPruning", "false")
    rows = reader.schema(schema).csv(shard_glob(folder, spec.suffix))
    return rows.withColumn("fields", F.regexp_count("record", F.lit(_FIELD)))
