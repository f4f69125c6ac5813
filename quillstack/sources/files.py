"""Reading delivered tables.

Delivered entity and dialogue files are text exactly as exported: every
entity column is a nullable string and nothing is typed or trimmed on read.
Schemas are declared, never inferred, so a read costs no extra pass over the
data and a missing column fails fast instead of turning into NULLs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a roster export, in stored order.
ROSTER_COLUMNS = [
    "Id", "Name", "Gender", "Job", "House", "Wand", "Patronus", "Species",
    "Blood_status", "Hair_colour", "Eye_colour", "Loyalty", "Skills", "Birth", "Death",
]

ROSTER_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ROSTER_COLUMNS])

ROSTER_UPDATES_SCHEMA = T.StructType(
    ROSTER_SCHEMA.fields + [T.StructField("exported_at", T.TimestampType())]
)

SCRIPT_LINES_SCHEMA = T.StructType([
    T.StructField("script", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("Character", T.StringType()),
    T.StructField("Sentence", T.StringType()),
])

SCORE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("Name", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("payload", T.StringType()),
    T.StructField("response", T.StringType()),
])

ROSTER_ARRIVALS_SCHEMA = T.StructType([
    T.StructField("arrival_no", T.LongType()),
    T.StructField("Id", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "roster": ROSTER_SCHEMA,
    "roster_holdout": ROSTER_SCHEMA,
    "roster_updates": ROSTER_UPDATES_SCHEMA,
    "roster_arrivals": ROSTER_ARRIVALS_SCHEMA,
    "holdout_updates": ROSTER_UPDATES_SCHEMA,
    "script_lines": SCRIPT_LINES_SCHEMA,
    "transcript_lines": SCRIPT_LINES_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a delivered table: one Parquet file or folder per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """A path the file stream source accepts for ``path``, a folder or a single
    delivered file.

    The streaming file source needs a folder to watch; the glob
    ``parent/{name}`` makes it watch ``parent`` for exactly ``name``, which
    works whether ``name`` is a file or a folder of part files, on any file
    system Spark reads.
    """
    trimmed = path.rstrip("/")
    parent, _, base = trimmed.rpartition("/")
    return f"{parent}/{{{base}}}" if parent else path


# A null marker that never occurs in text: with it, the CSV reader turns only
# truly empty fields into NULL and keeps a quoted "" as the empty string.
_NEVER = "\u0000"


class MissingColumnsError(ValueError):
    """A delivered file lacks columns the jobs need."""


def require_columns(present: Iterable[str], required: Iterable[str], what: str) -> None:
    """Fail when any ``required`` column is absent (names match case-insensitively,
    as Spark resolves them)."""
    have = {c.lower() for c in present}
    missing = [c for c in required if c.lower() not in have]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


#: By type, what a column reads as in a file that lacks it: values that no delivery holds.
_ABSENT = {
    "string": "'\uffff absent'", "bigint": "-9223372036854775807", "int": "-2147483647",
    "timestamp": "TIMESTAMP '9999-01-01 00:00:00'",
}


def require_in_every_file(spark: SparkSession, path: str, fields: Sequence[T.StructField]) -> None:
    """Fail when a Parquet file at ``path`` lacks one of ``fields``.

    Executors look for the values that stand for an absent column. Statistics rule
    them out in every file that has the columns, so little more than footers is read.
    """
    marks = {f.name: _ABSENT[f.dataType.simpleString()] for f in fields}
    schema = T.StructType([T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": marks[f.name]}) for f in fields])
    absent = F.lit(False)
    for name, mark in marks.items():
        absent |= F.col(name) == F.expr(mark)
    found = spark.read.schema(schema).parquet(path).where(absent).select("_metadata.file_path").head(1)
    if found:
        raise MissingColumnsError(f"{found[0][0]} lacks one of the required columns: {', '.join(marks)}")


def read_parquet_declared(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    required: Sequence[str] | None = None,
) -> DataFrame:
    """Read Parquet with a declared schema after checking the columns of every file.

    The check reads footers on every call, so a replaced file is checked anew.
    Columns beyond the declared ones are not read at all (pruned at the scan).
    """
    delivered = spark.read.parquet(path)
    required = schema.fieldNames() if required is None else required
    require_columns(delivered.columns, required, path)
    if required and len(delivered.inputFiles()) > 1:
        require_in_every_file(spark, path, [schema[c] for c in required])
    return spark.read.schema(schema).parquet(path)


def files_digest(spark: SparkSession, path: str) -> str:
    """Changes whenever a file at ``path`` is added, replaced or removed."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = spark.read.parquet(path).select(file.alias("file")).distinct()
    return str(files.agg(F.sum(F.col("file").cast("decimal(38,0)"))).first()[0])


def read_table(spark: SparkSession, data_dir: str, name: str, required: Sequence[str] | None = None) -> DataFrame:
    """Read a delivered table by name with its declared schema."""
    return read_parquet_declared(spark, table_path(data_dir, name), TABLE_SCHEMAS[name], required)


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | None = None,
    sep: str = ";",
    required: Sequence[str] | None = None,
    multi_line: bool = True,
    escape: str = '"',
) -> DataFrame:
    """Read ``sep``-delimited text files with a header row.

    Every value stays a string exactly as written: outer spaces are kept
    (the CSV reader's white-space trimming is switched off) and nothing is
    inferred. With a declared ``schema`` the header is still checked, so a
    file lacking a required column fails instead of being read as NULLs.
    Quoted values may span lines; a quote inside a quoted value is written
    twice (``escape``). An empty field is NULL while a quoted empty value
    (``""``) stays the empty string.
    """
    path_list = [paths] if isinstance(paths, str) else list(paths)
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("escape", escape)
        .option("nullValue", _NEVER)
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )
    if schema is not None:
        header = reader.option("enforceSchema", False).csv(path_list).columns
        require_columns(header, required if required is not None else schema.fieldNames(), ",".join(path_list))
        return reader.option("enforceSchema", False).schema(schema).csv(path_list)
    df = reader.csv(path_list)
    if required:
        require_columns(df.columns, required, ",".join(path_list))
    return df


#: Header names of a delivered roster file that differ from the column names.
DELIVERED_NAMES = {"Blood_status": "Blood status", "Hair_colour": "Hair colour", "Eye_colour": "Eye colour"}


def read_delivered_roster(spark: SparkSession, path: str, needed: Sequence[str]) -> DataFrame:
    """A roster delivered as ``;``-delimited text, with the library's column names.

    Columns are found by their header, whatever their order. The read fails if one
    of ``needed`` is absent; others are NULL then. An empty field is NULL, quoted
    or not. Values may hold line breaks, so a file is read by one task; large
    deliveries should come in several files."""
    rows = read_delimited(spark, path, required=[DELIVERED_NAMES.get(c, c) for c in needed])
    here = {c.lower(): c for c in rows.columns}

    def column(name: str) -> Column:
        found = here.get(DELIVERED_NAMES.get(name, name).lower())
        value = F.col(f"`{found}`") if found else F.lit(None).cast("string")
        return F.when(value != "", value).alias(name)

    return rows.select(*map(column, ROSTER_COLUMNS))


def read_delimited_corpus(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str],
    sep: str = ";",
    source_column: str = "source_file",
    escape: str = '"',
) -> DataFrame:
    """Read many delimited files of one shape as a single corpus in one job.

    Each row keeps the file it came from (from the scan's hidden ``_metadata``
    column, so no per-file read is needed). With ``enforceSchema`` off, Spark
    checks every file's header against ``columns`` while scanning, so a file
    of another shape (for example one lacking a column) fails the read.
    """
    path_list = [paths] if isinstance(paths, str) else list(paths)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("escape", escape)
        .option("nullValue", _NEVER)
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path_list)
    )
    return df.select(*columns, F.col("_metadata.file_path").alias(source_column))


def write_delimited(df: DataFrame, path: str, sep: str = ";", partition_by: Sequence[str] | None = None) -> None:
    """Write ``df`` as ``sep``-delimited text with a header, in the layout the
    readers above read back unchanged: outer spaces kept, quotes doubled,
    NULL as an empty field and the empty string as ``""``."""
    writer = (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
