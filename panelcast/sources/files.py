"""File sinks and sources: CSV exports, versioned Parquet snapshots, JSON catalogs.

Every writer refuses to replace existing data (``errorifexists``) unless the
caller passes a mode, so a job never deletes a folder it did not make.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


# Text keeps its outer white space and line breaks.  A file with line breaks in
# fields can't be split for reading, so exports consist of files of bounded size.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
CSV_FILE_ROWS = 1_000_000


def write_csv(df: DataFrame, path: str, single_file: bool = False, null_value: str | None = None, mode: str = "errorifexists") -> str:
    """CSV with a header row and no index column.

    Null strings are written as empty unquoted fields and empty strings as
    quoted ``""``, so text such as ``NA`` never turns into null on reading.
    ``single_file`` streams all rows through one writer task, for small reports.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode(mode).option("header", True).options(**EXACT_TEXT)
    if not single_file:
        writer = writer.option("maxRecordsPerFile", CSV_FILE_ROWS)
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.csv(path)
    return path


# Marker that never stands for null in our exports: unquoted empty fields
# already read as null, and a quoted ``""`` must stay an empty string.
_NO_NULL_TEXT = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, null_value: str | None = None) -> DataFrame:
    """Read a CSV export back with declared types (no inference).

    Unquoted empty fields are null and quoted empty fields are empty text,
    the way ``write_csv`` wrote them.
    """
    reader = spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").option("multiLine", True).options(**EXACT_TEXT)
    reader = reader.option("nullValue", null_value if null_value is not None else _NO_NULL_TEXT)
    return reader.csv(path)


def snapshot_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/version={version}"


def write_snapshot(df: DataFrame, root: str, version: str) -> str:
    """Write an immutable Parquet snapshot ``<root>/version=<v>``."""
    path = snapshot_path(root, version)
    df.write.mode("errorifexists").parquet(path)
    return path


def read_dataset_version(
    spark: SparkSession,
    schema: T.StructType,
    snapshot_root: str,
    version: str,
    working_copy: str | None = None,
) -> DataFrame:
    """The working copy when it exists, otherwise snapshot ``version``.

    A missing working copy is normal; a missing snapshot with no working copy is an error.
    """
    if working_copy and path_exists(spark, working_copy):
        return spark.read.schema(schema).parquet(working_copy)
    path = snapshot_path(snapshot_root, version)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no working copy and no snapshot {version!r} under {snapshot_root}")
    return spark.read.schema(schema).parquet(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """JSON lines, UTF-8, non-ASCII text kept as is; null fields omitted."""
    df.write.mode(mode).json(path)
    return path


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
