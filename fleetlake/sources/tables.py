"""Readers of stored tables: full scans, one partition, and format fallback."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TRANSACTION_LOG = "_delta_log"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# What the format "binaryFile" tells of each file; without ``content`` no file is opened.
FILE_LISTING = StructType().add("path", "string").add("modificationTime", "timestamp").add("length", "long").add("content", "binary")
_listing = Lock()


@contextmanager
def grouped_listing(spark: SparkSession) -> Iterator[None]:
    """Readers made inside list many folders in a few tasks for each core.

    Spark starts a task for each folder, up to 10,000 of them, which takes most of the time where a line or a
    document has a folder of its own. The session's setting is back in place afterwards.
    """
    with _listing:
        before = spark.conf.get(LISTING_TASKS, None)
        most = 4 * spark.sparkContext.defaultParallelism
        spark.conf.set(LISTING_TASKS, str(min(int(before or most), most)))
        try:
            yield
        finally:
            spark.conf.unset(LISTING_TASKS) if before is None else spark.conf.set(LISTING_TASKS, before)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """Full scan of a stored table; partition folders become columns.

    With ``schema`` (partition columns included) nothing is inferred from the
    files, and a table written from no rows reads as empty.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    with grouped_listing(spark):
        return reader.load(path)


def read_partition(spark: SparkSession, path: str, column: str, value, fmt: str = "parquet",
                   schema: StructType | None = None) -> DataFrame:
    """One partition of a table partitioned by ``column``; only its folder is scanned."""
    return read_table(spark, path, fmt, schema).where(F.col(column) == F.lit(value))


def read_given_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_with_fallback(spark: SparkSession, path: str, formats: Sequence[str] = ("delta", "parquet"),
                       schema: StructType | None = None) -> DataFrame:
    """Reads a table with the first format that works.

    A plain columnar format is refused for a folder holding a transaction log,
    where it could return superseded files. Partition folders are discovered;
    ``schema`` (partition columns included) lets a plain table with no rows read
    as empty. Raises when no format succeeds.
    """
    has_log = path_exists(spark, f"{path.rstrip('/')}/{TRANSACTION_LOG}")
    errors = []
    for fmt in formats:
        if fmt != "delta" and has_log:
            errors.append(f"{fmt}: refused, {path} holds a transaction log")
            continue
        try:
            reader = spark.read.format(fmt).option("basePath", path)
            if schema is not None and fmt != "delta":
                reader = reader.schema(schema)
            with grouped_listing(spark):
                df = reader.load(path)
            df.schema  # resolve now, so a missing source or format fails here
            return df
        except Exception as exc:  # any reader failure moves on to the next format
            errors.append(f"{fmt}: {type(exc).__name__}: {str(exc).splitlines()[0] if str(exc) else ''}")
    raise RuntimeError(f"cannot read {path}: " + "; ".join(errors))
