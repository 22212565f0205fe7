"""Writers: raw landing, table replacement, daily snapshots, the insert-only merge and publishing.

Tables are Parquet folders, optionally partitioned. Replacing writes are not
atomic on plain files; keep one writer per table. The insert-only merge is
idempotent, so a retried or replayed batch inserts only what is still missing.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.functions.times import MICROS_PER_MINUTE, utc_date
from fleetlake.operators.dedupe import dedupe
from fleetlake.operators.joins import new_rows
from fleetlake.sources.tables import FILE_LISTING, path_exists, read_table, read_with_fallback

ARCHIVE_PARTITIONS = ["dataset", "year", "month", "day"]
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
STORED_TIMES = "spark.sql.parquet.outputTimestampType"
_unsorted = Lock()


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int = 32) -> Iterator[None]:
    """Writers inside keep a file open for each of up to ``folders`` partition folders in a task, so rows pass straight through.

    Spark otherwise sorts a task's rows by folder first, which holds them all in memory, or on disk where they don't
    fit. Rows of any further folders are still sorted. The session's setting is back in place afterwards.
    """
    with _unsorted:
        before = spark.conf.get(OPEN_FILES)
        spark.conf.set(OPEN_FILES, str(max(int(before), folders)))
        try:
            yield
        finally:
            spark.conf.set(OPEN_FILES, before)


@contextmanager
def searchable_times(spark: SparkSession) -> Iterator[None]:
    """Parquet files written inside tell the range of their timestamps, so that a scan bounded by time skips what lies outside.

    Spark's default form, INT96, has no such ranges. Values are the same, and a table may hold files of both forms; any other
    form set for the session stays. Writes of other threads may end up in either form.
    """
    before = spark.conf.get(STORED_TIMES)
    if before == "INT96":
        spark.conf.set(STORED_TIMES, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        if before == "INT96":
            spark.conf.set(STORED_TIMES, before)


def archive_rows(df: DataFrame, dataset: str, payload: Sequence[str], dated_by: str,
                 landing: Sequence[str] = ()) -> DataFrame:
    """One JSON document per row holding ``payload`` fields by name, with its dataset and UTC date parts.

    ``landing`` columns, which tell where and when a document landed, follow the payload; times as epoch microseconds.
    """
    day, types = utc_date(dated_by), dict(df.dtypes)
    about = [F.unix_micros(c).alias(c) if types[c] == "timestamp" else F.col(c) for c in landing]
    return df.select(F.to_json(F.struct(*payload, *about)).alias("value"), F.lit(dataset).alias("dataset"),
                     F.year(day).alias("year"), F.month(day).alias("month"), F.dayofmonth(day).alias("day"))


def land_raw(df: DataFrame, root: str, dataset: str, payload: Sequence[str], dated_by: str,
             landing: Sequence[str] = ()) -> None:
    """Appends raw payloads as compressed JSON lines under ``root/dataset=/year=/month=/day=`` (UTC capture date)."""
    rows = archive_rows(df, dataset, payload, dated_by, landing)
    # Documents are large and a task has those of few days.
    with unsorted_writes(df.sparkSession):
        rows.write.mode("append").partitionBy(*ARCHIVE_PARTITIONS).text(root, compression="gzip")


def replace_table(df: DataFrame, path: str, files: int | None = None,
                  partition_by: Sequence[str] = ()) -> None:
    """Replaces a table's rows and schema; ``files`` compacts it to that many files."""
    out = df.repartition(files) if files else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_snapshot(df: DataFrame, path: str, by: Sequence[str], keep_history: bool = False) -> None:
    """Partitioned overwrite. ``keep_history`` replaces only the partitions present in ``df``."""
    writer = df.write.mode("overwrite").partitionBy(*by)
    if keep_history:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def value_range(df: DataFrame, column: Column | str) -> tuple:
    """Least and greatest non-null value of a timestamp ``column``, as epoch microseconds (one small aggregate).

    Epoch values reach the driver without passing through its local time zone.
    """
    micros = F.unix_micros(F.col(column) if isinstance(column, str) else column)
    return tuple(df.agg(F.min(micros), F.max(micros)).first())


def _within(column: str, bounds: tuple) -> Column:
    """Rows whose timestamp ``column`` lies in ``bounds`` (epoch microseconds) or is NULL.

    NULL keys can match NULL keys, so they are always kept. The bounds fold into
    timestamp literals, so the range reaches the Parquet reader.
    """
    lo, hi = bounds
    if lo is None:
        return F.col(column).isNull()
    low, high = F.timestamp_micros(F.lit(lo)), F.timestamp_micros(F.lit(hi))
    return F.col(column).between(low, high) | F.col(column).isNull()


def insert_missing(df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = (),
                   dedupe_batch: bool = True, bound_by: str | None = None, bounds: tuple | None = None) -> None:
    """Creates the table if absent, else appends only rows whose key (NULL equal to NULL) it lacks.

    Existing rows never change. ``dedupe_batch`` first keeps one row per key of the
    batch. ``bound_by`` names a timestamp key column whose range limits the target
    scan: the range predicate reaches the Parquet reader, which skips row groups
    outside it. ``bounds`` (epoch microseconds) gives that range when the caller
    knows it more cheaply than by aggregating the batch (which would compute the
    batch twice). Partitions are never used to prune the target.
    """
    spark = df.sparkSession
    batch = dedupe(df, keys) if dedupe_batch else df
    writer_cols = df.columns
    if path_exists(spark, path):
        target = spark.read.schema(df.schema).parquet(path).select(*keys)
        if bound_by is not None:
            target = target.where(_within(bound_by, bounds if bounds is not None else value_range(batch, bound_by)))
        batch = new_rows(batch, target, keys, null_safe=True)
    rows = batch.select(*writer_cols)
    if partition_by:
        # A few files for each partition, split only where one grows large, each covering a span of its own in time.
        order = [*partition_by, *([bound_by] if bound_by else [])]
        rows = rows.hint("rebalance", *map(F.col, partition_by)).sortWithinPartitions(*order)
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with searchable_times(spark):
        writer.parquet(path)


def compact_table(table: DataFrame, path: str, by: str, order: str, file_bytes: int = 64 << 20) -> DataFrame:
    """Writes ``table``, a stored table partitioned by ``by``, to ``path`` in few files; returns what changed.

    The stored files stay as they are, so a failed run loses nothing; readers and loads move to ``path`` once this
    returns. A partition gets no more files than before, nor more than one for each started ``file_bytes``. They are cut and
    sorted by the timestamp ``order``, which lets a scan bounded by time skip most of them.

    Returns ``by``, rows, files_before and files_after for every partition value, NULL included.
    """
    spark = table.sparkSession
    minute = F.floor(F.unix_micros(order) / MICROS_PER_MINUTE)
    # The table is read twice: to count its rows by file and minute, and to write them. These counts are few and tell all else.
    counts = table.groupBy(F.col(by).alias("_part"), minute.alias("_minute"), F.col("_metadata.file_path").alias("_path"),
                           F.col("_metadata.file_size").alias("_size")).agg(F.count(F.lit(1)).alias("_n")).persist()
    try:
        stored = counts.groupBy("_part", "_path", "_size").agg(F.sum("_n").alias("_n"))
        found = stored.groupBy("_part").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).cast("int").alias("files_before"),
                                            F.sum("_size").alias("bytes"))
        # One row for each partition value, however many rows and files these have.
        before = spark.createDataFrame(found.collect(), found.schema)
        files = F.least("files_before", F.floor(F.col("bytes") / file_bytes) + 1)
        # Files are numbered across all partitions.
        plan = (before.withColumn("_files", files).withColumn("_last", F.sum("_files").over(Window.orderBy("_part")))
                .select(F.col("_part").alias("_of"), "rows", "_files", (F.col("_last") - F.col("_files")).alias("_first")))
        total = plan.agg(F.sum("_files")).first()[0]
        # Minutes in order fill one file after another, so that files hold equally many rows; those without a time go first.
        minutes = counts.groupBy("_part", "_minute").agg(F.sum("_n").alias("_n"))
        earlier = Window.partitionBy("_part").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
        cuts = (minutes.withColumn("_earlier", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).join(plan, F.col("_part").eqNullSafe(F.col("_of")))
                .select("_part", "_minute", (F.col("_first") + F.floor(F.col("_earlier") * F.col("_files") / F.col("rows"))).cast("int").alias("_file")))
        rows = table.join(cuts, F.col(by).eqNullSafe(F.col("_part")) & minute.eqNullSafe(F.col("_minute")))
        merged = rows.repartitionById(total or 1, F.col("_file")).sortWithinPartitions(by, order).select(*table.columns)
        with searchable_times(spark):
            merged.write.partitionBy(by).parquet(path)
    finally:
        counts.unpersist()
    if total is None:  # no rows, so no files either
        return before.select(F.col("_part").alias(by), "rows", "files_before", F.col("files_before").alias("files_after"))
    # The new files are listed, not read.
    listing = StructType([*FILE_LISTING.fields, table.schema[by]])
    after = (read_table(spark, path, "binaryFile", listing).groupBy(F.col(by).alias("_of"))
             .agg(F.count(F.lit(1)).cast("int").alias("files_after")))
    return (before.join(after, F.col("_part").eqNullSafe(F.col("_of")))
            .select(F.col("_part").alias(by), "rows", "files_before", "files_after"))


def _free_copy(spark: SparkSession, namespace: str, name: str) -> str:
    """The one of a published table's two copies that its view doesn't show."""
    first, second = (f"{namespace}.{name}_copy_{n}" for n in (1, 2))
    if not spark.catalog.tableExists(f"{namespace}.{name}"):
        return first
    shown = spark.sql(f"DESCRIBE EXTENDED {namespace}.{name}").where("col_name = 'View Text'").first()
    return second if shown and shown["data_type"].endswith(first) else first


def publish_tables(spark: SparkSession, tables: Mapping[str, str], namespace: str, location: str,
                   copy: bool | Collection[str] = True, schemas: Mapping[str, StructType] | None = None,
                   partition_by: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Publishes stored tables under one SQL namespace, replacing earlier copies.

    Each published name is a view of one of two stored tables. A publication fills the one not in use, and views change
    only after all tables are there, so a source that is missing or damaged leaves the earlier publication whole, and no
    more than one earlier copy is ever kept. With ``copy`` the data is materialised into the namespace, by the columns of
    ``partition_by``; without it the stored table is an external table over the given files (no data moves, which is what
    a fact table of many terabytes needs); a collection names the tables to copy. Returns (table_name, row_count) read through the published names.
    """
    schemas = schemas or {}
    copied = set(tables if copy is True else copy or ())
    sources = {name: read_with_fallback(spark, path, schema=schemas.get(name)) for name, path in tables.items()}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
    free = {name: _free_copy(spark, namespace, name) for name in sources}
    for name, df in sources.items():
        if name in copied:
            writer = df.write.mode("overwrite").format("parquet")
            if (partition_by or {}).get(name):
                writer = writer.partitionBy(*partition_by[name])
            writer.saveAsTable(free[name])
        else:
            spark.sql(f"DROP TABLE IF EXISTS {free[name]}")
            # A table that has no rows yet can't tell its columns itself.
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas[name]) if name in schemas else ""
            parts = ", ".join((partition_by or {}).get(name, ())) if columns else ""
            spark.sql(f"CREATE TABLE {free[name]} {columns and f'({columns})'} USING parquet "
                      f"{parts and f'PARTITIONED BY ({parts})'} LOCATION '{tables[name]}'")
            if any(c.isPartition for c in spark.catalog.listColumns(free[name])):
                spark.sql(f"ALTER TABLE {free[name]} RECOVER PARTITIONS")
    for name in sources:
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS SELECT * FROM {free[name]}")
    counts = [spark.table(f"{namespace}.{name}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in tables]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
