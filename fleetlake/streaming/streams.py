"""Structured Streaming forms of the recurring loads and the live KPIs.

* Position and fact streams keep their "already loaded" state in the target
  table itself: each micro-batch inserts only unseen (vehicle, snapshot) keys,
  so a replayed batch after a failure, or a re-landed document, adds nothing.
  No watermark drops late documents.
* The activity stream keeps per-minute buses and per-hour lines current with a
  watermark bounding lateness: one small state row for each bus or line seen in
  a window and one count for the window, all evicted by the watermark. It
  publishes the windows each micro-batch updated.
* The last-position stream keeps the newest row of every vehicle in the state
  store (one row per vehicle, bounded by the fleet) and publishes the rows a
  micro-batch updated.
* Published values only grow: counts within a window, and positions in their own
  order. Readers take the greatest, so neither a replayed micro-batch nor a new
  checkpoint, which starts over, brings older values back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetlake import schemas
from fleetlake.functions.times import MICROS_PER_MINUTE, utc_date
from fleetlake.plans import gold, silver
from fleetlake.sinks.writers import insert_missing, value_range
from fleetlake.sources.feeds import with_landing
from fleetlake.sources.tables import path_exists, read_table

# Files count however late they land; by default streams skip those a week older than the newest.
ANY_AGE = "36500d"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def landed_documents(spark: SparkSession, landing_root: str, dataset: str = "posicao",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Poll documents as they land under ``landing_root/dataset/YYYY/MM/DD/``, oldest first.

    Columns: file_path, captured_at, landed_at, hr, l.
    """
    reader = (spark.readStream.schema(schemas.POSITION_DOCUMENT).option("mode", "PERMISSIVE")
              .option("maxFileAge", ANY_AGE).option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.json(f"{landing_root.rstrip('/')}/{dataset}/*/*/*/")
    return with_landing(raw, dataset)


def start_position_stream(spark: SparkSession, landing_root: str, target: str, checkpoint: str,
                          available_now: bool = False, interval: str = "2 minutes",
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Cleans each newly landed poll and inserts unseen vehicle snapshots into the positions table."""
    docs = landed_documents(spark, landing_root, max_files_per_trigger=max_files_per_trigger)

    def insert(batch: DataFrame, batch_id: int) -> None:
        rows = silver.positions(batch)
        insert_missing(rows, target, schemas.SNAPSHOT_KEY, ["ref_date"], dedupe_batch=False,
                       bound_by="snapshot_at", bounds=silver.snapshot_time_range(batch))

    writer = docs.writeStream.foreachBatch(insert).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def positions_schema() -> StructType:
    """Schema of the stored positions table, partition column last."""
    return schemas.stored_schema([c for c in schemas.POSITIONS if c != "ref_date"] + ["ref_date"])


def fact_schema() -> StructType:
    """Schema of the stored fact table, partition column last."""
    return schemas.stored_schema([c for c in schemas.FACT_POSITION if c != "ref_date"] + ["ref_date"])


def table_stream(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows appended to a stored (date-partitioned) Parquet table, as a stream."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start_fact_stream(spark: SparkSession, positions_path: str, dim_line_path: str, target: str,
                      checkpoint: str, available_now: bool = False, interval: str = "10 minutes",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Moves newly inserted positions on known lines into the fact table.

    The dimension is read as a static table at each micro-batch. Positions of lines
    added to the dimension later need the batch fact load.
    """
    positions = table_stream(spark, positions_path, positions_schema(), max_files_per_trigger)

    def insert(batch: DataFrame, batch_id: int) -> None:
        fact = gold.fact_position(batch, read_table(spark, dim_line_path, schema=schemas.STORED["dim_line"]))
        insert_missing(fact, target, schemas.SNAPSHOT_KEY, ["ref_date"], dedupe_batch=False, bound_by="snapshot_at",
                       bounds=value_range(batch, "snapshot_at"))

    writer = positions.writeStream.foreachBatch(insert).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def distinct_per_window(rows: DataFrame, key: str, width: str, lateness: str = "10 minutes",
                        time_col: str = "snapshot_at") -> DataFrame:
    """Streaming count of distinct ``key`` values per tumbling window of ``width``, kept current: window and value.

    Two stateful steps: the first lets each (window, key) through once, the second counts them. Both are dealt out by
    their keys, so a busy window spreads over all tasks and no state row grows. The watermark bounds lateness: once it
    passes a window's end, the window's state is dropped and later rows for it are ignored.
    """
    timed = (rows.where(F.col(time_col).isNotNull() & F.col(key).isNotNull())
             .withWatermark(time_col, lateness).select(F.window(time_col, width).alias("window"), key))
    return timed.dropDuplicates(["window", key]).groupBy("window").agg(F.count(F.lit(1)).alias("value"))


def activity_counts(fact: DataFrame, lateness: str = "10 minutes") -> tuple[DataFrame, DataFrame]:
    """Streaming per-minute distinct buses and per-hour distinct lines of the fact stream."""
    return (distinct_per_window(fact, "vehicle_id", "1 minute", lateness),
            distinct_per_window(fact, "line_id", "1 hour", lateness))


def start_activity_streams(spark: SparkSession, fact_path: str, target: str, checkpoint: str,
                           lateness: str = "10 minutes", available_now: bool = False,
                           interval: str = "1 minute") -> list[StreamingQuery]:
    """Publishes the windows each micro-batch updated to ``target/minute`` and ``target/hour``."""
    minutes, hours = activity_counts(table_stream(spark, fact_path, fact_schema()), lateness)
    started = []
    for name, counts in (("minute", minutes), ("hour", hours)):
        out = counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                            F.col("value").cast("long").alias("value"))

        def publish(batch: DataFrame, batch_id: int, folder: str = f"{target}/{name}") -> None:
            batch.write.mode("append").parquet(folder)

        writer = (out.writeStream.outputMode("update").foreachBatch(publish)
                  .option("checkpointLocation", f"{checkpoint}/{name}"))
        started.append(_trigger(writer, available_now, interval).start())
    return started


def read_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Current count of every window, the greatest published."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, value bigint")
    return read_table(spark, folder).groupBy("window_start", "window_end").agg(F.max("value").alias("value"))


LAST_POSITION_ORDER = ["snapshot_at", "reported_at", "line_id", "latitude", "longitude"]


def newest_per_vehicle(fact: DataFrame) -> DataFrame:
    """Per vehicle, the row greatest by snapshot, GPS time, line and coordinates (NULL lowest)."""
    newest = F.max(F.struct(*LAST_POSITION_ORDER, "direction", "accessible")).alias("p")
    return (fact.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(newest)
            .select("vehicle_id", "p.line_id", "p.direction", "p.accessible", "p.latitude", "p.longitude",
                    "p.snapshot_at", "p.reported_at"))


def start_last_position_stream(spark: SparkSession, fact_path: str, target: str, checkpoint: str,
                               available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Keeps every vehicle's newest fact row in state and appends the rows each micro-batch updated."""
    latest = newest_per_vehicle(table_stream(spark, fact_path, fact_schema()))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(target)

    writer = (latest.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def read_last_positions(spark: SparkSession, target: str) -> DataFrame:
    """The live map table: the newest published row of each vehicle."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], schemas.stored_schema(
            ["vehicle_id", "line_id", "direction", "accessible", "latitude", "longitude", "snapshot_at",
             "reported_at"]))
    return newest_per_vehicle(read_table(spark, target))


SIGHTING = ["line_id", "snapshot_at"]


def start_sightings_stream(spark: SparkSession, positions_path: str, target: str, checkpoint: str, available_now: bool = False,
                           interval: str = "2 minutes", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keeps a table of the times at which any bus of each line reported, once each, from the positions table.

    Late polls count however late, and order of arrival and restarts make no difference: the table is a set.
    """
    positions = table_stream(spark, positions_path, positions_schema(), max_files_per_trigger)

    def insert(batch: DataFrame, batch_id: int) -> None:
        seen = batch.where("line_id is not null and snapshot_at is not null").select(*SIGHTING).distinct()
        insert_missing(seen.withColumn("seen_on", utc_date("snapshot_at")), target, SIGHTING, ["seen_on"], dedupe_batch=False,
                       bound_by="snapshot_at", bounds=value_range(batch, "snapshot_at"))

    writer = positions.writeStream.foreachBatch(insert).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_service_gaps(spark: SparkSession, sightings_path: str, silence_minutes: int = 10) -> DataFrame:
    """line_id, last_seen and next_seen of every time that no bus of a line reported for more than ``silence_minutes``.

    A line that is silent up to the newest report of all lines has no next_seen yet. As gaps are read from the sightings, a
    late poll that falls into one splits, shortens or removes it.
    """
    if not path_exists(spark, sightings_path):
        return spark.createDataFrame([], "line_id int, last_seen timestamp, next_seen timestamp")
    seen = read_table(spark, sightings_path, schema=StructType.fromDDL("line_id int, snapshot_at timestamp, seen_on date"))
    newest = value_range(seen, "snapshot_at")[1]
    following = F.lead("snapshot_at").over(Window.partitionBy("line_id").orderBy("snapshot_at"))
    gap = F.coalesce(F.unix_micros("next_seen"), F.lit(newest)) - F.unix_micros("last_seen")
    return (seen.select("line_id", F.col("snapshot_at").alias("last_seen"), following.alias("next_seen"))
            .where(gap > silence_minutes * MICROS_PER_MINUTE))
