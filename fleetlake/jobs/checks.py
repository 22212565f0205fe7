"""Data-quality check jobs over the raw feeds and the silver and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import schemas
from fleetlake.functions.times import utc_hour
from fleetlake.jobs.common import Pipeline, given
from fleetlake.operators import quality
from fleetlake.operators.filters import is_regular_service, valid_snapshots
from fleetlake.operators.joins import timetable_stop_ids
from fleetlake.operators.nearest import written
from fleetlake.plans import gold, silver
from fleetlake.session import new_run_dir


def line_sign_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line codes reported with several signs, and signs reported with several codes."""
    positions = Pipeline(spark, tables_dir).positions
    by_code = quality.dependency_violations(positions, "line_id", "sign", "line_id")
    by_sign = quality.dependency_violations(positions, "sign", "line_id", "sign")
    return by_code.unionByName(by_sign)


def duplicate_stop_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timetable stop names used by two or more rows."""
    return quality.duplicate_keys(Pipeline(spark, tables_dir).stops, ["stop_name"])


def duplicate_stop_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timetable stop ids (as text) used by two or more rows."""
    return quality.duplicate_keys(Pipeline(spark, tables_dir).stops, ["stop_id"])


def duplicate_route_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus route signs listed more than once, with how many colours they carry."""
    routes = Pipeline(spark, tables_dir).routes.where(F.col("sign").isNotNull())
    return (routes.groupBy("sign").agg(F.count(F.lit(1)).alias("rows"),
                                       F.count_distinct("route_color").alias("colours"))
            .where(F.col("rows") >= 2))


def stop_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timetable stops, those without a name and those missing a coordinate."""
    stops = Pipeline(spark, tables_dir).stops
    return quality.null_counts(stops, {
        "missing_name": F.col("stop_name").isNull(),
        "missing_coordinates": F.col("latitude").isNull() | F.col("longitude").isNull(),
    }, total="stops")


def position_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean positions missing a vehicle id, a time, coordinates or accessibility, and those at (0, 0)."""
    positions = Pipeline(spark, tables_dir).positions
    return quality.null_counts(positions, {
        "null_vehicle_id": F.col("vehicle_id").isNull(),
        "null_reported_at": F.col("reported_at").isNull(),
        "null_snapshot_at": F.col("snapshot_at").isNull(),
        "null_accessible": F.col("accessible").isNull(),
        "null_coordinates": F.col("latitude").isNull() | F.col("longitude").isNull(),
        "zero_coordinates": (F.col("latitude") == 0) & (F.col("longitude") == 0),
    })


def trips_without_headsign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that have no headsign."""
    return quality.rows_missing(Pipeline(spark, tables_dir).trips, ["headsign"])


def stop_times_without_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop times that have no stop id."""
    return quality.rows_missing(Pipeline(spark, tables_dir).stop_times, ["stop_id"])


def timetable_cardinalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct agencies, route types, signs, trips, stops and shapes, NULL counting as a value."""
    routes, trips = given(spark, tables_dir, "gtfs_routes"), given(spark, tables_dir, "gtfs_trips")
    return quality.cardinalities({
        "agencies": (routes, "agency_id"),
        "route_types": (routes, "route_type"),
        "signs": (routes, "route_id"),
        "trips": (trips, "trip_id"),
        "stops": (given(spark, tables_dir, "gtfs_stops"), "stop_id"),
        "shapes": (given(spark, tables_dir, "gtfs_shapes"), "shape_id"),
    })


def route_name_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes (all types) whose id and short name differ."""
    return quality.column_mismatches(given(spark, tables_dir, "gtfs_routes"), "route_id", "route_short_name")


def stop_key_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the live catalogue's stop ids match the timetable's."""
    p = Pipeline(spark, tables_dir)
    return quality.key_match_rate(p.line_stops.select("stop_id"), timetable_stop_ids(p.stops))


def position_row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after each step of the position load.

    Steps 1-4 are counted in one pass over the raw documents, summing array
    sizes instead of expanding them; step 5 counts the deduplicated positions.
    """
    raw = given(spark, tables_dir, "position_snapshots")
    valid = F.col("hr").isNotNull() & F.col("l").isNotNull()

    def vehicles(block_ok) -> F.Column:
        per_block = F.aggregate(
            F.col("l"), F.lit(0).cast("long"),
            lambda acc, b: acc + F.when(block_ok(b) & b["vs"].isNotNull(), F.size(b["vs"])).otherwise(0))
        return F.sum(F.when(valid, per_block).otherwise(0))

    counts = raw.agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(valid).alias("valid_documents"),
        vehicles(lambda b: F.lit(True)).alias("vehicle_entries"),
        vehicles(lambda b: is_regular_service(b["c"], b["cl"])).alias("service_rows"),
    )
    unique = silver.positions(raw).agg(F.count(F.lit(1)).alias("unique_rows"))
    stages = ["documents", "valid_documents", "vehicle_entries", "service_rows"]
    early = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("step"), F.lit(s).alias("stage"), F.coalesce(F.col(s), F.lit(0)).cast("long")
                 .alias("rows")) for i, s in enumerate(stages)])).alias("s")).select("s.*")
    last = unique.select(F.lit(5).alias("step"), F.lit("unique_rows").alias("stage"),
                         F.col("unique_rows").cast("long").alias("rows"))
    return quality.row_reconciliation(early.unionByName(last))


def table_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per column of every silver and gold table: type, row count and non-null count.

    Positions are cleaned once and stored; their own profile and that of the facts read them.
    """
    p = Pipeline(spark, tables_dir)
    positions = written(p.positions, new_run_dir(spark, "profile"))
    tables = {
        "lines": p.lines.select(*schemas.LINES),
        "line_stops": p.line_stops.select(*schemas.LINE_STOPS),
        "positions": positions.select(*schemas.POSITIONS),
        "routes": p.routes.select(*schemas.ROUTES),
        "stops": p.stops.select(*schemas.STOPS),
        "trips": p.trips.select(*schemas.TRIPS),
        "stop_times": p.stop_times.select(*schemas.STOP_TIMES),
        "shapes": p.shapes.select(*schemas.SHAPES),
        "dim_line": p.dim_line.select(*schemas.DIM_LINE),
        "dim_stop": p.dim_stop.select(*schemas.DIM_STOP),
        "fact_position": gold.fact_position(positions, p.dim_line).select(*schemas.FACT_POSITION),
    }
    return quality.table_catalog(tables)



def landing_delay(spark: SparkSession, tables_dir: str, budget_seconds: int = 120) -> DataFrame:
    """Per UTC capture hour: documents, those landed later than the ingest budget, and the worst delay.

    The position feed is polled every two minutes, so a document should reach the
    landing area within ``budget_seconds`` of its capture.
    """
    docs = given(spark, tables_dir, "position_snapshots")
    delay = F.unix_micros("landed_at") - F.unix_micros("captured_at")
    return (docs.groupBy(utc_hour("captured_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.count_if(delay > F.lit(budget_seconds * 1_000_000)).alias("late_documents"),
                 (F.max(delay) / F.lit(1_000_000)).cast("long").alias("max_delay_seconds")))


def vehicle_count_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line blocks whose reported vehicle count ``qv`` differs from the vehicles they list (NULL counts too)."""
    docs = valid_snapshots(given(spark, tables_dir, "position_snapshots"))
    blocks = docs.select("file_path", F.posexplode("l").alias("block_pos", "b"))
    listed = F.when(F.col("b.vs").isNull(), F.lit(0)).otherwise(F.size("b.vs"))
    return (blocks.where(~F.col("b.qv").eqNullSafe(listed))
            .select("file_path", F.col("block_pos").cast("int"), F.col("b.c").alias("sign"),
                    F.col("b.cl").alias("line_id"), F.col("b.qv").alias("reported_count"),
                    listed.alias("listed_count")))


def stale_gps_positions(spark: SparkSession, tables_dir: str, max_lag_minutes: int = 30) -> DataFrame:
    """Per line: clean positions, those whose GPS time lags the snapshot too long, and the largest lag.

    A GPS time more than ``max_lag_minutes`` older than the snapshot marks a stale report.
    """
    positions = Pipeline(spark, tables_dir).positions
    lag = (F.unix_micros("snapshot_at") - F.unix_micros("reported_at")) / F.lit(60_000_000)
    return (positions.groupBy("line_id")
            .agg(F.count(F.lit(1)).alias("positions"),
                 F.count_if(lag > F.lit(max_lag_minutes)).alias("stale_positions"),
                 F.floor(F.max(lag)).cast("long").alias("max_lag_minutes")))


def line_direction_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the latest fetch day whose sign has no line in the opposite direction: line_id, direction, sign."""
    lines = Pipeline(spark, tables_dir).lines.where(F.col("direction").isin(1, 2) & F.col("sign").isNotNull())
    other = lines.select("sign", (3 - F.col("direction")).alias("direction")).distinct()
    return lines.join(other, ["sign", "direction"], "left_anti").select("line_id", "direction", "sign")
