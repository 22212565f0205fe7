"""What vehicles did between their reports: runs, speeds and distance from the mapped route.

Runs and legs need each vehicle's reports in order: one shuffle by vehicle and one sort.
Everything that follows within a vehicle reuses both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.geo import METRES_PER_DEGREE, great_circle_km, is_located
from fleetlake.functions.times import MICROS_PER_MINUTE, MICROS_PER_SECOND, utc_date, utc_hour
from fleetlake.operators.filters import located_points
from fleetlake.operators.nearest import REACHES, in_rings, nearest_piece, written
from fleetlake.session import new_run_dir

SKETCH_SIZE = 1600


def vehicle_runs(positions: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Each vehicle's reports split where the line changes or a gap is longer than ``max_gap_minutes``.

    Reports without a vehicle or snapshot time take no part. The distance joins a run's located
    reports one after another; reports without a location only count.
    """
    order = Window.partitionBy("vehicle_id").orderBy("snapshot_at")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    time = F.unix_micros("snapshot_at")
    starts = (F.lag(time).over(order).isNull() | ~F.lag("line_id").over(order).eqNullSafe(F.col("line_id"))
              | (time - F.lag(time).over(order) > max_gap_minutes * MICROS_PER_MINUTE))
    rows = (positions.where("vehicle_id is not null and snapshot_at is not null")
            .select("vehicle_id", "line_id", "snapshot_at", "latitude", "longitude")
            .withColumn("_starts", starts.cast("long")).withColumn("_run", F.sum("_starts").over(order))
            .withColumn("_place", F.when(is_located(), F.struct("_run", "latitude", "longitude")))
            .withColumn("_from", F.last("_place", ignorenulls=True).over(before)))
    leg = F.when(F.col("_place._run") == F.col("_from._run"),
                 great_circle_km(F.col("_from.latitude"), F.col("_from.longitude"), F.col("latitude"), F.col("longitude")))
    runs = rows.groupBy("vehicle_id", "_run").agg(
        F.min("snapshot_at").alias("run_start"), F.max("snapshot_at").alias("run_end"), F.first("line_id").alias("line_id"),
        F.count(F.lit(1)).alias("reports"), F.coalesce(F.sum(leg), F.lit(0.0)).alias("distance_km"))
    return runs.select("vehicle_id", "run_start", "run_end", "line_id", "reports", "distance_km")


def legs(positions: DataFrame, max_gap_minutes: int = 10) -> DataFrame:
    """vehicle_id, line_id, snapshot_at, km and micros between two successive located reports of a vehicle on one line.

    Reports more than ``max_gap_minutes`` apart make no leg. Standing vehicles count, with 0 km.
    """
    order = Window.partitionBy("vehicle_id").orderBy("snapshot_at")
    after = {c: F.lead(c).over(order) for c in ("line_id", "snapshot_at", "latitude", "longitude")}
    km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("_latitude"), F.col("_longitude"))
    return (positions.where(is_located() & F.col("vehicle_id").isNotNull() & F.col("snapshot_at").isNotNull())
            .select("vehicle_id", *after).withColumns({f"_{c}": value for c, value in after.items()})
            .withColumn("micros", F.unix_micros("_snapshot_at") - F.unix_micros("snapshot_at"))
            .where((F.col("line_id") == F.col("_line_id")) & (F.col("micros") <= max_gap_minutes * MICROS_PER_MINUTE))
            .select("vehicle_id", "line_id", "snapshot_at", km.alias("km"), "micros"))


def line_hourly_speed(positions: DataFrame, max_gap_minutes: int = 10) -> DataFrame:
    """Per line and UTC hour: vehicles under way, distance covered and distance by time, of the legs that start in it."""
    # Summed per vehicle where its rows already are, so a busy line sends one row per vehicle and hour.
    per_vehicle = (legs(positions, max_gap_minutes).groupBy("vehicle_id", "line_id", utc_hour("snapshot_at").alias("hour"))
                   .agg(F.sum("km").alias("km"), F.sum("micros").alias("micros")))
    hours = F.sum("micros") / F.lit(3600.0 * MICROS_PER_SECOND)
    return per_vehicle.groupBy("line_id", "hour").agg(
        F.count(F.lit(1)).alias("vehicles"), F.sum("km").alias("distance_km"), (F.sum("km") / hours).alias("speed_kmh"))


def speed_summaries(positions: DataFrame) -> DataFrame:
    """day, line_id, legs and a quantile sketch of their speeds: one row for each line and UTC day.

    A sketch keeps a bounded number of speeds, however many legs there are; SKETCH_SIZE puts its error at 0.3 % of rank.
    """
    speed = F.col("km") / (F.col("micros") / F.lit(3600.0 * MICROS_PER_SECOND))
    return (legs(positions).where("line_id is not null").groupBy(utc_date("snapshot_at").alias("day"), "line_id")
            .agg(F.count(F.lit(1)).alias("legs"), F.kll_sketch_agg_double(speed, SKETCH_SIZE).alias("speeds")))


def speed_percentiles(summaries: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """line_id, legs, p10_kmh, p50_kmh and p90_kmh over the days from first to last, from speed_summaries alone."""
    merged = (summaries.where(F.col("day").between(F.lit(first_day), F.lit(last_day))).groupBy("line_id")
              .agg(F.sum("legs").alias("legs"), F.kll_merge_agg_double("speeds", SKETCH_SIZE).alias("speeds")))
    return merged.select("line_id", "legs", *[F.kll_sketch_get_quantile_double("speeds", F.lit(p / 100)).alias(f"p{p}_kmh") for p in (10, 50, 90)])


def route_segments(trips: DataFrame, shapes: DataFrame) -> DataFrame:
    """sign, start and end of every piece of the shapes that the sign's trips follow.

    A shape's last point is a segment of its own, so a single point is a route too.
    """
    points = located_points(shapes).select("shape_id", "point_sequence", "latitude", "longitude").distinct()
    end = F.lead(F.struct("latitude", "longitude")).over(
        Window.partitionBy("shape_id").orderBy("point_sequence", "latitude", "longitude"))
    start = F.struct("latitude", "longitude")
    segments = points.select("shape_id", start.alias("start"), F.coalesce(end, start).alias("end"))
    followed = trips.select("sign", "shape_id").where("sign is not null").distinct()
    return followed.join(segments, "shape_id").select("sign", "start", "end").distinct()


def route_deviation(positions: DataFrame, trips: DataFrame, shapes: DataFrame, off_route_m: float = 200.0, work_dir: str | None = None) -> DataFrame:
    """Per sign and date: located positions, those more than ``off_route_m`` from the sign's route, and the farthest.

    Signs without a mapped route are left out. Vehicles seen again at one place are measured once, against the
    segments near it; only places far from their route look further.
    """
    work = work_dir or new_run_dir(positions.sparkSession, "deviation")
    segments = written(route_segments(trips, shapes), f"{work}/segments")
    farthest = F.greatest(F.abs("start.latitude"), F.abs("end.latitude"))
    signs = written(segments.groupBy("sign").agg(F.max(farthest).alias("widest")), f"{work}/signs")
    seen = positions.where(is_located()).groupBy("sign", "ref_date", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))

    def search(rows: DataFrame, reach: float) -> DataFrame:
        # Cells count degrees of longitude as long as they are farthest from the equator, so that no segment within reach is missed.
        top = F.least(F.lit(90.0), F.col("widest") + F.lit(2 * reach / METRES_PER_DEGREE))
        widths, north = signs.select("sign", (F.lit(METRES_PER_DEGREE) * F.cos(F.radians(top))).alias("width")), F.lit(METRES_PER_DEGREE)
        x, y, end_x, end_y = (F.col(f"{p}.{c}") for p in ("start", "end") for c in ("longitude", "latitude"))
        piece = F.struct(F.lit(0).alias("part"), x.alias("x"), y.alias("y"), (end_x - x).alias("dx"), (end_y - y).alias("dy"), F.lit(0.0).alias("length"), F.lit(0.0).alias("before"))
        pieces = segments.join(widths, "sign").select("sign", piece.alias("piece"), (x * F.col("width")).alias("x"), (y * north).alias("y"),
                                                      ((end_x - x) * F.col("width")).alias("dx"), ((end_y - y) * north).alias("dy"))
        at = rows.join(widths, "sign").withColumns({"at_x": F.col("longitude") * F.col("width"), "at_y": F.col("latitude") * north})
        return nearest_piece(at.drop("width"), pieces, "sign", reach * 1.001)

    east = F.lit(METRES_PER_DEGREE) * F.cos(F.radians("latitude"))
    seen = seen.join(signs.select("sign"), "sign").withColumn("east", east)
    measured, away = in_rings(seen, search, REACHES, f"{work}/places", ["sign", "ref_date", "n"]), F.col("best.away")
    return measured.groupBy("sign", "ref_date").agg(
        F.sum("n").alias("positions"), F.sum(F.when(away > off_route_m, F.col("n")).otherwise(0)).alias("off_route"),
        F.max(away).alias("max_deviation_m"))
