"""Where on its route every bus is, when it passes its stops, and how that compares with the timetable.

A route is the line through its shape's points, on a plane in metres. Each place is measured against
the pieces of its route near its grid cell; only those far from their route look further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.geo import METRES_PER_DEGREE, is_located
from fleetlake.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE, MICROS_PER_SECOND, clock_seconds, utc_hour
from fleetlake.functions.values import to_int_id
from fleetlake.operators.filters import located_points
from fleetlake.operators.nearest import REACHES, SAME_METRES, cell, in_rings, nearest_piece, written

# Length of the stretches by which passages are looked up.
STRETCH_METRES = 500.0
DAY_SECONDS = 86_400
TIMETABLE_ZONE_HOURS = -3


def route_pieces(shapes: DataFrame) -> DataFrame:
    """shape_id, east (metres of a degree of longitude) and the pieces of each shape in order.

    A piece has part (its number), x and y of its start, dx and dy to its end, length, and before, the route's length up to it.
    """
    order = Window.partitionBy("shape_id").orderBy("point_sequence", "latitude", "longitude")
    points = (located_points(shapes).where("shape_id is not null")
              .withColumn("east", F.lit(METRES_PER_DEGREE) * F.cos(F.radians(F.first("latitude").over(order))))
              .withColumn("x", F.col("longitude") * F.col("east")).withColumn("y", F.col("latitude") * METRES_PER_DEGREE))
    pieces = (points.withColumn("part", F.row_number().over(order))
              .withColumn("dx", F.coalesce(F.lead("x").over(order) - F.col("x"), F.lit(0.0)))
              .withColumn("dy", F.coalesce(F.lead("y").over(order) - F.col("y"), F.lit(0.0)))
              .withColumn("length", F.hypot("dx", "dy")))
    before = F.coalesce(F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return pieces.select("shape_id", "east", "part", "x", "y", "dx", "dy", "length", before.alias("before"))


def place_on_routes(places: DataFrame, shapes: DataFrame, work_dir: str, kept: Sequence[str] | None = None) -> DataFrame:
    """``places``, which have shape_id, latitude and longitude, with distance_m and deviation_m; those whose shape has no points are left out.

    ``kept`` names the columns to return besides; all of ``places`` by default.
    distance_m is the length of the route from its first point to the nearest place on it, deviation_m the way there.
    """
    pieces = written(route_pieces(shapes), f"{work_dir}/pieces")
    routes = written(pieces.groupBy("shape_id").agg(F.first("east").alias("east")), f"{work_dir}/routes")
    east, north = F.col("east"), F.lit(METRES_PER_DEGREE)
    piece = F.struct("part", (F.col("x") / east).alias("x"), (F.col("y") / north).alias("y"), (F.col("dx") / east).alias("dx"), (F.col("dy") / north).alias("dy"), "length", "before")
    pieces = pieces.withColumn("piece", piece)

    def search(rows: DataFrame, reach: float) -> DataFrame:
        at = rows.withColumns({"at_x": F.col("longitude") * east, "at_y": F.col("latitude") * north})
        return nearest_piece(at, pieces, "shape_id", reach + 2 * SAME_METRES)

    kept = list(kept or places.columns)
    return (in_rings(places.join(routes, "shape_id"), search, REACHES, f"{work_dir}/places", kept)
            .select(*kept, "best.distance_m", F.col("best.away").alias("deviation_m")))


def first_trips(trips: DataFrame) -> DataFrame:
    """The trip that stands for each sign and direction: the one with the least id."""
    return (trips.where("sign is not null and direction is not null").groupBy("sign", "direction")
            .agg(F.min(F.struct("trip_id", "shape_id")).alias("trip")).select("sign", "direction", "trip.*"))


def route_progress(positions: DataFrame, trips: DataFrame, shapes: DataFrame, work_dir: str) -> DataFrame:
    """vehicle_id, snapshot_at, trip_id, distance_m and deviation_m of every located position whose trip has a shape.

    Vehicles count directions from 1 and the timetable from 0.
    """
    rows = (positions.where(is_located() & F.col("vehicle_id").isNotNull() & F.col("snapshot_at").isNotNull())
            .select("vehicle_id", "snapshot_at", "sign", (F.col("direction") - 1).alias("direction"), "latitude", "longitude")
            .join(first_trips(trips), ["sign", "direction"]).drop("sign", "direction"))
    return place_on_routes(rows, shapes, work_dir, ["vehicle_id", "snapshot_at", "trip_id"])


def trip_stops(trips: DataFrame, stop_times: DataFrame, stops: DataFrame, shapes: DataFrame, work_dir: str) -> DataFrame:
    """trip_id, stop_sequence, stop_id and distance_m of the located stops of every trip that stands for its sign and direction."""
    located = (stops.where("latitude is not null and longitude is not null").groupBy(to_int_id("stop_id").alias("stop_id"))
               .agg(F.min(F.struct("latitude", "longitude")).alias("place")))
    rows = (stop_times.select("trip_id", "stop_sequence", "stop_id").distinct()
            .join(first_trips(trips).select("trip_id", "shape_id"), "trip_id").join(located, "stop_id")
            .select("trip_id", "shape_id", "stop_sequence", "stop_id", "place.*"))
    return place_on_routes(rows, shapes, work_dir, ["trip_id", "stop_sequence", "stop_id"]).drop("deviation_m")


def stop_passages(progress: DataFrame, stops: DataFrame, max_gap_minutes: int = 10) -> DataFrame:
    """vehicle_id, left_at, trip_id, stop_sequence, stop_id and passed_us: when a bus drove past each stop of its trip.

    ``progress`` is that of route_progress and ``stops`` of trip_stops. A stop is passed between two successive reports of
    a bus on one trip, at most ``max_gap_minutes`` apart, the time in between shared out evenly by distance.
    passed_us is in microseconds since the epoch, with fractions.
    """
    order = Window.partitionBy("vehicle_id").orderBy("snapshot_at")
    legs = (progress.select("vehicle_id", "trip_id", F.col("snapshot_at").alias("left_at"), F.unix_micros("snapshot_at").alias("us"), F.col("distance_m").alias("from_m"),
                            F.lead("trip_id").over(order).alias("next_trip"), F.unix_micros(F.lead("snapshot_at").over(order)).alias("next_us"),
                            F.lead("distance_m").over(order).alias("to_m"))
            .where((F.col("trip_id") == F.col("next_trip")) & (F.col("next_us") - F.col("us") <= max_gap_minutes * MICROS_PER_MINUTE)
                   & (F.col("to_m") > F.col("from_m"))))
    legs = legs.withColumn("stretch", F.explode(F.sequence(cell(F.col("from_m"), STRETCH_METRES), cell(F.col("to_m"), STRETCH_METRES))))
    passed = legs.join(stops.withColumn("stretch", cell(F.col("distance_m"), STRETCH_METRES)), ["trip_id", "stretch"])
    share = (F.col("distance_m") - F.col("from_m")) / (F.col("to_m") - F.col("from_m"))
    return (passed.where("distance_m > from_m and distance_m <= to_m")
            .select("vehicle_id", "left_at", "trip_id", "stop_sequence", "stop_id",
                    (F.col("us") + share * (F.col("next_us") - F.col("us"))).alias("passed_us")))


def planned_arrivals(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """sign, direction, stop_id and ``planned``, the seconds of the day, each once, at which any trip arrives there."""
    return (stop_times.select("trip_id", "stop_id", (clock_seconds(F.col("arrival_time")) % DAY_SECONDS).alias("second"))
            .where("second is not null and stop_id is not null").join(trips.select("trip_id", "sign", "direction"), "trip_id")
            .groupBy("sign", "direction", "stop_id").agg(F.collect_set("second").alias("planned")))


def timetable_adherence(passages: DataFrame, trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Each passage with passed_at and delay_s, the seconds since the nearest planned arrival, negative when early.

    The timetable repeats daily in its own zone, so no delay is longer than half a day. A stop has at most as many
    planned times as a day has seconds.
    """
    planned = (planned_arrivals(trips, stop_times)
               .join(first_trips(trips).select("sign", "direction", "trip_id"), ["sign", "direction"]).select("trip_id", "stop_id", "planned"))
    half = DAY_SECONDS // 2
    second = F.pmod((F.col("passed_us") + TIMETABLE_ZONE_HOURS * MICROS_PER_HOUR) / MICROS_PER_SECOND, F.lit(DAY_SECONDS))

    def late(arrival: Column) -> Column:
        # Of two equally near times, the earlier one counts.
        value = half - F.pmod(half - (second - arrival), F.lit(DAY_SECONDS))
        return F.struct(F.abs(value).alias("size"), (-value).alias("early"))

    return (passages.join(planned, ["trip_id", "stop_id"], "left")
            .select("vehicle_id", "left_at", "trip_id", "stop_sequence", "stop_id", F.timestamp_micros(F.col("passed_us").cast("long")).alias("passed_at"),
                    (-F.array_min(F.transform("planned", late))["early"]).alias("delay_s")))


def passenger_wait(passages: DataFrame, same_minutes: int = 10, break_hours: int = 2) -> DataFrame:
    """Per trip and UTC hour: headways between buses at its stops, their mean, and the mean wait of passengers who arrive evenly.

    A bus that passes a stop again within ``same_minutes`` counts once; longer times than ``break_hours`` are no headways.
    """
    place = ["trip_id", "stop_sequence", "stop_id"]
    own = Window.partitionBy(*place, "vehicle_id").orderBy("passed_us")
    first = F.coalesce(F.col("passed_us") - F.lag("passed_us").over(own) > same_minutes * MICROS_PER_MINUTE, F.lit(True))
    before = F.lag("passed_us").over(Window.partitionBy(*place).orderBy("passed_us"))
    headways = (passages.withColumn("first", first).where("first").withColumn("s", (F.col("passed_us") - before) / MICROS_PER_SECOND)
                .where(F.col("s") <= break_hours * 3600))
    hour = utc_hour(F.timestamp_micros(F.floor("passed_us").cast("long")))
    return (headways.groupBy("trip_id", hour.alias("hour"))
            .agg(F.count("*").alias("headways"), F.avg("s").alias("mean_headway_s"),
                 F.try_divide(F.sum(F.col("s") * F.col("s")), 2 * F.sum("s")).alias("expected_wait_s")))
