"""How the stops of the timetable are connected by its lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.times import clock_seconds
from fleetlake.operators.aggregates import lines_per_stop


def stop_boardings(visits: DataFrame, work_dir: str) -> DataFrame:
    """stop_id and ``boardings``: the fewest lines ridden one after another from the best-served stop.

    ``visits`` holds the (stop_id, sign) pairs of the timetable. Each step boards every line at the stops
    reached last and rides it to all its stops. The steps, as many as the longest trip has lines, are
    stored under ``work_dir``, so each reads only the one before. Stops out of reach get NULL.
    """
    spark = visits.sparkSession
    visits.where("stop_id is not null and sign is not null").distinct().write.parquet(f"{work_dir}/visits")
    visits = spark.read.schema("stop_id int, sign string").parquet(f"{work_dir}/visits")
    start = lines_per_stop(visits).orderBy(F.col("line_count").desc(), "stop_id").limit(1)
    start.select("stop_id").write.parquet(f"{work_dir}/reached/boardings=0")
    boarded, step = None, 0
    schema = "stop_id int, boardings int"
    while True:
        reached = spark.read.schema(schema).parquet(f"{work_dir}/reached")
        lines = visits.join(reached.where(F.col("boardings") == step), "stop_id", "left_semi").select("sign").distinct()
        if boarded is not None:
            lines = lines.join(boarded, "sign", "left_anti")
        step += 1
        lines.write.parquet(f"{work_dir}/boarded/step={step}")
        boarded = spark.read.schema("sign string, step int").parquet(f"{work_dir}/boarded")
        new = (visits.join(boarded.where(F.col("step") == step), "sign", "left_semi").select("stop_id").distinct()
               .join(reached, "stop_id", "left_anti"))
        new.write.parquet(f"{work_dir}/reached/boardings={step}")
        reached = spark.read.schema(schema).parquet(f"{work_dir}/reached")
        if reached.where(F.col("boardings") == step).isEmpty():
            return visits.select("stop_id").distinct().join(reached, "stop_id", "left")


def overlapping_lines(visits: DataFrame) -> DataFrame:
    """Pairs of signs that each share more than half of their stops: sign_a, sign_b, stops_a, stops_b, shared_stops.

    ``visits`` holds the (stop_id, sign) pairs of the timetable. Two such signs share a stop among the ``n - n // 2`` rarest
    of each one's n stops, so only these are matched; a stop that all lines call at seldom is one of them.
    """
    visits = visits.where("stop_id is not null and sign is not null").distinct()
    served = visits.groupBy("stop_id").agg(F.count("*").alias("lines"))
    rarest = F.row_number().over(Window.partitionBy("sign").orderBy("lines", "stop_id"))
    sizes = visits.groupBy("sign").agg(F.count("*").cast("int").alias("stops"), F.collect_set("stop_id").alias("ids"))
    first = (visits.join(served, "stop_id").withColumn("rank", rarest).join(sizes.select("sign", "stops"), "sign")
             .where(F.col("rank") <= F.col("stops") - F.floor(F.col("stops") / 2)))
    a, b = (first.select("stop_id", F.col("sign").alias(f"sign_{x}"), F.col("stops").alias(f"stops_{x}")) for x in "ab")
    # More than half of the larger line's stops must fit into the smaller one.
    pairs = (a.join(b, "stop_id").where("sign_a < sign_b and 2 * stops_a > stops_b and 2 * stops_b > stops_a")
             .drop("stop_id").distinct())
    for x in "ab":
        pairs = pairs.join(sizes.select(F.col("sign").alias(f"sign_{x}"), F.col("ids").alias(f"ids_{x}")), f"sign_{x}")
    shared = F.size(F.array_intersect("ids_a", "ids_b"))
    return (pairs.select("sign_a", "sign_b", "stops_a", "stops_b", shared.alias("shared_stops"))
            .where("2 * shared_stops > stops_a and 2 * shared_stops > stops_b"))


def best_served_stop(visits: DataFrame) -> int | None:
    """The stop with the most lines in ``visits`` (stop_id, sign), of several the least."""
    start = lines_per_stop(visits.where("stop_id is not null and sign is not null").distinct()).orderBy(F.col("line_count").desc(), "stop_id").first()
    return start["stop_id"] if start else None


def earliest_arrivals(stop_times: DataFrame, start: int | None, leave_s: int, work_dir: str) -> DataFrame:
    """stop_id and ``travel_s``, the seconds from ``leave_s`` (since midnight) to the earliest arrival from the stop ``start``.

    Every round boards the trips that leave a stop after it was last reached earlier, and rides them on. It ends when no stop
    is reached earlier any more, so after about as many rounds as the longest journey has rides. Changing takes no time.
    Stops out of reach get NULL. Rounds are stored under ``work_dir``.
    """
    spark = stop_times.sparkSession
    times = (stop_times.where("trip_id is not null and stop_id is not null and stop_sequence is not null")
             .select("trip_id", "stop_sequence", "stop_id", clock_seconds(F.col("arrival_time")).alias("arrives"),
                     clock_seconds(F.col("departure_time")).alias("departs")).distinct())
    times.write.parquet(f"{work_dir}/times")
    times = spark.read.schema(times.schema).parquet(f"{work_dir}/times")
    reached_schema, step = "stop_id int, reached int, step int", 0
    spark.createDataFrame([] if start is None else [(start, leave_s, 0)], reached_schema).write.parquet(f"{work_dir}/reached/0")
    # Riding on is possible from any earlier row of the trip that was boarded, so the least departure decides.
    earlier = Window.partitionBy("trip_id").orderBy("stop_sequence").rangeBetween(Window.unboundedPreceding, -1)
    while True:
        reached = spark.read.schema(reached_schema).parquet(f"{work_dir}/reached/{step}")
        moved = times.join(reached.where(F.col("step") == step).select("stop_id", "reached"), "stop_id").where("departs >= reached").select("trip_id").distinct()
        boarded = F.when(F.col("departs") >= F.col("reached"), F.col("departs"))
        rides = (times.join(moved, "trip_id", "left_semi").join(reached.select("stop_id", "reached"), "stop_id", "left")
                 .withColumn("since", F.min(boarded).over(earlier)).where("arrives >= since")
                 .select("stop_id", F.col("arrives").alias("reached"), F.lit(step + 1).alias("step")))
        best = reached.unionByName(rides).groupBy("stop_id").agg(F.min(F.struct("reached", "step")).alias("b")).select("stop_id", "b.*")
        step += 1
        best.write.parquet(f"{work_dir}/reached/{step}")
        best = spark.read.schema(reached_schema).parquet(f"{work_dir}/reached/{step}")
        if best.where(F.col("step") == step).isEmpty():
            return (stop_times.where("stop_id is not null").select("stop_id").distinct().join(best, "stop_id", "left")
                    .select("stop_id", (F.col("reached") - leave_s).alias("travel_s")))
