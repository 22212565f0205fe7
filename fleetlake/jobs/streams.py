"""Streaming jobs run once over all available input (``availableNow``), then read their results.

A deployment starts the same streams with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.jobs.common import catalog_day, given
from fleetlake.jobs.loads import load_dim_line, load_fact, load_lines, load_positions, load_timetable, read_back
from fleetlake.session import new_run_dir
from fleetlake.streaming import streams


def _stored_gold(spark: SparkSession, tables_dir: str, root: str) -> dict[str, str]:
    """Positions, dimension and fact tables stored under ``root`` by the batch loads."""
    paths = {"positions": f"{root}/positions", "lines": f"{root}/lines", "dim_line": f"{root}/dim_line",
             "fact_position": f"{root}/fact_position"}
    load_positions(given(spark, tables_dir, "position_snapshots"), paths["positions"])
    hits, day = catalog_day(spark, tables_dir)
    load_lines(hits, paths["lines"])
    timetable = load_timetable(spark, tables_dir, f"{root}/timetable", only=("routes",))
    load_dim_line(spark, paths["lines"], timetable["routes"], day, paths["dim_line"])
    return paths


def fact_stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the stored positions table into the fact table; returns the fact table."""
    root = new_run_dir(spark, "fact_stream")
    paths = _stored_gold(spark, tables_dir, root)
    query = streams.start_fact_stream(spark, paths["positions"], paths["dim_line"], paths["fact_position"],
                                      f"{root}/checkpoints/fact", available_now=True)
    query.awaitTermination()
    return read_back(spark, paths["fact_position"], "fact_position")


def _stored_fact(spark: SparkSession, tables_dir: str, root: str) -> str:
    paths = _stored_gold(spark, tables_dir, root)
    load_fact(spark, paths["positions"], paths["dim_line"], paths["fact_position"])
    return paths["fact_position"]


def activity_stream(spark: SparkSession, tables_dir: str, lateness: str = "10 minutes") -> DataFrame:
    """Per-minute active buses and per-hour active lines kept current by the fact stream.

    Columns: metric (``active_buses`` per minute, ``active_lines`` per hour),
    window_start, window_end, value.
    """
    root = new_run_dir(spark, "activity_stream")
    fact_path = _stored_fact(spark, tables_dir, root)
    for query in streams.start_activity_streams(spark, fact_path, f"{root}/activity", f"{root}/checkpoints",
                                                lateness, available_now=True):
        query.awaitTermination()
    minute = streams.read_activity(spark, f"{root}/activity/minute")
    hour = streams.read_activity(spark, f"{root}/activity/hour")
    return (minute.select(F.lit("active_buses").alias("metric"), "*")
            .unionByName(hour.select(F.lit("active_lines").alias("metric"), "*")))


def last_position_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live map table kept by the last-position stream over the fact table."""
    root = new_run_dir(spark, "last_position_stream")
    fact_path = _stored_fact(spark, tables_dir, root)
    query = streams.start_last_position_stream(spark, fact_path, f"{root}/last_position",
                                               f"{root}/checkpoints/last_position", available_now=True)
    query.awaitTermination()
    return streams.read_last_positions(spark, f"{root}/last_position")


def service_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines on which no bus reported for more than ten minutes, kept current by a stream over the positions table."""
    root = new_run_dir(spark, "service_gaps")
    load_positions(given(spark, tables_dir, "position_snapshots"), f"{root}/positions")
    streams.start_sightings_stream(spark, f"{root}/positions", f"{root}/sightings", f"{root}/checkpoints/sightings", available_now=True).awaitTermination()
    return streams.read_service_gaps(spark, f"{root}/sightings")
