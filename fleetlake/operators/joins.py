"""Joins of the pipeline.

No join forces a broadcast. Spark sizes every join itself: the planner
broadcasts a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-plans from
the measured size of each shuffled side (``spark.sql.adaptive.
autoBroadcastJoinThreshold``); beyond both, the join stays a sort-merge join.
The small sides here (routes, line ids, catalogue stop ids, trip signs) are
reduced to the needed columns and distinct keys first, so they stay small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.values import to_int_id
from fleetlake.operators.filters import exclude_rail, numeric_stop_ids


def lines_with_routes(lines: DataFrame, routes: DataFrame) -> DataFrame:
    """Adds the route colour by exact sign; unmatched lines stay with a NULL colour.

    A sign repeated in the routes gives one row per matching route row.
    """
    colours = routes.select("sign", "route_color")
    return lines.join(colours, "sign", "left")


def stop_visits(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """(stop_id, sign) of every bus stop time: the trip's sign, NULL and negative stops dropped, rail dropped.

    Written as an inner join: the NULL signs an outer join would add are removed anyway,
    and rail trips are dropped on the small side before the join.
    """
    signs = exclude_rail(trips.select("trip_id", "sign"))
    visits = numeric_stop_ids(stop_times.select("trip_id", "stop_id")).join(signs, "trip_id", "inner")
    return visits.select("stop_id", "sign")


def corridor_ids(line_stops: DataFrame) -> DataFrame:
    """Distinct non-null stop ids of the live stop catalogue, with a marker column."""
    return (line_stops.select("stop_id").where(F.col("stop_id").isNotNull()).distinct()
            .withColumn("_listed", F.lit(True)))


def flag_corridor(stops: DataFrame, line_stops: DataFrame, key: str = "stop_id") -> DataFrame:
    """Adds ``is_corridor``: the stop's int id (column ``key``) is listed in the live catalogue."""
    listed = corridor_ids(line_stops).withColumnRenamed("stop_id", key)
    return (stops.join(listed, key, "left")
            .withColumn("is_corridor", F.coalesce(F.col("_listed"), F.lit(False))).drop("_listed"))


def stops_with_lines(stops: DataFrame, per_stop: DataFrame) -> DataFrame:
    """Adds each stop's sorted sign list and count; only stops served by a line remain."""
    return stops.join(per_stop, "stop_id", "inner")


def known_line_positions(positions: DataFrame, dim_line: DataFrame) -> DataFrame:
    """Positions whose line is in the dimension, once each however many dimension rows match.

    A semi join never repeats a row, so the dimension's line ids are not de-duplicated first.
    """
    known = dim_line.select("line_id").where(F.col("line_id").isNotNull())
    return positions.join(known, "line_id", "left_semi")


def matching_keys(catalogue_ids: DataFrame, timetable_ids: DataFrame, key: str = "stop_id") -> DataFrame:
    """Distinct non-null ids present on both sides."""
    a = catalogue_ids.select(key).where(F.col(key).isNotNull())
    b = timetable_ids.select(key).where(F.col(key).isNotNull())
    return a.intersect(b)


def timetable_stop_ids(stops: DataFrame) -> DataFrame:
    """Timetable stop ids as int (NULL unless an integer in int range)."""
    return stops.select(to_int_id("stop_id").alias("stop_id"))


def new_rows(source: DataFrame, target: DataFrame, keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Source rows whose key is not in the target. With ``null_safe`` NULL equals NULL."""
    t = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys])
    if null_safe:
        cond = [source[k].eqNullSafe(t[f"_t_{k}"]) for k in keys]
    else:
        cond = [source[k] == t[f"_t_{k}"] for k in keys]
    return source.join(t, cond, "left_anti")
