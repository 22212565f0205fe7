"""Aggregations. All counts are exact; sets are sorted so results are repeatable.

Set-valued aggregates first reduce to distinct (group, value) pairs, which
Spark combines map-side and shuffles on both columns, so a group served by a
third of all rows (a central interchange) is spread over many tasks before
the final, small per-group step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.values import percentage


def sorted_set(df: DataFrame, group: str, value: str, set_name: str, count_name: str) -> DataFrame:
    """Per ``group``: the sorted distinct non-null ``value`` set and its size."""
    pairs = df.select(group, value).where(F.col(value).isNotNull()).distinct()
    return pairs.groupBy(group).agg(
        F.sort_array(F.collect_list(value)).alias(set_name),
        F.count(F.lit(1)).cast("int").alias(count_name),
    )


def lines_per_stop(visits: DataFrame) -> DataFrame:
    """Per stop id: the sorted set of bus signs serving it (``signs``) and its size (``line_count``)."""
    return sorted_set(visits, "stop_id", "sign", "signs", "line_count")


def signs_per_line(positions: DataFrame) -> DataFrame:
    """Per line code (NULL included): the sorted set of non-null signs it was reported with.

    ``collect_set`` combines map-side, so a line carrying a tenth of all rows
    sends one small set per task.
    """
    return (positions.groupBy("line_id")
            .agg(F.sort_array(F.collect_set("sign")).alias("signs"))
            .withColumn("sign_count", F.size("signs")))


def nest_line_stops(lines: DataFrame, line_stops: DataFrame) -> DataFrame:
    """One ``{route_id, stops[]}`` record per catalogue line; lines without stops get an empty list.

    Stops are sorted by (cp, np, ed, py, px) with NULL first, repeats kept.
    """
    stop = F.struct(F.col("stop_id").cast("long").alias("cp"), F.col("stop_name").alias("np"),
                    F.col("address").alias("ed"), F.col("latitude").alias("py"), F.col("longitude").alias("px"))
    nested = (line_stops.where(F.col("line_id").isNotNull())
              .groupBy("line_id").agg(F.sort_array(F.collect_list(stop)).alias("stops")))
    catalogue = lines.select("line_id").where(F.col("line_id").isNotNull()).distinct()
    empty = F.array().cast("array<struct<cp:bigint,np:string,ed:string,py:double,px:double>>")
    return (catalogue.join(nested, "line_id", "left")
            .select(F.col("line_id").cast("long").alias("route_id"), F.coalesce("stops", empty).alias("stops")))


def daily_fleet_summary(fact: DataFrame) -> DataFrame:
    """Per ref_date: rows, distinct buses and distinct lines, newest date first."""
    return (fact.groupBy("ref_date")
            .agg(F.count(F.lit(1)).alias("positions"),
                 F.count_distinct("vehicle_id").alias("vehicles"),
                 F.count_distinct("line_id").alias("lines"))
            .orderBy(F.col("ref_date").desc_nulls_last()))


def daily_service_span(fact: DataFrame) -> DataFrame:
    """The daily summary plus the first and last snapshot time of each date."""
    return (fact.groupBy("ref_date")
            .agg(F.count(F.lit(1)).alias("positions"),
                 F.count_distinct("vehicle_id").alias("vehicles"),
                 F.count_distinct("line_id").alias("lines"),
                 F.min("snapshot_at").alias("first_snapshot"),
                 F.max("snapshot_at").alias("last_snapshot"))
            .orderBy(F.col("ref_date").desc_nulls_last()))


def shape_profile(shapes: DataFrame) -> DataFrame:
    """Per shape: lowest and highest point sequence and point count; largest shapes first."""
    return (shapes.groupBy("shape_id")
            .agg(F.min("point_sequence").alias("min_sequence"),
                 F.max("point_sequence").alias("max_sequence"),
                 F.count(F.lit(1)).alias("points"))
            .orderBy(F.col("points").desc(), F.col("shape_id").asc_nulls_last()))


def sequence_range(stop_times: DataFrame) -> DataFrame:
    """One row: the lowest and highest stop sequence."""
    return stop_times.agg(F.min("stop_sequence").alias("min_sequence"),
                          F.max("stop_sequence").alias("max_sequence"))


def corridor_share(dim_stop: DataFrame) -> DataFrame:
    """One row: stops, corridor stops and their percentage (NULL when there are no stops)."""
    counts = dim_stop.agg(F.count(F.lit(1)).alias("stops"),
                          F.count_if(F.col("is_corridor")).alias("corridor_stops"))
    return counts.select("stops", "corridor_stops",
                         percentage("corridor_stops", F.when(F.col("stops") > 0, F.col("stops"))).alias("corridor_pct"))


def value_counts(df: DataFrame, col: str, name: str = "rows") -> DataFrame:
    """Rows per distinct value of ``col`` (NULL its own group)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))
