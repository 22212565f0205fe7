"""Report jobs: dashboard KPIs and operational analyses over the gold and silver tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.text import strip_accents
from fleetlake.functions.values import to_int_id
from fleetlake.jobs.common import Pipeline, given, report_day
from fleetlake.operators import aggregates, ranking
from fleetlake.operators.filters import located_points
from fleetlake.operators.joins import flag_corridor, matching_keys, stop_visits, timetable_stop_ids
from fleetlake.operators.nearest import written
from fleetlake.plans import addresses, history, journeys, kpis, network, progress, silver
from fleetlake.session import new_run_dir
from fleetlake.sinks.writers import replace_table, write_snapshot
from fleetlake.sources.tables import read_table


def buses_by_region(spark: SparkSession, tables_dir: str, day: dt.date | str | None = None) -> DataFrame:
    """Distinct buses per region on one day; a bus counts in every region it served.

    ``day`` defaults to the report day; ``"latest"`` takes the newest date in the fact table.
    """
    if day == "latest":
        day = Pipeline(spark, tables_dir).fact.agg(F.max("ref_date")).first()[0]
    p = Pipeline(spark, tables_dir, day=report_day(day))
    return kpis.buses_by_region(p.fact, p.dim_line, report_day(day))


def buses_by_region_approx(spark: SparkSession, tables_dir: str, day: dt.date | str | None = None) -> DataFrame:
    """Estimated distinct buses per region on one day (HyperLogLog++, about 1% error)."""
    p = Pipeline(spark, tables_dir, day=report_day(day))
    return kpis.buses_by_region_approx(p.fact, p.dim_line, report_day(day))


def active_buses_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buses reporting in each snapshot minute."""
    return kpis.active_buses_per_minute(Pipeline(spark, tables_dir).fact)


def active_buses_per_minute_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buses reporting in each snapshot minute."""
    return kpis.active_buses_per_minute_approx(Pipeline(spark, tables_dir).fact)


def active_lines_per_hour(spark: SparkSession, tables_dir: str, day: dt.date | str | None = None) -> DataFrame:
    """Distinct lines with buses reporting in each hour of one day."""
    return kpis.active_lines_per_hour(Pipeline(spark, tables_dir, day=report_day(day)).fact, report_day(day))


def region_hourly_buses(spark: SparkSession, tables_dir: str, day: dt.date | str | None = None) -> DataFrame:
    """Distinct buses per region and hour of one day."""
    p = Pipeline(spark, tables_dir, day=report_day(day))
    return kpis.region_hourly_buses(p.fact, p.dim_line, report_day(day))


def line_hourly_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buses and reports per line and hour."""
    return kpis.line_hourly_vehicles(Pipeline(spark, tables_dir).fact)


def accessible_fleet_by_region(spark: SparkSession, tables_dir: str,
                               day: dt.date | str | None = None) -> DataFrame:
    """Share of accessible buses among the buses seen in each region on one day."""
    p = Pipeline(spark, tables_dir, day=report_day(day))
    return kpis.accessible_fleet_by_region(p.fact, p.dim_line, report_day(day))


def top_stops_by_lines(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The stops served by the most bus lines."""
    return kpis.top_stops_by_lines(Pipeline(spark, tables_dir).dim_stop, k)


def last_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest known position of every bus, for the live map."""
    return kpis.last_position(Pipeline(spark, tables_dir).fact)


def vehicle_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bus and day: reports, snapshots, lines, first and last seen, accessibility."""
    return kpis.vehicle_daily_activity(Pipeline(spark, tables_dir).fact)


def lines_without_positions(spark: SparkSession, tables_dir: str, day: dt.date | str | None = None) -> DataFrame:
    """Known outbound lines with no bus position on one day."""
    p = Pipeline(spark, tables_dir, day=report_day(day))
    return kpis.lines_without_positions(p.fact, p.dim_line, report_day(day))


def unknown_line_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean positions the fact table leaves out because their line is not in the dimension."""
    p = Pipeline(spark, tables_dir)
    return kpis.unknown_line_positions(p.positions, p.dim_line)


def daily_fleet_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact date: rows, distinct buses and distinct lines, newest first."""
    return aggregates.daily_fleet_summary(Pipeline(spark, tables_dir).fact)


def daily_service_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact date: counts plus first and last snapshot time."""
    return aggregates.daily_service_span(Pipeline(spark, tables_dir).fact)


def shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route shape: sequence range and point count, largest first."""
    return aggregates.shape_profile(Pipeline(spark, tables_dir).shapes)


def stop_sequence_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall lowest and highest stop sequence of the timetable."""
    return aggregates.sequence_range(Pipeline(spark, tables_dir).stop_times)


def corridor_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops in the stop dimension, corridor stops and their percentage."""
    return aggregates.corridor_share(Pipeline(spark, tables_dir).dim_stop)


def route_colours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct bus route colours with the number of route rows using each."""
    return aggregates.value_counts(Pipeline(spark, tables_dir).routes, "route_color", "routes")


def region_line_sample(spark: SparkSession, tables_dir: str, n: int = 3, seed: str = "42") -> DataFrame:
    """A repeatable sample of up to ``n`` lines per region, to eyeball the colour-to-region mapping."""
    sample = ranking.sample_per_group(Pipeline(spark, tables_dir).dim_line, "region", "line_id", n, seed,
                                      tiebreak=("sign", "origin", "destination"))
    return sample.select("region", F.col("pick").cast("int"), "line_id", "sign", "origin", "destination")


def top_stop_names(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most repeated timetable stop names."""
    named = Pipeline(spark, tables_dir).stops.where(F.col("stop_name").isNotNull())
    counts = aggregates.value_counts(named, "stop_name", "stops")
    top = ranking.top_k(counts, [F.col("stops").desc(), F.col("stop_name").asc()], k)
    return top.select(F.col("rank").cast("int"), "stop_name", "stops")


def largest_shapes(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The route shapes with the most points."""
    shapes = Pipeline(spark, tables_dir).shapes.where(F.col("shape_id").isNotNull())
    counts = aggregates.value_counts(shapes, "shape_id", "points")
    top = ranking.top_k(counts, [F.col("points").desc(), F.col("shape_id").asc()], k)
    return top.select(F.col("rank").cast("int"), "shape_id", "points")


def located_shape_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape points carrying both coordinates, for map drawing."""
    return located_points(Pipeline(spark, tables_dir).shapes)


def corridor_stop_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every timetable stop flagged when the live stop catalogue lists it."""
    p = Pipeline(spark, tables_dir)
    keyed = p.stops.select(F.col("stop_id").alias("_text_id"), "stop_name", to_int_id("stop_id").alias("_int_id"))
    flagged = flag_corridor(keyed, p.line_stops, key="_int_id")
    return flagged.select(F.col("_text_id").alias("stop_id"), "stop_name", "is_corridor")


def matching_stop_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stop ids present in both the live stop catalogue and the timetable."""
    p = Pipeline(spark, tables_dir)
    return matching_keys(p.line_stops, timetable_stop_ids(p.stops))


def lines_per_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every timetable bus stop, the sorted set of bus signs serving it and its size."""
    p = Pipeline(spark, tables_dir)
    return aggregates.lines_per_stop(stop_visits(p.stop_times, p.trips)).select("stop_id", "signs", "line_count")


def signs_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each line code in clean positions, the sorted set of signs it was reported with."""
    return aggregates.signs_per_line(Pipeline(spark, tables_dir).positions)


def nest_line_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day's flat line-stop rows nested back into one stops record per catalogue line."""
    p = Pipeline(spark, tables_dir)
    return aggregates.nest_line_stops(p.lines, p.line_stops)


def terminal_accent_strip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct catalogue terminal names with accents stripped and case kept, for display and matching."""
    catalog = given(spark, tables_dir, "line_catalog")
    names = catalog.select(F.col("tp").alias("name")).unionByName(catalog.select(F.col("ts").alias("name")))
    return names.where(F.col("name").isNotNull()).distinct().select("name", strip_accents("name").alias("stripped"))


def vehicle_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bus's runs on one line, with duration and kilometres served."""
    return journeys.vehicle_runs(Pipeline(spark, tables_dir).positions)


def line_hourly_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average speed of the buses on each line by hour, to show where and when service slows down."""
    return journeys.line_hourly_speed(Pipeline(spark, tables_dir).positions)


def route_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line sign and day: how many positions lie off the line's mapped route, and how far."""
    p = Pipeline(spark, tables_dir)
    return journeys.route_deviation(p.positions, p.trips, p.shapes)


def stop_boardings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest buses to board from the best-served stop to every other, to find badly connected stops."""
    p = Pipeline(spark, tables_dir)
    return network.stop_boardings(stop_visits(p.stop_times, p.trips), new_run_dir(spark, "boardings"))


def overlapping_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of lines that each share more than half of their stops, as candidates for merging or rerouting."""
    p = Pipeline(spark, tables_dir)
    return network.overlapping_lines(stop_visits(p.stop_times, p.trips))


def stop_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A street address for every timetable stop: that of the nearest stop in the live catalogue that has one."""
    p = Pipeline(spark, tables_dir)
    return addresses.stop_addresses(p.stops, p.line_stops, new_run_dir(spark, "addresses"))


def route_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bus on its line's mapped route: how far along it is and how far off."""
    p = Pipeline(spark, tables_dir)
    return progress.route_progress(p.positions, p.trips, p.shapes, new_run_dir(spark, "progress"))


def _passages(p: Pipeline) -> DataFrame:
    work = new_run_dir(p.spark, "passages")
    stops = written(progress.trip_stops(p.trips, p.stop_times, p.stops, p.shapes, f"{work}/stops"), f"{work}/trip_stops")
    return progress.stop_passages(progress.route_progress(p.positions, p.trips, p.shapes, f"{work}/positions"), stops)


def timetable_adherence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each bus passed each stop of its line, and how early or late that was."""
    p = Pipeline(spark, tables_dir)
    return progress.timetable_adherence(_passages(p), p.trips, p.stop_times)


def passenger_wait(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long passengers wait for the next bus of a line, by hour, from the times buses passed its stops."""
    return progress.passenger_wait(_passages(Pipeline(spark, tables_dir)))


def line_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of a line's catalogue entry with its period and the positions of that time.

    The positions are stored with the entry that was valid for each.
    """
    p, path = Pipeline(spark, tables_dir), f"{new_run_dir(spark, 'line_history')}/positions"
    versions = history.line_versions(silver.lines(p.raw("line_catalog")))
    positions = history.positions_with_entry(p.positions, versions)
    replace_table(positions, path, partition_by=["ref_date"])
    return history.line_history(versions, read_table(spark, path, schema=positions.schema))


def speed_percentiles(spark: SparkSession, tables_dir: str, first_day: str = "2025-09-14", last_day: str = "2025-09-15") -> DataFrame:
    """Slow, typical and fast speeds of each line over a range of days, from stored daily summaries."""
    path = f"{new_run_dir(spark, 'speeds')}/summaries"
    summaries = journeys.speed_summaries(Pipeline(spark, tables_dir).positions)
    write_snapshot(summaries, path, ["day"], keep_history=True)
    return journeys.speed_percentiles(read_table(spark, path, schema=summaries.schema), report_day(first_day), report_day(last_day))


def earliest_arrivals(spark: SparkSession, tables_dir: str, leave: str = "06:00:00") -> DataFrame:
    """Travel time by timetable from the best-served stop to every other, leaving at a given time."""
    p = Pipeline(spark, tables_dir)
    hours, minutes, seconds = map(int, leave.split(":"))
    start = network.best_served_stop(stop_visits(p.stop_times, p.trips))
    return network.earliest_arrivals(p.stop_times, start, hours * 3600 + minutes * 60 + seconds, new_run_dir(spark, "arrivals"))
