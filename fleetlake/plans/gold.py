"""Gold star schema: the line and stop dimensions and the position fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from fleetlake import config, schemas
from fleetlake.functions.text import title_case
from fleetlake.functions.values import OTHER_REGION, REGION_BY_COLOUR, region_of, to_int_id
from fleetlake.operators.aggregates import lines_per_stop
from fleetlake.operators.filters import outbound_lines
from fleetlake.operators.joins import flag_corridor, known_line_positions, lines_with_routes, stop_visits
from fleetlake.plans.silver import run_time


def dim_line(lines: DataFrame, routes: DataFrame, as_of: dt.datetime | None = None,
             directions: tuple[int, ...] = (config.OUTBOUND_DIRECTION,), regions=REGION_BY_COLOUR,
             other_region: str = OTHER_REGION) -> DataFrame:
    """The day's outbound lines with their region (from the route colour) and display terminal names.

    ``lines`` should hold one day. Each matching route row gives one row; a line
    without a route gets the ``other_region``.
    """
    joined = lines_with_routes(outbound_lines(lines, directions), routes)
    return joined.select(
        "line_id", "sign", "circular", region_of("route_color", regions, other_region).alias("region"),
        title_case("main_terminal").alias("origin"), title_case("secondary_terminal").alias("destination"),
        run_time(as_of).alias("built_at"))


def dim_stop(stops: DataFrame, stop_times: DataFrame, trips: DataFrame, line_stops: DataFrame,
             as_of: dt.datetime | None = None) -> DataFrame:
    """Bus stops with the sorted set and count of bus lines serving them and a corridor flag.

    Base rows are timetable stops with an int id; repeated base rows repeat.
    """
    per_stop = lines_per_stop(stop_visits(stop_times, trips))
    base = stops.select(to_int_id("stop_id").alias("stop_id"), "stop_name", "latitude", "longitude")
    served = base.join(per_stop, "stop_id", "inner")
    flagged = flag_corridor(served, line_stops)
    return flagged.select(
        "stop_id", title_case("stop_name").alias("stop_name"), "latitude", "longitude", "line_count",
        "is_corridor", "signs", run_time(as_of).alias("built_at"))


def fact_position(positions: DataFrame, dim_line: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Positions on lines known to the dimension, once each."""
    known = known_line_positions(positions, dim_line)
    return known.withColumn("built_at", run_time(as_of)).select(*schemas.FACT_POSITION)
