"""Row filters of the pipeline. Each keeps the input's columns and pushes down where it can."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake import config
from fleetlake.functions.values import INTEGER_TEXT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Poll documents carrying both a snapshot time and a line list; truncated documents add nothing."""
    return snapshots.where(F.col("hr").isNotNull() & F.col("l").isNotNull())


def is_regular_service(sign: Column | str, code: Column | str, min_code: int = config.MIN_LINE_CODE,
                       markers: str = config.NON_SERVICE_SIGNS) -> Column:
    """Line code present and at least ``min_code``; sign present and free of non-service markers."""
    s, c = _col(sign), _col(code)
    return c.isNotNull() & (c >= min_code) & s.isNotNull() & ~s.rlike(markers)


def regular_service(df: DataFrame, sign: str = "sign", code: str = "line_id",
                    min_code: int = config.MIN_LINE_CODE, markers: str = config.NON_SERVICE_SIGNS) -> DataFrame:
    """Drops tow trucks, test vehicles, NULL signs and codes below the city's floor."""
    return df.where(is_regular_service(sign, code, min_code, markers))


def bus_routes(routes: DataFrame, route_type: int = config.BUS_ROUTE_TYPE) -> DataFrame:
    """Timetable routes run by buses."""
    return routes.where(F.col("route_type") == route_type)


def outbound_lines(lines: DataFrame, directions: tuple[int, ...] = (config.OUTBOUND_DIRECTION,)) -> DataFrame:
    """Catalogue lines in the given directions (outbound by default)."""
    return lines.where(F.col("direction").isin(list(directions)))


def lines_with_stops(records: DataFrame, stops: str = "stops") -> DataFrame:
    """Stop-list records whose list is present and non-empty."""
    return records.where(F.col(stops).isNotNull() & (F.size(stops) > 0))


def numeric_stop_ids(df: DataFrame, col: str = "stop_id") -> DataFrame:
    """Rows whose stop id is a non-negative integer, as a number or as text; NULLs and negatives go."""
    if dict(df.dtypes)[col] in ("tinyint", "smallint", "int", "bigint"):
        return df.where(F.col(col) >= 0)  # reaches the file reader
    return df.where(F.col(col).cast("string").rlike(r"^[0-9]+$"))


def is_rail_sign(sign: Column | str, markers: str = config.RAIL_SIGNS) -> Column:
    return F.lower(_col(sign)).rlike(markers)


def exclude_rail(df: DataFrame, sign: str = "sign", markers: str = config.RAIL_SIGNS) -> DataFrame:
    """Drops metro and suburban rail signs (any case) and NULL signs."""
    return df.where(F.col(sign).isNotNull() & ~is_rail_sign(sign, markers))


def served_stops(df: DataFrame, count: str = "line_count") -> DataFrame:
    """Stops served by at least one bus line; the rest are rail-only or unserved."""
    return df.where(F.col(count) > 0)


def located_points(shapes: DataFrame) -> DataFrame:
    """Shape points that carry both coordinates."""
    return shapes.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def is_integer_text(col: Column | str) -> Column:
    return _col(col).cast("string").rlike(INTEGER_TEXT)
