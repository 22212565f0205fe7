"""Declared schemas of the feeds and the column order of every stored table."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Vehicle entry of a line block in a position poll.
VEHICLE = _struct(("p", IntegerType()), ("a", BooleanType()), ("ta", StringType()),
                  ("py", DoubleType()), ("px", DoubleType()))
# Line block of a position poll.
LINE_BLOCK = _struct(("c", StringType()), ("cl", IntegerType()), ("sl", IntegerType()),
                     ("lt0", StringType()), ("lt1", StringType()), ("qv", IntegerType()),
                     ("vs", ArrayType(VEHICLE)))
# One position poll document, as the feed sends it.
POSITION_DOCUMENT = _struct(("hr", StringType()), ("l", ArrayType(LINE_BLOCK)))
# A landed poll document with its landing metadata.
POSITION_SNAPSHOT = _struct(("file_path", StringType()), ("captured_at", TimestampType()),
                            ("landed_at", TimestampType()), ("hr", StringType()),
                            ("l", ArrayType(LINE_BLOCK)))

# One hit of a line catalogue search.
CATALOG_HIT = _struct(("cl", IntegerType()), ("lc", BooleanType()), ("lt", StringType()),
                      ("sl", IntegerType()), ("tl", IntegerType()), ("tp", StringType()),
                      ("ts", StringType()))
# A stop in a line's stop list.
STOP = _struct(("cp", LongType()), ("np", StringType()), ("ed", StringType()),
               ("py", DoubleType()), ("px", DoubleType()))
STOP_LIST = ArrayType(STOP)
# One stop-list record of the stops-per-line feed.
LINE_STOP_RECORD = _struct(("route_id", LongType()), ("stops", STOP_LIST))
# The map-shaped stops feed: line code text to its stops.
STOP_MAP = MapType(StringType(), STOP_LIST)

# GTFS files, columns in file order.
SCHEDULE = {
    "routes": _struct(("route_id", StringType()), ("agency_id", IntegerType()),
                      ("route_short_name", StringType()), ("route_long_name", StringType()),
                      ("route_type", IntegerType()), ("route_color", StringType()),
                      ("route_text_color", StringType())),
    "stops": _struct(("stop_id", StringType()), ("stop_name", StringType()), ("stop_desc", StringType()),
                     ("stop_lat", DoubleType()), ("stop_lon", DoubleType())),
    "trips": _struct(("route_id", StringType()), ("service_id", StringType()), ("trip_id", StringType()),
                     ("trip_headsign", StringType()), ("direction_id", IntegerType()),
                     ("shape_id", IntegerType())),
    "stop_times": _struct(("trip_id", StringType()), ("arrival_time", StringType()),
                          ("departure_time", StringType()), ("stop_id", IntegerType()),
                          ("stop_sequence", IntegerType())),
    "shapes": _struct(("shape_id", IntegerType()), ("shape_pt_lat", DoubleType()),
                      ("shape_pt_lon", DoubleType()), ("shape_pt_sequence", IntegerType()),
                      ("shape_dist_traveled", FloatType())),
}

# Column order of the stored tables.
POSITIONS = ["sign", "line_id", "direction", "first_terminal", "last_terminal", "vehicle_id", "accessible",
             "reported_at", "latitude", "longitude", "snapshot_at", "ref_date", "ingested_at"]
REJECTED_POSITIONS = ["file_path", "block", "entry", "sign", "line_id", "vehicle_id", "reason"]
LINES = ["line_id", "circular", "sign", "direction", "main_terminal", "secondary_terminal", "ref_date",
         "ingested_at"]
LINE_STOPS = ["line_id", "stop_id", "stop_name", "address", "latitude", "longitude", "ref_date", "ingested_at"]
ROUTES = ["sign", "route_color", "route_text_color", "public_name", "first_terminal", "last_terminal"]
STOPS = ["stop_id", "stop_name", "latitude", "longitude"]
TRIPS = ["trip_id", "sign", "direction", "headsign", "shape_id", "service_id"]
STOP_TIMES = ["trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence"]
SHAPES = ["shape_id", "latitude", "longitude", "point_sequence", "distance_m"]
DIM_LINE = ["line_id", "sign", "circular", "region", "origin", "destination", "built_at"]
DIM_STOP = ["stop_id", "stop_name", "latitude", "longitude", "line_count", "is_corridor", "signs", "built_at"]
FACT_POSITION = ["line_id", "vehicle_id", "direction", "accessible", "latitude", "longitude", "snapshot_at",
                 "reported_at", "ref_date", "built_at"]
LINE_SNAPSHOT = ["line_id", "line_code", "direction", "line_type", "origin", "destination", "dt", "ingested_at"]
LINE_STOP_SNAPSHOT = ["line_id", "stop_id", "stop_name", "address", "latitude", "longitude", "dt",
                      "ingested_at"]

# Key of the append-only position and fact tables.
SNAPSHOT_KEY = ["vehicle_id", "snapshot_at"]

# Types of every stored column, by name.
_COLUMN_TYPES = {
    "sign": StringType(), "line_id": IntegerType(), "direction": IntegerType(), "first_terminal": StringType(),
    "last_terminal": StringType(), "vehicle_id": IntegerType(), "accessible": BooleanType(),
    "reported_at": TimestampType(), "latitude": DoubleType(), "longitude": DoubleType(),
    "snapshot_at": TimestampType(), "ref_date": DateType(), "ingested_at": TimestampType(),
    "circular": BooleanType(), "main_terminal": StringType(), "secondary_terminal": StringType(),
    "stop_id": IntegerType(), "stop_name": StringType(), "address": StringType(), "route_color": StringType(),
    "route_text_color": StringType(), "public_name": StringType(), "trip_id": StringType(),
    "headsign": StringType(), "shape_id": IntegerType(), "service_id": StringType(),
    "arrival_time": StringType(), "departure_time": StringType(), "stop_sequence": IntegerType(),
    "point_sequence": IntegerType(), "distance_m": DoubleType(), "region": StringType(), "origin": StringType(),
    "destination": StringType(), "built_at": TimestampType(), "line_count": IntegerType(),
    "is_corridor": BooleanType(), "signs": ArrayType(StringType()), "line_code": StringType(),
    "line_type": IntegerType(), "dt": DateType(), "file_path": StringType(), "block": IntegerType(),
    "entry": IntegerType(), "reason": StringType(),
}


def stored_schema(columns: list[str], **overrides) -> StructType:
    """Schema of a stored table with ``columns`` in order; ``overrides`` replace a column's type."""
    return StructType([StructField(c, overrides.get(c, _COLUMN_TYPES[c]), True) for c in columns])


STORED = {
    "positions": stored_schema(POSITIONS),
    "rejected_positions": stored_schema(REJECTED_POSITIONS),
    "lines": stored_schema(LINES),
    "line_stops": stored_schema(LINE_STOPS),
    "routes": stored_schema(ROUTES),
    "stops": stored_schema(STOPS, stop_id=StringType()),
    "trips": stored_schema(TRIPS),
    "stop_times": stored_schema(STOP_TIMES),
    "shapes": stored_schema(SHAPES),
    "dim_line": stored_schema(DIM_LINE),
    "dim_stop": stored_schema(DIM_STOP),
    "fact_position": stored_schema(FACT_POSITION),
    "line_snapshot": stored_schema(LINE_SNAPSHOT),
    "line_stop_snapshot": stored_schema(LINE_STOP_SNAPSHOT, stop_id=LongType()),
}
