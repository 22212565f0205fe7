"""DuckDB statements of what the packaged jobs return, over the raw tables as views.

Each ``*_SQL`` constant is one complete statement, named for the job it states.
They are built from shared table definitions (the ``*_TABLE`` fragments) so
that every statement restates the silver and gold rules the same way. They
serve as an independent check of the Spark jobs, not as an implementation.
"""

from __future__ import annotations

from fleetlake import config

# The report day of the packaged report jobs, as a SQL literal.
REPORT_DAY = f"DATE '{config.REPORT_DAY}'"


def _norm(col: str) -> str:
    """Accent-stripped, lower-cased text."""
    return f"lower(strip_accents({col}))"


def _title(col: str) -> str:
    """Upper-case first character of every space-separated word, rest lower-case."""
    return (f"array_to_string(list_transform(string_split({col}, ' '), "
            f"lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ')")


def _utc_date(col: str) -> str:
    """UTC date of a TIMESTAMPTZ column, whatever the session time zone."""
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def _utc(col: str) -> str:
    """A TIMESTAMPTZ column as a plain timestamp in UTC wall-clock time."""
    return f"timezone('UTC', {col})"


def _round_half_away(col: str, digits: int) -> str:
    return f"CAST(round(CAST(CAST({col} AS VARCHAR) AS DECIMAL(38, 15)), {digits}) AS DOUBLE)"


POSITIONS_TABLE = f"""
docs AS (
    SELECT file_path, landed_at, captured_at, hr, l
    FROM position_snapshots WHERE hr IS NOT NULL AND l IS NOT NULL
),
blocks AS (
    SELECT file_path, landed_at, captured_at, hr, unnest(l) AS b, generate_subscripts(l, 1) AS block_pos FROM docs
),
entries AS (
    SELECT file_path, landed_at, captured_at, hr, b, block_pos,
           unnest(b.vs) AS v, generate_subscripts(b.vs, 1) AS vehicle_pos
    FROM blocks
    WHERE b.cl IS NOT NULL AND b.cl >= 1000 AND b.c IS NOT NULL AND NOT regexp_matches(b.c, 'GUIN|TEST|TST')
),
candidates AS (
    SELECT b.c AS sign, b.cl AS line_id, b.sl AS direction,
           {_norm('b.lt0')} AS first_terminal, {_norm('b.lt1')} AS last_terminal,
           v.p AS vehicle_id, v.a AS accessible,
           CASE WHEN regexp_full_match(v.ta, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,9}})?)?(Z|[+-][0-9]{{2}}:?[0-9]{{2}})?')
                THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(v.ta, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$')
                                                   THEN v.ta ELSE v.ta || 'Z' END AS TIMESTAMPTZ)) END AS reported_at,
           {_round_half_away('v.py', 6)} AS latitude, {_round_half_away('v.px', 6)} AS longitude,
           CASE WHEN regexp_full_match(hr, '[0-9]{{2}}:[0-9]{{2}}')
                THEN try_strptime(strftime({_utc_date('captured_at')}, '%Y-%m-%d') || ' ' || hr, '%Y-%m-%d %H:%M')
                WHEN regexp_full_match(hr, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                THEN try_strptime(replace(hr, 'T', ' '), '%Y-%m-%d %H:%M:%S')
           END AS snapshot_at,
           landed_at, file_path, block_pos, vehicle_pos
    FROM entries
),
positions AS (
    SELECT sign, line_id, direction, first_terminal, last_terminal, vehicle_id, accessible, reported_at,
           latitude, longitude, snapshot_at, CAST(reported_at AS DATE) AS ref_date
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, snapshot_at
                               ORDER BY landed_at, file_path, block_pos, vehicle_pos) = 1
)"""

CATALOG_TABLE = f"""
catalog AS (SELECT *, {_utc_date('fetched_at')} AS fetch_date FROM line_catalog),
merged_catalog AS (
    SELECT * FROM catalog
    QUALIFY row_number() OVER (PARTITION BY fetch_date, cl ORDER BY fetched_at DESC,
        search_term DESC NULLS LAST, lc DESC NULLS LAST, lt DESC NULLS LAST, sl DESC NULLS LAST,
        tl DESC NULLS LAST, tp DESC NULLS LAST, ts DESC NULLS LAST) = 1
),
all_lines AS (
    SELECT cl AS line_id, lc AS circular, lt || '-' || CAST(tl AS VARCHAR) AS sign, sl AS direction,
           {_norm('tp')} AS main_terminal, {_norm('ts')} AS secondary_terminal, fetch_date AS ref_date
    FROM merged_catalog
),
lines AS (SELECT * FROM all_lines WHERE ref_date = (SELECT max(fetch_date) FROM catalog))"""

ROUTES_TABLE = f"""
named_routes AS (
    SELECT route_id AS sign, route_color, route_text_color, {_norm('route_long_name')} AS public_name
    FROM gtfs_routes WHERE route_type = 3
),
routes AS (
    SELECT sign, route_color, route_text_color, public_name,
           trim(string_split(replace(public_name, '–', '-'), '-')[1]) AS first_terminal,
           trim(string_split(replace(public_name, '–', '-'), '-')[2]) AS last_terminal
    FROM named_routes
)"""

DIM_LINE_TABLE = f"""
dim_line AS (
    SELECT l.line_id, l.sign, l.circular,
           CASE r.route_color
               WHEN '509E2F' THEN 'Área 1 - Noroeste' WHEN '002F6C' THEN 'Área 2 - Norte'
               WHEN 'FFD100' THEN 'Área 3 - Nordeste' WHEN 'DA291C' THEN 'Área 4 - Leste'
               WHEN '006341' THEN 'Área 5 - Sudeste' WHEN '0082BA' THEN 'Área 6 - Sul'
               WHEN '782F40' THEN 'Área 7 - Sudoeste' WHEN 'FF671F' THEN 'Área 8 - Oeste'
               ELSE 'Outros' END AS region,
           {_title('l.main_terminal')} AS origin, {_title('l.secondary_terminal')} AS destination
    FROM lines l LEFT JOIN routes r ON l.sign = r.sign
    WHERE l.direction = 1
)"""

FACT_TABLE = """
fact AS (
    SELECT line_id, vehicle_id, direction, accessible, latitude, longitude, snapshot_at, reported_at, ref_date
    FROM positions WHERE line_id IN (SELECT line_id FROM dim_line WHERE line_id IS NOT NULL)
)"""

LINE_STOPS_TABLE = f"""
stop_lists AS (SELECT *, {_utc_date('fetched_at')} AS fetch_date FROM line_stop_lists),
stop_entries AS (
    SELECT route_id, fetch_date, unnest(stops) AS s FROM stop_lists
    WHERE fetch_date = (SELECT max(fetch_date) FROM stop_lists) AND stops IS NOT NULL AND len(stops) > 0
),
line_stops AS (
    SELECT TRY_CAST(route_id AS INTEGER) AS line_id, TRY_CAST(s.cp AS INTEGER) AS stop_id,
           {_norm('s.np')} AS stop_name, {_norm('s.ed')} AS address, s.py AS latitude, s.px AS longitude,
           fetch_date AS ref_date
    FROM stop_entries
)"""

TIMETABLE_TABLES = f"""
stops AS (
    SELECT stop_id, {_norm('stop_name')} AS stop_name, stop_lat AS latitude, stop_lon AS longitude FROM gtfs_stops
),
trips AS (
    SELECT trip_id, route_id AS sign, direction_id AS direction, {_norm('trip_headsign')} AS headsign,
           shape_id, service_id
    FROM gtfs_trips
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY route_id NULLS LAST, service_id NULLS LAST,
        trip_headsign NULLS LAST, direction_id NULLS LAST, shape_id NULLS LAST) = 1
),
stop_times AS (SELECT trip_id, arrival_time, departure_time, stop_id, stop_sequence FROM gtfs_stop_times),
shapes AS (
    SELECT shape_id, shape_pt_lat AS latitude, shape_pt_lon AS longitude, shape_pt_sequence AS point_sequence,
           CAST(round(CAST(CAST(CAST(shape_dist_traveled AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 18)), 2)
                AS DOUBLE) AS distance_m
    FROM gtfs_shapes
)"""

INT_ID = "CASE WHEN regexp_full_match(stop_id, '[+-]?[0-9]+') THEN TRY_CAST(stop_id AS INTEGER) END"

DIM_STOP_TABLE = f"""
visits AS (
    SELECT DISTINCT st.stop_id, t.sign
    FROM stop_times st JOIN trips t ON st.trip_id = t.trip_id
    WHERE st.stop_id IS NOT NULL AND st.stop_id >= 0 AND t.sign IS NOT NULL
      AND NOT regexp_matches(lower(t.sign), 'metr|cptm')
),
per_stop AS (
    SELECT stop_id, list_sort(list(sign)) AS signs, CAST(count(*) AS INTEGER) AS line_count
    FROM visits GROUP BY stop_id
),
dim_stop AS (
    SELECT b.stop_id, {_title('b.stop_name')} AS stop_name, b.latitude, b.longitude, p.line_count,
           b.stop_id IN (SELECT stop_id FROM line_stops WHERE stop_id IS NOT NULL) AS is_corridor, p.signs
    FROM (SELECT {INT_ID} AS stop_id, stop_name, latitude, longitude FROM stops) b
    JOIN per_stop p ON b.stop_id = p.stop_id
)"""


def _with(*tables: str) -> str:
    return "WITH " + ",".join(tables) + "\n"


_GOLD = (POSITIONS_TABLE, CATALOG_TABLE, ROUTES_TABLE, DIM_LINE_TABLE, FACT_TABLE)

BUSES_BY_REGION_SQL = _with(*_GOLD) + f"""
SELECT d.region, count(DISTINCT f.vehicle_id) AS buses
FROM fact f JOIN (SELECT DISTINCT line_id, region FROM dim_line) d ON f.line_id = d.line_id
WHERE f.ref_date = {REPORT_DAY}
GROUP BY d.region"""

ACTIVE_BUSES_PER_MINUTE_SQL = _with(*_GOLD) + """
SELECT date_trunc('minute', snapshot_at) AS minute, count(DISTINCT vehicle_id) AS buses
FROM fact WHERE snapshot_at IS NOT NULL AND vehicle_id IS NOT NULL GROUP BY 1"""

ACTIVE_LINES_PER_HOUR_SQL = _with(*_GOLD) + f"""
SELECT date_trunc('hour', snapshot_at) AS hour, count(DISTINCT line_id) AS lines
FROM fact WHERE ref_date = {REPORT_DAY} AND snapshot_at IS NOT NULL GROUP BY 1"""

REGION_HOURLY_BUSES_SQL = _with(*_GOLD) + f"""
SELECT d.region, date_trunc('hour', f.snapshot_at) AS hour, count(DISTINCT f.vehicle_id) AS buses
FROM fact f JOIN (SELECT DISTINCT line_id, region FROM dim_line) d ON f.line_id = d.line_id
WHERE f.ref_date = {REPORT_DAY} AND f.snapshot_at IS NOT NULL
GROUP BY 1, 2"""

LINE_HOURLY_VEHICLES_SQL = _with(*_GOLD) + """
SELECT line_id, date_trunc('hour', snapshot_at) AS hour, count(DISTINCT vehicle_id) AS vehicles,
       count(*) AS reports
FROM fact WHERE snapshot_at IS NOT NULL GROUP BY 1, 2"""

ACCESSIBLE_FLEET_BY_REGION_SQL = _with(*_GOLD) + f"""
SELECT region, count(*) AS buses, count(*) FILTER (WHERE acc) AS accessible_buses,
       CAST(round(100.0 * count(*) FILTER (WHERE acc) / count(*), 2) AS DOUBLE) AS accessible_pct
FROM (
    SELECT d.region, f.vehicle_id, coalesce(bool_or(f.accessible), false) AS acc
    FROM fact f JOIN (SELECT DISTINCT line_id, region FROM dim_line) d ON f.line_id = d.line_id
    WHERE f.ref_date = {REPORT_DAY} AND f.vehicle_id IS NOT NULL
    GROUP BY 1, 2
) GROUP BY region"""

LAST_POSITION_SQL = _with(*_GOLD) + """
SELECT vehicle_id, line_id, direction, accessible, latitude, longitude, snapshot_at, reported_at
FROM fact WHERE vehicle_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY snapshot_at DESC NULLS LAST,
    reported_at DESC NULLS LAST, line_id DESC NULLS LAST, latitude DESC NULLS LAST,
    longitude DESC NULLS LAST) = 1"""

VEHICLE_DAILY_ACTIVITY_SQL = _with(*_GOLD) + """
SELECT vehicle_id, ref_date, count(*) AS reports, count(DISTINCT snapshot_at) AS snapshots,
       count(DISTINCT line_id) AS lines, min(snapshot_at) AS first_seen, max(snapshot_at) AS last_seen,
       bool_or(accessible) AS accessible
FROM fact WHERE vehicle_id IS NOT NULL GROUP BY 1, 2"""

LINES_WITHOUT_POSITIONS_SQL = _with(*_GOLD) + f"""
SELECT DISTINCT line_id, sign, region FROM dim_line
WHERE line_id IS NOT NULL
  AND line_id NOT IN (SELECT line_id FROM fact WHERE ref_date = {REPORT_DAY} AND line_id IS NOT NULL)"""

UNKNOWN_LINE_POSITIONS_SQL = _with(*_GOLD) + """
SELECT line_id, direction, list_sort(list(DISTINCT sign) FILTER (WHERE sign IS NOT NULL)) AS signs,
       count(*) AS positions, count(DISTINCT vehicle_id) AS vehicles
FROM positions
WHERE line_id IS NULL OR line_id NOT IN (SELECT line_id FROM dim_line WHERE line_id IS NOT NULL)
GROUP BY 1, 2"""

DAILY_FLEET_SUMMARY_SQL = _with(*_GOLD) + """
SELECT ref_date, count(*) AS positions, count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT line_id) AS lines
FROM fact GROUP BY 1 ORDER BY ref_date DESC NULLS LAST"""

DAILY_SERVICE_SPAN_SQL = _with(*_GOLD) + """
SELECT ref_date, count(*) AS positions, count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT line_id) AS lines,
       min(snapshot_at) AS first_snapshot, max(snapshot_at) AS last_snapshot
FROM fact GROUP BY 1 ORDER BY ref_date DESC NULLS LAST"""

SIGNS_PER_LINE_SQL = _with(POSITIONS_TABLE) + """
SELECT line_id, coalesce(list_sort(list(DISTINCT sign) FILTER (WHERE sign IS NOT NULL)), []) AS signs,
       CAST(count(DISTINCT sign) AS INTEGER) AS sign_count
FROM positions GROUP BY 1"""

POSITIONS_SILVER_LOAD_SQL = _with(POSITIONS_TABLE) + "SELECT * FROM positions"

FACT_POSITION_LOAD_SQL = _with(*_GOLD) + "SELECT * FROM fact"

POSITION_NULL_COUNTS_SQL = _with(POSITIONS_TABLE) + """
SELECT count(*) AS rows, count(*) FILTER (WHERE vehicle_id IS NULL) AS null_vehicle_id,
       count(*) FILTER (WHERE reported_at IS NULL) AS null_reported_at,
       count(*) FILTER (WHERE snapshot_at IS NULL) AS null_snapshot_at,
       count(*) FILTER (WHERE accessible IS NULL) AS null_accessible,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS null_coordinates,
       count(*) FILTER (WHERE latitude = 0 AND longitude = 0) AS zero_coordinates
FROM positions"""

LINES_SILVER_LOAD_SQL = _with(CATALOG_TABLE) + "SELECT * FROM lines"

LINES_HISTORY_LOAD_SQL = _with(CATALOG_TABLE) + "SELECT * FROM all_lines"

CATALOG_FETCH_MERGE_SQL = _with(CATALOG_TABLE) + """
SELECT fetch_date, cl, lc, lt, sl, tl, tp, ts FROM merged_catalog"""

ROUTES_SILVER_SQL = _with(ROUTES_TABLE) + "SELECT * FROM routes"

DIM_LINE_BUILD_SQL = _with(CATALOG_TABLE, ROUTES_TABLE, DIM_LINE_TABLE) + "SELECT * FROM dim_line"

REGION_LINE_SAMPLE_SQL = _with(CATALOG_TABLE, ROUTES_TABLE, DIM_LINE_TABLE) + """
SELECT region, CAST(pick AS INTEGER) AS pick, line_id, sign, origin, destination FROM (
    SELECT *, row_number() OVER (PARTITION BY region ORDER BY md5('42' || coalesce(CAST(line_id AS VARCHAR), 'NULL')),
        sign NULLS LAST, origin NULLS LAST, destination NULLS LAST) AS pick
    FROM dim_line
) WHERE pick <= 3"""

LINE_STOPS_SILVER_LOAD_SQL = _with(LINE_STOPS_TABLE) + "SELECT * FROM line_stops"

STOPS_SILVER_SQL = _with(TIMETABLE_TABLES) + "SELECT * FROM stops"
TRIPS_SILVER_SQL = _with(TIMETABLE_TABLES) + "SELECT * FROM trips"
STOP_TIMES_SILVER_SQL = _with(TIMETABLE_TABLES) + "SELECT * FROM stop_times"
SHAPES_SILVER_SQL = _with(TIMETABLE_TABLES) + "SELECT * FROM shapes"

LOCATED_SHAPE_POINTS_SQL = _with(TIMETABLE_TABLES) + """
SELECT * FROM shapes WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

SHAPE_PROFILE_SQL = _with(TIMETABLE_TABLES) + """
SELECT shape_id, min(point_sequence) AS min_sequence, max(point_sequence) AS max_sequence, count(*) AS points
FROM shapes GROUP BY 1 ORDER BY points DESC, shape_id NULLS LAST"""

STOP_SEQUENCE_RANGE_SQL = """
SELECT min(stop_sequence) AS min_sequence, max(stop_sequence) AS max_sequence FROM gtfs_stop_times"""

ROUTE_COLOURS_SQL = _with(ROUTES_TABLE) + """
SELECT route_color, count(*) AS routes FROM routes GROUP BY 1"""

TOP_STOP_NAMES_SQL = _with(TIMETABLE_TABLES) + """
SELECT CAST(row_number() OVER (ORDER BY stops DESC, stop_name) AS INTEGER) AS rank, stop_name, stops FROM (
    SELECT stop_name, count(*) AS stops FROM stops WHERE stop_name IS NOT NULL GROUP BY 1
) ORDER BY stops DESC, stop_name LIMIT 10"""

LARGEST_SHAPES_SQL = _with(TIMETABLE_TABLES) + """
SELECT CAST(row_number() OVER (ORDER BY points DESC, shape_id) AS INTEGER) AS rank, shape_id, points FROM (
    SELECT shape_id, count(*) AS points FROM shapes WHERE shape_id IS NOT NULL GROUP BY 1
) ORDER BY points DESC, shape_id LIMIT 5"""

LINES_PER_STOP_SQL = _with(TIMETABLE_TABLES, LINE_STOPS_TABLE, DIM_STOP_TABLE) + """
SELECT stop_id, signs, line_count FROM per_stop"""

DIM_STOP_BUILD_SQL = _with(TIMETABLE_TABLES, LINE_STOPS_TABLE, DIM_STOP_TABLE) + "SELECT * FROM dim_stop"

CORRIDOR_SHARE_SQL = _with(TIMETABLE_TABLES, LINE_STOPS_TABLE, DIM_STOP_TABLE) + """
SELECT count(*) AS stops, count(*) FILTER (WHERE is_corridor) AS corridor_stops,
       CAST(round(100.0 * count(*) FILTER (WHERE is_corridor) / nullif(count(*), 0), 2) AS DOUBLE) AS corridor_pct
FROM dim_stop"""

TOP_STOPS_BY_LINES_SQL = _with(TIMETABLE_TABLES, LINE_STOPS_TABLE, DIM_STOP_TABLE) + """
SELECT CAST(row_number() OVER (ORDER BY line_count DESC NULLS LAST, stop_id NULLS LAST, stop_name NULLS LAST)
            AS INTEGER) AS rank, stop_id, stop_name, line_count
FROM (SELECT DISTINCT stop_id, stop_name, line_count FROM dim_stop)
ORDER BY line_count DESC NULLS LAST, stop_id NULLS LAST, stop_name NULLS LAST LIMIT 10"""

CORRIDOR_STOP_FLAGS_SQL = _with(TIMETABLE_TABLES, LINE_STOPS_TABLE) + f"""
SELECT stop_id, stop_name,
       coalesce({INT_ID} IN (SELECT stop_id FROM line_stops WHERE stop_id IS NOT NULL), false) AS is_corridor
FROM stops"""

MATCHING_STOP_IDS_SQL = _with(TIMETABLE_TABLES, LINE_STOPS_TABLE) + f"""
SELECT stop_id FROM line_stops WHERE stop_id IS NOT NULL
INTERSECT
SELECT {INT_ID} FROM stops WHERE {INT_ID} IS NOT NULL"""

STOP_KEY_MATCH_RATE_SQL = _with(TIMETABLE_TABLES, LINE_STOPS_TABLE) + f"""
, cat AS (SELECT stop_id FROM line_stops), tt AS (SELECT {INT_ID} AS stop_id FROM stops),
m AS (SELECT count(*) AS n FROM (SELECT stop_id FROM cat WHERE stop_id IS NOT NULL
                                  INTERSECT SELECT stop_id FROM tt WHERE stop_id IS NOT NULL))
SELECT (SELECT count(*) FROM cat) AS catalogue_rows, (SELECT count(*) FROM tt) AS timetable_rows,
       (SELECT count(DISTINCT stop_id) FROM cat) AS catalogue_keys,
       (SELECT count(DISTINCT stop_id) FROM tt) AS timetable_keys, (SELECT n FROM m) AS matching_keys,
       CAST(round(100.0 * (SELECT n FROM m) / nullif((SELECT count(DISTINCT stop_id) FROM cat), 0), 2) AS DOUBLE)
           AS match_pct"""

DUPLICATE_STOP_NAMES_SQL = _with(TIMETABLE_TABLES) + """
SELECT stop_name, count(*) AS rows FROM stops WHERE stop_name IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

DUPLICATE_STOP_IDS_SQL = """
SELECT stop_id, count(*) AS rows FROM gtfs_stops WHERE stop_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

DUPLICATE_ROUTE_IDS_SQL = _with(ROUTES_TABLE) + """
SELECT sign, count(*) AS rows, count(DISTINCT route_color) AS colours
FROM routes WHERE sign IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

STOP_NULL_COUNTS_SQL = _with(TIMETABLE_TABLES) + """
SELECT count(*) AS stops, count(*) FILTER (WHERE stop_name IS NULL) AS missing_name,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing_coordinates
FROM stops"""

TRIPS_WITHOUT_HEADSIGN_SQL = _with(TIMETABLE_TABLES) + "SELECT * FROM trips WHERE headsign IS NULL"

STOP_TIMES_WITHOUT_STOP_SQL = "SELECT * FROM gtfs_stop_times WHERE stop_id IS NULL"

TIMETABLE_CARDINALITIES_SQL = """
SELECT 'agencies' AS measure, count(DISTINCT agency_id) + max(CASE WHEN agency_id IS NULL THEN 1 ELSE 0 END)
       AS distinct_values FROM gtfs_routes
UNION ALL SELECT 'route_types', count(DISTINCT route_type) + max(CASE WHEN route_type IS NULL THEN 1 ELSE 0 END)
       FROM gtfs_routes
UNION ALL SELECT 'signs', count(DISTINCT route_id) + max(CASE WHEN route_id IS NULL THEN 1 ELSE 0 END)
       FROM gtfs_routes
UNION ALL SELECT 'trips', count(DISTINCT trip_id) + max(CASE WHEN trip_id IS NULL THEN 1 ELSE 0 END)
       FROM gtfs_trips
UNION ALL SELECT 'stops', count(DISTINCT stop_id) + max(CASE WHEN stop_id IS NULL THEN 1 ELSE 0 END)
       FROM gtfs_stops
UNION ALL SELECT 'shapes', count(DISTINCT shape_id) + max(CASE WHEN shape_id IS NULL THEN 1 ELSE 0 END)
       FROM gtfs_shapes"""

ROUTE_NAME_MISMATCHES_SQL = """
SELECT count(*) AS routes,
       count(*) FILTER (WHERE route_id IS NOT NULL AND route_short_name IS NOT NULL
                        AND route_id <> route_short_name) AS mismatches
FROM gtfs_routes"""

TERMINAL_ACCENT_STRIP_SQL = """
SELECT name, strip_accents(name) AS stripped FROM (
    SELECT tp AS name FROM line_catalog UNION SELECT ts FROM line_catalog
) WHERE name IS NOT NULL"""

NEST_LINE_STOPS_SQL = _with(CATALOG_TABLE, LINE_STOPS_TABLE) + """
SELECT CAST(c.line_id AS BIGINT) AS route_id,
       coalesce(s.stops, []) AS stops
FROM (SELECT DISTINCT line_id FROM lines WHERE line_id IS NOT NULL) c
LEFT JOIN (
    SELECT line_id, list({'cp': CAST(stop_id AS BIGINT), 'np': stop_name, 'ed': address,
                          'py': latitude, 'px': longitude}
                         ORDER BY stop_id NULLS FIRST, stop_name NULLS FIRST, address NULLS FIRST,
                                  latitude NULLS FIRST, longitude NULLS FIRST) AS stops
    FROM line_stops WHERE line_id IS NOT NULL GROUP BY 1
) s ON c.line_id = s.line_id"""

# Job name -> statement. Timestamps come out as plain UTC wall-clock values.
REFERENCE_SQL = {
    "buses_by_region": BUSES_BY_REGION_SQL,
    "active_buses_per_minute": ACTIVE_BUSES_PER_MINUTE_SQL,
    "active_lines_per_hour": ACTIVE_LINES_PER_HOUR_SQL,
    "region_hourly_buses": REGION_HOURLY_BUSES_SQL,
    "line_hourly_vehicles": LINE_HOURLY_VEHICLES_SQL,
    "accessible_fleet_by_region": ACCESSIBLE_FLEET_BY_REGION_SQL,
    "last_position": LAST_POSITION_SQL,
    "vehicle_daily_activity": VEHICLE_DAILY_ACTIVITY_SQL,
    "lines_without_positions": LINES_WITHOUT_POSITIONS_SQL,
    "unknown_line_positions": UNKNOWN_LINE_POSITIONS_SQL,
    "daily_fleet_summary": DAILY_FLEET_SUMMARY_SQL,
    "daily_service_span": DAILY_SERVICE_SPAN_SQL,
    "signs_per_line": SIGNS_PER_LINE_SQL,
    "positions_silver_load": POSITIONS_SILVER_LOAD_SQL,
    "fact_position_load": FACT_POSITION_LOAD_SQL,
    "position_null_counts": POSITION_NULL_COUNTS_SQL,
    "lines_silver_load": LINES_SILVER_LOAD_SQL,
    "lines_history_load": LINES_HISTORY_LOAD_SQL,
    "catalog_fetch_merge": CATALOG_FETCH_MERGE_SQL,
    "routes_silver": ROUTES_SILVER_SQL,
    "dim_line_build": DIM_LINE_BUILD_SQL,
    "region_line_sample": REGION_LINE_SAMPLE_SQL,
    "line_stops_silver_load": LINE_STOPS_SILVER_LOAD_SQL,
    "stops_silver": STOPS_SILVER_SQL,
    "trips_silver": TRIPS_SILVER_SQL,
    "stop_times_silver": STOP_TIMES_SILVER_SQL,
    "shapes_silver": SHAPES_SILVER_SQL,
    "located_shape_points": LOCATED_SHAPE_POINTS_SQL,
    "shape_profile": SHAPE_PROFILE_SQL,
    "stop_sequence_range": STOP_SEQUENCE_RANGE_SQL,
    "route_colours": ROUTE_COLOURS_SQL,
    "top_stop_names": TOP_STOP_NAMES_SQL,
    "largest_shapes": LARGEST_SHAPES_SQL,
    "lines_per_stop": LINES_PER_STOP_SQL,
    "dim_stop_build": DIM_STOP_BUILD_SQL,
    "corridor_share": CORRIDOR_SHARE_SQL,
    "top_stops_by_lines": TOP_STOPS_BY_LINES_SQL,
    "corridor_stop_flags": CORRIDOR_STOP_FLAGS_SQL,
    "matching_stop_ids": MATCHING_STOP_IDS_SQL,
    "stop_key_match_rate": STOP_KEY_MATCH_RATE_SQL,
    "duplicate_stop_names": DUPLICATE_STOP_NAMES_SQL,
    "duplicate_stop_ids": DUPLICATE_STOP_IDS_SQL,
    "duplicate_route_ids": DUPLICATE_ROUTE_IDS_SQL,
    "stop_null_counts": STOP_NULL_COUNTS_SQL,
    "trips_without_headsign": TRIPS_WITHOUT_HEADSIGN_SQL,
    "stop_times_without_stop": STOP_TIMES_WITHOUT_STOP_SQL,
    "timetable_cardinalities": TIMETABLE_CARDINALITIES_SQL,
    "route_name_mismatches": ROUTE_NAME_MISMATCHES_SQL,
    "terminal_accent_strip": TERMINAL_ACCENT_STRIP_SQL,
    "nest_line_stops": NEST_LINE_STOPS_SQL,
}


LANDING_DELAY_SQL = """
SELECT date_trunc('hour', timezone('UTC', captured_at)) AS hour, count(*) AS documents,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(captured_at) > 120000000) AS late_documents,
       CAST(trunc(max(epoch_us(landed_at) - epoch_us(captured_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM position_snapshots GROUP BY 1"""

VEHICLE_COUNT_MISMATCHES_SQL = """
WITH blocks AS (
    SELECT file_path, unnest(l) AS b, generate_subscripts(l, 1) - 1 AS block_pos
    FROM position_snapshots WHERE hr IS NOT NULL AND l IS NOT NULL
)
SELECT file_path, CAST(block_pos AS INTEGER) AS block_pos, b.c AS sign, b.cl AS line_id, b.qv AS reported_count,
       CAST(coalesce(len(b.vs), 0) AS INTEGER) AS listed_count
FROM blocks WHERE b.qv IS DISTINCT FROM CAST(coalesce(len(b.vs), 0) AS INTEGER)"""

STALE_GPS_POSITIONS_SQL = _with(POSITIONS_TABLE) + """
SELECT line_id, count(*) AS positions,
       count(*) FILTER (WHERE (epoch_us(snapshot_at) - epoch_us(reported_at)) / 60000000.0 > 30) AS stale_positions,
       CAST(floor(max((epoch_us(snapshot_at) - epoch_us(reported_at)) / 60000000.0)) AS BIGINT) AS max_lag_minutes
FROM positions GROUP BY 1"""

REFERENCE_SQL.update({
    "landing_delay": LANDING_DELAY_SQL,
    "vehicle_count_mismatches": VEHICLE_COUNT_MISMATCHES_SQL,
    "stale_gps_positions": STALE_GPS_POSITIONS_SQL,
})

POSITION_ROW_RECONCILIATION_SQL = _with(POSITIONS_TABLE) + """,
service_blocks AS (SELECT b FROM blocks
                   WHERE b.cl IS NOT NULL AND b.cl >= 1000 AND b.c IS NOT NULL
                     AND NOT regexp_matches(b.c, 'GUIN|TEST|TST')),
stages AS (
    SELECT 1 AS step, 'documents' AS stage, (SELECT count(*) FROM position_snapshots) AS rows
    UNION ALL SELECT 2, 'valid_documents', (SELECT count(*) FROM docs)
    UNION ALL SELECT 3, 'vehicle_entries', (SELECT coalesce(sum(coalesce(len(b.vs), 0)), 0) FROM blocks)
    UNION ALL SELECT 4, 'service_rows', (SELECT coalesce(sum(coalesce(len(b.vs), 0)), 0) FROM service_blocks)
    UNION ALL SELECT 5, 'unique_rows', (SELECT count(*) FROM positions)
)
SELECT CAST(step AS INTEGER) AS step, stage, CAST(rows AS BIGINT) AS rows,
       CAST(rows - lag(rows) OVER (ORDER BY step) AS BIGINT) AS change
FROM stages"""

LINE_SIGN_CONFLICTS_SQL = _with(POSITIONS_TABLE) + """,
known AS (SELECT line_id, sign FROM positions WHERE line_id IS NOT NULL AND sign IS NOT NULL),
conflicts AS (
    SELECT 'line_id' AS kind, CAST(line_id AS VARCHAR) AS key, list_sort(list(DISTINCT sign)) AS counterparts
    FROM known GROUP BY line_id HAVING count(DISTINCT sign) >= 2
    UNION ALL
    SELECT 'sign', sign, list_sort(list(DISTINCT CAST(line_id AS VARCHAR)))
    FROM known GROUP BY sign HAVING count(DISTINCT line_id) >= 2
)
SELECT kind, key, counterparts, CAST(len(counterparts) AS INTEGER) AS counterpart_count FROM conflicts"""

CATALOG_HEAD_SQL = _with(CATALOG_TABLE) + """,
snapshot AS (
    SELECT * FROM catalog WHERE fetch_date = (SELECT max(fetch_date) FROM catalog)
    QUALIFY row_number() OVER (PARTITION BY cl, lt, sl ORDER BY fetched_at DESC, tl DESC NULLS LAST,
        tp DESC NULLS LAST, ts DESC NULLS LAST, search_term DESC NULLS LAST) = 1
)
SELECT CAST(row_number() OVER (ORDER BY fetch_date DESC NULLS LAST, cl NULLS LAST, lt NULLS LAST, sl NULLS LAST)
            AS INTEGER) AS rank,
       cl AS line_id, lt AS line_code, sl AS direction, tl AS line_type, tp AS origin, ts AS destination,
       fetch_date AS dt
FROM snapshot ORDER BY rank LIMIT 10"""

LINE_CATALOG_CHANGES_SQL = _with(CATALOG_TABLE) + """,
days AS (SELECT DISTINCT ref_date FROM all_lines WHERE ref_date IS NOT NULL ORDER BY ref_date DESC LIMIT 2),
d AS (SELECT * FROM all_lines WHERE line_id IS NOT NULL AND ref_date = (SELECT max(ref_date) FROM days)),
p AS (SELECT * FROM all_lines WHERE line_id IS NOT NULL AND (SELECT count(*) FROM days) = 2
                                AND ref_date = (SELECT min(ref_date) FROM days))
SELECT coalesce(d.line_id, p.line_id) AS line_id,
       CASE WHEN p.line_id IS NULL THEN 'added' WHEN d.line_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN d.line_id IS NULL THEN p.sign ELSE d.sign END AS sign,
       CASE WHEN d.line_id IS NULL THEN p.main_terminal ELSE d.main_terminal END AS main_terminal,
       CASE WHEN d.line_id IS NULL THEN p.secondary_terminal ELSE d.secondary_terminal END AS secondary_terminal
FROM d FULL OUTER JOIN p ON d.line_id = p.line_id
WHERE p.line_id IS NULL OR d.line_id IS NULL OR d.circular IS DISTINCT FROM p.circular
   OR d.sign IS DISTINCT FROM p.sign OR d.direction IS DISTINCT FROM p.direction
   OR d.main_terminal IS DISTINCT FROM p.main_terminal OR d.secondary_terminal IS DISTINCT FROM p.secondary_terminal"""


def _archive_counts(dataset: str, table: str, dated_by: str) -> str:
    day = _utc_date(dated_by)
    return (f"SELECT '{dataset}' AS dataset, CAST(year({day}) AS INTEGER) AS year, "
            f"CAST(month({day}) AS INTEGER) AS month, CAST(day({day}) AS INTEGER) AS day, "
            f"count(*) AS documents FROM {table} GROUP BY ALL")


RAW_ARCHIVE_LAND_SQL = " UNION ALL ".join([
    _archive_counts("posicao", "position_snapshots", "captured_at"),
    _archive_counts("linhas", "line_catalog", "fetched_at"),
    _archive_counts("paradas", "line_stop_lists", "fetched_at"),
])

TIMETABLE_SILVER_LOAD_SQL = """
SELECT 'routes' AS table_name, count(*) AS row_count FROM gtfs_routes WHERE route_type = 3
UNION ALL SELECT 'stops', count(*) FROM gtfs_stops
UNION ALL SELECT 'trips', count(DISTINCT trip_id) + max(CASE WHEN trip_id IS NULL THEN 1 ELSE 0 END) FROM gtfs_trips
UNION ALL SELECT 'stop_times', count(*) FROM gtfs_stop_times
UNION ALL SELECT 'shapes', count(*) FROM gtfs_shapes"""

GOLD_PUBLISH_SQL = _with(*_GOLD, TIMETABLE_TABLES, LINE_STOPS_TABLE, DIM_STOP_TABLE) + """
SELECT 'dim_line' AS table_name, (SELECT count(*) FROM dim_line) AS row_count
UNION ALL SELECT 'dim_stop', (SELECT count(*) FROM dim_stop)
UNION ALL SELECT 'fact_position', (SELECT count(*) FROM fact)"""

LATEST_SNAPSHOT_READ_SQL = f"""
SELECT file_path, {_utc('captured_at')} AS captured_at, {_utc('landed_at')} AS landed_at, hr, l
FROM position_snapshots
ORDER BY position_snapshots.landed_at DESC, file_path DESC LIMIT 1"""

RAW_DAY_READ_SQL = f"""
SELECT file_path, {_utc('captured_at')} AS captured_at, {_utc('landed_at')} AS landed_at, hr, l
FROM position_snapshots
WHERE {_utc_date('position_snapshots.captured_at')} = {REPORT_DAY}"""

REFERENCE_SQL.update({
    "position_row_reconciliation": POSITION_ROW_RECONCILIATION_SQL,
    "line_sign_conflicts": LINE_SIGN_CONFLICTS_SQL,
    "catalog_head": CATALOG_HEAD_SQL,
    "line_catalog_changes": LINE_CATALOG_CHANGES_SQL,
    "raw_archive_land": RAW_ARCHIVE_LAND_SQL,
    "timetable_silver_load": TIMETABLE_SILVER_LOAD_SQL,
    "gold_publish": GOLD_PUBLISH_SQL,
    "latest_snapshot_read": LATEST_SNAPSHOT_READ_SQL,
    "raw_day_read": RAW_DAY_READ_SQL,
    "last_position_stream": LAST_POSITION_SQL,
    "partition_read": _with(POSITIONS_TABLE) + f"SELECT * FROM positions WHERE ref_date = {REPORT_DAY}",
    "fallback_read": FACT_POSITION_LOAD_SQL,
    "fact_stream_load": FACT_POSITION_LOAD_SQL,
    "position_stream_load": POSITIONS_SILVER_LOAD_SQL,
    "archive_replay": POSITIONS_SILVER_LOAD_SQL,
})

LINE_DIRECTION_PAIRS_SQL = _with(CATALOG_TABLE) + """,
known AS (SELECT * FROM lines WHERE sign IS NOT NULL AND direction IN (1, 2))
SELECT line_id, direction, sign FROM known k
WHERE NOT EXISTS (SELECT 1 FROM known o WHERE o.sign = k.sign AND o.direction = 3 - k.direction)"""

REFERENCE_SQL["line_direction_pairs"] = LINE_DIRECTION_PAIRS_SQL

LINE_SNAPSHOT_SQL = _with(CATALOG_TABLE) + """
SELECT cl AS line_id, lt AS line_code, sl AS direction, tl AS line_type, tp AS origin, ts AS destination,
       fetch_date AS dt
FROM catalog WHERE fetch_date = (SELECT max(fetch_date) FROM catalog)
QUALIFY row_number() OVER (PARTITION BY cl, lt, sl ORDER BY fetched_at DESC, tl DESC NULLS LAST,
    tp DESC NULLS LAST, ts DESC NULLS LAST, search_term DESC NULLS LAST) = 1"""

REFERENCE_SQL["line_snapshot"] = LINE_SNAPSHOT_SQL

REJECTED_POSITIONS_SQL = """
WITH blocks AS (
    SELECT file_path, landed_at, captured_at, hr, unnest(l) AS b, generate_subscripts(l, 1) - 1 AS block
    FROM position_snapshots WHERE hr IS NOT NULL AND l IS NOT NULL
),
entries AS (
    SELECT *, unnest(b.vs) AS v, generate_subscripts(b.vs, 1) - 1 AS entry,
           CASE WHEN b.cl IS NULL OR b.cl < 1000 THEN 'line_code'
                WHEN b.c IS NULL OR regexp_matches(b.c, 'GUIN|TEST|TST') THEN 'sign' END AS refused,
           CASE WHEN regexp_full_match(hr, '[0-9]{2}:[0-9]{2}')
                THEN try_strptime(strftime(timezone('UTC', captured_at), '%Y-%m-%d') || ' ' || hr, '%Y-%m-%d %H:%M')
                WHEN regexp_full_match(hr, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(replace(hr, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS snapshot_at
    FROM blocks
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY refused IS NULL, v.p, snapshot_at
                                 ORDER BY landed_at, file_path, block, entry) AS place
    FROM entries
)
SELECT file_path, CAST(block AS INTEGER) AS block, CAST(entry AS INTEGER) AS entry, b.c AS sign, b.cl AS line_id,
       v.p AS vehicle_id, coalesce(refused, 'repeated') AS reason
FROM placed WHERE refused IS NOT NULL OR place > 1
UNION ALL SELECT file_path, NULL, NULL, NULL, NULL, NULL, 'document' FROM position_snapshots WHERE hr IS NULL OR l IS NULL"""

REFERENCE_SQL["rejected_positions"] = REJECTED_POSITIONS_SQL

# Jobs whose tables carry the run time; their statements omit it.
RUN_TIME_JOBS = {"positions_silver_load", "fact_position_load", "lines_silver_load", "lines_history_load",
                 "line_stops_silver_load", "dim_line_build", "dim_stop_build", "partition_read", "fallback_read",
                 "fact_stream_load", "position_stream_load", "line_snapshot", "archive_replay"}
RUN_TIME_COLUMNS = {"ingested_at", "built_at"}
