"""Load jobs: build the silver and gold tables and store them.

Each ``load_*`` function writes one table to a given path and returns nothing
but what it measured; the ``*_load`` / ``*_build`` jobs run a load into a fresh
folder of the shared work folder and return the stored table, read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetlake import schemas
from fleetlake.functions.times import utc_date
from fleetlake.jobs.common import catalog_day, given, run_together, stop_lists_day, utc_day_range
from fleetlake.operators.aggregates import corridor_share
from fleetlake.operators.quality import snapshot_changes
from fleetlake.operators.ranking import ordered_head
from fleetlake.plans import gold, silver
from fleetlake.session import new_run_dir
from fleetlake.sinks.writers import insert_missing, replace_table, write_snapshot
from fleetlake.sources.feeds import read_schedule
from fleetlake.sources.tables import path_exists, read_partition, read_table

log = logging.getLogger("fleetlake.loads")

TIMETABLE = {
    "routes": ("gtfs_routes", silver.routes),
    "stops": ("gtfs_stops", silver.stops),
    "trips": ("gtfs_trips", silver.trips),
    "stop_times": ("gtfs_stop_times", silver.stop_times),
    "shapes": ("gtfs_shapes", silver.shapes),
}


def read_back(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A stored table read with its declared schema, columns in their declared order."""
    schema = schemas.STORED[table]
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_table(spark, path, schema=schema).select(*schema.fieldNames())


def stored(spark: SparkSession, path: str, table: str) -> DataFrame:
    return read_table(spark, path, schema=schemas.STORED[table])


# ---------------------------------------------------------------- loads

def load_positions(snapshots: DataFrame, path: str, as_of: dt.datetime | None = None) -> None:
    """Appends the clean positions of ``snapshots`` whose (vehicle, snapshot) key the table lacks.

    The first run creates the table, partitioned by ``ref_date``. The target is
    bounded by the batch's snapshot-time range, never by ``ref_date``: a key's
    GPS date can differ between copies.
    """
    batch = silver.positions(snapshots, as_of)
    bounds = silver.snapshot_time_range(snapshots) if path_exists(snapshots.sparkSession, path) else None
    insert_missing(batch, path, schemas.SNAPSHOT_KEY, ["ref_date"], dedupe_batch=False, bound_by="snapshot_at",
                   bounds=bounds)


def load_lines(catalog_hits: DataFrame, path: str, as_of: dt.datetime | None = None,
               keep_history: bool = False) -> None:
    """Writes clean lines partitioned by ``ref_date``.

    Without history the whole table is replaced by the days in ``catalog_hits``;
    with history only those days' partitions are replaced.
    """
    write_snapshot(silver.lines(catalog_hits, as_of), path, ["ref_date"], keep_history=keep_history)


def load_line_stops(records: DataFrame, day: dt.date, path: str, as_of: dt.datetime | None = None) -> dict:
    """Replaces the line-stops table with the day's stop entries; returns rows read and stop rows written."""
    read_obs, written_obs = Observation("stop_lists_read"), Observation("line_stops_written")
    observed = records.observe(read_obs, F.count(F.lit(1)).alias("rows_read"))
    rows = silver.line_stops(observed, day, as_of).observe(written_obs, F.count(F.lit(1)).alias("rows_written"))
    replace_table(rows, path, partition_by=["ref_date"])
    measured = {**read_obs.get, **written_obs.get}
    log.info("line stops %s: %s stop lists read, %s stop rows written", day, measured.get("rows_read"),
             measured.get("rows_written"))
    return measured


def load_timetable(spark: SparkSession, tables_dir: str | None, root: str, files: int | None = None,
                   only: tuple[str, ...] | None = None, gtfs_dir: str | None = None) -> dict[str, str]:
    """Replaces the silver timetable tables (all five, or ``only`` these) under ``root``; returns their paths.

    Reads the raw ``gtfs_*`` tables of ``tables_dir``, or with ``gtfs_dir`` the GTFS
    ``.txt`` files as published (``routes.txt``, ``stops.txt``, ...), columns bound by name.
    """
    paths = {name: f"{root}/{name}" for name in TIMETABLE if only is None or name in only}

    def raw(name: str) -> DataFrame:
        if gtfs_dir is not None:
            return read_schedule(spark, f"{gtfs_dir.rstrip('/')}/{name}.txt", name)
        return given(spark, tables_dir, TIMETABLE[name][0])

    def load(name: str):
        build = TIMETABLE[name][1]
        return lambda: replace_table(build(raw(name)), paths[name], files=files)

    run_together(*[load(name) for name in paths])
    return paths


def load_dim_line(spark: SparkSession, lines_path: str, routes_path: str, day: dt.date, path: str,
                  as_of: dt.datetime | None = None) -> None:
    """Replaces the line dimension from one day's partition of the lines table and the routes table."""
    lines = read_partition(spark, lines_path, "ref_date", day, schema=schemas.STORED["lines"])
    replace_table(gold.dim_line(lines, stored(spark, routes_path, "routes"), as_of), path)


def load_dim_stop(spark: SparkSession, timetable: dict[str, str], line_stops_path: str, path: str,
                  as_of: dt.datetime | None = None) -> DataFrame:
    """Replaces the stop dimension; returns its stop count, corridor stops and their percentage."""
    dim = gold.dim_stop(stored(spark, timetable["stops"], "stops"), stored(spark, timetable["stop_times"], "stop_times"),
                        stored(spark, timetable["trips"], "trips"), stored(spark, line_stops_path, "line_stops"), as_of)
    replace_table(dim, path)
    share = corridor_share(stored(spark, path, "dim_stop"))
    row = share.first()
    log.info("stop dimension: %s stops, %s on corridors (%s%%)", row.stops, row.corridor_stops, row.corridor_pct)
    return share


def load_fact(spark: SparkSession, positions_path: str, dim_line_path: str, path: str,
              as_of: dt.datetime | None = None) -> None:
    """Inserts positions on known lines whose (vehicle, snapshot) key the fact table lacks.

    Reads all of the positions table, so a line added to the dimension later gets
    its older positions on the next run. Existing facts never change. The batch
    spans all history, so the target is not range-bounded (a bound would prune
    nothing and cost a scan); the fact stream bounds each micro-batch instead.
    """
    positions = stored(spark, positions_path, "positions")
    fact = gold.fact_position(positions, stored(spark, dim_line_path, "dim_line"), as_of)
    insert_missing(fact, path, schemas.SNAPSHOT_KEY, ["ref_date"], dedupe_batch=False)


# ---------------------------------------------------------------- jobs over a raw tables folder

def positions_silver_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Loads every landed position poll into the append-only positions table; returns the table."""
    target = target or new_run_dir(spark, "positions")
    load_positions(given(spark, tables_dir, "position_snapshots"), target)
    return read_back(spark, target, "positions")


def rejected_positions(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Replaces the quarantine table: every poll and vehicle entry the position load leaves out, with the reason."""
    target = target or new_run_dir(spark, "rejected_positions")
    replace_table(silver.rejected_positions(given(spark, tables_dir, "position_snapshots")), target, partition_by=["reason"])
    return read_back(spark, target, "rejected_positions")


def lines_silver_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Daily catalogue load of the latest fetch day, replacing the lines table; returns the table."""
    target = target or new_run_dir(spark, "lines")
    hits, _ = catalog_day(spark, tables_dir)
    load_lines(hits, target)
    return read_back(spark, target, "lines")


def lines_history_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Catalogue load of every fetch day, each replacing only its own ``ref_date`` partition."""
    target = target or new_run_dir(spark, "lines_history")
    load_lines(given(spark, tables_dir, "line_catalog"), target, keep_history=True)
    return read_back(spark, target, "lines")


def line_stops_silver_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Daily stops-per-line load of the latest fetch day, replacing the table; returns the table."""
    target = target or new_run_dir(spark, "line_stops")
    records, day = stop_lists_day(spark, tables_dir)
    load_line_stops(records, day, target)
    return read_back(spark, target, "line_stops")


def timetable_silver_load(spark: SparkSession, tables_dir: str, root: str | None = None,
                          files: int | None = None) -> DataFrame:
    """Weekly timetable load of the five silver tables; returns (table_name, row_count) as stored."""
    root = root or new_run_dir(spark, "timetable")
    paths = load_timetable(spark, tables_dir, root, files)
    counts = [stored(spark, path, name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name, path in paths.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _timetable_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    raw_name, build = TIMETABLE[name]
    target = new_run_dir(spark, name)
    replace_table(build(given(spark, tables_dir, raw_name)), target)
    return read_back(spark, target, name)


def routes_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces the routes table: bus routes with normalised names and terminals."""
    return _timetable_table(spark, tables_dir, "routes")


def stops_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces the stops table: normalised names and coordinates."""
    return _timetable_table(spark, tables_dir, "stops")


def trips_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces the trips table: one row per trip id."""
    return _timetable_table(spark, tables_dir, "trips")


def stop_times_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces the stop times table: renamed columns, values unchanged."""
    return _timetable_table(spark, tables_dir, "stop_times")


def shapes_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces the shapes table: points with distances rounded to centimetres."""
    return _timetable_table(spark, tables_dir, "shapes")


def build_warehouse(spark: SparkSession, tables_dir: str, root: str, as_of: dt.datetime | None = None,
                    with_stops: bool = True) -> dict[str, str]:
    """Runs every load once into ``root``: silver tables, then the three gold tables. Returns their paths.

    Independent loads of one layer run together; each layer waits for the one it reads.
    """
    timetable = TIMETABLE if with_stops else {"routes": TIMETABLE["routes"]}
    paths = {name: f"{root}/{name}" for name in ("positions", "lines", "line_stops", "dim_line", "dim_stop",
                                                 "fact_position", *timetable)}
    hits, day = catalog_day(spark, tables_dir)
    records, stops_day = stop_lists_day(spark, tables_dir)
    silver_loads = [
        lambda: load_positions(given(spark, tables_dir, "position_snapshots"), paths["positions"], as_of),
        lambda: load_lines(hits, paths["lines"], as_of),
        *[lambda name=name: load_timetable(spark, tables_dir, root, only=(name,)) for name in timetable],
    ]
    if with_stops:
        silver_loads.append(lambda: load_line_stops(records, stops_day, paths["line_stops"], as_of))
    run_together(*silver_loads)
    gold_loads = [lambda: load_dim_line(spark, paths["lines"], paths["routes"], day, paths["dim_line"], as_of)]
    if with_stops:
        gold_loads.append(lambda: load_dim_stop(spark, paths, paths["line_stops"], paths["dim_stop"], as_of))
    run_together(*gold_loads)
    load_fact(spark, paths["positions"], paths["dim_line"], paths["fact_position"], as_of)
    return paths


def dim_line_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the line dimension from the stored lines (one day's partition) and routes tables."""
    root = new_run_dir(spark, "dim_line")
    hits, day = catalog_day(spark, tables_dir)
    run_together(lambda: load_lines(hits, f"{root}/lines"),
                 lambda: load_timetable(spark, tables_dir, root, only=("routes",)))
    load_dim_line(spark, f"{root}/lines", f"{root}/routes", day, f"{root}/dim_line")
    return read_back(spark, f"{root}/dim_line", "dim_line")


def dim_stop_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the stop dimension from the stored timetable and line-stops tables."""
    root = new_run_dir(spark, "dim_stop")
    records, day = stop_lists_day(spark, tables_dir)
    paths = {name: f"{root}/{name}" for name in ("stops", "stop_times", "trips")}
    run_together(*[lambda name=name: load_timetable(spark, tables_dir, root, only=(name,)) for name in paths],
                 lambda: load_line_stops(records, day, f"{root}/line_stops"))
    load_dim_stop(spark, paths, f"{root}/line_stops", f"{root}/dim_stop")
    return read_back(spark, f"{root}/dim_stop", "dim_stop")


def fact_position_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads positions on known lines into the fact table (one run on an empty table); returns it."""
    root = new_run_dir(spark, "fact")
    paths = build_warehouse(spark, tables_dir, root, with_stops=False)
    return read_back(spark, paths["fact_position"], "fact_position")


def line_snapshot(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Daily raw line snapshot, written partitioned by ``dt`` replacing only that day, then read back."""
    target = target or new_run_dir(spark, "line_snapshot")
    hits, day = catalog_day(spark, tables_dir)
    write_snapshot(silver.line_snapshot(hits, day), target, ["dt"], keep_history=True)
    return (read_partition(spark, target, "dt", day, schema=schemas.STORED["line_snapshot"])
            .select(*schemas.LINE_SNAPSHOT)
            .orderBy(F.col("dt").desc(), F.col("line_id").asc_nulls_last()))


def catalog_head(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """First rows of the stored line snapshot under the (dt desc, line_id, line_code, direction) sort."""
    snapshot = line_snapshot(spark, tables_dir)
    order = [F.col("dt").desc_nulls_last(), F.col("line_id").asc_nulls_last(),
             F.col("line_code").asc_nulls_last(), F.col("direction").asc_nulls_last()]
    head = ordered_head(snapshot, order, n)
    return head.select(F.col("rank").cast("int"), "line_id", "line_code", "direction", "line_type", "origin",
                       "destination", "dt")


def catalog_fetch_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One merged catalogue record per (fetch day, line code): the later search wins."""
    return silver.catalog_fetch_merge(given(spark, tables_dir, "line_catalog"))


def line_catalog_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines added, removed or changed between the two latest stored daily catalogue snapshots."""
    catalog = given(spark, tables_dir, "line_catalog")
    day = utc_date("fetched_at")
    days = [r[0] for r in catalog.select(day.alias("day")).where("day is not null").distinct().orderBy(F.desc("day")).limit(2).collect()]
    # Only the two days that are compared are read and stored.
    recent = catalog.where(F.col("fetched_at") >= F.lit(utc_day_range(days[-1])[0])) if days else catalog
    target = new_run_dir(spark, "recent_lines")
    load_lines(recent, target, keep_history=True)
    return snapshot_changes(read_back(spark, target, "lines"), "ref_date", "line_id",
                            ["circular", "sign", "direction", "main_terminal", "secondary_terminal"],
                            ["sign", "main_terminal", "secondary_terminal"])

