"""Shared pieces of the packaged jobs: the given raw tables, fetch days and the in-memory pipeline.

A job takes ``(spark, tables_dir)``: the folder holding the raw feeds as
``{name}.parquet`` tables (position_snapshots, line_catalog, line_stop_lists and
the gtfs_* files). Load jobs write their tables under a fresh folder of the
shared work folder and return what they wrote, read back; report jobs build the
gold tables they need as one lazy plan and let Spark run it once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import config, schemas
from fleetlake.functions.times import utc_date
from fleetlake.plans import gold, silver
from fleetlake.sources.tables import read_given_table, read_table


def run_together(*actions: Callable[[], object]) -> list:
    """Runs independent Spark actions from separate threads so their jobs share the executors.

    Small loads (a routes table next to a stop-times table) otherwise leave most
    cores idle one after another. Results come back in order; the first error is raised.
    """
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]


def given(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_given_table(spark, tables_dir, name)


def report_day(day: dt.date | str | None) -> dt.date:
    return dt.date.fromisoformat(str(day or config.REPORT_DAY))


def latest_fetch_day(df: DataFrame, column: str = "fetched_at") -> dt.date | None:
    """The latest UTC date of ``column`` (one scalar aggregate)."""
    return df.agg(F.max(utc_date(column))).first()[0]


def utc_day_range(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def on_utc_day(df: DataFrame, day: dt.date | None, column: str = "fetched_at") -> DataFrame:
    """Rows whose ``column`` falls on ``day`` in UTC, as a range the Parquet scan can push down.

    No day (an empty feed) selects nothing.
    """
    if day is None:
        return df.where(F.lit(False))
    start, end = utc_day_range(day)
    return df.where((F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end)))


def catalog_day(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> tuple[DataFrame, dt.date]:
    """The line catalogue hits of one fetch day (the latest by default) and that day."""
    catalog = given(spark, tables_dir, "line_catalog")
    day = day or latest_fetch_day(catalog)
    return on_utc_day(catalog, day), day


def stop_lists_day(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> tuple[DataFrame, dt.date]:
    """The stop-list records of one fetch day (the latest by default) and that day."""
    records = given(spark, tables_dir, "line_stop_lists")
    day = day or latest_fetch_day(records)
    return on_utc_day(records, day), day


class Pipeline:
    """The silver and gold tables of one set of raw feeds, as lazy DataFrames.

    Each property builds its plan once; Spark runs it when a result is asked for.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                 day: dt.date | str | None = None):
        """``day`` limits positions and facts to what a report on that day needs."""
        self.spark, self.tables_dir, self.as_of, self.day = spark, tables_dir, as_of, day
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def raw(self, name: str) -> DataFrame:
        return self._memo(f"raw:{name}", lambda: given(self.spark, self.tables_dir, name))

    @property
    def positions(self) -> DataFrame:
        def build():
            snapshots = self.raw("position_snapshots")
            if self.day is None:
                return silver.positions(snapshots, self.as_of)
            return silver.positions_around(snapshots, self.day, self.as_of)
        return self._memo("positions", build)

    @property
    def lines(self) -> DataFrame:
        def build():
            hits, _ = catalog_day(self.spark, self.tables_dir)
            return silver.lines(hits, self.as_of)
        return self._memo("lines", build)

    @property
    def line_stops(self) -> DataFrame:
        def build():
            records, day = stop_lists_day(self.spark, self.tables_dir)
            return silver.line_stops(records, day, self.as_of)
        return self._memo("line_stops", build)

    @property
    def routes(self) -> DataFrame:
        return self._memo("routes", lambda: silver.routes(self.raw("gtfs_routes")))

    @property
    def stops(self) -> DataFrame:
        return self._memo("stops", lambda: silver.stops(self.raw("gtfs_stops")))

    @property
    def trips(self) -> DataFrame:
        return self._memo("trips", lambda: silver.trips(self.raw("gtfs_trips")))

    @property
    def stop_times(self) -> DataFrame:
        return self._memo("stop_times", lambda: silver.stop_times(self.raw("gtfs_stop_times")))

    @property
    def shapes(self) -> DataFrame:
        return self._memo("shapes", lambda: silver.shapes(self.raw("gtfs_shapes")))

    @property
    def dim_line(self) -> DataFrame:
        return self._memo("dim_line", lambda: gold.dim_line(self.lines, self.routes, self.as_of))

    @property
    def dim_stop(self) -> DataFrame:
        return self._memo("dim_stop", lambda: gold.dim_stop(self.stops, self.stop_times, self.trips,
                                                            self.line_stops, self.as_of))

    @property
    def fact(self) -> DataFrame:
        return self._memo("fact", lambda: gold.fact_position(self.positions, self.dim_line, self.as_of))


class Warehouse:
    """The stored silver and gold tables under one root, read with their declared schemas.

    Same table names as :class:`Pipeline`, so reports run unchanged on stored data;
    day filters on ``ref_date`` then prune the fact table to one partition folder.
    """

    TABLES = ("positions", "lines", "line_stops", "routes", "stops", "trips", "stop_times", "shapes",
              "dim_line", "dim_stop", "fact_position")

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, f"{self.root}/{name}", schema=schemas.STORED[name])

    def __getattr__(self, name: str) -> DataFrame:
        if name == "fact":
            return self.table("fact_position")
        if name in self.TABLES:
            return self.table(name)
        raise AttributeError(name)
