"""Storage jobs: raw archive landing, partition reads, format fallback and gold publishing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import schemas
from fleetlake.jobs.common import given, report_day
from fleetlake.jobs.loads import build_warehouse, load_positions, read_back
from fleetlake.session import new_run_dir
from fleetlake.sinks.writers import ARCHIVE_PARTITIONS, land_raw, publish_tables
from fleetlake.sources.feeds import read_archived_polls
from fleetlake.sources.tables import path_exists, read_partition, read_with_fallback

# Where and when a poll document landed; its cleaning depends on all three.
POLL_LANDING = ["file_path", "captured_at", "landed_at"]
# Feed datasets of the raw archive: source table, payload fields, the time that dates a document.
ARCHIVE_FEEDS = {
    "posicao": ("position_snapshots", ["hr", "l"], "captured_at"),
    "linhas": ("line_catalog", ["cl", "lc", "lt", "sl", "tl", "tp", "ts"], "fetched_at"),
    "paradas": ("line_stop_lists", ["route_id", "stops"], "fetched_at"),
}

ARCHIVE_POLLS = ("posicao", ["hr", "l"], "captured_at")


def land_archive(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Archives every raw feed row as a JSON document under dataset and UTC date folders."""
    for dataset, (table, payload, dated_by) in ARCHIVE_FEEDS.items():
        land_raw(given(spark, tables_dir, table), root, dataset, payload, dated_by,
                 POLL_LANDING if dataset == "posicao" else ())


def raw_archive_land(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Lands the raw feeds in the archive; returns documents per (dataset, year, month, day) as read back."""
    root = root or new_run_dir(spark, "raw_archive")
    land_archive(spark, tables_dir, root)
    empty = spark.createDataFrame([], "dataset string, year int, month int, day int, documents bigint")
    if not path_exists(spark, root):
        return empty
    archive = spark.read.text(root)
    if "dataset" not in archive.columns:
        return empty
    return (archive.groupBy(*ARCHIVE_PARTITIONS).agg(F.count(F.lit(1)).alias("documents"))
            .select(F.col("dataset").cast("string"), F.col("year").cast("int"), F.col("month").cast("int"),
                    F.col("day").cast("int"), "documents"))


def archive_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives the position polls, then rebuilds the positions table from the archive alone; returns the table."""
    root = new_run_dir(spark, "replay")
    land_raw(given(spark, tables_dir, "position_snapshots"), f"{root}/archive", *ARCHIVE_POLLS, POLL_LANDING)
    load_positions(read_archived_polls(spark, f"{root}/archive"), f"{root}/positions")
    return read_back(spark, f"{root}/positions", "positions")


def partition_read(spark: SparkSession, tables_dir: str, day: dt.date | str | None = None) -> DataFrame:
    """One ``ref_date`` partition of the stored positions table."""
    target = new_run_dir(spark, "positions")
    load_positions(given(spark, tables_dir, "position_snapshots"), target)
    return (read_partition(spark, target, "ref_date", report_day(day), schema=schemas.STORED["positions"])
            .select(*schemas.POSITIONS))


def fallback_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact table read by format, falling back to plain Parquet where that is safe."""
    root = new_run_dir(spark, "fallback")
    paths = build_warehouse(spark, tables_dir, root, with_stops=False)
    return (read_with_fallback(spark, paths["fact_position"], schema=schemas.STORED["fact_position"])
            .select(*schemas.FACT_POSITION))


def gold_publish(spark: SparkSession, tables_dir: str, namespace: str = "gold", copy: bool = True) -> DataFrame:
    """Builds the warehouse and publishes its three gold tables under one SQL namespace.

    ``copy=False`` publishes external tables over the stored files instead of copies.
    """
    root = new_run_dir(spark, "warehouse")
    paths = build_warehouse(spark, tables_dir, root)
    gold_tables = {"dim_line": paths["dim_line"], "dim_stop": paths["dim_stop"],
                   "fact_position": paths["fact_position"]}
    return publish_tables(spark, gold_tables, namespace, f"{root}/catalog/{namespace}.db", copy=copy,
                          schemas={name: schemas.STORED[name] for name in gold_tables},
                          partition_by={"fact_position": ["ref_date"]})

