"""Reruns of the loads: replays add nothing, dimension changes backfill, history keeps other days."""

import datetime as dt
import os

from datasets import tables
from pyspark.sql import functions as F

from fleetlake import schemas
from fleetlake.jobs.common import Pipeline, given
from fleetlake.jobs.loads import load_fact, load_lines, load_positions, read_back
from fleetlake.sinks.writers import replace_table
from fleetlake.sources.tables import read_table


def test_position_load_rerun_adds_nothing(spark, workdir):
    raw = given(spark, tables("odd"), "position_snapshots")
    path = os.path.join(workdir, "positions")
    load_positions(raw, path)
    first = read_table(spark, path).count()
    load_positions(raw, path)
    assert read_table(spark, path).count() == first > 0


def test_fact_rerun_after_dimension_change_backfills(spark, workdir):
    p = Pipeline(spark, tables("sf0.01"))
    positions, dim_path, fact = (os.path.join(workdir, d) for d in ("positions", "dim_line", "fact"))
    load_positions(p.raw("position_snapshots"), positions)
    dim = p.dim_line
    held_back = dim.where(F.col("line_id").isNotNull()).agg(F.min("line_id")).first()[0]
    replace_table(dim.where(F.col("line_id") != held_back), dim_path)
    load_fact(spark, positions, dim_path, fact)
    before = read_back(spark, fact, "fact_position").select("vehicle_id", "snapshot_at", "built_at").collect()
    assert before

    replace_table(dim, dim_path)
    load_fact(spark, positions, dim_path, fact)
    after = read_back(spark, fact, "fact_position")
    added = after.where(F.col("line_id") == held_back).count()
    expected = read_table(spark, positions).where(F.col("line_id") == held_back).count()
    assert added == expected > 0
    kept = {(r.vehicle_id, r.snapshot_at): r.built_at for r in before}
    again = {(r.vehicle_id, r.snapshot_at): r.built_at
             for r in after.select("vehicle_id", "snapshot_at", "built_at").collect() if (r.vehicle_id, r.snapshot_at) in kept}
    assert again == kept
    assert after.count() == len(kept) + added


def test_history_rerun_replaces_one_day(spark, workdir):
    catalog = given(spark, tables("sf0.01"), "line_catalog")
    path = os.path.join(workdir, "lines")
    load_lines(catalog, path, keep_history=True)
    days = sorted({r.ref_date for r in read_table(spark, path).select("ref_date").collect()})
    assert len(days) >= 2
    last = days[-1]
    start = dt.datetime.combine(last, dt.time(), tzinfo=dt.timezone.utc)
    one_day = catalog.where(F.col("fetched_at") >= F.lit(start)).where(F.col("cl") == 1000)
    load_lines(one_day, path, keep_history=True)
    stored = read_back(spark, path, "lines")
    assert stored.where(F.col("ref_date") == F.lit(last)).select("line_id").distinct().collect() == [(1000,)]
    for day in days[:-1]:
        assert stored.where(F.col("ref_date") == F.lit(day)).count() > 1
    assert schemas.LINES == stored.columns
