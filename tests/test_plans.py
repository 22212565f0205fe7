"""Physical plan checks: the position build stays native and shuffles once; dimensions are broadcast."""

import re

from datasets import tables

from fleetlake.jobs.common import Pipeline
from fleetlake.plans import silver
from fleetlake.sources.tables import read_given_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_positions_plan_is_native_with_one_shuffle(spark):
    raw = read_given_table(spark, tables("sf0.001"), "position_snapshots")
    text = plan(silver.positions(raw))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert text.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in text


def test_entries_of_a_vehicle_are_shuffled_to_one_task(spark):
    text = plan(silver.positions(read_given_table(spark, tables("sf0.001"), "position_snapshots")))
    assert re.search(r"Exchange hashpartitioning\(vehicle_id#\d+, _apart#\d+", text)


def test_scan_prunes_columns_and_pushes_day_filter(spark):
    p = Pipeline(spark, tables("sf0.001"))
    text = plan(p.lines)
    assert "PushedFilters: [IsNotNull(fetched_at), GreaterThanOrEqual(fetched_at" in text
    routes_scan = plan(p.routes)
    assert "ReadSchema: struct<route_id:string,route_long_name:string,route_type:int,route_color:string," in routes_scan


def test_fact_join_is_broadcast(spark):
    text = plan(Pipeline(spark, tables("sf0.001")).fact)
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
