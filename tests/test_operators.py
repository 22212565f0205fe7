from pyspark.sql import functions as F

from fleetlake.operators.dedupe import dedupe, distinct_values
from fleetlake.operators.filters import exclude_rail, lines_with_stops, numeric_stop_ids, regular_service, served_stops
from fleetlake.operators.flatten import flatten_stop_map
from fleetlake.operators.ranking import ordered_head, sample_per_group


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters(spark):
    signs = spark.createDataFrame([("1000-10", 1000), ("GUIN-10", 1001), ("guin-12", 1002), ("1000-10", 999),
                                   (None, 1003), ("TSTX-10", 1004), ("METRÔ L1", 1005)], "sign string, line_id int")
    assert [r.line_id for r in regular_service(signs).collect()] == [1000, 1002, 1005]
    assert [r.line_id for r in exclude_rail(signs).collect()] == [1000, 1001, 1002, 999, 1004]
    stops = spark.createDataFrame([(1, 0), (2, 3), (3, None)], "stop_id int, line_count int")
    assert [r.stop_id for r in served_stops(stops).collect()] == [2]
    ids = spark.createDataFrame([(5,), (-5,), (None,)], "stop_id int")
    assert [r.stop_id for r in numeric_stop_ids(ids).collect()] == [5]
    lists = spark.createDataFrame([(1, [(1, "a", None, None, None)]), (2, []), (3, None)],
                                  "route_id bigint, stops array<struct<cp:bigint,np:string,ed:string,py:double,px:double>>")
    assert [r.route_id for r in lines_with_stops(lists).collect()] == [1]


def test_dedupe_without_order_is_repeatable(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, None), (None, "z"), (None, "y")], "k int, v string")
    got = sorted((tuple(r) for r in dedupe(df, ["k"]).collect()), key=repr)
    assert got == sorted([(1, "a"), (None, "y")], key=repr)
    assert distinct_values(df, ["k"]).count() == 2


def test_flatten_stop_map(spark):
    docs = spark.createDataFrame(
        [({"1000": [(5, "X", "Y", 1.0, 2.0)], "x1": [(6, None, None, None, None)], "1002": []},)],
        "stop_map map<string,array<struct<cp:bigint,np:string,ed:string,py:double,px:double>>>")
    rows = sorted((r.line_code, r.line_id, r.stop.cp) for r in flatten_stop_map(docs).collect())
    assert rows == [("1000", 1000, 5), ("x1", None, 6)]


def test_ordered_head_and_sample(spark):
    df = spark.createDataFrame([(r, i, f"s{i}") for r in ("A", "B") for i in range(5)] + [("C", 9, "s9")],
                               "region string, line_id int, sign string")
    head = ordered_head(df, [F.col("region").desc(), F.col("line_id").asc()], 3).collect()
    assert [(r["rank"], r.region, r.line_id) for r in head] == [(1, "C", 9), (2, "B", 0), (3, "B", 1)]
    sample = sample_per_group(df, "region", "line_id", n=3, seed="42").collect()
    per_region = {}
    for r in sample:
        per_region.setdefault(r.region, []).append(r.pick)
    assert {k: sorted(v) for k, v in per_region.items()} == {"A": [1, 2, 3], "B": [1, 2, 3], "C": [1]}
    again = sample_per_group(df, "region", "line_id", n=3, seed="42").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, sample))
