import datetime as dt


from fleetlake.operators import quality
from fleetlake.operators.dedupe import merge_catalogs

STOPS = "stop_id string, stop_name string, latitude double, longitude double"
STOP_TIMES = "trip_id string, arrival_time string, departure_time string, stop_id int, stop_sequence int"
TRIPS = "trip_id string, sign string, direction int, headsign string, shape_id int, service_id string"
LINE_STOPS = ("line_id int, stop_id int, stop_name string, address string, latitude double, longitude double, "
              "ref_date date")


def test_merge_catalogs_later_wins(spark):
    schema = "cl int, tp string"
    merged = merge_catalogs(spark.createDataFrame([(1000, "OLD"), (1001, "X")], schema),
                            spark.createDataFrame([(1000, "NEW")], schema)).collect()
    assert sorted(tuple(r) for r in merged) == [(1000, "NEW"), (1001, "X")]


def test_cardinalities_count_null_once(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "v int")
    assert quality.cardinalities({"v": (df, "v")}).first().distinct_values == 2


def test_key_match_rate(spark):
    cat = spark.createDataFrame([(1,), (1,), (2,)], "stop_id int")
    tt = spark.createDataFrame([(2,), (3,)], "stop_id int")
    row = quality.key_match_rate(cat, tt).first()
    assert (row.catalogue_rows, row.catalogue_keys, row.timetable_keys, row.matching_keys, row.match_pct) == (
        3, 2, 2, 1, 50.0)
    empty = quality.key_match_rate(cat.where("false"), tt).first()
    assert empty.match_pct is None and empty.catalogue_rows == 0


def test_dependency_violations(spark):
    df = spark.createDataFrame([(1000, "1000-10"), (1000, "1000-10 "), (1001, "1001-10"), (1002, "1001-10"),
                                (1003, None)], "line_id int, sign string")
    by_code = quality.dependency_violations(df, "line_id", "sign", "line_id").collect()
    by_sign = quality.dependency_violations(df, "sign", "line_id", "sign").collect()
    assert [(r.key, r.counterparts) for r in by_code] == [("1000", ["1000-10", "1000-10 "])]
    assert [(r.key, r.counterparts, r.counterpart_count) for r in by_sign] == [("1001-10", ["1001", "1002"], 2)]


def test_corridor_share_empty_is_null(spark):
    from fleetlake.operators.aggregates import corridor_share
    empty = spark.createDataFrame([], "stop_id int, is_corridor boolean")
    row = corridor_share(empty).first()
    assert (row.stops, row.corridor_stops, row.corridor_pct) == (0, 0, None)


def test_table_column_profile_counts_every_column(spark):
    from datasets import tables

    from fleetlake.jobs.checks import table_column_profile
    from fleetlake.jobs.common import Pipeline
    folder = tables("odd")
    profile = {(r.table_name, r.column_name): r for r in table_column_profile(spark, folder).collect()}
    p = Pipeline(spark, folder)
    for name, df in {"positions": p.positions, "dim_stop": p.dim_stop, "fact_position": p.fact,
                     "trips": p.trips}.items():
        rows = df.collect()
        for field in df.schema.fields:
            got = profile[(name, field.name)]
            assert got.rows == len(rows)
            assert got.non_null == sum(r[field.name] is not None for r in rows)
            assert got.data_type == field.dataType.simpleString()


def test_table_column_profile_reads_stored_positions(spark):
    from datasets import tables

    from fleetlake.jobs.checks import table_column_profile
    plan = table_column_profile(spark, tables("odd"))._jdf.queryExecution().optimizedPlan().toString()
    assert "vehicle_pos" not in plan
