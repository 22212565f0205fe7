import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlake.operators.aggregates import nest_line_stops
from fleetlake.operators.columns import conform, derive_dates, round_coordinates, stamp, strip_accent_columns
from fleetlake.operators.flatten import flatten_line_stops


def test_conform_selects_struct_fields(spark):
    df = spark.createDataFrame([((1000, "1000-10"), 7)], "b struct<cl:int,c:string>, x int")
    out = conform(df, {"sign": "b.c", "line_id": "b.cl"})
    assert out.columns == ["sign", "line_id"] and tuple(out.first()) == ("1000-10", 1000)


def test_stamp_and_dates(spark):
    at = dt.datetime(2024, 1, 2, 1, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(at,)], "reported_at timestamp")
    row = derive_dates(stamp(df, at), {"gps_date": "reported_at"}).first()
    assert str(row.ref_date) == "2024-01-02" and str(row.gps_date) == "2024-01-02"


def test_strip_and_round_columns(spark):
    df = spark.createDataFrame([("PRAÇA", -23.4320245, 1.0)], "name string, latitude double, longitude double")
    row = round_coordinates(strip_accent_columns(df, ["name"])).first()
    assert (row.name, row.latitude) == ("PRACA", -23.432025)


stop = st.tuples(st.one_of(st.none(), st.integers(0, 50)), st.one_of(st.none(), st.sampled_from(["a", "b"])),
                 st.just("x"), st.just(1.0), st.just(2.0))


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(st.tuples(st.integers(1000, 1003), stop), max_size=12))
def test_flatten_undoes_nest(spark, rows):
    flat = spark.createDataFrame([(line, s[0], s[1], s[2], s[3], s[4]) for line, s in rows],
                                 "line_id int, stop_id int, stop_name string, address string, "
                                 "latitude double, longitude double")
    lines = spark.createDataFrame([(c,) for c in range(1000, 1005)], "line_id int")
    nested = nest_line_stops(lines, flat)
    assert nested.count() == 5
    back = flatten_line_stops(nested).select(F.col("route_id").cast("int"), "stop.*")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        ((line, *s) for line, s in rows), key=repr)
