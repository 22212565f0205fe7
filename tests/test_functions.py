import datetime as dt
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlake.functions.text import line_sign, normalize_text, split_terminals, strip_accents, title_case
from fleetlake.functions.times import parse_snapshot_time, parse_utc_instant, utc_date, utc_hour
from fleetlake.functions.values import region_of, round_coordinate, round_distance, to_int_id


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x")).alias("y")).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_normalize_text(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert one_column(spark, ["São Ç ø ß 1º", None, "PRAÇA DA SÉ"], normalize_text) == [
            "sao c ø ß 1º", None, "praca da se"]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_strip_accents_keeps_case(spark):
    assert one_column(spark, ["PRAÇA DA SÉ 1º", "ø ß"], strip_accents) == ["PRACA DA SE 1º", "ø ß"]


def _nfd_strip(text):
    return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")


latin = st.text(alphabet=st.characters(min_codepoint=0x20, max_codepoint=0x24F, exclude_categories=("Cs",)),
                max_size=30)


@settings(max_examples=40, deadline=None)
@given(texts=st.lists(latin, min_size=1, max_size=20))
def test_strip_accents_agrees_with_unicodedata(spark, texts):
    assert one_column(spark, texts, strip_accents) == [_nfd_strip(t) for t in texts]


def test_strip_accents_takes_every_character_apart(spark):
    known = [chr(c) for c in range(1, 0x110000) if unicodedata.category(chr(c)) not in ("Cn", "Co", "Cs")]
    texts = ["한국 café", None, *("".join(known[k:k + 50]) for k in range(0, len(known), 50))]
    for text, stripped in zip(texts, one_column(spark, texts, strip_accents)):
        # Vowel signs that stand side by side may change places in NFD; by character there is no order to change.
        assert stripped == (None if text is None else "".join(map(_nfd_strip, text)))


def test_line_sign(spark):
    df = spark.createDataFrame([("1012", 10), ("1012", None)], "lt string, tl int")
    assert [r[0] for r in df.select(line_sign("lt", "tl")).collect()] == ["1012-10", None]


def test_split_terminals(spark):
    df = spark.createDataFrame([("a - b",), ("a – b",), ("a",), ("a - b - c",), (None,)], "n string")
    first, last = split_terminals("n")
    assert [tuple(r) for r in df.select(first, last).collect()] == [
        ("a", "b"), ("a", "b"), ("a", None), ("a", "b"), (None, None)]


def test_title_case(spark):
    assert one_column(spark, ["term. pq. d.pedro ii/sul", None], title_case) == ["Term. Pq. D.pedro Ii/sul", None]


def test_region_of(spark):
    assert one_column(spark, ["509E2F", "509e2f", None], region_of) == ["Área 1 - Noroeste", "Outros", "Outros"]


def test_parse_snapshot_time(spark):
    captured = dt.datetime(2024, 1, 2, 0, 1, 5, tzinfo=dt.timezone.utc)
    rows = [("00:01",), ("junk",), ("24:61",), ("2024-01-01T23:59:00",), ("2024-01-01 23:58:00",), ("",), (None,)]
    df = spark.createDataFrame([(r[0], captured) for r in rows], "hr string, c timestamp")
    got = [r[0] for r in df.select(F.unix_seconds(parse_snapshot_time("hr", "c"))).collect()]
    expect = [dt.datetime(2024, 1, 2, 0, 1, tzinfo=dt.timezone.utc), None, None,
              dt.datetime(2024, 1, 1, 23, 59, tzinfo=dt.timezone.utc),
              dt.datetime(2024, 1, 1, 23, 58, tzinfo=dt.timezone.utc), None, None]
    assert got == [None if e is None else int(e.timestamp()) for e in expect]


def test_parse_utc_instant_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([("2024-01-02T00:00:40Z",), ("2024-01-01T23:59:50.500Z",), ("",), ("x",)],
                                   "ta string")
        rows = df.select(F.unix_micros(parse_utc_instant("ta")).alias("u"),
                         utc_date(parse_utc_instant("ta")).cast("string").alias("d"),
                         F.unix_seconds(utc_hour(parse_utc_instant("ta"))).alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.d for r in rows] == ["2024-01-02", "2024-01-01", None, None]
    assert rows[1].u == int(dt.datetime(2024, 1, 1, 23, 59, 50, tzinfo=dt.timezone.utc).timestamp()) * 10**6 + 500000
    assert rows[0].h == int(dt.datetime(2024, 1, 2, 0, 0, tzinfo=dt.timezone.utc).timestamp())


def test_round_distance_goes_through_float(spark):
    assert one_column(spark, [12345.675, 21500.625, None], round_distance, "float") == [12345.67, 21500.63, None]


def test_round_coordinate_half_away_from_zero(spark):
    assert one_column(spark, [-23.4320245, -46.7871215, 1.0000005], round_coordinate, "double") == [
        -23.432025, -46.787122, 1.000001]


def test_to_int_id(spark):
    assert one_column(spark, ["007", "x1", "3000000000", None, "-5"], to_int_id) == [7, None, None, None, -5]
