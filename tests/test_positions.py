"""Position documents written by the test, read through the JSON reader and cleaned."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from fleetlake.plans import gold, silver
from fleetlake.sources.feeds import read_position_documents

# A poll document made up for the test.
SNAPSHOT = {"hr": "00:01", "l": [
    {"c": "1012-10", "cl": 1000, "sl": 1, "lt0": "JD. BRITÂNIA", "lt1": "PRAÇA DA SÉ", "qv": 2, "vs": [
        {"p": 11, "a": True, "ta": "2024-01-02T00:00:40Z", "py": -23.4320244, "px": -46.7871216},
        {"p": 12, "a": False, "ta": "2024-01-01T23:59:50Z", "py": -23.5, "px": -46.6}]},
    {"c": "1012-10", "cl": 1001, "sl": 2, "vs": [{"p": 13}]},
    {"c": "test-10", "cl": 1002, "vs": [{"p": 14}]},
    {"c": "2000-10", "cl": 999, "vs": [{"p": 15}]},
    {"c": "GUIN-10", "cl": 1003, "vs": [{"p": 16}]},
    {"c": None, "cl": 1004, "vs": [{"p": 17}]},
    {"c": "3000-10", "cl": 1005, "vs": []}]}


def land(root, name, text):
    path = os.path.join(root, "posicao", "2024", "01", "02", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def catalogue(spark):
    fetched = dt.datetime(2024, 1, 2, 3, 0, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(fetched, "1", 1000, False, "1012", 1, 10, "JD. BRITÂNIA", "PRAÇA DA SÉ"),
         (fetched, "1", 1001, False, "1012", 2, 10, "PRAÇA DA SÉ", "JD. BRITÂNIA")],
        "fetched_at timestamp, search_term string, cl int, lc boolean, lt string, sl int, tl int, tp string, ts string")


def test_snapshot_to_fact(spark, workdir):
    land(workdir, "posicao_20240102_000105_f00.json", json.dumps(SNAPSHOT))
    docs = read_position_documents(spark, workdir)
    meta = docs.select("file_path", F.unix_seconds("captured_at").alias("c")).first()
    assert meta.file_path == "posicao/2024/01/02/posicao_20240102_000105_f00.json"
    assert meta.c == int(dt.datetime(2024, 1, 2, 0, 1, 5, tzinfo=dt.timezone.utc).timestamp())

    assert silver.flattened_entries(docs).count() == 7
    pos = {r.vehicle_id: r for r in silver.positions(docs).collect()}
    assert sorted(pos) == [11, 12, 13, 14]
    assert (pos[11].latitude, pos[11].longitude) == (-23.432024, -46.787122)
    assert pos[11].first_terminal == "jd. britania" and pos[11].last_terminal == "praca da se"
    assert str(pos[11].ref_date) == "2024-01-02" and str(pos[12].ref_date) == "2024-01-01"
    assert pos[13].ref_date is None and pos[14].ref_date is None

    routes = spark.createDataFrame([("1012-10", "509E2F", "FFFFFF", "jd. britania", "jd. britania", None)],
                                   "sign string, route_color string, route_text_color string, public_name string, "
                                   "first_terminal string, last_terminal string")
    dim = gold.dim_line(silver.lines(catalogue(spark)), routes)
    assert [(r.line_id, r.region, r.origin) for r in dim.collect()] == [(1000, "Área 1 - Noroeste", "Jd. Britania")]
    fact = gold.fact_position(silver.positions(docs), dim)
    assert sorted(r.vehicle_id for r in fact.collect()) == [11, 12]


def test_documents_without_positions_add_nothing(spark, workdir):
    land(workdir, "posicao_20240102_000105_f00.json", "{}")
    land(workdir, "posicao_20240102_000305_f00.json", json.dumps({"hr": "00:03", "l": None}))
    land(workdir, "posicao_20240102_000505_f00.json", '{"hr": "00:05", "l": [{"c": "1012-')
    docs = read_position_documents(spark, workdir)
    assert docs.count() == 3
    assert silver.positions(docs).count() == 0


def test_quoted_vehicle_id_becomes_null(spark, workdir):
    doc = {"hr": "00:01", "l": [{"c": "1012-10", "cl": 1000, "sl": 1, "vs": [{"p": "11", "a": True}]}]}
    land(workdir, "posicao_20240102_000105_f00.json", json.dumps(doc))
    rows = silver.positions(read_position_documents(spark, workdir)).collect()
    assert [r.vehicle_id for r in rows] == [None]


def test_first_landed_copy_wins(spark):
    # Two made-up copies of one poll: the later-landed copy carries different coordinates.
    schema = ("file_path string, captured_at timestamp, landed_at timestamp, hr string, "
              "l array<struct<c:string,cl:int,sl:int,lt0:string,lt1:string,qv:int,"
              "vs:array<struct<p:int,a:boolean,ta:string,py:double,px:double>>>>")
    t = dt.datetime(2024, 1, 2, 0, 1, tzinfo=dt.timezone.utc)
    block = lambda lat: [("1012-10", 1000, 1, None, None, 1, [(11, True, None, lat, -46.0)])]
    docs = spark.createDataFrame([
        ("posicao/2024/01/02/posicao_20240102_000100_f00_r1.json", t, t + dt.timedelta(hours=1), "00:01", block(-1.0)),
        ("posicao/2024/01/02/posicao_20240102_000100_f00.json", t, t + dt.timedelta(seconds=3), "00:01", block(-2.0)),
    ], schema)
    assert [r.latitude for r in silver.positions(docs).collect()] == [-2.0]
