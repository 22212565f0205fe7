"""Daily loads of landed files into one lasting set of tables. All documents are made up for the tests."""

import json
import os

import pytest
from compare import as_multiset

from fleetlake import schemas
from fleetlake.__main__ import main
from fleetlake.jobs import loads
from fleetlake.jobs.daily import COUNTED, load_day
from fleetlake.plans import silver

GTFS = {
    "routes": "route_id,agency_id,route_short_name,route_long_name,route_type,route_color,route_text_color\n1012-10,1,1012-10,A - B,3,509E2F,000000\n",
    "stops": "stop_id,stop_name,stop_desc,stop_lat,stop_lon\n7,Praça,,-23.5,-46.6\n",
    "trips": "route_id,service_id,trip_id,trip_headsign,direction_id,shape_id\n1012-10,U,t,B,0,1\n",
    "stop_times": "trip_id,arrival_time,departure_time,stop_id,stop_sequence\nt,07:00:00,07:00:00,7,1\n",
    "shapes": "shape_id,shape_pt_lat,shape_pt_lon,shape_pt_sequence,shape_dist_traveled\n1,-23.5,-46.6,1,0\n",
}


def land(root, dataset, stamp, document, landed=None):
    folder = os.path.join(root, dataset, stamp[:4], stamp[4:6], stamp[6:8])
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{dataset}_{stamp}.json")
    with open(path, "w") as f:
        f.write(document if isinstance(document, str) else json.dumps(document))
    if landed:
        os.utime(path, (landed, landed))


def line(code, name="Centro"):
    return {"cl": code, "lc": False, "lt": "1012", "sl": 1, "tl": 10, "tp": name, "ts": "Bairro"}


def poll(code, vehicle, sign="1012-10"):
    return {"hr": "10:00", "l": [{"c": sign, "cl": code, "sl": 1, "lt0": "A", "lt1": "B", "qv": 1,
                                  "vs": [{"p": vehicle, "a": True, "ta": "2025-09-13T10:00:00Z", "py": -23.5, "px": -46.6}]}]}


@pytest.fixture()
def landing(workdir):
    root = os.path.join(workdir, "landing")
    os.makedirs(os.path.join(root, "gtfs"))
    for name, text in GTFS.items():
        with open(os.path.join(root, "gtfs", f"{name}.txt"), "w") as f:
            f.write(text)
    day = 1757721600  # 2025-09-13 00:00 UTC
    land(root, "linhas", "20250913_060000", [line(2000)])
    land(root, "linhas", "20250913_070000", [line(2000, "Praça")])  # a later document of the day wins
    land(root, "paradas", "20250913_060000", [{"route_id": 2000, "stops": [{"cp": 7, "np": "Praça", "py": -23.5, "px": -46.6}]}])
    land(root, "posicao", "20250913_100000", poll(2000, 1), day + 3600)
    land(root, "posicao", "20250913_235900", poll(3000, 2), day + 86400 + 60)  # landed after midnight
    land(root, "linhas", "20250914_060000", [line(2000), line(3000)])
    land(root, "posicao", "20250914_100000", '{"hr": "', day + 86400 + 3600)  # cut off
    return root


def test_days_build_on_each_other(spark, workdir, landing):
    tables, namespace = os.path.join(workdir, "warehouse"), "daily_" + os.path.basename(workdir).replace("-", "_").lower()
    loads.load_timetable(spark, None, tables, gtfs_dir=f"{landing}/gtfs")
    assert load_day(spark, landing, tables, "2025-09-12", namespace) == dict(zip(COUNTED, (0, 0, 0, 1, 0, 0)))
    assert load_day(spark, landing, tables, "2025-09-13", namespace) == dict(zip(COUNTED, (1, 1, 1, 1, 1, 1)))
    assert spark.read.parquet(f"{tables}/lines").first()["main_terminal"] == "praca"
    after = dict(zip(COUNTED, (2, 1, 2, 1, 2, 2)))
    assert load_day(spark, landing, tables, "2025-09-14", namespace) == after
    assert load_day(spark, landing, tables, "2025-09-14", namespace) == after
    # A day that fails, here for want of a timetable, leaves what was published.
    os.rename(f"{tables}/routes", f"{tables}/routes-away")
    with pytest.raises(Exception):
        load_day(spark, landing, tables, "2025-09-13", namespace)
    assert [spark.table(f"{namespace}.{n}").count() for n in ("dim_line", "dim_stop", "fact_position")] == [2, 1, 2]


def test_daily_command(spark, workdir, landing, capsys):
    tables = os.path.join(workdir, "warehouse")
    main(["timetable", f"{landing}/gtfs", tables])
    main(["daily", landing, tables, "--day", "2025-09-13"])
    assert capsys.readouterr().out.split() == [str(x) for n in COUNTED for x in (n, 1)]


def test_rejected_positions(spark):
    docs = [("a", 1, poll(2000, 1)), ("b", 2, poll(2000, 1)), ("c", 0, poll(999, 1)), ("d", 0, poll(None, 1, None)), ("e", 0, poll(2000, 1, "TEST")),
            ("f", 0, {"hr": "10:00"}), ("g", 3, poll(2000, None)), ("h", 4, poll(2000, None)), ("i", 0, {"hr": "", "l": []})]
    text = spark.createDataFrame([(n, at, json.dumps(d)) for n, at, d in docs], "file_path string, at long, value string")
    polls = text.selectExpr("file_path", "timestamp'2025-09-13 10:00:00Z' as captured_at", "timestamp_seconds(at) as landed_at",
                            f"from_json(value, '{schemas.POSITION_DOCUMENT.simpleString()}') as d").select("file_path", "captured_at", "landed_at", "d.*")
    got = silver.rejected_positions(polls)
    assert got.columns == schemas.REJECTED_POSITIONS
    want = [("b", 0, 0, "1012-10", 2000, 1, "repeated"), ("c", 0, 0, "1012-10", 999, 1, "line_code"), ("d", 0, 0, None, None, 1, "line_code"),
            ("e", 0, 0, "TEST", 2000, 1, "sign"), ("f", None, None, None, None, None, "document"), ("h", 0, 0, "1012-10", 2000, None, "repeated")]
    assert as_multiset(map(tuple, got.collect())) == as_multiset(want)
    assert silver.rejected_positions(polls.limit(0)).count() == 0
