"""Runs, speeds, route deviation and boardings against row-by-row Python over the same tables."""

import datetime as dt
import math
from collections import defaultdict
from itertools import groupby

import pytest
from datasets import tables

from fleetlake.jobs import reports
from fleetlake.jobs.common import Pipeline
from fleetlake.operators.joins import stop_visits
from fleetlake.plans import journeys, network


def km(a, b):
    """Great-circle distance from the angle between the two places' vectors."""
    vectors = []
    for lat, lon in (a, b):
        lat, lon = math.radians(lat), math.radians(lon)
        vectors.append((math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)))
    return 6371 * 2 * math.asin(min(1, math.dist(*vectors) / 2))


def place(r):
    if r.latitude is None or r.longitude is None or (r.latitude == 0 and r.longitude == 0):
        return None
    return r.latitude, r.longitude


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def pipeline(spark, request):
    return Pipeline(spark, tables(request.param))


@pytest.fixture(scope="module")
def by_vehicle(pipeline):
    rows = [r for r in pipeline.positions.collect() if r.vehicle_id is not None and r.snapshot_at is not None]
    rows.sort(key=lambda r: (r.vehicle_id, r.snapshot_at))
    return [list(g) for _, g in groupby(rows, key=lambda r: r.vehicle_id)]


def test_runs(pipeline, by_vehicle):
    want = {}
    for rows in by_vehicle:
        last = spot = None
        for r in rows:
            if last is None or r.line_id != last.line_id or r.snapshot_at - last.snapshot_at > dt.timedelta(minutes=30):
                run = want[r.vehicle_id, r.snapshot_at] = [r.snapshot_at, r.line_id, 0, 0.0]
                spot = None
            run[0], run[2] = r.snapshot_at, run[2] + 1
            if place(r):
                run[3] += km(spot, place(r)) if spot else 0
                spot = place(r)
            last = r
    got = {(r.vehicle_id, r.run_start): [r.run_end, r.line_id, r.reports, r.distance_km]
           for r in journeys.vehicle_runs(pipeline.positions).collect()}
    assert got.keys() == want.keys()
    for key, run in want.items():
        assert got[key][:3] == run[:3] and got[key][3] == pytest.approx(run[3], abs=1e-6)


def test_speed(pipeline, by_vehicle):
    want = defaultdict(lambda: [set(), 0.0, 0.0])
    for rows in by_vehicle:
        rows = [r for r in rows if place(r)]
        for a, b in zip(rows, rows[1:]):
            gap = (b.snapshot_at - a.snapshot_at).total_seconds()
            if a.line_id == b.line_id and gap <= 600:
                leg = want[a.line_id, a.snapshot_at.replace(minute=0, second=0, microsecond=0)]
                leg[0].add(a.vehicle_id)
                leg[1] += km(place(a), place(b))
                leg[2] += gap / 3600
    got = {(r.line_id, r.hour): r for r in journeys.line_hourly_speed(pipeline.positions).collect()}
    assert got.keys() == want.keys()
    for key, (vehicles, distance, hours) in want.items():
        assert got[key].vehicles == len(vehicles)
        assert got[key].distance_km == pytest.approx(distance, abs=1e-6)
        assert got[key].speed_kmh == pytest.approx(distance / hours, abs=1e-5)


def test_boardings(spark, pipeline, workdir):
    stops, lines = defaultdict(set), defaultdict(set)
    for r in stop_visits(pipeline.stop_times, pipeline.trips).distinct().collect():
        stops[r.stop_id].add(r.sign)
        lines[r.sign].add(r.stop_id)
    want, step = dict.fromkeys(stops), 0
    edge = {min(stops, key=lambda s: (-len(stops[s]), s))}
    while edge:
        want.update(dict.fromkeys(edge, step))
        edge, step = {t for s in edge for line in stops[s] for t in lines[line] if want[t] is None}, step + 1
    got = network.stop_boardings(stop_visits(pipeline.stop_times, pipeline.trips), f"{workdir}/boardings").collect()
    assert len(got) == len(want) and {r.stop_id: r.boardings for r in got} == want


def test_boardings_of_a_chain_and_an_island(spark, workdir):
    visits = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c"), (9, "z"), (2, "a")],
                                   "stop_id int, sign string")
    got = {r.stop_id: r.boardings for r in network.stop_boardings(visits, f"{workdir}/boardings").collect()}
    assert got == {2: 0, 1: 1, 3: 1, 4: 2, 9: None}


def test_deviation_is_measured_to_segments(spark):
    """Positions beside, beyond and on a made-up east-west street on the equator."""
    day = dt.date(2025, 9, 15)
    positions = spark.createDataFrame(
        [("A", day, 0.001, 0.005), ("A", day, 0.0, 0.013), ("A", day, 0.0, 0.002), ("A", None, 0.0, 0.0), ("A", None, 0.0, 0.01),
         ("B", day, 0.0, 0.01), ("A", day, None, 0.01), ("P", day, 1.0, 1.0)],
        "sign string, ref_date date, latitude double, longitude double")
    trips = spark.createDataFrame([("A", 1), ("A", 1), ("B", None), ("P", 2)], "sign string, shape_id int")
    shapes = spark.createDataFrame([(1, 0.0, 0.01, 2), (1, 0.0, 0.0, 1), (1, 0.0, 0.0, 1), (1, None, 5.0, 3), (2, 1.0, 1.0, 1)],
                                   "shape_id int, latitude double, longitude double, point_sequence int")
    got = {(r.sign, r.ref_date): (r.positions, r.off_route, round(r.max_deviation_m, 2))
           for r in journeys.route_deviation(positions, trips, shapes).collect()}
    assert got == {("A", day): (3, 1, 333.96), ("A", None): (1, 0, 0.0), ("P", day): (1, 0, 0.0)}


def test_deviation_counts_all_located_positions_with_a_route(spark, pipeline):
    mapped = {r.sign for r in journeys.route_segments(pipeline.trips, pipeline.shapes).collect()}
    want = sum(1 for r in pipeline.positions.collect() if place(r) and r.sign in mapped)
    got = reports.route_deviation(spark, pipeline.tables_dir).collect()
    assert sum(r.positions for r in got) == want and all(r.off_route <= r.positions for r in got)
