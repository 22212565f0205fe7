"""Addresses, places on routes, passages, delays, waits and overlapping lines against row-by-row Python."""

import datetime as dt
import math
from collections import defaultdict
from itertools import combinations, groupby

import pytest
from datasets import tables

from fleetlake.functions.values import to_int_id
from fleetlake.jobs import reports
from fleetlake.jobs.common import Pipeline
from fleetlake.operators.joins import stop_visits
from fleetlake.plans import addresses, network, progress


def metres(a, b):
    """Great-circle distance from the angle between the two places' vectors."""
    vectors = []
    for lat, lon in (a, b):
        lat, lon = math.radians(lat), math.radians(lon)
        vectors.append((math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)))
    return 6371000 * 2 * math.asin(min(1, math.dist(*vectors) / 2))


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def pipeline(spark, request):
    return Pipeline(spark, tables(request.param))


def shape_lines(pipeline):
    points = [r for r in pipeline.shapes.collect() if r.latitude is not None and r.longitude is not None]
    points.sort(key=lambda r: (r.shape_id, r.point_sequence, r.latitude, r.longitude))
    return {k: [(r.latitude, r.longitude) for r in g] for k, g in groupby(points, key=lambda r: r.shape_id)}


def on_line(line, place):
    """(length up to the nearest point of the line, distance to it), in metres on the plane at the line's start."""
    east = 111320 * math.cos(math.radians(line[0][0]))
    flat = [(lon * east, lat * 111320) for lat, lon in line]
    x, y = place[1] * east, place[0] * 111320
    found, before = [], 0.0
    for (ax, ay), (bx, by) in zip(flat, [*flat[1:], flat[-1]]):
        length = math.hypot(bx - ax, by - ay)
        t = max(0.0, min(1.0, ((x - ax) * (bx - ax) + (y - ay) * (by - ay)) / length ** 2)) if length else 0.0
        found.append((before + t * length, math.hypot(ax + t * (bx - ax) - x, ay + t * (by - ay) - y)))
        before += length
    least = min(f[1] for f in found)
    return next(f[0] for f in found if f[1] <= least + 0.001), least


def leading_trips(pipeline):
    out = {}
    for r in sorted(pipeline.trips.collect(), key=lambda r: r.trip_id):
        if r.sign is not None and r.direction is not None:
            out.setdefault((r.sign, r.direction), r)
    return out


def test_addresses(spark, pipeline, workdir):
    points = [r for r in pipeline.line_stops.collect() if r.address and r.latitude is not None and r.longitude is not None]
    got = addresses.stop_addresses(pipeline.stops, pipeline.line_stops, f"{workdir}/addresses").collect()
    assert sorted(map(str, (r[:4] for r in got))) == sorted(map(str, (tuple(r) for r in pipeline.stops.collect())))
    for r in got:
        if r.latitude is None or r.longitude is None or not points:
            assert r.address is None and r.distance_m is None
            continue
        near = sorted((metres((r.latitude, r.longitude), (p.latitude, p.longitude)), p.address) for p in points)
        assert r.distance_m == pytest.approx(near[0][0], abs=1e-3)
        assert r.address in {a for d, a in near if d <= near[0][0] + 1e-3}


def test_addresses_across_the_date_line_and_far_away(spark, workdir):
    stops = spark.createDataFrame([("1", "a", 0.0, 179.9999), ("2", "b", 89.9999, 10.0), ("3", None, -60.0, 0.0), ("4", "c", None, 1.0), ("1", "a", 0.0, 179.9999)],
                                  "stop_id string, stop_name string, latitude double, longitude double")
    known = spark.createDataFrame([("west", 0.0, -179.9999), ("b pole", 89.9999, -170.0), ("a pole", 89.9999, -170.0), ("", -60.0, 0.0), (None, -60.0, 0.0),
                                   ("nowhere", None, 0.0), ("east", 0.0, 179.0)], "address string, latitude double, longitude double")
    got = sorted((r.stop_id, r.address) for r in addresses.stop_addresses(stops, known, f"{workdir}/a").collect())
    assert got == [("1", "west"), ("1", "west"), ("2", "a pole"), ("3", "east"), ("4", None)]
    assert {r.address for r in addresses.stop_addresses(stops, known.limit(0), f"{workdir}/b").collect()} == {None}


@pytest.fixture(scope="module")
def followed(pipeline):
    """Every vehicle's places on its route, computed one by one."""
    lines, leading, out = shape_lines(pipeline), leading_trips(pipeline), {}
    for r in pipeline.positions.collect():
        trip = leading.get((r.sign, r.direction - 1)) if r.direction is not None else None
        located = r.latitude is not None and r.longitude is not None and (r.latitude, r.longitude) != (0, 0)
        if r.vehicle_id is not None and r.snapshot_at is not None and located and trip and trip.shape_id in lines:
            out[r.vehicle_id, r.snapshot_at] = (trip.trip_id, *on_line(lines[trip.shape_id], (r.latitude, r.longitude)))
    return out


def test_progress(spark, pipeline, followed):
    got = {(r.vehicle_id, r.snapshot_at): (r.trip_id, r.distance_m, r.deviation_m) for r in reports.route_progress(spark, pipeline.tables_dir).collect()}
    assert got.keys() == followed.keys() and got
    for key, (trip, distance, away) in followed.items():
        assert got[key][0] == trip and got[key][1:] == pytest.approx((distance, away), abs=1e-5)


def test_places_on_a_loop_and_far_from_a_long_piece(spark, workdir):
    """A made-up street out and back on the equator, a route of one point, and a piece across a continent."""
    shapes = spark.createDataFrame([(1, 0.0, 0.0, 1), (1, 0.0, 0.01, 2), (1, 0.0, 0.0, 3), (1, None, 5.0, 4), (2, 1.0, 1.0, 1), (3, 0.0, 0.0, 1), (3, 0.0, 30.0, 2)],
                                   "shape_id int, latitude double, longitude double, point_sequence int")
    places = spark.createDataFrame([(1, 0.001, 0.004), (2, 1.0, 3.0), (3, 2.0, 15.0), (4, 0.0, 0.0)], "shape_id int, latitude double, longitude double")
    got = {r.shape_id: (round(r.distance_m, 3), round(r.deviation_m, 3)) for r in progress.place_on_routes(places, shapes, f"{workdir}/p").collect()}
    assert got == {1: (445.28, 111.32), 2: (0.0, round(2 * 111320 * math.cos(math.radians(1)), 3)), 3: (1669800.0, 222640.0)}


def test_places_keep_their_own_columns(spark, workdir):
    """Each place is measured as it is and stored once: no copies per grid cell and no join back to where it came from."""
    shapes = spark.createDataFrame([(1, 0.0, 0.0, 1), (1, 0.0, 0.01, 2)], "shape_id int, latitude double, longitude double, point_sequence int")
    places = spark.createDataFrame([("a", 1, 0.0, 0.001), ("b", 1, 0.0, 0.001), ("c", 1, 5.0, 0.0)], "bus string, shape_id int, latitude double, longitude double")
    got = progress.place_on_routes(places, shapes, f"{workdir}/p")
    assert {r.bus: (round(r.distance_m, 2), round(r.deviation_m, 2)) for r in got.collect()} == {"a": (111.32, 0.0), "b": (111.32, 0.0), "c": (0.0, 556600.0)}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_only_places_that_look_further_are_stored_whole(spark, workdir):
    shapes = spark.createDataFrame([(1, 0.0, 0.0, 1), (1, 0.0, 0.01, 2)], "shape_id int, latitude double, longitude double, point_sequence int")
    places = spark.createDataFrame([("near", 1, 0.0, 0.001), ("far", 1, 5.0, 0.0)], "bus string, shape_id int, latitude double, longitude double")
    assert progress.place_on_routes(places, shapes, f"{workdir}/p", ["bus"]).columns == ["bus", "distance_m", "deviation_m"]
    stored = spark.read.parquet(f"{workdir}/p/places/ring=0")
    assert stored.columns == ["bus", "best", "onward"]
    assert {r.bus: r.onward and r.onward.latitude for r in stored.collect()} == {"near": None, "far": 5.0}


def brute_passages(pipeline, followed):
    lines, leading = shape_lines(pipeline), {t.trip_id: t for t in leading_trips(pipeline).values()}
    located = {}
    for r in pipeline.stops.select(to_int_id("stop_id").alias("stop_id"), "latitude", "longitude").collect():
        if r.stop_id is not None and r.latitude is not None and r.longitude is not None:
            located[r.stop_id] = min(located.get(r.stop_id, (math.inf, 0)), (r.latitude, r.longitude))
    stops = defaultdict(list)
    for trip, sequence, stop in {(r.trip_id, r.stop_sequence, r.stop_id) for r in pipeline.stop_times.collect()}:
        if trip in leading and leading[trip].shape_id in lines and stop in located:
            stops[trip].append((sequence, stop, on_line(lines[leading[trip].shape_id], located[stop])[0]))
    out = {}
    for vehicle, keys in groupby(sorted(followed), key=lambda k: k[0]):
        keys = list(keys)
        for a, b in zip(keys, keys[1:]):
            (trip, start, _), (other, end, _) = followed[a], followed[b]
            if trip == other and b[1] - a[1] <= dt.timedelta(minutes=10):
                for sequence, stop, at in stops[trip]:
                    if start < at <= end:
                        out[vehicle, a[1], sequence, stop] = (trip, a[1] + (b[1] - a[1]) * ((at - start) / (end - start)))
    return out


def test_adherence_and_wait(spark, pipeline, followed):
    want, planned = brute_passages(pipeline, followed), defaultdict(set)
    trips = {r.trip_id: (r.sign, r.direction) for r in pipeline.trips.collect()}
    for r in pipeline.stop_times.collect():
        if r.arrival_time is not None and r.trip_id in trips:
            h, m, s = map(int, r.arrival_time.split(":"))
            planned[(*trips[r.trip_id], r.stop_id)].add((h * 3600 + m * 60 + s) % 86400)
    got = {(r.vehicle_id, r.left_at, r.stop_sequence, r.stop_id): r for r in reports.timetable_adherence(spark, pipeline.tables_dir).collect()}
    assert got.keys() == want.keys()
    for key, (trip, passed) in want.items():
        clock = passed - dt.timedelta(hours=3)
        second = clock.hour * 3600 + clock.minute * 60 + clock.second + clock.microsecond / 1e6
        late = [(second - p + 43200) % 86400 - 43200 for p in planned[(*trips[trip], key[3])]]
        assert got[key].trip_id == trip and abs(got[key].passed_at - passed) < dt.timedelta(milliseconds=1)
        assert (got[key].delay_s is None) == (not late)
        if late:
            assert abs(got[key].delay_s) == pytest.approx(min(map(abs, late)), abs=1e-3) and min(abs(got[key].delay_s - x) for x in late) < 1e-3

    headways = defaultdict(list)
    for (trip, *_), rows in groupby(sorted((trip, k[2], k[3], passed, k[0]) for k, (trip, passed) in want.items()), key=lambda r: r[:3]):
        last, before = {}, None
        for _, _, _, passed, vehicle in rows:
            again = vehicle in last and passed - last[vehicle] <= dt.timedelta(minutes=10)
            last[vehicle] = passed
            if not again:
                if before and passed - before <= dt.timedelta(hours=2):
                    headways[trip, passed.replace(minute=0, second=0, microsecond=0)].append((passed - before).total_seconds())
                before = passed
    waits = {(r.trip_id, r.hour): r for r in reports.passenger_wait(spark, pipeline.tables_dir).collect()}
    assert waits.keys() == headways.keys()
    for key, times in headways.items():
        assert waits[key].headways == len(times) and waits[key].mean_headway_s == pytest.approx(sum(times) / len(times), abs=1e-3)
        if sum(times):
            assert waits[key].expected_wait_s == pytest.approx(sum(t * t for t in times) / 2 / sum(times), abs=1e-3)


def test_delay_on_ties_and_around_midnight(spark):
    """Made-up passages at 00:00:10 and 12:00 in the timetable's zone, three hours behind UTC."""
    at = lambda hour, second: float((hour * 3600 + second + 3 * 3600) * 1_000_000)
    passages = spark.createDataFrame([(1, None, "t", 1, 5, at(0, 10)), (1, None, "t", 2, 6, at(12, 0)), (1, None, "t", 3, 7, at(1, 0)), (1, None, "t", 4, 8, at(12, 0))],
                                     "vehicle_id int, left_at timestamp, trip_id string, stop_sequence int, stop_id int, passed_us double")
    trips = spark.createDataFrame([("t", "A", 0, 1), ("u", "A", 0, 1)], "trip_id string, sign string, direction int, shape_id int")
    times = spark.createDataFrame([("t", "23:59:50", 5), ("u", "00:01:00", 5), ("t", "11:59:30", 6), ("u", "12:00:30", 6), ("t", "7:00", 7), ("t", "24:00:00", 8)],
                                  "trip_id string, arrival_time string, stop_id int")
    got = {r.stop_id: r.delay_s for r in progress.timetable_adherence(passages, trips, times).collect()}
    assert got == {5: 20.0, 6: 30.0, 7: None, 8: 43200.0}


def test_overlapping_lines(spark, pipeline):
    stops = defaultdict(set)
    for r in stop_visits(pipeline.stop_times, pipeline.trips).collect():
        if r.sign is not None:
            stops[r.sign].add(r.stop_id)
    made_up = [("a", range(10)), ("b", range(5, 15)), ("c", range(4, 14)), ("d", [*range(6), 99]), ("A", range(10)), ("e", [3])]
    rows = [(s, sign) for sign, of in made_up for s in of] * 2
    for visits, served in ((stop_visits(pipeline.stop_times, pipeline.trips), stops),
                           (spark.createDataFrame(rows, "stop_id int, sign string"), {k: set(v) for k, v in made_up})):
        want = {(a, b, len(served[a]), len(served[b]), len(served[a] & served[b])) for a, b in combinations(sorted(served), 2)
                if 2 * len(served[a] & served[b]) > max(len(served[a]), len(served[b]))}
        got = network.overlapping_lines(visits).collect()
        assert set(map(tuple, got)) == want and len(got) == len(want) and want
