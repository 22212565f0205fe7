"""Catalogue versions, speed summaries, service gaps and journeys by timetable against row-by-row Python."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from datasets import tables
from pyspark.sql import functions as F

from fleetlake.jobs import reports
from fleetlake.jobs.common import Pipeline
from fleetlake.operators.joins import stop_visits
from fleetlake.plans import history, journeys, network, silver
from fleetlake.sinks.writers import write_snapshot
from fleetlake.sources.tables import read_table
from fleetlake.streaming import streams


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def pipeline(spark, request):
    return Pipeline(spark, tables(request.param))


def test_line_history(spark, pipeline):
    days = defaultdict(dict)
    for r in silver.lines(pipeline.raw("line_catalog")).collect():
        if r.line_id is not None:
            days[r.line_id][r.ref_date] = tuple(r[c] for c in history.ENTRY)
    want = {}
    for line, entries in days.items():
        last = None
        for day in sorted(entries):
            if last is None or entries[day] != entries[last]:
                if last is not None:
                    want[line, start][0] = day
                start = day
                want[line, start] = [None, entries[day], 0]
            last = day
    for r in pipeline.positions.collect():
        day = r.snapshot_at and r.snapshot_at.date()
        for (line, start), version in want.items():
            if line == r.line_id and day and start <= day and (version[0] is None or day < version[0]):
                version[2] += 1
    got = {(r.line_id, r.valid_from): [r.valid_to, tuple(r[c] for c in history.ENTRY), r.positions] for r in reports.line_history(spark, pipeline.tables_dir).collect()}
    assert got == want


def test_a_missing_day_ends_no_version(spark):
    rows = [(1, d, False, "a", 1, name, None) for d, name in ((1, "x"), (2, "x"), (5, "x"), (6, None), (7, None), (8, "x"))]
    lines = spark.createDataFrame([(k, dt.date(2025, 9, d), *rest) for k, d, *rest in rows],
                                  "line_id int, ref_date date, circular boolean, sign string, direction int, main_terminal string, secondary_terminal string")
    got = sorted((r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.line_versions(lines).collect())
    assert got == [(1, 6), (6, 8), (8, None)]


def test_speed_percentiles_from_stored_days(spark, workdir):
    """Made-up buses on the equator; the second day is added without touching the first."""
    random.seed(1)
    start, rows, speeds = dt.datetime(2025, 9, 14, tzinfo=dt.timezone.utc), [], defaultdict(list)
    for bus in range(40):
        lon = 0.0
        for k in range(600):
            rows.append((bus, bus % 2, start + dt.timedelta(minutes=4 * k), 1.0, lon))
            lon += random.random() ** 3 / 100
    positions = spark.createDataFrame(rows, "vehicle_id int, line_id int, snapshot_at timestamp, latitude double, longitude double")
    for r in journeys.legs(positions).collect():
        speeds[r.line_id].append(r.km / (r.micros / 3.6e9))
    path = f"{workdir}/summaries"
    summaries = journeys.speed_summaries(positions)
    write_snapshot(summaries.where("day = '2025-09-14'"), path, ["day"], keep_history=True)
    first = spark.read.parquet(path).inputFiles()
    write_snapshot(summaries.where("day > '2025-09-14'"), path, ["day"], keep_history=True)
    stored = read_table(spark, path, schema=summaries.schema)
    assert set(first) <= set(stored.inputFiles())
    got = {r.line_id: r for r in journeys.speed_percentiles(stored, dt.date(2025, 9, 14), dt.date(2025, 9, 15)).collect()}
    assert got.keys() == speeds.keys() and len(speeds[0]) == 20 * 599
    for line, all_speeds in speeds.items():
        row, n = got[line], len(all_speeds)
        assert row.legs == n and row.p10_kmh <= row.p50_kmh <= row.p90_kmh
        for share, value in ((0.1, row.p10_kmh), (0.5, row.p50_kmh), (0.9, row.p90_kmh)):
            assert sum(s < value - 1e-9 for s in all_speeds) <= (share + 0.01) * n and sum(s <= value + 1e-9 for s in all_speeds) >= (share - 0.01) * n
    assert {r.legs for r in journeys.speed_percentiles(stored, dt.date(2025, 9, 15), dt.date(2025, 9, 15)).collect()} < {n for n in range(20 * 599)}


def test_service_gaps_in_any_order(spark, workdir):
    """Made-up reports of three lines; late ones fill, split and shorten silences."""
    minutes = {1: [0, 2, 30, 41, 60], 2: [0, 10, 20, 30, 40, 50], 3: [5]}
    late = {1: [10, 20, 51], 3: [70]}
    base = dt.datetime(2025, 9, 14, 23, 30, tzinfo=dt.timezone.utc)

    def gaps(*parts):
        seen = {line: sorted({m for p in parts for m in p.get(line, [])}) for line in {k for p in parts for k in p}}
        newest = max(max(s) for s in seen.values())
        pairs = [(line, a, b) for line, s in seen.items() for a, b in zip(s, [*s[1:], None])]
        return {p for p in pairs if (newest if p[2] is None else p[2]) - p[1] > 10}

    for n, parts in enumerate(([minutes, late], [late, minutes])):
        root = f"{workdir}/{n}"
        for k, part in enumerate(parts):
            rows = [(None, line, base + dt.timedelta(minutes=m)) for line, times in part.items() for m in times] + [(1, 1, None)]
            batch = spark.createDataFrame(rows, "vehicle_id int, line_id int, snapshot_at timestamp")
            for field in streams.positions_schema():
                if field.name not in batch.columns:
                    batch = batch.withColumn(field.name, F.lit(None).cast(field.dataType))
            batch.withColumn("ref_date", F.lit("2025-09-14").cast("date")).write.mode("append").partitionBy("ref_date").parquet(f"{root}/positions")
            streams.start_sightings_stream(spark, f"{root}/positions", f"{root}/seen", f"{root}/checkpoint", available_now=True).awaitTermination()
            minute = lambda t: t and int((t.replace(tzinfo=dt.timezone.utc) - base).total_seconds() // 60)
            got = [(r.line_id, minute(r.last_seen), minute(r.next_seen)) for r in streams.read_service_gaps(spark, f"{root}/seen").collect()]
            assert set(got) == gaps(*parts[:k + 1]) and len(got) == len(set(got))


def brute_arrivals(rows, start, leave):
    seconds = lambda t: None if t is None or len(t) != 8 else int(t[:2]) * 3600 + int(t[3:5]) * 60 + int(t[6:])
    trips, best, changed = defaultdict(list), {start: leave}, True
    for trip, sequence, stop, arrives, departs in rows:
        trips[trip].append((sequence, stop, seconds(arrives), seconds(departs)))
    while changed:
        changed = False
        for times in trips.values():
            for i in times:
                if i[1] in best and i[3] is not None and i[3] >= best[i[1]]:
                    for j in times:
                        if j[0] > i[0] and j[1] is not None and j[2] is not None and j[2] >= i[3] and j[2] < best.get(j[1], 1 << 40):
                            best[j[1]], changed = j[2], True
    return {r[2]: best[r[2]] - leave if r[2] in best else None for r in rows if r[2] is not None}


def test_earliest_arrivals(spark, pipeline, workdir):
    random.seed(2)
    clock = lambda s: random.choice([None, "7:00", ""]) if random.random() < 0.05 else f"{s // 3600:02d}:{s // 60 % 60:02d}:{s % 60:02d}"
    made_up = []
    for trip in range(60):
        at = random.randint(5 * 3600, 26 * 3600)
        for sequence in range(8):
            at += random.randint(-60, 900)
            made_up.append((f"t{trip}", sequence, random.choice([*range(40), None]), clock(at), clock(at + random.randint(0, 60))))
    made_up += [made_up[0], ("u", 1, 99, "06:00:00", "06:00:00")]
    visits = stop_visits(pipeline.stop_times, pipeline.trips)
    given = [(r.trip_id, r.stop_sequence, r.stop_id, r.arrival_time, r.departure_time) for r in pipeline.stop_times.collect()]
    schema = "trip_id string, stop_sequence int, stop_id int, arrival_time string, departure_time string"
    for n, (rows, start) in enumerate(((made_up, 3), (given, network.best_served_stop(visits)))):
        found = network.earliest_arrivals(spark.createDataFrame(rows, schema), start, 6 * 3600, f"{workdir}/{n}").collect()
        assert {r.stop_id: r.travel_s for r in found} == brute_arrivals(rows, start, 6 * 3600) and len(found) == len({r.stop_id for r in found})
