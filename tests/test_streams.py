"""Streams match the batch result and survive restarts and re-landed documents."""

import json
import os
from pyspark.sql import functions as F
from fleetlake.jobs.loads import load_fact, load_positions
from fleetlake.plans import silver
from fleetlake.sinks.writers import replace_table
from fleetlake.sources.feeds import read_position_documents
from fleetlake.sources.tables import read_table
from fleetlake.streaming import streams

BASE = 1_700_000_000


def land(root, minute, vehicles, name_suffix="", landed=0):
    """Writes one made-up poll document for 2024-01-02 00:MM and stamps its landing time."""
    name = f"posicao_20240102_00{minute:02d}00_f00{name_suffix}.json"
    path = os.path.join(root, "posicao", "2024", "01", "02", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    doc = {"hr": f"00:{minute:02d}", "l": [{"c": "1000-10", "cl": 1000, "sl": 1, "vs": [
        {"p": p, "a": True, "ta": f"2024-01-02T00:{minute:02d}:00Z", "py": lat, "px": -46.0} for p, lat in vehicles]}]}
    with open(path, "w") as fh:
        json.dump(doc, fh)
    os.utime(path, (BASE + landed,) * 2)


def stored(spark, path):
    rows = read_table(spark, path).select("vehicle_id", "snapshot_at", "latitude").collect()
    return sorted(((r.vehicle_id, str(r.snapshot_at), r.latitude) for r in rows), key=repr)


def test_position_stream_matches_batch_and_restarts(spark, workdir):
    landing, target, ckpt = (os.path.join(workdir, d) for d in ("landing", "positions", "ckpt"))
    land(landing, 1, [(11, -1.0), (12, -2.0)], landed=10)
    land(landing, 3, [(11, -3.0), (None, -4.0), (None, -5.0)], landed=20)
    q = streams.start_position_stream(spark, landing, target, ckpt, available_now=True, max_files_per_trigger=1)
    q.awaitTermination()
    batch = silver.positions(read_position_documents(spark, landing))
    expected = sorted(((r.vehicle_id, str(r.snapshot_at), r.latitude) for r in batch.collect()), key=repr)
    assert stored(spark, target) == expected and len(expected) == 4

    # A re-landed copy with other coordinates and a restart from the checkpoint change nothing.
    land(landing, 1, [(11, -9.0), (12, -9.0)], name_suffix="_r1", landed=30)
    q = streams.start_position_stream(spark, landing, target, ckpt, available_now=True)
    q.awaitTermination()
    assert stored(spark, target) == expected

    # A poll captured earlier but landed hours late is still accepted.
    land(landing, 0, [(13, -6.0)], landed=4 * 3600)
    q = streams.start_position_stream(spark, landing, target, ckpt, available_now=True)
    q.awaitTermination()
    assert stored(spark, target) == sorted(expected + [(13, "2024-01-02 00:00:00", -6.0)], key=repr)


def test_new_checkpoint_brings_no_older_values_back(spark, workdir):
    """Made-up facts: the second streams see only the older part of them."""
    rows = [(v, 7, f"2024-01-02 00:0{m}:00") for m in range(3) for v in range(1 + m)] + [(0, 7, "2024-01-02 00:02:30")]
    fact = spark.createDataFrame(rows, "vehicle_id int, line_id int, at string").selectExpr("vehicle_id", "line_id", "timestamp(at) snapshot_at")
    for column, kind in [(f.name, f.dataType) for f in streams.fact_schema() if f.name not in fact.columns]:
        fact = fact.withColumn(column, F.lit(None).cast(kind))
    fact = fact.withColumn("ref_date", F.lit("2024-01-02").cast("date"))
    act, live = os.path.join(workdir, "act"), os.path.join(workdir, "live")
    for n, part in enumerate((fact, fact.where("vehicle_id = 0 and snapshot_at < timestamp'2024-01-02 00:02:00'"))):
        replace_table(part, os.path.join(workdir, f"fact{n}"), partition_by=["ref_date"])
        started = streams.start_activity_streams(spark, os.path.join(workdir, f"fact{n}"), act, os.path.join(workdir, f"a{n}"), available_now=True)
        started.append(streams.start_last_position_stream(spark, os.path.join(workdir, f"fact{n}"), live, os.path.join(workdir, f"l{n}"), available_now=True))
        for query in started:
            query.awaitTermination()
        assert sorted(r.value for r in streams.read_activity(spark, os.path.join(act, "minute")).collect()) == [1, 2, 3]
        newest = {r.vehicle_id: r.snapshot_at.strftime("%M:%S") for r in streams.read_last_positions(spark, live).collect()}
        assert newest == {0: "02:30", 1: "02:00", 2: "02:00"}
