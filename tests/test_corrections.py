"""Hand-made cases: regions without vehicle ids, keys with nulls, publications with damaged sources, late files."""

import datetime as dt
import json
import os

import pytest

from fleetlake.operators.filters import numeric_stop_ids
from fleetlake.operators.quality import duplicate_keys

DAY = dt.date(2025, 9, 15)


def test_duplicate_keys_need_every_key(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (2, 3), (2, 3), (4, 5)], "a int, b int")
    assert [tuple(r) for r in duplicate_keys(rows, ["a", "b"]).collect()] == [(2, 3, 2)]


def test_numeric_stop_ids_of_numbers(spark):
    ids = spark.createDataFrame([(5,), (-1,), (None,), (0,)], "stop_id int")
    assert sorted(r.stop_id for r in numeric_stop_ids(ids).collect()) == [0, 5]


def test_publication_changes_as_a_whole(spark, workdir):
    from fleetlake.sinks.writers import publish_tables
    a, b = os.path.join(workdir, "a"), os.path.join(workdir, "b")
    spark.createDataFrame([(1, DAY)], "x int, ref_date date").write.partitionBy("ref_date").parquet(a)
    spark.range(2).write.parquet(b)
    namespace, place = f"pub{os.getpid()}", os.path.join(workdir, "db")
    publish_tables(spark, {"a": a, "b": b}, namespace, place, partition_by={"a": ["ref_date"]})
    plan = spark.table(f"{namespace}.a").where("ref_date = '2025-09-15'")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(ref_date" in plan
    spark.createDataFrame([(8, DAY), (9, DAY)], "x int, ref_date date").write.mode("append").partitionBy("ref_date").parquet(a)
    damaged = os.path.join(workdir, "damaged")
    os.makedirs(damaged)
    with open(os.path.join(damaged, "part-0.parquet"), "w") as f:  # corrupt on purpose
        f.write("not a table")
    schema = spark.read.parquet(b).schema
    with pytest.raises(Exception):
        publish_tables(spark, {"a": a, "b": damaged}, namespace, place, schemas={"b": schema})
    assert (spark.table(f"{namespace}.a").count(), spark.table(f"{namespace}.b").count()) == (1, 2)


def test_stream_takes_files_of_any_age(spark, workdir):
    from fleetlake.streaming.streams import landed_documents
    folder = os.path.join(workdir, "posicao", "2025", "09", "15")
    os.makedirs(folder)

    def land(name, days_ago):
        path = os.path.join(folder, name)
        with open(path, "w") as f:
            json.dump({"hr": "08:00", "l": []}, f)
        stamp = 1757923200 - days_ago * 86400
        os.utime(path, (stamp, stamp))

    def run():
        query = (landed_documents(spark, workdir).writeStream.format("parquet").option("path", os.path.join(workdir, "out"))
                 .option("checkpointLocation", os.path.join(workdir, "state")).trigger(availableNow=True).start())
        query.awaitTermination()
        return spark.read.parquet(os.path.join(workdir, "out")).count()

    land("posicao_20250915_080000_a.json", 0)
    assert run() == 1
    land("posicao_20250915_080200_a.json", 30)
    assert run() == 2


def test_day_reports_match_the_whole_fact(spark):
    from fleetlake.jobs.common import Pipeline, given
    from fleetlake.plans import silver
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    whole = Pipeline(spark, folder).fact.where("ref_date = '2025-09-15'").drop("ingested_at")
    limited = Pipeline(spark, folder, day=DAY).fact.where("ref_date = '2025-09-15'").drop("ingested_at")
    assert sorted(map(str, whole.collect())) == sorted(map(str, limited.collect()))
    assert "LeftSemi" in silver.positions_around(given(spark, folder, "position_snapshots"), DAY)._jdf.queryExecution().optimizedPlan().toString()
