import datetime as dt
import json
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fleetlake import schemas
from fleetlake.operators.joins import new_rows
from fleetlake.sinks.writers import OPEN_FILES, STORED_TIMES, compact_table, insert_missing, land_raw, replace_table, write_snapshot
from fleetlake.sources import feeds
from fleetlake.sources.tables import LISTING_TASKS, read_partition, read_table, read_with_fallback


def keys(spark, values):
    return spark.createDataFrame([(v, "x") for v in values], "vehicle_id int, payload string")


def test_new_rows_is_a_null_safe_anti_join(spark):
    got = new_rows(keys(spark, [1, 2, 2, None]), keys(spark, [1]), ["vehicle_id"])
    assert sorted(got.collect(), key=lambda r: (r[0] is None, r[0] or 0)) == [(2, "x"), (2, "x"), (None, "x")]


def test_insert_missing_is_idempotent(spark, workdir):
    path = os.path.join(workdir, "t")
    insert_missing(keys(spark, [1]), path, ["vehicle_id"])
    batch = keys(spark, [1, 2, 2, None])
    insert_missing(batch, path, ["vehicle_id"])
    insert_missing(batch, path, ["vehicle_id"])
    stored = sorted((r.vehicle_id is None, r.vehicle_id or 0) for r in read_table(spark, path).collect())
    assert stored == [(False, 1), (False, 2), (True, 0)]


def test_insert_missing_bounded_target(spark, workdir):
    path = os.path.join(workdir, "t")
    t = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    schema = "vehicle_id int, snapshot_at timestamp, ref_date date"
    first = spark.createDataFrame([(1, t, dt.date(2024, 1, 2)), (1, None, None)], schema)
    insert_missing(first, path, schemas.SNAPSHOT_KEY, ["ref_date"], bound_by="snapshot_at")
    # The same keys arriving with another GPS date must not be inserted again.
    again = spark.createDataFrame([(1, t, dt.date(2024, 1, 1)), (1, None, dt.date(2024, 1, 1)),
                                   (2, t, dt.date(2024, 1, 1))], schema)
    insert_missing(again, path, schemas.SNAPSHOT_KEY, ["ref_date"], bound_by="snapshot_at")
    assert read_table(spark, path).count() == 3


def test_write_snapshot_history(spark, workdir):
    path = os.path.join(workdir, "lines")
    day = lambda d: spark.createDataFrame([(1, d)], "line_id int, ref_date date")
    write_snapshot(day(dt.date(2024, 1, 1)), path, ["ref_date"])
    write_snapshot(day(dt.date(2024, 1, 2)), path, ["ref_date"])
    assert [str(r.ref_date) for r in read_table(spark, path).collect()] == ["2024-01-02"]
    write_snapshot(day(dt.date(2024, 1, 1)), path, ["ref_date"], keep_history=True)
    assert sorted(str(r.ref_date) for r in read_table(spark, path).collect()) == ["2024-01-01", "2024-01-02"]
    part = read_partition(spark, path, "ref_date", dt.date(2024, 1, 1))
    assert part.count() == 1
    assert "PartitionFilters: [isnotnull(ref_date" in part._jdf.queryExecution().executedPlan().toString()


def test_land_raw_round_trip(spark, workdir):
    t = dt.datetime(2024, 1, 2, 0, 1, tzinfo=dt.timezone.utc)
    schema = ("captured_at timestamp, hr string, l array<struct<c:string,cl:int,sl:int,lt0:string,lt1:string,"
              "qv:int,vs:array<struct<p:int,a:boolean,ta:string,py:double,px:double>>>>")
    rows = spark.createDataFrame([(t, "00:01", [("1000-10", 1000, 1, "A", "B", 1, [(1, True, "x", 1.5, 2.5)])]),
                                  (t, None, None)], schema)
    root = os.path.join(workdir, "archive")
    land_raw(rows, root, "posicao", ["hr", "l"], "captured_at")
    folder = os.path.join(root, "dataset=posicao", "year=2024", "month=1", "day=2")
    back = spark.read.schema(schemas.POSITION_DOCUMENT).json(folder)
    assert sorted(map(str, back.collect())) == sorted(map(str, rows.select("hr", "l").collect()))
    assert all(name.endswith(".gz") for name in os.listdir(folder) if not name.startswith((".", "_")))


def test_read_schedule_binds_by_name(spark, workdir):
    path = os.path.join(workdir, "routes.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("route_type,route_id,agency_id,route_long_name,route_short_name,route_color,route_text_color\n")
        fh.write("3,1012-10,1,A - B,1012-10,509E2F,FFFFFF\n")
        fh.write("x,1013-10,,C,1013-10,,\n")
    rows = feeds.read_schedule(spark, path, "routes").collect()
    assert rows[0].route_id == "1012-10" and rows[0].route_type == 3 and rows[0].route_long_name == "A - B"
    assert rows[1].route_type is None and rows[1].agency_id is None


def test_array_and_map_documents(spark, workdir):
    cat = os.path.join(workdir, "linhas")
    os.makedirs(cat)
    with open(os.path.join(cat, "linhas_20240102_030000_1.json"), "w") as fh:
        json.dump([{"cl": 1000, "lc": False, "lt": "1012", "sl": 1, "tl": 10, "tp": "A", "ts": "B"},
                   {"cl": "x", "lt": "1013"}], fh)
    with open(os.path.join(cat, "linhas_20240102_030000_2.json"), "w") as fh:
        fh.write('[{"cl": 1000, ')  # truncated on purpose
    rows = feeds.read_array_documents(spark, cat).collect()
    assert sorted((r.cl, r.lt) for r in rows if r.cl) == [(1000, "1012")]
    assert len(rows) == 2 and all(r.file_path.endswith("_1.json") for r in rows)

    stops = os.path.join(workdir, "paradas")
    os.makedirs(stops)
    with open(os.path.join(stops, "paradas_20240102_033000.json"), "w") as fh:
        json.dump({"1000": [{"cp": 5, "np": "X", "ed": "Y", "py": 1.0, "px": 2.0}], "1001": [], "1002": None}, fh)
    entries = {r.line_code: r for r in feeds.read_map_documents(spark, stops).collect()}
    assert sorted(entries) == ["1000", "1001", "1002"]
    assert str(entries["1000"].fetch_date) == "2024-01-02"
    assert entries["1001"].stops == [] and entries["1002"].stops is None


def test_latest_snapshot_and_raw_day(spark, workdir):
    assert feeds.read_latest_snapshot(spark, os.path.join(workdir, "missing")).count() == 0
    for name, hour, mtime in [("posicao_20240102_000100_f00.json", "00:01", 100),
                              ("posicao_20240102_000300_f00.json", "00:03", 300),
                              ("posicao_20240101_235900_f00.json", "23:59", 200)]:
        day = name[8:16]
        path = os.path.join(workdir, "posicao", day[:4], day[4:6], day[6:], name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            json.dump({"hr": hour, "l": []}, fh)
        os.utime(path, (1_700_000_000 + mtime,) * 2)
    # A newer file that is not a poll document is not picked.
    with open(os.path.join(workdir, "posicao", "2024", "01", "02", "_SUCCESS"), "w") as fh:
        fh.write("")
    os.utime(os.path.join(workdir, "posicao", "2024", "01", "02", "_SUCCESS"), (1_700_000_900,) * 2)
    latest = feeds.read_latest_snapshot(spark, workdir).collect()
    assert [r.hr for r in latest] == ["00:03"]
    assert sorted(r.hr for r in feeds.read_raw_day(spark, workdir, "2024-01-02").collect()) == ["00:01", "00:03"]
    assert feeds.read_raw_day(spark, workdir, "2024-01-05").count() == 0


def test_fallback_read(spark, workdir):
    plain = os.path.join(workdir, "plain")
    replace_table(spark.createDataFrame([(1, dt.date(2024, 1, 2))], "a int, ref_date date"), plain,
                  partition_by=["ref_date"])
    got = read_with_fallback(spark, plain)
    assert [(r.a, str(r.ref_date)) for r in got.collect()] == [(1, "2024-01-02")]
    logged = os.path.join(workdir, "logged")
    replace_table(spark.createDataFrame([(1,)], "a int"), logged)
    os.makedirs(os.path.join(logged, "_delta_log"))
    with pytest.raises(RuntimeError, match="transaction log"):
        read_with_fallback(spark, logged)
    with pytest.raises(RuntimeError):
        read_with_fallback(spark, os.path.join(workdir, "nothing"))


def test_replace_table_compacts(spark, workdir):
    path = os.path.join(workdir, "t")
    replace_table(spark.range(100).repartition(8), path, files=2)
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 2


@pytest.mark.parametrize("copy", [True, False])
def test_publish_tables(spark, workdir, copy):
    from fleetlake.sinks.writers import publish_tables
    fact = os.path.join(workdir, "fact")
    replace_table(spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2))],
                                        "vehicle_id int, ref_date date"), fact, partition_by=["ref_date"])
    ns = "pub_copy" if copy else "pub_ext"
    counts = publish_tables(spark, {"fact_position": fact}, ns, os.path.join(workdir, "db"), copy=copy).collect()
    assert [(r.table_name, r.row_count) for r in counts] == [("fact_position", 2)]
    assert spark.table(f"{ns}.fact_position").where("ref_date = '2024-01-02'").count() == 1
    with pytest.raises(RuntimeError):
        publish_tables(spark, {"missing": os.path.join(workdir, "nothing")}, ns, os.path.join(workdir, "db"))
    assert spark.table(f"{ns}.fact_position").count() == 2
    for rows in (3, 4, 5):
        later = os.path.join(workdir, f"fact{rows}")
        replace_table(spark.range(rows).selectExpr("cast(id as int) vehicle_id", "date'2024-01-01' ref_date"), later, partition_by=["ref_date"])
        publish_tables(spark, {"fact_position": later}, ns, os.path.join(workdir, "db"), copy=copy)
        assert spark.table(f"{ns}.fact_position").count() == rows
    # The view, what it shows and the copy before.
    assert len(spark.catalog.listTables(ns)) == 3


def test_insert_writes_few_files_sorted_by_time(spark, workdir):
    rows = spark.range(4000, numPartitions=8).selectExpr("cast(id as int) vehicle_id", "timestamp_seconds(id * 7919 % 172800) snapshot_at")
    rows = rows.withColumn("ref_date", F.to_date("snapshot_at"))
    path = os.path.join(workdir, "positions")
    for part in (rows.where("vehicle_id < 3000"), rows):
        insert_missing(part, path, ["vehicle_id", "snapshot_at"], ["ref_date"], bound_by="snapshot_at")
    stored = spark.read.parquet(path).withColumn("file", F.col("_metadata.file_path"))
    assert stored.count() == 4000 and stored.select("file").distinct().count() == 4
    for _, times in {f: [r.snapshot_at for r in stored.where(F.col("file") == f).collect()] for f, in stored.select("file").distinct().collect()}.items():
        assert times == sorted(times)


def test_timetable_load_from_gtfs_files(spark, workdir):
    from fleetlake.jobs.loads import load_timetable
    gtfs = os.path.join(workdir, "gtfs")
    os.makedirs(gtfs)
    # A made-up two-route timetable; columns deliberately out of file order.
    files = {
        "routes.txt": "route_id,route_long_name,route_type,agency_id,route_short_name,route_color,route_text_color\n"
                      "1012-10,Term. A – Jd. B,3,1,1012-10,509E2F,FFFFFF\nMETRÔ L1,Linha 1,1,2,L1,,\n",
        "stops.txt": "stop_id,stop_name,stop_desc,stop_lat,stop_lon\n007,Praça,,-23.5,-46.6\nS1,Est,,,\n",
        "trips.txt": "route_id,service_id,trip_id,trip_headsign,direction_id,shape_id\n"
                     "1012-10,USD,1012-10-0,Jd. B,0,5\n1012-10,USD,1012-10-0,Jd. C,0,5\n",
        "stop_times.txt": "trip_id,arrival_time,departure_time,stop_id,stop_sequence\n1012-10-0,24:10:00,24:10:00,7,1\n",
        "shapes.txt": "shape_id,shape_pt_lat,shape_pt_lon,shape_pt_sequence,shape_dist_traveled\n5,-23.5,-46.6,1,12345.675\n",
    }
    for name, text in files.items():
        with open(os.path.join(gtfs, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    paths = load_timetable(spark, None, os.path.join(workdir, "silver"), gtfs_dir=gtfs)
    routes = read_table(spark, paths["routes"]).collect()
    assert [(r.sign, r.first_terminal, r.last_terminal) for r in routes] == [("1012-10", "term. a", "jd. b")]
    assert [r.headsign for r in read_table(spark, paths["trips"]).collect()] == ["jd. b"]
    assert [r.arrival_time for r in read_table(spark, paths["stop_times"]).collect()] == ["24:10:00"]
    assert [r.distance_m for r in read_table(spark, paths["shapes"]).collect()] == [12345.67]
    assert sorted(r.stop_id for r in read_table(spark, paths["stops"]).collect()) == ["007", "S1"]


key_values = st.one_of(st.none(), st.integers(0, 4))


@settings(max_examples=8, deadline=None)
@given(batches=st.lists(st.lists(st.tuples(key_values, key_values), max_size=6), min_size=1, max_size=3))
def test_insert_missing_property(spark, batches):
    import tempfile
    path = os.path.join(tempfile.mkdtemp(prefix="fleetlake-prop-"), "t")
    seen = set()
    for batch in batches:
        df = spark.createDataFrame(batch, "a int, b int")
        for _ in range(2):  # each batch is replayed once
            insert_missing(df, path, ["a", "b"])
        seen |= set(batch)
    stored = [tuple(r) for r in read_table(spark, path).collect()] if seen else []
    assert sorted(stored, key=repr) == sorted(seen, key=repr)


def test_catalogue_and_stop_list_readers(spark, workdir):
    cat = os.path.join(workdir, "linhas.json")
    with open(cat, "w", encoding="utf-8") as fh:
        # Made-up search results: one line holding a root array of hits, one with a wrong type.
        fh.write(json.dumps([{"cl": 1000, "lc": False, "lt": "1012", "sl": 1, "tl": 10, "tp": "A", "ts": "B"},
                             {"cl": 1001, "lt": "1013", "sl": 2, "tl": "x"}]) + "\n")
    hits = feeds.read_line_catalog(spark, cat).collect()
    assert sorted((r.cl, r.lt, r.tl) for r in hits) == [(1000, "1012", 10), (1001, "1013", None)]
    stops = os.path.join(workdir, "paradas.json")
    with open(stops, "w", encoding="utf-8") as fh:
        json.dump([{"route_id": 1000, "stops": [{"cp": 5, "np": "X", "ed": "Y", "py": 1.0, "px": 2.0}]},
                   {"route_id": 1001, "stops": []}], fh, indent=2)
    records = feeds.read_line_stops(spark, stops).collect()
    assert [(r.route_id, len(r.stops)) for r in records] == [(1000, 1), (1001, 0)]


def test_compaction_keeps_rows_and_cuts_by_time(spark, workdir):
    path = os.path.join(workdir, "t")
    day, start = dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    rows = [(k, start + dt.timedelta(minutes=k) if k % 7 else None, day if k % 5 else None) for k in range(60)]
    df = spark.createDataFrame(rows + rows[:3], "vehicle_id int, snapshot_at timestamp, ref_date date")
    df.repartition(6).write.partitionBy("ref_date").parquet(path)
    old = spark.read.schema(df.schema).parquet(path)
    whole = compact_table(old, f"{workdir}/whole", "ref_date", "snapshot_at").collect()
    assert {(r.ref_date, r.rows, r.files_after) for r in whole} == {(day, 50, 1), (None, 13, 1)}
    assert all(r.files_before > 1 for r in whole)
    small = compact_table(old, f"{workdir}/small", "ref_date", "snapshot_at", file_bytes=1000).collect()
    assert all(r.files_after <= r.files_before for r in small)
    again = compact_table(spark.read.schema(df.schema).parquet(f"{workdir}/whole"), f"{workdir}/again", "ref_date", "snapshot_at")
    assert all(r.files_after == r.files_before == 1 for r in again.collect())
    for name in ("whole", "small", "again"):
        new = spark.read.schema(df.schema).parquet(f"{workdir}/{name}")
        assert new.exceptAll(df).count() == 0 and df.exceptAll(new).count() == 0


def test_compacted_files_hold_equally_many_rows(spark, workdir):
    """One report a year late doesn't leave all others to one file."""
    start = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    times = [start + dt.timedelta(minutes=k) for k in range(99)] + [start + dt.timedelta(days=365)]
    rows = spark.createDataFrame([(k, t, start.date()) for k, t in enumerate(times)], "vehicle_id int, snapshot_at timestamp, ref_date date")
    source = os.path.join(workdir, "many")
    for part in (0, 1):
        rows.where(F.col("vehicle_id") % 2 == part).coalesce(1).write.mode("append").partitionBy("ref_date").parquet(source)
    table = spark.read.schema(rows.schema).parquet(source)
    assert [tuple(r)[1:] for r in compact_table(table, f"{workdir}/few", "ref_date", "snapshot_at", file_bytes=1).collect()] == [(100, 2, 2)]
    files = spark.read.parquet(f"{workdir}/few").groupBy(F.input_file_name()).count().collect()
    assert [r["count"] for r in files] == [50, 50]


def test_many_folders_are_listed_in_few_tasks(spark, workdir):
    spark.range(60).selectExpr("id", "id AS folder").write.partitionBy("folder").parquet(f"{workdir}/t")
    before, sc = spark.conf.get(LISTING_TASKS, None), spark.sparkContext
    sc.setJobGroup(workdir, "lists folders")
    table = read_table(spark, f"{workdir}/t", schema="id long, folder int")
    jobs = [sc.statusTracker().getJobInfo(j) for j in sc.statusTracker().getJobIdsForGroup(workdir)]
    sc.setLocalProperty("spark.jobGroup.id", None)
    tasks = [sc.statusTracker().getStageInfo(s).numTasks for j in jobs for s in j.stageIds]
    assert tasks and max(tasks) <= 4 * sc.defaultParallelism
    assert table.count() == 60 and spark.conf.get(LISTING_TASKS, None) == before


def test_compaction_reads_a_table_twice(spark, workdir):
    """Once to count its rows and once to write them; the new files are only listed."""
    schema, start = "vehicle_id int, snapshot_at timestamp, ref_date date", dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    source, reads = os.path.join(workdir, "many"), spark.sparkContext.accumulator(0)
    rows = spark.createDataFrame([(k, start + dt.timedelta(minutes=k), start.date()) for k in range(50)], schema)
    rows.repartition(5).write.partitionBy("ref_date").parquet(source)

    def seen(vehicle):
        reads.add(1)
        return vehicle

    table = spark.read.schema(schema).parquet(source)
    counted = table.where(F.udf(seen, "int")("vehicle_id") >= 0)
    assert [tuple(r)[1:] for r in compact_table(counted, f"{workdir}/few", "ref_date", "snapshot_at").collect()] == [(50, 5, 1)]
    assert reads.value == 2 * 50


def test_compaction_of_a_table_without_rows(spark, workdir):
    schema = "vehicle_id int, snapshot_at timestamp, ref_date date"
    spark.createDataFrame([], schema).write.partitionBy("ref_date").parquet(f"{workdir}/none")
    assert compact_table(spark.read.schema(schema).parquet(f"{workdir}/none"), f"{workdir}/new", "ref_date", "snapshot_at").collect() == []
    assert spark.read.schema(schema).parquet(f"{workdir}/new").count() == 0


def test_archive_passes_documents_on_unsorted(spark, workdir, monkeypatch):
    """Also with more days in a task than it keeps files open for, with a missing time, and with repeated documents."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS by_day (v INT, day INT) USING parquet PARTITIONED BY (day) LOCATION '{workdir}/by_day'")
    plan, write, plans = "EXPLAIN INSERT INTO by_day SELECT CAST(id AS INT), CAST(id % 3 AS INT) FROM range(9)", DataFrameWriter.text, []
    monkeypatch.setattr(DataFrameWriter, "text", lambda self, *a, **k: (plans.append(spark.sql(plan).first()[0]), write(self, *a, **k)))
    start, before = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc), spark.conf.get(OPEN_FILES)
    rows = [(f"{k:03d}", start + dt.timedelta(days=k % 50) if k % 60 else None) for k in range(120)]
    docs = spark.createDataFrame([*rows, rows[7]], "hr string, captured_at timestamp").coalesce(1)
    land_raw(docs, f"{workdir}/archive", "posicao", ["hr"], "captured_at")
    assert "Sort" in spark.sql(plan).first()[0] and len(plans) == 1 and "Sort" not in plans[0]
    assert spark.conf.get(OPEN_FILES) == before
    landed = spark.read.schema("hr string, year int, month int, day int").json(f"{workdir}/archive/dataset=posicao").collect()
    assert sorted((r.hr, r.year and dt.date(r.year, r.month, r.day)) for r in landed) == sorted((h, t and t.date()) for h, t in [*rows, rows[7]])


def test_later_inserts_skip_stored_rows_of_other_times(spark, workdir):
    """Stored files tell the range of their times; rows without a time and those stored in the older form are still found."""
    path, before = os.path.join(workdir, "positions"), spark.conf.get(STORED_TIMES)
    start = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    schema = "vehicle_id int, snapshot_at timestamp, ref_date date"
    rows = spark.createDataFrame([(k, start + dt.timedelta(minutes=k), start.date()) for k in range(50)] + [(None, None, None)], schema)
    rows.where("vehicle_id < 10").write.partitionBy("ref_date").parquet(path)
    old = {f for _, _, names in os.walk(path) for f in names}
    for _ in range(2):
        insert_missing(rows, path, schemas.SNAPSHOT_KEY, ["ref_date"], bound_by="snapshot_at")
    assert spark.read.schema(schema).parquet(path).exceptAll(rows).count() == 0 and spark.read.parquet(path).count() == 51
    assert spark.conf.get(STORED_TIMES) == before == "INT96"
    files = [os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet") and f not in old]
    times = [ParquetFile(f).metadata.row_group(0).column(1) for f in files if "ref_date=2024" in f]
    assert [(t.path_in_schema, t.statistics.min, t.statistics.max) for t in times] == [
        ("snapshot_at", start + dt.timedelta(minutes=10), start + dt.timedelta(minutes=49))]
