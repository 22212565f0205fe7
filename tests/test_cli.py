import os

from datasets import tables

from fleetlake.__main__ import main, packaged_jobs


def test_list_shows_runnable_jobs(capsys):
    main(["list"])
    listed = capsys.readouterr().out.split("\n")
    names = {line.split()[0] for line in listed if line.strip()}
    assert names == set(packaged_jobs()) and "buses_by_region" in names and "load_timetable" not in names


def test_run_writes_output(spark, workdir, capsys):
    out = os.path.join(workdir, "range")
    main(["run", "stop_sequence_range", tables("odd"), "--output", out, "--show", "1"])
    assert spark.read.parquet(out).count() == 1
    assert "min_sequence" in capsys.readouterr().out
