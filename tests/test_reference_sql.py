"""Every job with a reference statement returns the statement's rows on the odd and sf0.01 tables."""

import pytest
from compare import diff, duckdb_rows, spark_rows
from datasets import tables

from fleetlake.jobs import checks, loads, reports, storage, streams
from fleetlake.jobs.reference_sql import REFERENCE_SQL, RUN_TIME_COLUMNS

JOBS = {}
for module in (reports, loads, checks, storage, streams):
    for name in REFERENCE_SQL:
        job = getattr(module, name, None)
        if job is not None and job.__module__ == module.__name__:
            JOBS[name] = job


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, name, table_set):
    folder = tables(table_set)
    result = diff(spark_rows(JOBS[name](spark, folder), RUN_TIME_COLUMNS), duckdb_rows(folder, REFERENCE_SQL[name]))
    assert result is None, result
