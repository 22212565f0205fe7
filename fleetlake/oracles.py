"""Reference SQL of the packaged jobs, for testing them against an independent engine."""

from __future__ import annotations

from fleetlake.jobs.reference_sql import REFERENCE_SQL, RUN_TIME_JOBS


def reference_sql(include_run_time: bool = False) -> dict[str, str]:
    """Job name -> DuckDB SQL over the raw tables registered as views under their names.

    Jobs whose rows carry their run time (``ingested_at``, ``built_at``) are left
    out unless ``include_run_time``; their statements omit those columns.
    """
    return {name: sql for name, sql in REFERENCE_SQL.items() if include_run_time or name not in RUN_TIME_JOBS}
