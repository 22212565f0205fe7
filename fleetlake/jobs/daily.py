"""The recurring loads of one day, from landed files into one lasting set of tables.

A landing root holds the feeds as they arrive, one JSON document per file:
``posicao/YYYY/MM/DD/posicao_YYYYMMDD_HHMMSS.json`` for polls, and the same under ``linhas`` for the
line catalogue and ``paradas`` for the stops of lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import schemas
from fleetlake.jobs import loads
from fleetlake.jobs.common import on_utc_day, run_together
from fleetlake.sinks.writers import publish_tables, replace_table
from fleetlake.sources.feeds import read_landed_arrays, read_position_documents
from fleetlake.sources.tables import path_exists

COUNTED = ("lines", "line_stops", "dim_line", "dim_stop", "positions", "fact_position")
GOLD = ("dim_line", "dim_stop", "fact_position")


def landed_polls(spark: SparkSession, landing: str, day: dt.date) -> DataFrame:
    """Polls that landed on the UTC ``day``, whatever day they were captured on; other files are listed, not read."""
    if not path_exists(spark, f"{landing}/posicao"):
        return spark.createDataFrame([], schemas.POSITION_SNAPSHOT)
    return on_utc_day(read_position_documents(spark, f"{landing}/posicao"), day, "landed_at")


def load_day(spark: SparkSession, landing: str, warehouse: str, day: dt.date | str, namespace: str | None = None,
             as_of: dt.datetime | None = None) -> dict[str, int]:
    """Brings the tables under ``warehouse`` up to date with what landed on the UTC ``day``; returns their row counts.

    The timetable must be there already (:func:`fleetlake.jobs.loads.load_timetable`). Catalogue and stop lists
    replace their tables on days that have a document and stay otherwise. Positions and facts are only added to, so
    running a day again changes nothing. With ``namespace`` the gold tables are published there at the end: facts where
    they are stored, dimensions as copies, so that a run that fails on the way leaves the earlier publication whole.
    """
    day = dt.date.fromisoformat(str(day))
    path = {name: f"{warehouse.rstrip('/')}/{name}" for name in (*COUNTED, *loads.TIMETABLE)}

    def lines() -> None:
        hits = read_landed_arrays(spark, landing, "linhas", schemas.CATALOG_HIT, day)
        if hits is not None:
            # A landed catalogue is already merged from its searches.
            loads.load_lines(hits.withColumn("search_term", F.lit(None).cast("string")), path["lines"], as_of)

    def line_stops() -> None:
        records = read_landed_arrays(spark, landing, "paradas", schemas.LINE_STOP_RECORD, day)
        if records is not None:
            loads.load_line_stops(records, day, path["line_stops"], as_of)

    for name in ("lines", "line_stops"):
        if not path_exists(spark, path[name]):
            replace_table(spark.createDataFrame([], schemas.STORED[name]), path[name], partition_by=["ref_date"])
    run_together(lines, line_stops, lambda: loads.load_positions(landed_polls(spark, landing, day), path["positions"], as_of))
    latest = loads.stored(spark, path["lines"], "lines").agg(F.max("ref_date")).first()[0]
    run_together(lambda: loads.load_dim_line(spark, path["lines"], path["routes"], latest, path["dim_line"], as_of),
                 lambda: loads.load_dim_stop(spark, path, path["line_stops"], path["dim_stop"], as_of))
    loads.load_fact(spark, path["positions"], path["dim_line"], path["fact_position"], as_of)
    if namespace:
        publish_tables(spark, {n: path[n] for n in GOLD}, namespace, f"{warehouse.rstrip('/')}/published/{namespace}.db",
                       copy=("dim_line", "dim_stop"), schemas={n: schemas.STORED[n] for n in GOLD},
                       partition_by={"fact_position": ["ref_date"]})
    return dict(zip(COUNTED, run_together(*[loads.stored(spark, path[n], n).count for n in COUNTED])))
