"""Tables that a job writes once and reads several times, in the cluster's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlake.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a fresh folder and reads it back.

    Later steps read the files, whichever executors are lost meanwhile, and Spark knows their size when
    it picks joins. The files stay, as results read them when they are shown or saved.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
