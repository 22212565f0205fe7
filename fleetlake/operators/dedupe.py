"""Deduplication and merging by key.

All of them keep one row per key with a total order, so the survivor is
repeatable. They are written as ``row_number() == 1`` over a key window, which
Spark plans with a partial per-key limit before the shuffle (map-side
reduction), so a hot key does not move all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``."""
    return df.select(*cols).distinct()


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key (NULL equal to NULL): the first under ``order``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


def dedupe(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """One row per key. With no order the survivor is the least row over all columns, so it is repeatable.

    When every column is a key, rows of one key are identical and a plain
    ``dropDuplicates`` (map-side combined) is exact.
    """
    if order is None:
        rest = [c for c in df.columns if c not in keys]
        if not rest:
            return df.dropDuplicates(list(keys))
        order = [F.col(c).asc_nulls_last() for c in rest]
    return first_by(df, keys, order)


def latest_by_key(df: DataFrame, keys: Sequence[str], recency: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The last record seen for each key: greatest ``recency``, then greatest ``tiebreak`` values, NULL least."""
    order = [F.col(recency).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tiebreak]
    return first_by(df, keys, order)


def merge_catalogs(*results: DataFrame, keys: Sequence[str] = ("cl",)) -> DataFrame:
    """Combines overlapping search results; a later result (higher position) wins for a key."""
    tagged = [r.withColumn("_source", F.lit(i)) for i, r in enumerate(results)]
    combined = tagged[0]
    for other in tagged[1:]:
        combined = combined.unionByName(other)
    rest = [c for c in results[0].columns if c not in keys]
    return latest_by_key(combined, list(keys), "_source", rest).drop("_source")
