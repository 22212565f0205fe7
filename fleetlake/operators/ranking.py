"""Top-k, ordered heads and repeatable per-group samples.

Global top-k uses ``orderBy(...).limit(k)``, which Spark runs as a distributed
take-ordered (each task keeps its own k best); ranks are numbered on those k
rows only. Per-group limits use ``row_number`` under a filter, which Spark
plans with a partial group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` (a total order), numbered 1..k in ``rank``."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def ordered_head(df: DataFrame, order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """First ``n`` rows under a multi-key, mixed-direction sort, numbered from 1."""
    return top_k(df, order, n, rank)


def seeded_hash(seed: str, key: Column | str) -> Column:
    """Lower-case hex MD5 of ``seed`` followed by the key as text (``NULL`` text for a NULL key)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(seed), F.coalesce(k.cast("string"), F.lit("NULL"))))


def sample_per_group(df: DataFrame, by: str, key: str, n: int = 3, seed: str = "42",
                     tiebreak: Sequence[str] = (), pick: str = "pick") -> DataFrame:
    """Up to ``n`` rows per group with the smallest seeded hash of ``key``; the same seed gives the same sample."""
    order = [seeded_hash(seed, key).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    window = Window.partitionBy(by).orderBy(*order)
    return df.withColumn(pick, F.row_number().over(window)).where(F.col(pick) <= n)
