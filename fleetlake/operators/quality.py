"""Data-quality checks. Each returns a DataFrame to store, alert on or read.

Single-row checks are one aggregate pass; multi-table checks union tagged rows
and aggregate once instead of joining one-row results to each other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.values import percentage


def dependency_violations(df: DataFrame, key: str, value: str, kind: str) -> DataFrame:
    """Non-null ``key`` values with two or more distinct non-null ``value`` values.

    Returns ``kind``, ``key`` (as text), ``counterparts`` (sorted text) and their count.
    """
    pairs = (df.select(F.col(key).alias("_k"), F.col(value).alias("_v"))
             .where(F.col("_k").isNotNull() & F.col("_v").isNotNull()).distinct())
    grouped = pairs.groupBy("_k").agg(F.sort_array(F.collect_list(F.col("_v").cast("string"))).alias("counterparts"))
    return (grouped.where(F.size("counterparts") >= 2)
            .select(F.lit(kind).alias("kind"), F.col("_k").cast("string").alias("key"), "counterparts",
                    F.size("counterparts").alias("counterpart_count")))


def duplicate_keys(df: DataFrame, keys: Sequence[str], name: str = "rows") -> DataFrame:
    """Non-null key values that occur in two or more rows, with their row count."""
    return (df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
            .where(F.col(name) >= 2))


def null_counts(df: DataFrame, checks: Mapping[str, Column], total: str = "rows") -> DataFrame:
    """One row: the row count and, per named condition, the rows meeting it."""
    return df.agg(F.count(F.lit(1)).alias(total), *[F.count_if(cond).alias(name) for name, cond in checks.items()])


def rows_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` is NULL, unchanged."""
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.where(cond)


def cardinalities(measures: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per measure: distinct values of a column, NULL counting as one value (1, 1, NULL give 2)."""
    parts = []
    for measure, (df, col) in measures.items():
        counted = df.agg((F.count_distinct(F.col(col)) + F.coalesce(F.max(F.col(col).isNull().cast("long")),
                                                                   F.lit(0))).alias("distinct_values"))
        parts.append(counted.select(F.lit(measure).alias("measure"), F.col("distinct_values").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_mismatches(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row: rows, and rows where ``a`` and ``b`` are both non-null and differ."""
    return df.agg(F.count(F.lit(1)).alias("routes"),
                  F.count_if(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).alias("mismatches"))


def key_match_rate(catalogue: DataFrame, timetable: DataFrame, key: str = "stop_id") -> DataFrame:
    """Rows and distinct keys on each side, keys on both, and matches as a share of the catalogue's keys.

    Both sides are tagged and grouped by key once, then summed in one pass.
    """
    tagged = (catalogue.select(F.col(key).alias("_k"), F.lit(1).alias("_c"), F.lit(0).alias("_t"))
              .unionByName(timetable.select(F.col(key).alias("_k"), F.lit(0).alias("_c"), F.lit(1).alias("_t"))))
    per_key = tagged.groupBy("_k").agg(F.sum("_c").alias("_c"), F.sum("_t").alias("_t"))
    known = F.col("_k").isNotNull()
    totals = per_key.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("catalogue_rows"),
        F.coalesce(F.sum("_t"), F.lit(0)).cast("long").alias("timetable_rows"),
        F.count_if(known & (F.col("_c") > 0)).alias("catalogue_keys"),
        F.count_if(known & (F.col("_t") > 0)).alias("timetable_keys"),
        F.count_if(known & (F.col("_c") > 0) & (F.col("_t") > 0)).alias("matching_keys"),
    )
    return totals.withColumn("match_pct", percentage("matching_keys", F.when(F.col("catalogue_keys") > 0,
                                                                             F.col("catalogue_keys"))))


def row_reconciliation(stage_counts: DataFrame) -> DataFrame:
    """Adds ``change``: rows minus the previous step's rows (NULL for the first step)."""
    return stage_counts.withColumn("change", F.col("rows") - F.lag("rows").over(Window.orderBy("step")))


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: table name, column, type, row count and non-null count."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_nn{i}").alias("non_null"))
        for i, f in enumerate(fields)]))
    return counts.select(F.col("_rows").alias("rows"), stacked.alias("c")).select(
        F.lit(name).alias("table_name"), "c.column_name", "c.data_type", "rows", "c.non_null")


def table_catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profiles of every table, one row per column."""
    parts = [table_profile(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_changes(history: DataFrame, date_col: str, key: str, compare: Sequence[str],
                     report: Sequence[str]) -> DataFrame:
    """Keys added, removed or changed between the two latest snapshots of a dated table.

    Compares by non-null ``key``; a key is changed when any ``compare`` column
    differs (NULL equal to NULL). Reports the ``report`` columns of the later
    snapshot, or of the earlier one for removed keys.
    """
    days = [r[0] for r in history.select(date_col).where(F.col(date_col).isNotNull()).distinct()
            .orderBy(F.col(date_col).desc()).limit(2).collect()]
    later = days[0] if days else None
    earlier = days[1] if len(days) > 1 else None
    cols = [key, *dict.fromkeys([*compare, *report])]
    cur = history.where(F.col(date_col) == F.lit(later)).where(F.col(key).isNotNull()).select(*cols)
    prev = history.where(F.col(date_col) == F.lit(earlier)).where(F.col(key).isNotNull()).select(*cols)
    joined = cur.alias("d").join(prev.alias("p"), F.col(f"d.{key}") == F.col(f"p.{key}"), "full_outer")
    same = None
    for c in compare:
        eq = F.col(f"d.{c}").eqNullSafe(F.col(f"p.{c}"))
        same = eq if same is None else same & eq
    change = (F.when(F.col(f"p.{key}").isNull(), "added").when(F.col(f"d.{key}").isNull(), "removed")
              .when(~same, "changed"))
    removed = F.col(f"d.{key}").isNull()
    return joined.select(
        F.coalesce(F.col(f"d.{key}"), F.col(f"p.{key}")).alias(key), change.alias("change"),
        *[F.when(removed, F.col(f"p.{c}")).otherwise(F.col(f"d.{c}")).alias(c) for c in report],
    ).where(F.col("change").isNotNull())


def column_values(df: DataFrame, table_name: str, leave_out: Sequence[str] = ("ingested_at", "built_at")) -> DataFrame:
    """table_name, column_name, rows, non_null and distinct_values of every column but those of the run time."""
    cols = [c for c in df.columns if c not in leave_out]
    counted = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"n_{c}") for c in cols],
                     *[F.count_distinct(c).alias(f"d_{c}") for c in cols])
    lines = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), F.col("rows"),
                      F.col(f"n_{c}").alias("non_null"), F.col(f"d_{c}").alias("distinct_values")) for c in cols]
    return counted.select(F.inline(F.array(*lines)))
