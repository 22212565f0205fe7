"""Table-level column operations: conforming, stamping, deriving dates, stripping accents."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.text import strip_accents
from fleetlake.functions.times import utc_date
from fleetlake.functions.values import round_coordinate


def conform(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """One ``select`` that renames, reorders and drops columns, struct fields included.

    ``mapping`` is output name -> source column path (``"b.cl"``) or expression, in output order.
    """
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(name) for name, src in mapping.items()])


def stamp(df: DataFrame, as_of: dt.datetime | None = None, date_col: str | None = "ref_date",
          time_col: str | None = "ingested_at") -> DataFrame:
    """Adds the run's UTC date and audit timestamp (``as_of``, else the query time)."""
    ts = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    cols = []
    if date_col:
        cols.append(utc_date(ts).alias(date_col))
    if time_col:
        cols.append(ts.alias(time_col))
    return df.select("*", *cols)


def derive_dates(df: DataFrame, dates: Mapping[str, str] | None = None) -> DataFrame:
    """Adds the UTC date of timestamp columns, e.g. ``{"gps_date": "reported_at", "snapshot_date": "snapshot_at"}``."""
    dates = dates or {"ref_date": "reported_at"}
    return df.select("*", *[utc_date(src).alias(name) for name, src in dates.items()])


def strip_accent_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replaces text columns by their accent-stripped form, case and NULLs kept."""
    return df.withColumns({c: strip_accents(c) for c in cols})


def round_coordinates(df: DataFrame, cols: Sequence[str] = ("latitude", "longitude"), digits: int = 6) -> DataFrame:
    """Rounds coordinate columns half away from zero."""
    return df.withColumns({c: round_coordinate(c, digits) for c in cols})
