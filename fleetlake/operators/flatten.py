"""Generators that flatten nested feeds. None of them shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.values import to_int_id


def flatten_positions(snapshots: DataFrame, keep: tuple[str, ...] = ("file_path", "captured_at", "landed_at", "hr"),
                      block_filter=None) -> DataFrame:
    """Snapshot -> line blocks -> vehicles, with each entry's position in its document.

    Returns ``keep`` columns plus ``block_pos``, ``b`` (the line block), ``vehicle_pos`` and
    ``v`` (the vehicle). Empty or NULL arrays give no rows. ``block_filter`` (a Column over
    ``b``) drops blocks before their vehicles are expanded.
    """
    blocks = snapshots.select(*keep, F.posexplode("l").alias("block_pos", "b"))
    if block_filter is not None:
        blocks = blocks.where(block_filter)
    return blocks.select(*keep, "block_pos", "b", F.posexplode("b.vs").alias("vehicle_pos", "v"))


def flatten_line_stops(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (line, stop) of ``{route_id, stops[]}`` records: ``route_id``, ``stop`` and ``keep``."""
    return records.select(*keep, "route_id", F.explode("stops").alias("stop"))


def flatten_stop_map(documents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map of line code text -> stops, expanded to one row per stop with an int ``line_id``."""
    entries = documents.select(*keep, F.explode("stop_map").alias("line_code", "stops"))
    return entries.select(*keep, "line_code", to_int_id("line_code").alias("line_id"),
                          F.explode("stops").alias("stop"))
