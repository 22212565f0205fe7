"""How catalogue lines changed over the days, and which entry was valid for each position."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.times import utc_date

ENTRY = ["circular", "sign", "direction", "main_terminal", "secondary_terminal"]


def line_versions(lines: DataFrame) -> DataFrame:
    """line_id, valid_from, valid_to and the entry of every version of each line in ``lines``, daily catalogue rows.

    A version ends on the day the next begins; the latest has no end. Days without the line end nothing, as a
    failed search leaves a catalogue partial.
    """
    order = Window.partitionBy("line_id").orderBy("ref_date")
    entry = F.struct(*ENTRY)
    changed = F.lag("ref_date").over(order).isNull() | ~F.lag(entry).over(order).eqNullSafe(entry)
    return (lines.where("line_id is not null").select("line_id", "ref_date", *ENTRY).withColumn("_changed", changed).where("_changed")
            .select("line_id", F.col("ref_date").alias("valid_from"), F.lead("ref_date").over(order).alias("valid_to"), *ENTRY))


def positions_with_entry(positions: DataFrame, versions: DataFrame) -> DataFrame:
    """``positions`` with ``entry``, their line's version on their UTC day; NULL before the first and without a time."""
    day = utc_date("snapshot_at")
    entry = versions.select(F.col("line_id").alias("_line"), F.struct("valid_from", "valid_to", *ENTRY).alias("entry"))
    valid = (F.col("line_id") == F.col("_line")) & (day >= F.col("entry.valid_from")) & (F.col("entry.valid_to").isNull() | (day < F.col("entry.valid_to")))
    return positions.join(entry, valid, "left").drop("_line")


def line_history(versions: DataFrame, positions: DataFrame) -> DataFrame:
    """Each version with the number of ``positions``, those of positions_with_entry, that it was valid for."""
    key = ["line_id", "valid_from"]
    counts = positions.where("entry is not null").groupBy("line_id", "entry.valid_from").agg(F.count(F.lit(1)).alias("positions"))
    return (versions.join(counts, key, "left").withColumn("positions", F.coalesce("positions", F.lit(0)))
            .select(*key, "valid_to", *ENTRY, "positions"))
