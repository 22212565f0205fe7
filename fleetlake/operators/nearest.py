"""Nearest neighbours by distance, searched in growing rings of grid cells.

A search with cells of one side looks at the cell of each row and those around it, so it is sure
of anything found within that side. Rows that find nothing so near go on with larger cells. Most
are settled by the first ring, and no step compares all rows with all others.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.functions.geo import METRES_PER_DEGREE

# How far searches along routes reach, in metres; the last takes in everything.
REACHES = (200.0, 2_000.0, 20_000.0, math.inf)
# Sides of the cells of pieces, by how far a search reaches. Wider cells hold more pieces to measure, and fewer copies of each.
REACHES_PER_CELL = 2.5
# Pieces that are reached from more cells than this, in either direction, are measured from everywhere.
MOST_CELLS = 8
# What is known of a piece of a route: its number, start and way to its end in degrees, its length and the route's up to it.
PIECE = ("part", "x", "y", "dx", "dy", "length", "before")
# Places on a route that are equally near, in metres; the first counts.
SAME_METRES = 0.001
# Rows measured at once, so that whole routes near each of them fit into memory.
MEASURED_ROWS = 1_000


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` as stored at ``path``; Spark then knows its size when it picks joins."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_rings(rows: DataFrame, search: Callable[[DataFrame, float], DataFrame], sides: Sequence[float], work_dir: str,
             kept: Sequence[str] | None = None) -> DataFrame:
    """``rows``, or their columns ``kept``, with ``best``, what ``search`` found nearest; NULL where the last ring holds nothing either.

    ``search(rows, side)`` looks at cells of that side and adds ``best``, a struct whose ``away`` is a distance in the
    unit of ``sides``. With the last side, cells must reach everything. Each ring is stored under ``work_dir``, with the
    other columns only for rows that go on to the next.
    """
    done, kept = None, list(kept or rows.columns)
    for ring, side in enumerate(sides):
        settled = F.coalesce(F.col("best.away") <= side, F.lit(False)) | F.lit(ring == len(sides) - 1)
        onward = F.when(~settled, F.struct(*rows.columns)).alias("onward")
        found = written(search(rows, side).select(*kept, "best", onward), f"{work_dir}/ring={ring}")
        part = found.where("onward is null").drop("onward")
        done = done.unionByName(part) if done else part
        rows = found.where("onward is not null").select("onward.*")
        if rows.isEmpty():
            break
    return done


def with_pieces(rows: DataFrame, pieces: DataFrame, route: str, reach: float) -> DataFrame:
    """``rows`` with ``near``, an array of the pieces of their ``route`` within ``reach`` of them and of some farther ones.

    Rows lie at at_x and at_y; a column ``piece`` holds what is to be known of the piece from x and y to x + dx and y + dy.
    Each piece is filed under all cells it can be reached from, so the many rows look at one cell each and are not repeated.
    """
    side = reach * REACHES_PER_CELL
    low = {f"low_{c}": cell(F.least(F.col(c), F.col(c) + F.col(f"d{c}")) - F.lit(reach), side) for c in "xy"}
    high = {f"high_{c}": cell(F.greatest(F.col(c), F.col(c) + F.col(f"d{c}")) + F.lit(reach), side) for c in "xy"}
    spans = pieces.select(route, "piece", *[v.alias(k) for k, v in {**low, **high}.items()])
    wide = (F.col("high_x") - F.col("low_x") > MOST_CELLS) | (F.col("high_y") - F.col("low_y") > MOST_CELLS)
    cells = (spans.where(~wide).withColumn("cell_x", F.explode(F.sequence("low_x", "high_x"))).withColumn("cell_y", F.explode(F.sequence("low_y", "high_y")))
             .groupBy(route, "cell_x", "cell_y").agg(F.collect_list("piece").alias("near")))
    found = (rows.withColumns({"cell_x": cell(F.col("at_x"), side), "cell_y": cell(F.col("at_y"), side)}).drop("at_x", "at_y")
             .join(cells, [route, "cell_x", "cell_y"], "left").drop("cell_x", "cell_y"))
    far = spans.where(wide)
    if far.isEmpty():
        return found
    everywhere = far.groupBy(route).agg(F.collect_list("piece").alias("far"))
    return (found.join(everywhere, route, "left")
            .withColumn("near", F.concat(F.coalesce("near", F.array()), F.coalesce("far", F.array()))).drop("far"))


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``with_pieces`` with away_m and distance_m of the nearest piece in place of ``near``; NULL where there is none."""
    for whole in batches:
        for start in range(0, whole.num_rows, MEASURED_ROWS):
            batch = whole.slice(start, MEASURED_ROWS)
            near = batch.column("near")
            counts = pc.fill_null(pc.list_value_length(near), 0).to_numpy(zero_copy_only=False)
            row, some = np.repeat(np.arange(len(counts)), counts), counts > 0
            first, spread = (np.cumsum(counts) - counts)[some], np.repeat(np.arange(some.sum()), counts[some])
            pieces = near.flatten()
            part, x, y, dx, dy, length, before = (pieces.field(n).to_numpy(zero_copy_only=False) for n in PIECE)
            longitude, latitude, east = (batch.column(n).to_numpy(zero_copy_only=False)[row] for n in ("longitude", "latitude", "east"))
            x, y, dx, dy = (x - longitude) * east, (y - latitude) * METRES_PER_DEGREE, dx * east, dy * METRES_PER_DEGREE
            square = dx * dx + dy * dy
            # How far along a piece its nearest point lies; a piece without length is its start.
            share = np.clip(-(x * dx + y * dy) / np.where(square > 0, square, 1.0), 0.0, 1.0)
            away, best = np.hypot(x + share * dx, y + share * dy), np.full((2, len(counts)), np.nan)
            if some.any():
                best[0, some] = np.minimum.reduceat(away, first)
                part = np.where(away > best[0, some][spread] + SAME_METRES, np.iinfo(np.int32).max, part)
                chosen = part == np.minimum.reduceat(part, first)[spread]
                best[1, some] = np.minimum.reduceat(np.where(chosen, before + share * length, np.inf), first)
            kept = [n for n in batch.schema.names if n != "near"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), *(pa.array(b, mask=~some) for b in best)], [*kept, "away_m", "distance_m"])


def nearest_piece(rows: DataFrame, pieces: DataFrame, route: str, reach: float) -> DataFrame:
    """``rows`` with ``best``: away, the metres to the nearest piece of their route, and distance_m, the route's length up to there.

    ``rows`` have longitude, latitude and east, the metres of a degree of longitude. Of pieces equally near, the first counts.
    """
    near = with_pieces(rows, pieces, route, reach)
    schema = StructType([f for f in near.schema if f.name != "near"]).add("away_m", "double").add("distance_m", "double")
    return near.mapInArrow(measure, schema).select(*[c for c in rows.columns if c not in ("at_x", "at_y")], F.struct(F.col("away_m").alias("away"), "distance_m").alias("best"))


def cell(value: Column, side: float) -> Column:
    """Number of the cell of ``side`` that holds a coordinate."""
    return F.floor(value / F.lit(float(side)))


def around(dimensions: int) -> Column:
    """The steps to a cell itself and to all cells around it, as an array of arrays to explode."""
    steps = [[]]
    for _ in range(dimensions):
        steps = [[*s, k] for s in steps for k in (-1, 0, 1)]
    return F.array(*[F.array(*[F.lit(k) for k in s]) for s in steps])
