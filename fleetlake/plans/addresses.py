"""Street addresses of stops, found by place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import EARTH_RADIUS_KM, great_circle_km, on_unit_sphere
from fleetlake.operators.nearest import around, cell, in_rings

# Sides of the grid cells, in metres through the earth; the last is wider than the earth.
CELL_METRES = (300.0, 3_000.0, 30_000.0, 300_000.0, 3_000_000.0, 13_000_000.0)
AXES = ("x", "y", "z")


def stop_addresses(stops: DataFrame, addresses: DataFrame, work_dir: str) -> DataFrame:
    """stop_id, stop_name, latitude, longitude, address and distance_m of every row of ``stops``.

    ``addresses`` has address, latitude and longitude; those without one of them don't count. A stop gets the nearest
    address by great-circle distance, the least of equally near ones, or NULL without coordinates or addresses. Places
    are points on a sphere in three dimensions, so cells have one size everywhere. Each place is searched once.
    """
    place, radius = ["latitude", "longitude"], 1000 * EARTH_RADIUS_KM
    located = lambda df: df.where("latitude is not null and longitude is not null")
    on_sphere = dict(zip(AXES, on_unit_sphere(F.col("latitude"), F.col("longitude"))))
    known = (located(addresses).where("address != ''").groupBy(*place).agg(F.min("address").alias("address")).withColumns(on_sphere)
             .select("address", *[F.col(c).alias(f"to_{c}") for c in (*place, *AXES)]))
    metres = 1000 * great_circle_km(F.col("latitude"), F.col("longitude"), F.col("to_latitude"), F.col("to_longitude"))

    def search(rows: DataFrame, side: float) -> DataFrame:
        cells = known.select("*", *[cell(F.col(f"to_{a}") * radius, side).alias(f"cell_{a}") for a in AXES])
        near = rows.select("*", F.explode(around(len(AXES))).alias("step"))
        near = near.select("*", *[(cell(F.col(a) * radius, side) + F.col("step")[k]).alias(f"cell_{a}") for k, a in enumerate(AXES)])
        pairs = near.join(cells, [f"cell_{a}" for a in AXES])
        best = pairs.groupBy(*place).agg(F.min(F.struct(metres.alias("away"), "address")).alias("best"))
        return rows.join(best, place, "left")

    found = in_rings(located(stops).select(*place).distinct().withColumns(on_sphere), search, CELL_METRES, work_dir)
    return (stops.join(found.select(*place, "best"), place, "left")
            .select("stop_id", "stop_name", *place, F.col("best.address").alias("address"), F.col("best.away").alias("distance_m")))
