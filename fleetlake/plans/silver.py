"""Silver table builders: raw feeds in, clean tables out.

Builders do no I/O and take the run time as a parameter (``None`` means the
current time), so the same code serves batch jobs, streaming micro-batches and
tests. Cleaning happens per row and per nested block before any shuffle; the
position build shuffles once for the key deduplication.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake import config, schemas
from fleetlake.functions.text import line_sign, normalize_text, split_terminals
from fleetlake.functions.times import parse_snapshot_time, parse_utc_instant, utc_date
from fleetlake.functions.values import round_coordinate, round_distance, to_int_id
from fleetlake.operators.dedupe import first_by, latest_by_key
from fleetlake.operators.filters import bus_routes, is_regular_service, lines_with_stops, valid_snapshots
from fleetlake.operators.flatten import flatten_positions

# Fields of a catalogue hit that break ties between hits of the same time, in order.
CATALOG_TIEBREAK = ["search_term", "lc", "lt", "sl", "tl", "tp", "ts"]
# Landing order of vehicle entries: document landing, then position inside the document.
LANDING_ORDER = ["landed_at", "file_path", "block_pos", "vehicle_pos"]


def run_time(as_of: dt.datetime | None) -> Column:
    """The run's timestamp: ``as_of`` when given, else the query's current time."""
    return F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")


def day_literal(day: dt.date | str | None) -> Column:
    """A date literal; NULL for no day."""
    return F.lit(None).cast("date") if day is None else F.lit(str(day)).cast("date")


# ---------------------------------------------------------------- positions

def position_candidates(snapshots: DataFrame, min_code: int = config.MIN_LINE_CODE,
                        markers: str = config.NON_SERVICE_SIGNS) -> DataFrame:
    """Cleaned vehicle entries of regular-service blocks of valid documents, before key deduplication.

    Terminal names and the snapshot time are computed once per block and
    document, before vehicles are expanded. Carries the landing-order columns.
    """
    docs = valid_snapshots(snapshots).select(
        "file_path", "landed_at", "l",
        parse_snapshot_time("hr", "captured_at").alias("snapshot_at"))
    blocks = docs.select("file_path", "landed_at", "snapshot_at", F.posexplode("l").alias("block_pos", "b"))
    blocks = blocks.where(is_regular_service(F.col("b.c"), F.col("b.cl"), min_code, markers)).select(
        "file_path", "landed_at", "snapshot_at", "block_pos",
        F.col("b.c").alias("sign"), F.col("b.cl").alias("line_id"), F.col("b.sl").alias("direction"),
        normalize_text("b.lt0").alias("first_terminal"), normalize_text("b.lt1").alias("last_terminal"),
        F.col("b.vs").alias("vs"))
    entries = blocks.select("*", F.posexplode("vs").alias("vehicle_pos", "v")).drop("vs")
    reported_at = parse_utc_instant("v.ta")
    return entries.select(
        "sign", "line_id", "direction", "first_terminal", "last_terminal",
        F.col("v.p").alias("vehicle_id"), F.col("v.a").alias("accessible"),
        reported_at.alias("reported_at"),
        round_coordinate("v.py").alias("latitude"), round_coordinate("v.px").alias("longitude"),
        "snapshot_at", utc_date(reported_at).alias("ref_date"),
        *LANDING_ORDER)


def first_in_landing_order(candidates: DataFrame) -> DataFrame:
    """One row per (vehicle_id, snapshot_at), NULL equal to NULL: the first in landing, then document order.

    All entries of a vehicle go to one task: they repeat its line's texts from poll to poll, so they take less room on
    the way there and when stored. Entries without a vehicle are spread by snapshot time.
    """
    apart = F.when(F.col("vehicle_id").isNull(), F.col("snapshot_at"))
    dealt = candidates.withColumn("_apart", apart).repartition("vehicle_id", "_apart")
    return first_by(dealt, [*schemas.SNAPSHOT_KEY, "_apart"], [F.col(c).asc() for c in LANDING_ORDER]).drop("_apart")


def rejected_positions(snapshots: DataFrame, min_code: int = config.MIN_LINE_CODE,
                       markers: str = config.NON_SERVICE_SIGNS) -> DataFrame:
    """What :func:`positions` leaves out, with the first reason that applies.

    ``document``: a poll without snapshot time or line list, all else NULL. Of the other polls, one row per vehicle
    entry: ``line_code`` (missing or below ``min_code``), ``sign`` (missing or not in service), or ``repeated`` (an
    earlier accepted entry has the same vehicle and snapshot time). ``block`` and ``entry`` count from 0.

    Only keys that occur twice are looked up again, so a key shared by many entries is reduced before it is shuffled.
    """
    order = ["landed_at", "file_path", "block", "entry"]
    blocks = valid_snapshots(snapshots).select(
        "landed_at", "file_path", parse_snapshot_time("hr", "captured_at").alias("snapshot_at"),
        F.posexplode("l").alias("block", "b"))
    known_code = F.col("b.cl").isNotNull() & (F.col("b.cl") >= min_code)
    reason = F.when(~known_code, "line_code").when(~is_regular_service("b.c", "b.cl", min_code, markers), "sign")
    entries = (blocks.select("landed_at", "file_path", "snapshot_at", "block", F.col("b.c").alias("sign"),
                             F.col("b.cl").alias("line_id"), reason.alias("reason"), F.col("b.vs.p").alias("ids"))
               .select("*", F.posexplode("ids").alias("entry", "vehicle_id")).drop("ids"))
    accepted = entries.where(F.col("reason").isNull())
    firsts = (accepted.groupBy(F.col("vehicle_id").alias("_vehicle"), F.col("snapshot_at").alias("_time"))
              .agg(F.min(F.struct(*order)).alias("_first"), F.count(F.lit(1)).alias("_entries")).where("_entries > 1"))
    same_key = F.col("vehicle_id").eqNullSafe(F.col("_vehicle")) & F.col("snapshot_at").eqNullSafe(F.col("_time"))
    repeated = (accepted.join(firsts, same_key).where(F.struct(*order) > F.col("_first"))
                .withColumn("reason", F.lit("repeated")))
    documents = snapshots.where(F.col("hr").isNull() | F.col("l").isNull()).select("file_path", F.lit("document").alias("reason"))
    return (entries.where(F.col("reason").isNotNull()).select(*schemas.REJECTED_POSITIONS)
            .unionByName(repeated.select(*schemas.REJECTED_POSITIONS))
            .unionByName(documents, allowMissingColumns=True))


def positions(snapshots: DataFrame, as_of: dt.datetime | None = None, min_code: int = config.MIN_LINE_CODE,
              markers: str = config.NON_SERVICE_SIGNS) -> DataFrame:
    """Clean vehicle positions, one row per (vehicle, snapshot time); the vehicle count ``qv`` is discarded."""
    unique = first_in_landing_order(position_candidates(snapshots, min_code, markers))
    return unique.withColumn("ingested_at", run_time(as_of)).select(*schemas.POSITIONS)


def positions_around(snapshots: DataFrame, day: dt.date | str, as_of: dt.datetime | None = None) -> DataFrame:
    """The clean positions of ``day``, and those that share a snapshot time with one of them.

    All copies of a key share its snapshot time, so leaving out documents of other times
    changes no row of the day, and only the remaining ones are deduplicated.
    """
    day_times = (position_candidates(snapshots).where(F.col("ref_date") == day_literal(day))
                 .select(F.col("snapshot_at").alias("_time")).distinct())
    time = parse_snapshot_time("hr", "captured_at")
    return positions(snapshots.join(day_times, time.eqNullSafe(F.col("_time")), "left_semi"), as_of)


def snapshot_time_range(snapshots: DataFrame) -> tuple:
    """Least and greatest snapshot time of the documents, as epoch microseconds, from ``hr`` and ``captured_at``.

    It covers the snapshot times of every position the documents yield, so it can
    bound an insert-only merge without building the positions first.
    """
    micros = snapshots.select(F.unix_micros(parse_snapshot_time("hr", "captured_at")).alias("t"))
    return tuple(micros.agg(F.min("t"), F.max("t")).first())


def flattened_entries(snapshots: DataFrame) -> DataFrame:
    """Every vehicle entry of every valid document, unfiltered (for reconciliation)."""
    return flatten_positions(valid_snapshots(snapshots))


# ---------------------------------------------------------------- line catalogue

def with_fetch_date(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("fetch_date", utc_date("fetched_at"))


def merge_catalog_hits(hits: DataFrame, by: tuple[str, ...] = ("fetch_date", "cl")) -> DataFrame:
    """One hit per line code and fetch day: the latest search wins, ties by the greatest hit fields, NULL least."""
    return latest_by_key(hits, list(by), "fetched_at", CATALOG_TIEBREAK)


def catalog_fetch_merge(catalog: DataFrame) -> DataFrame:
    """Merged catalogue: one raw record per (fetch_date, cl)."""
    merged = merge_catalog_hits(with_fetch_date(catalog))
    return merged.select("fetch_date", "cl", "lc", "lt", "sl", "tl", "tp", "ts")


def lines_from_merged(merged: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Clean lines from merged hits that carry a ``fetch_date``; ``ref_date`` is that date."""
    return merged.select(
        F.col("cl").alias("line_id"), F.col("lc").alias("circular"), line_sign("lt", "tl").alias("sign"),
        F.col("sl").alias("direction"), normalize_text("tp").alias("main_terminal"),
        normalize_text("ts").alias("secondary_terminal"), F.col("fetch_date").alias("ref_date"),
        run_time(as_of).alias("ingested_at"))


def lines(catalog: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Clean line catalogue for every fetch day present in ``catalog`` (pass one day's hits for a daily load)."""
    return lines_from_merged(merge_catalog_hits(with_fetch_date(catalog)), as_of).select(*schemas.LINES)


def line_snapshot(day_hits: DataFrame, day: dt.date | str, as_of: dt.datetime | None = None) -> DataFrame:
    """Raw daily snapshot: one row per (cl, lt, sl), NULL equal to NULL; latest hit wins, text unchanged."""
    survivor = latest_by_key(day_hits, ["cl", "lt", "sl"], "fetched_at", ["tl", "tp", "ts", "search_term"])
    return survivor.select(
        F.col("cl").alias("line_id"), F.col("lt").alias("line_code"), F.col("sl").alias("direction"),
        F.col("tl").alias("line_type"), F.col("tp").alias("origin"), F.col("ts").alias("destination"),
        day_literal(day).alias("dt"), run_time(as_of).alias("ingested_at"))


# ---------------------------------------------------------------- stops per line

def line_stops(records: DataFrame, day: dt.date | str, as_of: dt.datetime | None = None) -> DataFrame:
    """One row per stop entry of the day's non-empty stop lists; repeated fetches repeat rows."""
    entries = lines_with_stops(records).select("route_id", F.explode("stops").alias("s"))
    return entries.select(
        F.col("route_id").try_cast("int").alias("line_id"), F.col("s.cp").try_cast("int").alias("stop_id"),
        normalize_text("s.np").alias("stop_name"), normalize_text("s.ed").alias("address"),
        F.col("s.py").alias("latitude"), F.col("s.px").alias("longitude"),
        day_literal(day).alias("ref_date"), run_time(as_of).alias("ingested_at"))


def line_stop_snapshot(map_entries: DataFrame, day: dt.date | str, as_of: dt.datetime | None = None) -> DataFrame:
    """Raw daily stop snapshot from map-shaped documents: one row per (line_id, stop_id), NULL equal to NULL.

    ``map_entries`` has ``line_code`` (the map key) and ``stops``. Among repeats the
    least (stop_name, address, latitude, longitude), NULL greatest, survives.
    """
    rows = map_entries.select(to_int_id("line_code").alias("line_id"), F.explode("stops").alias("s")).select(
        "line_id", F.col("s.cp").alias("stop_id"), F.col("s.np").alias("stop_name"),
        F.col("s.ed").alias("address"), F.col("s.py").alias("latitude"), F.col("s.px").alias("longitude"))
    survivor = first_by(rows, ["line_id", "stop_id"],
                        [F.col(c).asc_nulls_last() for c in ("stop_name", "address", "latitude", "longitude")])
    return survivor.select("*", day_literal(day).alias("dt"), run_time(as_of).alias("ingested_at")).select(
        *schemas.LINE_STOP_SNAPSHOT)


# ---------------------------------------------------------------- timetable

def routes(raw: DataFrame, route_type: int = config.BUS_ROUTE_TYPE) -> DataFrame:
    """Bus routes with a normalised public name split into first and last terminal; repeats stay."""
    named = bus_routes(raw, route_type).select(
        F.col("route_id").alias("sign"), "route_color", "route_text_color",
        normalize_text("route_long_name").alias("public_name"))
    first, last = split_terminals("public_name")
    return named.select("*", first.alias("first_terminal"), last.alias("last_terminal"))


def stops(raw: DataFrame) -> DataFrame:
    """Timetable stops with normalised names; the description is dropped and ids stay text."""
    return raw.select("stop_id", normalize_text("stop_name").alias("stop_name"),
                      F.col("stop_lat").alias("latitude"), F.col("stop_lon").alias("longitude"))


def trips(raw: DataFrame) -> DataFrame:
    """One row per trip id: the least row by raw (route, service, headsign, direction, shape), NULL greatest."""
    order = [F.col(c).asc_nulls_last() for c in ("route_id", "service_id", "trip_headsign", "direction_id",
                                                 "shape_id")]
    survivor = first_by(raw, ["trip_id"], order)
    return survivor.select("trip_id", F.col("route_id").alias("sign"), F.col("direction_id").alias("direction"),
                           normalize_text("trip_headsign").alias("headsign"), "shape_id", "service_id")


def stop_times(raw: DataFrame) -> DataFrame:
    """Stop times renamed into the silver table; values unchanged."""
    return raw.select("trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence")


def shapes(raw: DataFrame) -> DataFrame:
    """Shape points with the travelled distance rounded to centimetres; repeats and gaps kept."""
    return raw.select("shape_id", F.col("shape_pt_lat").alias("latitude"), F.col("shape_pt_lon").alias("longitude"),
                      F.col("shape_pt_sequence").alias("point_sequence"),
                      round_distance("shape_dist_traveled").alias("distance_m"))
