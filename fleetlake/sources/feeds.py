"""Readers of the landed feeds: JSON poll documents, catalogue and stop documents, GTFS files.

Every reader declares its schema (no inference pass over the data) and reads
malformed values as NULL. Landing metadata comes from the file itself: its
path, the capture time in its name and its modification time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from fleetlake import schemas
from fleetlake.functions.times import capture_time_from_name, utc_date
from fleetlake.sources.tables import grouped_listing, path_exists


# Stands for a value that is not there; no text of a feed can be it.
NO_VALUE = "\x00"


# Folders that carry a document's name and landing time (epoch microseconds) where files can keep neither.
STAMPED = r"/document=([^/]+)/landed_us=([0-9]+)/"


def landing_name(dataset: str, path: Column | str = "_metadata.file_path") -> Column:
    """The document's landing name relative to the landing root: ``dataset/YYYY/MM/DD/document``."""
    plain = F.regexp_replace(F.col(path) if isinstance(path, str) else path, STAMPED + ".*", "/$1")
    return F.regexp_extract(plain, rf"({dataset}/[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}/[^/]+)$", 1)


def landing_time(path: str = "_metadata.file_path", modified: str = "_metadata.file_modification_time") -> Column:
    """When the document landed: the time its folder states, else the file's modification time."""
    stated = F.timestamp_micros(F.regexp_extract(path, STAMPED, 2).try_cast("long"))
    return F.coalesce(stated, F.col(modified))


def with_landing(df: DataFrame, dataset: str) -> DataFrame:
    """Poll documents, batch or stream, with file_path, captured_at and landed_at before their fields."""
    name = landing_name(dataset)
    return df.select(name.alias("file_path"), capture_time_from_name(name).alias("captured_at"),
                     landing_time().alias("landed_at"), *df.columns)


def read_position_documents(spark: SparkSession, path: str, dataset: str = "posicao") -> DataFrame:
    """Poll documents (one JSON object per file) with their landing metadata.

    Columns: file_path, captured_at, landed_at, hr, l. Values that do not match
    the declared nested schema become NULL (a quoted vehicle id, for example);
    a truncated document gives NULL ``hr`` and ``l``.
    """
    with grouped_listing(spark):
        raw = (spark.read.schema(schemas.POSITION_DOCUMENT).option("mode", "PERMISSIVE")
               .option("recursiveFileLookup", "true").json(path))
    return with_landing(raw, dataset)


def read_archived_polls(spark: SparkSession, root: str, dataset: str = "posicao") -> DataFrame:
    """Poll documents of the raw archive, with the name and times they landed with, as if read on landing."""
    if not path_exists(spark, f"{root}/dataset={dataset}"):
        return spark.createDataFrame([], schemas.POSITION_SNAPSHOT)
    fields = StructType([*schemas.POSITION_DOCUMENT.fields]).add("file_path", "string").add("captured_at", "long").add("landed_at", "long")
    polls = spark.read.schema(fields).option("recursiveFileLookup", "true").json(f"{root}/dataset={dataset}")
    return polls.select("file_path", F.timestamp_micros("captured_at").alias("captured_at"),
                        F.timestamp_micros("landed_at").alias("landed_at"), "hr", "l")


def read_fetched_documents(spark: SparkSession, path: str, item_schema: StructType) -> DataFrame:
    """Items of array documents, one document a line, under ``fetched_us=`` folders; adds ``fetched_at``.

    ``fetched_us`` is the fetch time in epoch microseconds. Further ``key=value`` folders, such as the search term, become text columns.
    """
    with grouped_listing(spark):
        docs = spark.read.text(path)
    if "fetched_us" not in docs.columns:
        return spark.createDataFrame([], StructType([*item_schema.fields]).add("fetched_at", "timestamp").add("search_term", "string"))
    keys = [F.col(c).cast("string").alias(c) for c in docs.columns if c not in ("value", "fetched_us")]
    items = F.from_json("value", ArrayType(item_schema)).alias("items")
    return (docs.select(items, F.timestamp_micros(F.col("fetched_us").cast("long")).alias("fetched_at"), *keys)
            .select(F.inline("items"), "fetched_at", *[c for c in docs.columns if c not in ("value", "fetched_us")]))


def read_line_catalog(spark: SparkSession, path: str, schema: StructType = schemas.CATALOG_HIT) -> DataFrame:
    """Catalogue search results: a root array per line, one row per element."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def read_line_stops(spark: SparkSession, path: str, schema: StructType = schemas.LINE_STOP_RECORD) -> DataFrame:
    """Stops-per-line documents: a multi-line JSON array of ``{route_id, stops[]}``."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def _whole_files(spark: SparkSession, path: str, partitioned: bool) -> DataFrame:
    """One row per file with its whole text; nested folders are searched unless they are ``key=value`` partitions."""
    reader = spark.read.option("wholetext", "true")
    if not partitioned:
        reader = reader.option("recursiveFileLookup", "true")
    with grouped_listing(spark):
        return reader.text(path)


def read_array_documents(spark: SparkSession, path: str, item_schema: StructType = schemas.CATALOG_HIT,
                         partitioned: bool = False) -> DataFrame:
    """Each whole file parsed as a typed array; one row per element plus ``file_path``.

    A malformed document parses to NULL and yields no rows. ``partitioned`` reads a
    ``key=value`` folder layout (the partition values become columns).
    """
    docs = _whole_files(spark, path, partitioned)
    parsed = docs.select(F.col("_metadata.file_path").alias("file_path"),
                         F.from_json("value", ArrayType(item_schema)).alias("items"))
    return parsed.select("file_path", F.inline("items"))


def read_landed_arrays(spark: SparkSession, root: str, dataset: str, item_schema: StructType, day: dt.date | str) -> DataFrame | None:
    """Items of one UTC day's array documents, ``dataset/YYYY/MM/DD/dataset_YYYYMMDD_HHMMSS.json`` under ``root``.

    Adds ``fetched_at``, the time in the document's name. None when the day has no folder.
    """
    folder = day_folder(root, dataset, day)
    if not path_exists(spark, folder):
        return None
    items = read_array_documents(spark, folder, item_schema)
    return items.withColumn("fetched_at", capture_time_from_name(landing_name(dataset, "file_path"))).drop("file_path")


def read_map_documents(spark: SparkSession, path: str, partitioned: bool = False) -> DataFrame:
    """Each whole file parsed as a map of line code text to stops; one row per entry.

    Columns: fetch_date (a ``fetch_date=`` folder, else the UTC date in the file name),
    line_code, stops (unchanged, empty and NULL kept), file_path.
    """
    docs = _whole_files(spark, path, partitioned)
    named_day = utc_date(capture_time_from_name(F.col("_metadata.file_name")))
    fetch_date = F.coalesce(F.col("fetch_date").cast("date"), named_day) if "fetch_date" in docs.columns else named_day
    parsed = docs.select(F.col("_metadata.file_path").alias("file_path"), fetch_date.alias("fetch_date"),
                         F.from_json("value", schemas.STOP_MAP).alias("stop_map"))
    return parsed.select("fetch_date", F.explode("stop_map").alias("line_code", "stops"), "file_path")


def read_schedule(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A GTFS ``.txt`` file with header, columns bound by name and cast to the declared types.

    Values that do not fit their type become NULL; a missing column is NULL. Quoted text may hold
    commas, line breaks and doubled quotes; a quoted empty value is empty text, an unquoted one NULL.
    """
    schema = schemas.SCHEDULE[table]
    raw = (spark.read.option("header", "true").option("inferSchema", "false").option("multiLine", "true")
           .option("escape", '"').option("nullValue", NO_VALUE).csv(path))
    present = set(raw.columns)
    return raw.select(*[
        (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def read_latest_snapshot(spark: SparkSession, directory: str, dataset: str = "posicao",
                         pattern: str = "*.json") -> DataFrame:
    """The most recently landed poll document (ties to the greatest path); no rows when there is none.

    Files matching ``pattern`` are listed without reading their contents (only
    path and modification time are selected); only the chosen file is parsed.
    """
    empty = spark.createDataFrame([], schemas.POSITION_SNAPSHOT)
    if not path_exists(spark, directory):
        return empty
    with grouped_listing(spark):
        listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                   .option("pathGlobFilter", pattern).load(directory)
                   .select("path", "modificationTime"))
    newest = listing.orderBy(landing_time("path", "modificationTime").desc(), F.col("path").desc()).limit(1).collect()
    if not newest:
        return empty
    return read_position_documents(spark, newest[0]["path"], dataset)


def day_folder(root: str, dataset: str, day: dt.date | str) -> str:
    d = dt.date.fromisoformat(str(day))
    return f"{root.rstrip('/')}/{dataset}/{d:%Y}/{d:%m}/{d:%d}"


def read_raw_day(spark: SparkSession, root: str, day: dt.date | str, dataset: str = "posicao") -> DataFrame:
    """Landed poll documents of one UTC capture day: only that day's folder is listed and read."""
    folder = day_folder(root, dataset, day)
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schemas.POSITION_SNAPSHOT)
    return read_position_documents(spark, folder, dataset)
