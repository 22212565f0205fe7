"""Removes boilerplate: lines that stand on many sites.

Each distinct line carries a HyperLogLog sketch of its sites, merged by aggregation, so a
line on every page costs no more than any other. Lines whose estimate lies near the
threshold are counted exactly. Near copies of one document count as one, at the site of the
first, so lines that recur only because whole documents were copied are not boilerplate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.near import listed, near_duplicates
from fleetlake.llm.storage import stored

SKETCH_BITS = 12
BLANKS = " \t\r\x0b\x0c"


def boilerplate_lines(found: DataFrame, min_sites: int) -> DataFrame:
    """line, first_doc and first_place of the lines in ``found`` (line, site, doc_id, place) on ``min_sites`` sites or more."""
    spread = found.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
                                       F.min(F.struct("doc_id", "place")).alias("first"))
    # The estimate is whole; three standard errors around the threshold are counted exactly.
    slack = 1 + int(min_sites * 3 * 1.04 / 2 ** (SKETCH_BITS / 2))
    spread = stored(spread.where(F.col("sites") >= min_sites - slack), "line-spread")
    near = spread.where(F.col("sites") <= min_sites + slack).select("line")
    exact = found.join(near, "line", "left_semi").groupBy("line").agg(F.count_distinct("site").alias("exact"))
    return (spread.join(exact, "line", "left").where(F.coalesce("exact", "sites") >= min_sites)
            .select("line", F.col("first.doc_id").alias("first_doc"), F.col("first.place").alias("first_place")))


def remove_boilerplate(docs: DataFrame, min_sites: int = 3) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and ``removed_lines``, their number.

    ``docs`` has doc_id (integers), source (the site; null is one site of its own) and text; other columns stay, but
    one named removed_lines is replaced. Lines are compared without white space around them; lines of white space only
    stay. A line stays once in the first document that holds it, so no text is lost altogether, and once in each near
    copy of that document, so that copies still resemble each other. Null texts and rows without a doc_id stay too.
    """
    # Sketches leave out empty strings, so every site's name starts with a mark.
    site = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    found = (docs.where("doc_id is not null")
             .select("doc_id", F.xxhash64("text").alias("text_key"), site.alias("site"),
                     F.posexplode(F.split("text", "\n")).alias("place", "line"))
             .withColumn("line", F.btrim("line", F.lit(BLANKS))).where("line != ''")
             .select("doc_id", "text_key", "site", "place", F.xxhash64("line").alias("line")))
    found = stored(found, "lines")
    # Copies only lower a line's count, so those of other documents need not be known.
    found = stored(found.join(boilerplate_lines(found, min_sites).select("line"), "line", "left_semi"), "recurring-lines")
    families = near_duplicates(listed(docs.select("doc_id", "text"), found.select("doc_id").distinct()))
    families = families.where("doc_id != class_id").distinct().select(F.col("doc_id").alias("_id"), "class_id")
    found = stored(found.join(families, F.col("doc_id") == F.col("_id"), "left")
                   .withColumn("family", F.coalesce("class_id", "doc_id")).drop("_id", "class_id"), "family-lines")
    origin = (found.groupBy("line", "family").agg(F.min(F.struct("doc_id", "place", "site")).alias("first"))
              .select("line", "first.site", F.col("family").alias("doc_id"), "first.place"))
    spread = stored(boilerplate_lines(origin, min_sites), "boilerplate")
    places = (found.join(spread, "line").groupBy("doc_id", "text_key", "line", (F.col("family") == F.col("first_doc")).alias("stays"))
              .agg(F.array_sort(F.collect_set("place")).alias("places")))
    again = F.when(F.col("stays"), F.slice("places", F.lit(2), F.size("places"))).otherwise(F.col("places"))
    drop = (places.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.explode(again).alias("place"))
            .groupBy("_id", "_key").agg(F.array_sort(F.collect_set("place")).alias("_places")))
    # Other columns travel in one, so none of them can clash.
    columns = [c for c in docs.columns if c != "removed_lines"]
    out = (docs.select("doc_id", "text", F.struct(*[c for c in columns if c != "text"]).alias("_row"))
           .join(drop, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_key")), "left"))
    cut = F.col("_places").isNotNull()
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains("_places", k)), "\n")
    text = F.when(cut, kept).otherwise(F.col("text"))
    return out.select(*[(text if c == "text" else F.col("_row")[c]).alias(c) for c in columns],
                      F.when(cut, F.size("_places")).otherwise(0).alias("removed_lines"))
