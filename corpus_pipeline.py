"""Turns raw documents into packed training sequences, in five stages.

Each stage takes what the one before kept, written as a table, so a lost executor costs a
stage's own work at most. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import lines, mixing, near, packing, toxicity
from fleetlake.llm.queries import SOURCE_WEIGHTS, word_vocabulary
from fleetlake.llm.storage import stored
from fleetlake.sources.tables import read_given_table

TOXIC_SCORE = 0.7
# Words of the mix for each word of the input; what exceeds one pass goes to the sources by weight.
MIX_FACTOR = 1.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that score as toxic; the labels table teaches the scores."""
    model = toxicity.train(docs, read_given_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model, "_toxic").where(F.col("_toxic") < TOXIC_SCORE).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines out that stand on several sites, but for their first place."""
    changed = F.col("removed_lines") > 0
    found = lines.remove_boilerplate(docs)
    return found.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near copies, and one of the rows that repeat both doc_id and text.

    Where a doc_id has several texts, all of them stay, as only one may be the copy.
    """
    rows = near.near_duplicates(docs).where("doc_id is not null").groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.count("*").alias("n"))
    touched = stored(rows.where("doc_id != class_id or n > 1"), "near-copies")
    several = (docs.join(touched.where("doc_id != class_id and n > 1"), "doc_id", "left_semi").groupBy("doc_id")
               .agg(F.count_distinct(F.xxhash64("text")).alias("texts")).where("texts > 1"))
    stay = touched.where("doc_id = class_id").select("doc_id").union(several.select("doc_id"))
    again = (docs.join(stay, "doc_id", "left_semi").groupBy("doc_id", "text")
             .agg(F.min(F.struct(docs.columns)).alias("row")).select("row.*"))
    return docs.join(touched, "doc_id", "left_anti").select(docs.columns).union(again)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of sources that should weigh more; every document stays at least once."""
    sized = docs.select("doc_id", mixing.word_count("text").alias("size"), F.array("source").alias("members"), F.struct(*docs.columns).alias("row"))
    sizes = {r["source"]: r["n"] for r in sized.groupBy(F.col("members")[0].alias("source")).agg(F.sum("size").alias("n")).collect()}
    names = sorted(sizes, key=lambda x: (x is None, x))
    weights = [SOURCE_WEIGHTS[k % len(SOURCE_WEIGHTS)] for k in range(len(names))]
    targets = mixing.share_out([sizes[x] for x in names], weights, MIX_FACTOR * sum(sizes.values()), least=1)
    times = F.sequence(F.lit(1), F.greatest("copies", F.lit(1)))
    return mixing.mix(sized, dict(zip(names, targets))).select("row", F.explode(times)).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 token ids."""
    return packing.pack(docs, word_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table in ``sf_dir``."""
    docs = read_given_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
