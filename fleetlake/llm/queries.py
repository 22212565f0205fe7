"""Packaged text jobs over the tables of one folder: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import (chat, extract, huffman, lines, mixing, near, negatives, neighbours, packing, quality, simhash, toxicity,
                           whitening)
from fleetlake.llm.storage import stored
from fleetlake.llm.vectors import in_steps
from fleetlake.session import new_run_dir
from fleetlake.sources.tables import read_given_table as given

# Relative weights of the sources in code point order, repeated; a source without a name is last.
SOURCE_WEIGHTS = (3, 1, 2)


def word_vocabulary() -> str:
    """The word-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in training sequences of 2048 ids: one row per piece, with a checksum of its ids."""
    pieces = packing.pack(given(spark, tables_dir, "documents"), word_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "source")


def source_mixture(spark: SparkSession, tables_dir: str, factor: float = 1.5) -> DataFrame:
    """How many words a mix of ``factor`` times all words takes from each document."""
    docs = given(spark, tables_dir, "documents")
    docs = stored(docs.select("doc_id", "source", mixing.word_count("text").alias("size"),
                              F.array("source").alias("members")), "word-counts")
    sizes = {r["source"]: r["n"] for r in docs.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    names = sorted(sizes, key=lambda x: (x is None, x))
    weights = [SOURCE_WEIGHTS[k % len(SOURCE_WEIGHTS)] for k in range(len(names))]
    targets = dict(zip(names, mixing.share_out([sizes[x] for x in names], weights, factor * sum(sizes.values()))))
    table = spark.createDataFrame([(x, sizes[x], float(targets[x])) for x in names], "s string, source_size long, target double")
    return (mixing.mix(docs, targets).join(F.broadcast(table), F.col("source").eqNullSafe(F.col("s")), "left")
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the documents as compressed token files and reads them back: place, length and checksum of each document."""
    path = new_run_dir(spark, "token-files")
    huffman.write_token_files(given(spark, tables_dir, "documents"), path, word_vocabulary())
    return huffman.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies of every document; the document whose id names the class is the one to keep."""
    found = near.near_duplicates(given(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)))


def cleaned_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without boilerplate lines, and how many lines that took out."""
    return lines.remove_boilerplate(given(spark, tables_dir, "documents")).select("doc_id", "text", "removed_lines")


def toxicity_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """A toxicity score for every document; a third of the ids is held out from learning."""
    docs, labels = given(spark, tables_dir, "documents"), given(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.train(docs, labels.where(~held_out))
    return (toxicity.score(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether its quality is good enough to keep it."""
    docs = given(spark, tables_dir, "documents")
    return quality.judge(docs, quality.train(docs, given(spark, tables_dir, "labels")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, by inner product of components in steps of 1/256."""
    vectors = in_steps(given(spark, tables_dir, "embeddings"))
    return (neighbours.nearest(vectors, F.col("vec_id") % 50 == 0)
            .select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score")))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Formats conversations as a prefix tree, reads them back and returns checksums of turns and learnt text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = stored(chat.format_tree(turns, vocabulary), "chat-rows")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chat.read_tree(rows, vocabulary)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = given(spark, tables_dir, "pages")
    return extract.extract(pages, extract.learn_scores(pages)).withColumn("n_chars", F.length("text").cast("long"))


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """For every hundredth vector and its five best matches of one label, the ten best of other labels that score less."""
    return negatives.mine(in_steps(vectors), F.col("vec_id") % 100 == 0)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the four strongest components of all, each scaled to variance one."""
    vectors = in_steps(given(spark, tables_dir, "embeddings"))
    fitted = whitening.fit(vectors)
    return (whitening.whiten(vectors, fitted)
            .select("vec_id", "component", F.lit(fitted.count).cast("long").alias("n"), "deviation", "whitened", "explained",
                    F.lit(fitted.error).alias("identity_error")))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id among those that near-equal fingerprints link it to."""
    return simhash.near_duplicates(given(spark, tables_dir, "documents"))
