"""Formats conversations as training rows in which shared beginnings stand once.

Conversations that begin with the same turns form a prefix tree. Sorted by their turns they
stand in depth-first order, so each task walks its own stretch and writes every turn once per
row of ``pack_ids`` token ids. A turn keeps the position it has in its conversation, and sees only
its ancestors, given as intervals of the row.

The template writes a turn as ``<|turn|>role<|text|>text<|end|>``. Inside roles and texts every ``<``, any number of
backslashes and ``|`` get one backslash more, so no text can hold a mark and reading takes it off again.
"""

from __future__ import annotations

import os
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNT_ROLE = "assistant"

SEGMENT = "start:int,length:int,position:int,parent:int,loss_start:int,loss_length:int"
ROW = f"ids array<int>, segments array<struct<{SEGMENT}>>, conversations array<struct<conv_id:long,segment:int>>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _tokenizer(path: str) -> Tokenizer:
    found = Tokenizer.from_file(path if os.path.exists(path) else SparkFiles.get(os.path.basename(path)))
    found.encode_special_tokens = True
    return found


def conversations(turns: DataFrame) -> DataFrame:
    """conv_id, turns (role, text) in order and path, hashes of the beginnings that end with each turn.

    ``turns`` has conv_id, turn, role and text; null roles and texts are empty. Rows with the same turn are ordered by role,
    then text, and repeated rows stay; a null turn comes first. One conversation must fit into a task's memory.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    grouped = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.array_sort(F.collect_list(F.struct("turn", empty("role"), empty("text")))).alias("turns"))
    return grouped.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"),
                          F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])).alias("path"))


class _Row(NamedTuple):
    ids: list
    segments: list
    conversations: list


def format_tree(turns: DataFrame, tokenizer: str, pack_ids: int = 8192) -> DataFrame:
    """One row per part of the prefix tree: ids, segments and conversations.

    A segment is one turn: its interval in ``ids``, the position id of its first token, its parent segment (-1 for
    a first turn) and the interval of its text if the turn is the assistant's (length 0 otherwise). A token sees
    the earlier tokens of its own segment and all of the parents'. A conversation names its last segment. ``tokenizer`` is a
    byte-level vocabulary file, so ids give back the exact text. A row ends when it holds ``pack_ids`` ids; the next row
    repeats the turns it continues.
    """
    def run(batches):
        encode, row, path = _tokenizer(tokenizer), _Row([], [], []), []
        for batch in batches:
            for conv, said in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist()):
                said = [(t["role"], t["text"]) for t in said]
                if len(row.ids) >= pack_ids:
                    yield _batch(row)
                    row, path = _Row([], [], []), []
                shared = 0
                while shared < min(len(path), len(said)) and path[shared][0] == said[shared]:
                    shared += 1
                del path[shared:]
                parts = [x for role, text in said[shared:] for x in (f"{TURN}{escape(role)}{TEXT}", escape(text), END)]
                ids = [e.ids for e in encode.encode_batch_fast(parts, add_special_tokens=False)] if parts else []
                for k, turn in enumerate(said[shared:]):
                    head, text, end = ids[3 * k:3 * k + 3]
                    parent = path[-1][1] if path else -1
                    position = row.segments[parent]["position"] + row.segments[parent]["length"] if path else 0
                    start, learnt = len(row.ids), turn[0] == LEARNT_ROLE
                    path.append((turn, len(row.segments)))
                    row.segments.append({"start": start, "length": len(head) + len(text) + len(end), "position": position, "parent": parent,
                                         "loss_start": start + len(head), "loss_length": len(text) if learnt else 0})
                    row.ids.extend([*head, *text, *end])
                row.conversations.append({"conv_id": conv, "segment": path[-1][1]})
        if row.conversations:
            yield _batch(row)

    # Equal conversations differ in their ids, so they too can be split between tasks.
    ordered = conversations(turns).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.select("conv_id", "turns").mapInArrow(run, ROW)


def _batch(row: _Row) -> pa.RecordBatch:
    segment = pa.struct([(x.split(":")[0], pa.int32()) for x in SEGMENT.split(",")])
    return pa.RecordBatch.from_arrays(
        [pa.array([row.ids], pa.list_(pa.int32())), pa.array([row.segments], pa.list_(segment)),
         pa.array([row.conversations], pa.list_(pa.struct([("conv_id", pa.int64()), ("segment", pa.int32())])))], _Row._fields)


def read_tree(rows: DataFrame, tokenizer: str) -> DataFrame:
    """The conversations of :func:`format_tree`'s rows: conv_id, formatted (their text in the template), turns (role, text) and
    learnt, the text under the loss mask."""
    def run(batches):
        decode = _tokenizer(tokenizer)
        read = lambda ids: decode.decode(ids, skip_special_tokens=False)
        for batch in batches:
            for row in batch.to_pylist():
                texts, losses = [], []
                for s in row["segments"]:
                    texts.append(read(row["ids"][s["start"]:s["start"] + s["length"]]))
                    losses.append(unescape(read(row["ids"][s["loss_start"]:s["loss_start"] + s["loss_length"]])))
                out = []
                for conv in row["conversations"]:
                    line, at = [], conv["segment"]
                    while at >= 0:
                        line.append(at)
                        at = row["segments"][at]["parent"]
                    line.reverse()
                    formatted = "".join(texts[k] for k in line)
                    turns = [x.split(TEXT) for x in formatted.removesuffix(END).removeprefix(TURN).split(END + TURN)]
                    out.append({"conv_id": conv["conv_id"], "formatted": formatted, "learnt": "".join(losses[k] for k in line),
                                "turns": [{"role": unescape(r), "text": unescape(t)} for r, t in turns]})
                    if len(out) == 500:
                        yield pa.RecordBatch.from_pylist(out, shape)
                        out = []
                if out:
                    yield pa.RecordBatch.from_pylist(out, shape)

    shape = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("learnt", pa.string()),
                       ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
    return rows.mapInArrow(run, "conv_id long, formatted string, learnt string, turns array<struct<role:string,text:string>>")
