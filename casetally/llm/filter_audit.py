"""What each document filter removes in every possible order, from one pass over the documents.

Documents are counted by part and by the set of filters that they fail. A walk over all subsets of the filters in
Gray-code order then switches one filter at a time on or off, keeps for each set the number of active filters that it
fails, and notes how many documents survive under each subset. Any step of any order of the filters is the
difference between two of those states, so the documents are never filtered again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.llm.batches import bounded_slices, settled

#: The filters: under 100 words; under 80% distinct words; over 10% capitals (A-Z); symbols; a copy of another text.
FILTERS = "ABCDE"
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"


def _failures(text: bytes, chars: int) -> int:
    """The filters A to D that a text fails, the first as the lowest bit."""
    words = text.split()
    short = len(words) < 100
    repetitive = 100 * len(set(words)) < 80 * len(words)
    shouting = 100 * (len(text) - len(text.translate(None, CAPITALS))) > 10 * chars
    return short | repetitive << 1 | shouting << 2 | (len(text.translate(None, SYMBOLS)) < len(text)) << 3


def text_failures(docs: DataFrame, part: str = "lang", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``part``, ``failed`` (bits of the filters that the whole text fails, copies aside) and ``digest`` per row.

    A null text counts as empty, and a null part as the empty one.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(batch, "text"):
                texts = [t or b"" for t in rows.column("text").cast(pa.binary()).to_pylist()]
                chars = pc.fill_null(pc.utf8_length(rows.column("text")), 0).to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("part"), pa.array(map(_failures, texts, chars), pa.int32()),
                     pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())], ["doc_id", "part", "failed", "digest"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(docs[doc_id].alias("doc_id"), F.coalesce(docs[part].cast("string"), F.lit("")).alias("part"),
                       docs[text].alias("text")).mapInArrow(measure, f"doc_id {kind}, part string, failed int, digest binary")


def with_copies(rows: DataFrame, bit: int) -> DataFrame:
    """Set ``bit`` of ``failed`` where a smaller ``doc_id`` has the same ``digest``; a null id neither fails nor counts.

    Ids are reduced to the smallest of each text before they are shuffled, and joined back by text and id, so that a
    text with very many copies is no more work for one task than any other.
    """
    first = rows.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    is_copy = F.col("_first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first.withColumn("_first", F.lit(True)), ["digest", "doc_id"], "left").withColumn(
        "failed", F.when(is_copy, F.col("failed").bitwiseOR(F.lit(1 << bit))).otherwise(F.col("failed"))).drop("_first")


def survivors_by_subset(counts: np.ndarray) -> np.ndarray:
    """What is left under each subset of the filters; ``counts[s]`` belongs to documents that fail exactly the set ``s``.

    Sets and subsets are numbers whose bits stand for the filters. The walk changes one filter a step.
    """
    states, failing = np.zeros_like(counts), [0] * len(counts)
    left, subset = counts.sum(axis=0), 0
    states[0] = left
    for step in range(1, len(counts)):
        toggled = step & -step
        subset ^= toggled
        change = 1 if subset & toggled else -1
        for cell in range(len(counts)):
            if cell & toggled:
                failing[cell] += change
                if failing[cell] == (change > 0):  # it has just met its first active filter, or lost its last
                    left = left - change * counts[cell]
        states[subset] = left
    return states


def steps_of_orders(counts: np.ndarray, names: Sequence[str]) -> pd.DataFrame:
    """Each step of every order of the filters ``names``; the columns of ``counts`` are all, good and toxic documents."""
    states = survivors_by_subset(counts)
    everything, steps = len(counts) - 1, []
    for order in permutations(range(len(names))):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            removed, good, toxic = (states[before] - states[after]).tolist()
            steps.append(("".join(names[i] for i in order), step, names[f], int(states[after][0]), removed,
                          int(states[0][0] - states[1 << f][0]) - removed,
                          int(states[everything ^ 1 << f][0] - states[everything][0]), good, toxic))
            before = after
    table = pd.DataFrame(steps, columns=["filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"])
    table["shapley"] = table.groupby("filter")["removed"].transform("sum")
    return table


def audit_orders(rows: DataFrame, labels: DataFrame, names: Sequence[str] = FILTERS) -> DataFrame:
    """Apply the filters ``names`` in every order to each part of ``rows`` (doc_id, part, failed: bits in the order of ``names``).

    Returns per part, order and step: ``kept`` after it, ``removed`` in it, ``redundant`` (failing its filter, removed
    before), ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed, with quality or toxic
    1 in some row of ``labels``), and ``shapley``, what its filter removes over all orders. Repeated rows all count; no
    rows give no result.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("_good"), F.max((F.col("toxic") == 1).cast("int")).alias("_toxic"))
    cells = rows.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("_good"), F.lit(0)).alias("good"), F.coalesce(F.sum("_toxic"), F.lit(0)).alias("toxic"))

    def walk(part: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((1 << len(names), 3), np.int64)
        counts[part["failed"].to_numpy()] = part[["n", "good", "toxic"]].to_numpy()
        return steps_of_orders(counts, names).assign(part=part["part"].iloc[0])

    return cells.groupBy("part").applyInPandas(walk, """part string, filter_order string, step int, filter string, kept long, removed long,
        redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long""")


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``audit_orders`` of the five ``FILTERS`` over whole texts; other columns of ``docs`` are ignored."""
    return audit_orders(with_copies(settled(text_failures(docs, part, doc_id, text)), FILTERS.index("E")), labels)
