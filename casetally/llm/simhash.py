"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are cut into a few segments more than the allowed bits and laid in a ring. If two fingerprints
are close, then from some segment on every chain of consecutive segments stays within its proportional
share of the allowed bits. Candidates meet on several equal segments together, so that few others share them in the
largest corpora, and the chain test removes most of those before the full distance is taken. Segments shared by very many
different fingerprints all the same aren't paired: their members link through fingerprints half-way between
them, which finds the same components with a fixed number of rows each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetally.llm.batches import bounded_slices, settled
from casetally.llm.components import connected_components

BITS = 64
#: Different fingerprints with equal segments that are still compared pair by pair.
CROWD = 40
#: Segments that candidates have in common. With 2 allowed bits these are three of five, about 38 bits: 10 rows a fingerprint.
EQUAL = 3


def fingerprint_texts(texts: list[bytes | None], words: int) -> np.ndarray:
    """SimHash of each text over its lower-cased (A-Z) shingles of ``words`` words, repeats included."""
    digest, hashes, counts = xxhash.xxh64_intdigest, [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        parts = (text or b"").lower().split()
        if not parts:
            continue
        joined = b" ".join(parts)
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        if len(parts) > words:
            starts, ends = starts[:1 - words or None], ends[words - 1:]
        else:
            starts, ends = starts[:1], ends[-1:]
        hashes.append(np.fromiter([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends.tolist())], np.uint64, len(starts)))
        counts[i] = len(starts)
    prints = np.zeros(len(texts), np.uint64)
    for i, own in zip(np.flatnonzero(counts), hashes):
        ones = np.zeros(BITS, np.int64)
        for start in range(0, len(own), 1 << 16):
            ones += np.unpackbits(own[start:start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        prints[i] = int.from_bytes(np.packbits(2 * ones > len(own)).tobytes(), "big")
    return prints


def fingerprints(docs: DataFrame, words: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long, the 64 bits) of every row; texts without a word, and null ones, have 0."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                prints = fingerprint_texts(part.column("text").cast(pa.binary()).to_pylist(), words)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text")).mapInArrow(
        compute, f"doc_id {kind}, fingerprint long")


def _segment(fingerprint: Column, index: int, bounds: list[int]) -> Column:
    low, width = bounds[index], bounds[index + 1] - bounds[index]
    return F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << width) - 1))


def close_fingerprints(prints: DataFrame, max_bits: int = 2, crowd: int = CROWD) -> DataFrame:
    """Links (``a``, ``b``) that join the different values of ``fingerprint`` differing in up to ``max_bits`` bits.

    Every link is such a pair, and the links connect every such pair, directly or through others. ``max_bits`` is
    even; ``crowd`` sets where pairing gives way to half-way fingerprints, never what is found.
    """
    if max_bits % 2 or not 0 <= max_bits < BITS:
        raise ValueError("max_bits must be even and below 64")
    if not max_bits:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    equal = EQUAL if max_bits <= 4 else 1  # with more bits, choices of three segments are too many
    n = max_bits + equal
    bounds = [BITS * i // n for i in range(n + 1)]
    value = F.col("fingerprint")

    def joint(chosen: tuple[int, ...]) -> Column:
        key = F.lit(0).cast("long")
        for i in chosen:
            key = F.shiftleft(key, bounds[i + 1] - bounds[i]).bitwiseOR(_segment(value, i, bounds))
        return key

    entries = settled(prints.select(value, F.posexplode(F.array(*map(joint, combinations(range(n), equal)))))
                      .toDF("fingerprint", "segment", "key"))
    sizes = entries.groupBy("segment", "key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    entries = entries.join(sizes, ["segment", "key"])

    few = entries.where(F.col("members") <= crowd).drop("members")
    left, right = few.withColumnRenamed("fingerprint", "a"), few.withColumnRenamed("fingerprint", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    chains = F.lit(False)
    for first in range(n):
        fits, spent = F.lit(True), F.lit(0)
        for length in range(1, n + 1):
            spent = spent + F.bit_count(_segment(differing, (first + length - 1) % n, bounds))
            fits = fits & (spent <= length * max_bits // n)
        chains = chains | fits
    pairs = left.join(right, ["segment", "key"]).where((F.col("a") < F.col("b")) & chains & (F.bit_count(differing) <= max_bits))

    between = entries.where(F.col("members") > crowd).select("fingerprint").distinct().withColumn("middle", value)
    flips = F.array(F.lit(0).cast("long"), *[F.lit(x - (1 << BITS) if x >> 63 else x).cast("long") for x in (1 << i for i in range(BITS))])
    for _ in range(max_bits // 2):
        between = between.select("fingerprint", "middle", F.explode(flips).alias("_flip")).select(
            "fingerprint", F.col("middle").bitwiseXOR(F.col("_flip")).alias("middle"))
    # Only so many different fingerprints exist near a middle one, whatever the corpus holds.
    least = F.min("fingerprint").over(Window.partitionBy("middle"))
    stars = between.select(value.alias("a"), least.alias("b")).where("a <> b")
    return pairs.select("a", "b").unionByName(stars).distinct()


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest id reachable over close fingerprints.

    Every row counts, repeated ones too; texts without a word share the fingerprint 0 and so one component. A null
    id gets the component of its text but never names one. Other columns are ignored.
    """
    rows = settled(fingerprints(docs, words, doc_id, text))
    first = settled(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("_first")))
    members = connected_components(close_fingerprints(first.select("fingerprint"), max_bits)).toDF("fingerprint", "_class")
    classes = first.join(members, "fingerprint", "left").withColumn("_class", F.coalesce("_class", "fingerprint"))
    named = settled(classes.select("fingerprint", "_class", "_first"))
    ids = named.groupBy("_class").agg(F.min("_first").alias("component_id"))
    return rows.join(named.join(ids, "_class").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
