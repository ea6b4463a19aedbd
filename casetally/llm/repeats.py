"""Remove every byte that a long repeated string covers, wherever in the corpus the string occurs again.

Sorting the suffix at every byte of a large corpus would move each text hundreds of times, so suffixes are
sorted at anchors. The anchor of a ``size``-byte string is the place in it whose leading bytes have the
smallest fingerprint, which depends on the string alone: equal strings have equal anchors. Neighbouring strings
with one anchor form a stretch. Sampled splitters range-partition the stretches by the anchor suffix's leading
bytes; each bucket is sorted, and neighbours are compared, also across the buckets' boundaries. A stretch
with an equal neighbour repeats as a whole. Where stretches agree in the anchor only, their texts are fetched and
sorted string by string, eight bytes at a time, as multikey quicksort does.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetally.llm.batches import bounded_slices, fresh_table, settled

#: Leading bytes whose fingerprint chooses the anchor.
LEADING = 50
#: String starts handled at a time; their positions fill the low bits of the order.
CHUNK, POSITION_BITS = 1 << 22, 24
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256).astype(np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _anchors(data: np.ndarray, size: int, leading: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the leading bytes at each place, and the anchor of the string at each start."""
    up, down = _powers(CHUNK + 4096)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    prints = (sums[leading:] - sums[:-leading]) * down[:len(data) - leading + 1]
    prints ^= prints >> np.uint64(31)
    prints *= np.uint64(0xD6E8FEB86659FD93)
    prints ^= prints >> np.uint64(32)
    places = np.uint64((1 << POSITION_BITS) - 1)
    least = (prints & ~places) | np.arange(len(prints), dtype=np.uint64)
    width, reach = size - leading + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    rest = width - reach
    least = np.minimum(least[:len(least) - rest], least[rest:])
    return prints, (least & places).astype(np.int64)


def stretches_in(texts: list[bytes], size: int, leading: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Stretches of strings with one anchor: row of the text, first start, number of starts, anchor key, hash of all bytes."""
    joined = b"".join(texts)
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    whole = np.frombuffer(joined, np.uint8)
    for low in range(0, len(whole) - size + 1, CHUNK):
        data = whole[low:low + CHUNK + size - 1]
        prints, anchor = _anchors(data, size, leading)
        starts = np.arange(low, low + len(anchor))
        row = np.searchsorted(ends, starts, side="right") if len(ends) > 1 else np.zeros(len(starts), np.int64)
        inside = np.flatnonzero(starts + size <= ends[row])
        if not len(inside):
            continue
        new = np.flatnonzero(np.concatenate([[True], (np.diff(inside) != 1) | (np.diff(anchor[inside]) != 0) | (np.diff(row[inside]) != 0)]))
        first, count = inside[new], np.diff(np.concatenate([new, [len(inside)]]))
        begin = first + low
        hashes = np.fromiter([xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in zip(begin.tolist(), (begin + count + size - 1).tolist())],
                             np.uint64, len(begin))
        own = row[first]
        yield own, begin - (ends[own] - np.array([len(t) for t in texts])[own]), count, prints[anchor[first]], hashes


STRETCH = "key long, whole long, doc long, start long, n int"
SPAN_SCHEMA = pa.schema([("kind", pa.int8()), ("key", pa.int64()), ("whole", pa.int64()), ("doc", pa.int64()), ("start", pa.int64()), ("n", pa.int32())])
REPEATED, UNCLEAR, EDGE = 0, 1, 2


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk one sorted bucket: stretches equal to a neighbour repeat; those sharing only the anchor are unclear.

    The rows at both ends of each batch are also given out, to be compared with those of the batches around it.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        key, whole = (batch.column(c).to_numpy() for c in ("key", "whole"))
        same_key = np.concatenate([[False], key[1:] == key[:-1], [False]])
        same = same_key & np.concatenate([[False], whole[1:] == whole[:-1], [False]])
        repeated = same[1:] | same[:-1]
        group = np.cumsum(~same_key[:-1]) - 1
        kinds = np.bincount(group, weights=~same[:-1])
        # A group at the batch's edge may go on elsewhere with other texts.
        unclear = ~same[:-1] & ((kinds[group] > 1) | (group == 0) | (group == group[-1]))
        ends = np.zeros(len(key), bool)
        ends[[0, -1]] = True
        for kind, chosen in ((REPEATED, repeated), (UNCLEAR, unclear), (EDGE, ends)):
            rows = batch.filter(pa.array(chosen))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(rows.num_rows, kind, np.int8)), *rows.columns], schema=SPAN_SCHEMA)


def _equal_strings(strings: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which rows of a byte matrix equal another row of their group: sorted by eight bytes at a time, ties only go on."""
    width = -(-strings.shape[1] // 8) * 8
    padded = np.zeros((len(strings), width), np.uint8)
    padded[:, :strings.shape[1]] = strings
    columns = padded.view(np.uint64)
    active, group = np.arange(len(strings)), group.copy()
    for column in range(columns.shape[1]):
        values = columns[active, column]
        order = np.lexsort((values, group))
        active, values, group = active[order], values[order], group[order]
        tied = np.concatenate([[False], (values[1:] == values[:-1]) & (group[1:] == group[:-1]), [False]])
        group = np.cumsum(~tied[:-1])
        kept = tied[1:] | tied[:-1]
        active, group = active[kept], group[kept]
        if not len(active):
            break
    equal = np.zeros(len(strings), bool)
    equal[active] = True
    return equal


def _compare_strings(size: int):
    """Compare the strings of unclear stretches within a sorted batch; those of the keys at its ends go on by hash."""
    schema = pa.schema([("first_hash", pa.int64()), ("second_hash", pa.int64()), ("doc", pa.int64()), ("start", pa.int64()), ("repeated", pa.bool_())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            change = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
            low = 0
            while low < len(keys):
                # Whole keys of about 4,000 stretches together; a longer key is cut, and its parts meet by hash.
                fit = change[np.searchsorted(change, low + 4000, side="right") - 1]
                high = int(fit) if fit > low else min(low + 4000, len(keys))
                part = batch.slice(low, high - low)
                open_keys = {keys[0], keys[-1]} | ({keys[low]} if fit <= low or low not in change else set())
                low = high
                counts = part.column("n").to_numpy().astype(np.int64)
                row = np.repeat(np.arange(len(counts)), counts)
                step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                offsets = np.frombuffer(part.column("bytes").buffers()[1], np.int32)[part.column("bytes").offset:]
                data = np.frombuffer(part.column("bytes").buffers()[2], np.uint8)
                strings = np.lib.stride_tricks.sliding_window_view(data, size)[offsets[row] + step]
                own = part.column("key").to_numpy()
                equal = _equal_strings(strings, np.searchsorted(np.unique(own), own)[row])
                open_rows = np.isin(own, list(open_keys))[row]
                chosen = np.flatnonzero(equal | open_rows)
                hashes = np.zeros((len(chosen), 2), np.uint64)
                for at, i in enumerate(chosen.tolist()):
                    if open_rows[i]:
                        digest = xxhash.xxh3_128_intdigest(strings[i].tobytes())
                        hashes[at] = digest >> 64, digest & ((1 << 64) - 1)
                # An equal string is settled for all its places; one of them still stands for it elsewhere.
                _, once = np.unique(hashes, axis=0, return_index=True) if open_rows.any() else (None, np.zeros(0, int))
                needed = equal[chosen]
                needed[once] = True
                chosen, hashes = chosen[needed], hashes[needed].view(np.int64)
                docs, starts = part.column("doc").to_numpy()[row[chosen]], part.column("start").to_numpy()[row[chosen]] + step[chosen]
                first = np.where(open_rows[chosen], hashes[:, 0], 0)
                yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(hashes[:, 1]), pa.array(docs), pa.array(starts), pa.array(equal[chosen])], schema=schema)

    return compare


def repeated_spans(texts: DataFrame, size: int = 200, leading: int = LEADING) -> DataFrame:
    """``doc``, ``start`` and ``n``: at the ``n`` bytes from ``start`` on begin strings of ``size`` bytes that occur elsewhere too.

    ``texts`` has ``doc`` (long, the same for equal rows only) and ``text``. Spans of a text may overlap.
    """
    spark = texts.sparkSession

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                docs = part.column("doc").to_numpy()
                for row, start, n, key, whole in stretches_in([t or b"" for t in part.column("text").cast(pa.binary()).to_pylist()], size, leading):
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(docs[row]),
                                                      pa.array(start), pa.array(n.astype(np.int32))], ["key", "whole", "doc", "start", "n"])

    stretches = fresh_table(texts.mapInArrow(find, STRETCH), "stretches")
    order = ["key", "whole", "doc", "start"]
    compared = fresh_table(stretches.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _compare_neighbours, "kind byte, " + STRETCH), "compared")
    # Two rows for each sorted batch: equal ones face each other over a boundary.
    edges = compared.where(F.col("kind") == EDGE).withColumn("_equal", F.count(F.lit(1)).over(Window.partitionBy("key", "whole")))
    whole = compared.where(F.col("kind") == REPEATED).unionByName(edges.where("_equal > 1").drop("_equal")).select("doc", "start", "n")

    unclear = compared.where(F.col("kind") == UNCLEAR).groupBy("doc").agg(F.collect_list(F.struct("key", "start", "n")).alias("parts"))
    fetched = texts.join(unclear, "doc").select("doc", F.col("text").cast("binary").alias("text"), F.explode("parts").alias("part")).select(
        "part.key", "doc", "part.start", "part.n",
        F.substring("text", F.col("part.start").cast("int") + 1, F.col("part.n") + (size - 1)).alias("bytes")).distinct()
    sorted_parts = fresh_table(fetched, "unclear").repartitionByRange("key", "doc", "start").sortWithinPartitions("key", "doc", "start")
    strings = settled(sorted_parts.mapInArrow(_compare_strings(size), "first_hash long, second_hash long, doc long, start long, repeated boolean"))
    across = strings.where("first_hash <> 0").withColumn("_equal", F.count(F.lit(1)).over(Window.partitionBy("first_hash", "second_hash")))
    single = strings.where("repeated").select("doc", "start").unionByName(across.where("_equal > 1").select("doc", "start"))
    return whole.unionByName(single.withColumn("n", F.lit(1)))


def remove_repeats(docs: DataFrame, size: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``kept`` (the bytes no repeated string covers), ``n_bytes``, ``n_removed`` and ``n_spans`` of every row.

    A string of ``size`` bytes is repeated if it also starts anywhere else in the table, the same text included; strings
    never cross texts, and repeated rows repeat each other. A null text counts as empty.
    """
    texts = docs.select(docs[doc_id].alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    texts = texts.withColumn("doc", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(texts.select("doc", "text"), size)
    by_doc = spans.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "n"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, "text", 16 << 20):
                rows = []
                for content, spans in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("spans").to_pylist()):
                    kept, end, removed, runs = [], 0, 0, 0
                    for span in spans or ():
                        start, stop = span["start"], span["start"] + span["n"] + size - 1
                        if start > end or not runs:
                            kept.append(content[end:start])
                            runs += 1
                            removed += stop - start
                            end = stop
                        elif stop > end:
                            removed += stop - end
                            end = stop
                    kept.append(content[end:])
                    rows.append((b"".join(kept), len(content), removed, runs))
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64(), pa.int64())))],
                                                 ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return texts.join(by_doc, "doc", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")
