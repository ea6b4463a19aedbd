"""Pack documents into training sequences of a fixed token budget with as few sequences as possible.

Texts are encoded whole; only documents longer than a sequence are cut. The pieces are dealt evenly
into blocks, and each block is packed by local search: starting from a best-fit placement, documents
move into or trade places with documents of fuller sequences (one for one, or one for two) whenever that
raises the sum of squared fills, until sequences fall empty. Sequences that stay noticeably underfull
meet those of other blocks in the next round, so blocks cost almost nothing against one global packing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.llm.batches import bounded_slices, fresh_table, settled
from casetally.llm.tokens import encoder_for, tokenizer_json

#: Pieces packed together in one task.
BLOCK_ROWS = 60_000
END_ID = 0
#: How token ids are compressed, and pieces whose ids are restored at a time.
SQUEEZE, PLAIN_ROWS = "zstd", 512


def token_pieces(docs: DataFrame, size: int = 2048, doc_id: str = "doc_id", text: str = "text",
                 tokenizer: str | None = None, squeezed: bool = False) -> DataFrame:
    """Encode every document, end it with id 0 and cut it after each ``size`` ids.

    Returns per piece ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids`` (little-endian
    unsigned 32-bit). A null or empty text is the end id alone; repeated rows give repeated pieces. ``squeezed`` ids are
    compressed, so that they take less room when Spark shuffles them; ``plain_ids`` gives them back.
    """
    content = tokenizer_json(tokenizer)
    kind = docs.schema[doc_id].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(content)
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                lengths, flat = encoder.lengths_and_ids(part.column("text"))
                ends = np.cumsum(lengths)
                flat = np.insert(flat.astype("<u4"), ends, END_ID)
                lengths = lengths + 1
                n_pieces = -(-lengths // size)
                row = np.repeat(np.arange(len(lengths)), n_pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                start = piece * size
                length = np.minimum(size, lengths[row] - start)
                offsets = np.concatenate([[0], np.cumsum(length)]) * 4
                ids = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(flat)])
                if squeezed:
                    ids = pa.array([pa.compress(i.as_buffer(), SQUEEZE, asbytes=True) for i in ids], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(length), ids], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def plain_ids(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the ``squeezed`` ids of ``token_pieces`` as they were, all other columns unchanged."""
    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, PLAIN_ROWS):
                part = batch.slice(low, PLAIN_ROWS)
                ids = [pa.decompress(i.as_buffer(), 4 * n, SQUEEZE, asbytes=True) for i, n in zip(part.column("ids"), part.column("length").to_pylist())]
                yield part.set_column(part.schema.get_field_index("ids"), "ids", pa.array(ids, pa.binary()))

    return pieces.mapInArrow(restore, pieces.schema)


class Sequences:
    """The sequences of one block: best-fit placement, then swaps that empty the least filled ones."""

    def __init__(self, lengths: np.ndarray, size: int):
        self.size, self.length = size, lengths.tolist()
        self.free: list[int] = []
        self.items: list[set[int]] = []
        self.open: dict[int, set[int]] = defaultdict(set)  # sequences by free space
        self.reach: dict[int, set[tuple[int, int]]] = defaultdict(set)  # (sequence, item) by item length + free space

    def place_best_fit(self) -> None:
        """Longest first, each into the sequence that it fills most; an index by free space finds it."""
        present = 0  # bit f is set if a sequence has f free
        holders: dict[int, list[int]] = defaultdict(list)
        for item in sorted(range(len(self.length)), key=lambda i: -self.length[i]):
            n = self.length[item]
            if fitting := present >> n:
                free = n + (fitting & -fitting).bit_length() - 1
                seq = holders[free].pop()
                if not holders[free]:
                    present ^= 1 << free
            else:
                seq, free = len(self.items), self.size
                self.items.append(set())
                self.free.append(free)
            self.items[seq].add(item)
            self.free[seq] = free = free - n
            holders[free].append(seq)
            present |= 1 << free

    def _list(self, seq: int) -> None:
        if self.free[seq] > 0:
            self.open[self.free[seq]].add(seq)
            for i in self.items[seq]:
                self.reach[self.length[i] + self.free[seq]].add((seq, i))

    def _unlist(self, seq: int) -> None:
        if self.free[seq] > 0:
            self.open[self.free[seq]].discard(seq)
            for i in self.items[seq]:
                self.reach[self.length[i] + self.free[seq]].discard((seq, i))

    def _change(self, seq: int, out: tuple[int, ...], into: tuple[int, ...]) -> None:
        self._unlist(seq)
        self.items[seq].difference_update(out)
        self.items[seq].update(into)
        self.free[seq] += sum(self.length[i] for i in out) - sum(self.length[i] for i in into)

    def _exchange(self, donor: int, given: tuple[int, ...]) -> bool:
        """Trade ``given`` items of the donor against nothing or one shorter item of a sequence that they fill up."""
        n = sum(self.length[i] for i in given)
        for free in range(n, min(n + self.slack, self.size) + 1):
            if self.open.get(free):
                other = min(self.open[free])
                self._change(other, (), given)
                self._change(donor, given, ())
                self._list(other)
                return True
        for reach in range(n, min(n + self.slack, self.size) + 1):
            best = None
            for other, item in self.reach.get(reach, ()):
                # The receiver must end fuller than it was and than the donor is.
                if self.length[item] < n and self.free[other] < self.free[donor]:
                    best = (other, item)
                    break
            if best:
                other, item = best
                self._change(other, (item,), given)
                self._change(donor, given, (item,))
                self._list(other)
                return True
        return False

    def empty_by_swaps(self, rounds: int = 3) -> None:
        """Take the least filled sequences one after another and trade their documents away."""
        fewest = -(-sum(self.length) // self.size)
        for seq in range(len(self.items)):
            self._list(seq)
        for self.slack in (0, 2, 8)[:rounds]:
            for donor in sorted(range(len(self.items)), key=lambda s: (-self.free[s], s)):
                left = sum(map(bool, self.items)) if donor % 64 == 0 else fewest + 1
                if left <= fewest:
                    return
                if not self.items[donor] or not self.free[donor]:
                    continue
                self._unlist(donor)
                improved = True
                while improved and self.items[donor]:
                    own = sorted(self.items[donor], key=lambda i: (-self.length[i], i))
                    improved = any(self._exchange(donor, (i,)) for i in own) or any(
                        self._exchange(donor, (own[a], own[b])) for a in range(min(len(own), 12)) for b in range(a))
                self._list(donor)

    def assignment(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per item: its sequence, its place there, and the sequence's free space."""
        seq, offset, free = (np.zeros(len(self.length), np.int64) for _ in range(3))
        for s, items in enumerate(self.items):
            at = 0
            for i in sorted(items):
                seq[i], offset[i], free[i] = s, at, self.free[s]
                at += self.length[i]
        return seq, offset, free


def _block_packer(size: int, level: int, loose: float):
    """Packs one block; marks the rows of sequences with more than ``loose`` tokens free."""
    def fill(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["_length", "_row"], ascending=[False, True], ignore_index=True)
        sequences = Sequences(frame["_length"].to_numpy(), size)
        sequences.place_best_fit()
        sequences.empty_by_swaps()
        seq, offset, free = sequences.assignment()
        first = (level << 56) + (int(frame["_block"].iloc[0]) << 24)
        return pd.DataFrame({"_row": frame["_row"], "_length": frame["_length"], "sequence_id": first + seq,
                             "offset": offset, "_loose": free > loose})

    return fill


def pack(pieces: DataFrame, size: int = 2048, block_rows: int = BLOCK_ROWS, loose: float = 0.02) -> DataFrame:
    """Give each row of ``pieces`` (with ``length``, 1 to ``size``) a ``sequence_id`` and a gapless ``offset`` there.

    Blocks hold about ``block_rows`` rows whatever the input's size. Sequences with more than the share ``loose`` of
    their tokens free are packed again with those of other blocks until one block holds them all or a round
    saves nothing. Rows may repeat; an empty table gives an empty result. The rows are written once, as Parquet; only
    their numbers and lengths take part in the packing.
    """
    rows = fresh_table(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    todo = rows.select("_row", F.col("length").cast("int").alias("_length"))
    done: list[DataFrame] = []
    count, level = todo.count(), 0
    while True:
        blocks = max(1, round(count / block_rows))

        packed = settled(todo.withColumn("_block", F.pmod(F.xxhash64("_row", F.lit(level)), F.lit(blocks)))
                         .repartition(blocks, "_block").groupBy("_block")
                         .applyInPandas(_block_packer(size, level, loose * size if blocks > 1 else size), "_row long, _length int, sequence_id long, offset long, _loose boolean"))
        done.append(packed.where(~F.col("_loose")).select("_row", "sequence_id", "offset"))
        todo, before = packed.where("_loose").select("_row", "_length"), count
        count, level = todo.count(), level + 1
        if not count:
            break
        if count > 0.7 * before:  # what is left doesn't fit together any better
            done.append(packed.where("_loose").select("_row", "sequence_id", "offset"))
            break
    places = done[0]
    for more in done[1:]:
        places = places.unionByName(more)
    # Written first, so that Spark knows their size and shuffles the token ids only if the places are too many to send around.
    return rows.join(fresh_table(places, "places"), "_row").drop("_row")
