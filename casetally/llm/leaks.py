"""Find benchmark items in training documents, verbatim or reworded.

Benchmark items are TF-IDF vectors whose word weights come from all passages of the corpus. A distributed
randomised singular value decomposition of the items and of all passages of the corpus gives a latent space, in which
words that the corpus uses alike lie close together. Each passage of each document is projected
into it and compared with all items by cosine. As a short item is lost in a passage, every place that holds an item's rarest run of
four words is a candidate too. Candidates then have to share most of an item's words in order
(longest common subsequence) and its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from casetally.llm.batches import bounded_slices, fresh_table
from casetally.llm.neural_lm import END, lower_words

#: Words that passages advance by; a passage is two such steps long.
STEP = 16
#: Cells in which passages are counted by word, and the most benchmark text that travels with each task.
WORD_CELLS, MOST_BENCHMARK_BYTES = 1 << 18, 64 << 20
#: Rows that are multiplied as one dense block over the words they hold, and words whose sums travel together.
BLOCK_PASSAGES, BLOCK_WORDS = 64, 1024
#: Words of the run that an item is looked up by, and cells that tell most other runs apart from those.
RUN, RUN_CELLS = 4, 1 << 22
MARKS = ".,;:!?\"'()[]{}<>«»“”‘’…*#$%&|-–—"


def _coded_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words in lower case without surrounding marks, each one's cell, the texts' words as codes, and the words per text."""
    words, lengths = lower_words(texts)
    coded = pc.dictionary_encode(words)
    codes = coded.indices.to_numpy(zero_copy_only=False)
    real = pc.not_equal(coded.dictionary, END).to_numpy(zero_copy_only=False)
    distinct = pc.utf8_lower(pc.utf8_trim(coded.dictionary, MARKS))
    return distinct, word_cells(distinct), codes[real[codes]], lengths - 1


def word_cells(words: pa.Array) -> np.ndarray:
    """A cell for each word, from a polynomial over its bytes that all words of the array share one pass for."""
    words = words.cast(pa.large_string())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    place = np.arange(len(data)) - np.repeat(offsets[:-1] - offsets[0], np.diff(offsets))
    powers = np.multiply.accumulate(np.full(int(place.max(initial=0)) + 1, 0x9E3779B97F4A7C15, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers[place])])
    total = sums[offsets[1:] - offsets[0]] - sums[offsets[:-1] - offsets[0]]
    return ((total * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - WORD_CELLS.bit_length() + 1)).astype(np.int64)


def run_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of each run of ``RUN`` word numbers."""
    total = np.zeros(max(0, len(words) - RUN + 1), np.uint64)
    for k in range(RUN):
        total = total * np.uint64(0x9E3779B97F4A7C15) + (words[k:k + len(total)] + 3).astype(np.uint64)
    return total * np.uint64(0xD6E8FEB86659FD93)


def run_cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - RUN_CELLS.bit_length() + 1)).astype(np.int64)


def passage_frequencies(docs: DataFrame, text: str = "text") -> np.ndarray:
    """In how many steps of ``STEP`` words each word cell occurs, over all whole texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORD_CELLS, np.int64)
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                _, cells, codes, lengths = _coded_words(part.column("text"))
                place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                at = place % STEP
                steps = np.full((np.count_nonzero(at == 0), STEP), WORD_CELLS)
                steps[np.cumsum(at == 0) - 1, at] = cells[codes]
                steps.sort(axis=1)  # a word that a step holds twice counts once
                steps[:, 1:][steps[:, 1:] == steps[:, :-1]] = WORD_CELLS
                total += np.bincount(steps.ravel(), minlength=WORD_CELLS + 1)[:-1]
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["cell", "n"])

    counted = docs.select(docs[text].alias("text")).mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(WORD_CELLS, np.int64)
    frequencies[counted.column("cell").to_numpy()] = counted.column("n").to_numpy()
    return frequencies


def corpus_passages(docs: DataFrame, words: pa.Array, weights: np.ndarray, text: str = "text") -> DataFrame:
    """TF-IDF vectors (``at``, ``weight``) over ``words`` of all passages of all texts; those without any would be zero and are left out."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                distinct, _, codes, lengths = _coded_words(part.column("text"))
                column = pc.fill_null(pc.index_in(distinct, value_set=words), -1).to_numpy(zero_copy_only=False)[codes]
                place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                passage = np.cumsum(place % (2 * STEP) == 0) - 1
                held, times = np.unique(passage[column >= 0] * len(words) + column[column >= 0], return_counts=True)
                sizes, at = np.bincount(held // len(words)), held % len(words)
                ends = pa.array(np.concatenate([[0], np.cumsum(sizes[sizes > 0])]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(at.astype(np.int32))),
                                                  pa.ListArray.from_arrays(ends, pa.array((times * weights[at]).astype(np.float32)))], ["at", "weight"])

    return docs.select(docs[text].alias("text")).mapInArrow(weigh, "at array<int>, weight array<float>")


def randomised_svd(rows: DataFrame, columns: int, rank: int, rounds: int = 3, seed: int = 2) -> np.ndarray:
    """The leading right singular vectors (``columns`` by up to ``rank``) of a sparse matrix.

    ``rows`` has ``at`` (array of distinct column numbers) and ``weight``. Each round multiplies a random start by the matrix
    and its transpose: tasks add up their rows' share and then each other's, and the driver gets one matrix of this fixed size.
    """
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(columns, min(rank + 10, columns))))[0]
    # One task for each core: every task has a whole matrix to pass on.
    rows = rows.select("at", "weight").coalesce(rows.sparkSession.sparkContext.defaultParallelism)

    def product(basis: np.ndarray) -> np.ndarray:
        start = basis.astype(np.float32)

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, place = np.zeros(start.shape), np.zeros(columns, np.int64)
            for batch in batches:
                at, weight = (batch.column(name).flatten().to_numpy() for name in ("at", "weight"))
                sizes = pc.list_value_length(batch.column("at")).to_numpy()
                row, ends = np.repeat(np.arange(len(sizes)), sizes), np.concatenate([[0], np.cumsum(sizes)])
                for low in range(0, len(sizes), BLOCK_PASSAGES):
                    high = min(low + BLOCK_PASSAGES, len(sizes))
                    own = slice(ends[low], ends[high])
                    held = np.zeros(columns, bool)
                    held[at[own]] = True
                    used = np.flatnonzero(held)
                    place[used] = np.arange(len(used))
                    block = np.zeros((high - low, len(used)), np.float32)
                    block[row[own] - low, place[at[own]]] = weight[own]
                    total[used] += block.T @ (block @ start[used])
            for low in range(0, columns, BLOCK_WORDS):
                yield pa.RecordBatch.from_arrays([pa.array([low]), pa.array([total[low:low + BLOCK_WORDS].tobytes()], pa.binary())], ["low", "total"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals: dict[int, np.ndarray] = {}
            for batch in batches:
                for low, part in zip(batch.column("low").to_pylist(), batch.column("total")):
                    totals[low] = totals.get(low, 0) + np.frombuffer(part.as_buffer())
            yield pa.RecordBatch.from_arrays([pa.array([*totals], pa.int64()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["low", "total"])

        kind = "low long, total binary"
        parts = rows.mapInArrow(multiply, kind).repartition("low").mapInArrow(add, kind).collect()
        return np.concatenate([np.frombuffer(p.total) for p in sorted(parts, key=lambda p: p.low)]).reshape(basis.shape)

    for _ in range(rounds):
        basis = np.linalg.qr(product(basis))[0]
    values, vectors = np.linalg.eigh(basis.T @ product(basis))
    # Below this share of the largest, values are rounding errors of the products.
    return basis @ vectors[:, ::-1][:, :rank] * (values[::-1][:rank] > 1e-6 * values[-1])


def common_subsequence(item: list, words: list) -> int:
    """Length of the longest common subsequence; one big-integer step for each word."""
    places: dict = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    whole = row = (1 << len(item)) - 1
    for word in words:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & whole
    return len(item) - row.bit_count()


@dataclass
class Index:
    """The benchmark as every task needs it; words are numbers, their places in ``words``."""

    ids: list[int]
    items: list[list[int]]
    answers: list[list[int]]
    words: pa.Array
    space: np.ndarray
    latent: np.ndarray
    cell_weights: np.ndarray
    runs: dict[int, list[tuple[int, int]]]

    def __post_init__(self) -> None:
        self.held_runs = np.zeros(RUN_CELLS, bool)
        self.held_runs[run_cells(np.array(list(self.runs), np.uint64))] = True

    def by_runs(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, int, float, list[int]]]:
        """What ``candidates`` gives, for each place among the ``words`` of all texts that holds an item's run."""
        hashes = run_hashes(words)
        for place in np.flatnonzero(self.held_runs[run_cells(hashes)]).tolist():
            for item, offset in self.runs.get(int(hashes[place]), ()):
                text = int(np.searchsorted(starts, place, side="right")) - 1
                size, first, last = len(self.items[item]), int(starts[text]), int(starts[text] + lengths[text])
                begin = max(first, place - offset)
                own = words[begin:min(last, begin + size)]
                vector = self.space[own[own >= 0]].sum(axis=0)
                likeness = float(vector @ self.latent[item]) / max(float(np.linalg.norm(vector)), 1e-9)
                around = words[max(first, begin - size // 2):min(last, begin + size + size // 2)]
                yield text, item, begin - first, likeness, around.tolist()

    def passage_vectors(self, words: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """For each passage ``words[first:end]`` the sum of its words' vectors; all passages take one word at a time."""
        vectors = np.zeros((len(first), self.space.shape[1]), np.float32)
        for k in range(int((end - first).max(initial=0))):
            inside = np.flatnonzero(first + k < end)
            word = words[first[inside] + k]
            vectors[inside[word >= 0]] += self.space[word[word >= 0]]
        return vectors

    def candidates(self, texts: pa.Array, share: float, cosine: float) -> Iterator[tuple[int, int, int, float, list[int]]]:
        """Text row, item, first word of the passage, cosine, and the words around the passage."""
        distinct, cells, codes, lengths = _coded_words(texts)
        if not len(codes):
            return
        column = pc.fill_null(pc.index_in(distinct, value_set=self.words), -1).to_numpy(zero_copy_only=False)
        energy = self.cell_weights[cells] ** 2
        starts = np.cumsum(lengths) - lengths
        words = column[codes]
        yield from self.by_runs(words, starts, lengths)
        steps = -(-lengths // STEP)
        row = np.repeat(np.arange(len(lengths)), steps)
        place = (np.arange(len(row)) - np.repeat(np.cumsum(steps) - steps, steps)) * STEP
        first = starts[row] + place
        summed = lambda values: np.add.reduceat(values[codes], first)
        two = lambda sums: sums + np.where(np.append(row[1:] == row[:-1], False), np.append(sums[1:], 0), 0)
        likely = np.flatnonzero(two(summed(np.where(column >= 0, energy, 0))) >= share * two(summed(energy)))
        for low in range(0, len(likely), 512):
            chosen = likely[low:low + 512]
            text_end = (starts + lengths)[row[chosen]]
            vectors = self.passage_vectors(words, first[chosen], np.minimum(first[chosen] + 2 * STEP, text_end))
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            likeness = vectors @ self.latent.T
            for i, item in zip(*np.nonzero(likeness >= cosine)):
                passage, around = chosen[i], len(self.items[item])
                text = row[passage]
                begin = max(starts[text], first[passage] - around)
                end = min(starts[text] + lengths[text], first[passage] + 2 * STEP + around)
                yield int(text), int(item), int(place[passage]), float(likeness[i, item]), words[begin:end].tolist()


def build_index(docs: DataFrame, benchmark: DataFrame, frequencies: np.ndarray, text: str, rank: int, answer: str | None,
                answer_words: int) -> Index | None:
    """Weigh the items' words by the corpus and find their latent space; None without any word."""
    items = benchmark.select(F.col("item_id").alias("item_id"), F.col("text").alias("text"), (F.col(answer) if answer else F.lit(None).cast("string")).alias("answer")).where("text is not null")
    rows = items.orderBy("item_id", "text").collect()
    split = lambda text: (lambda found: found[0].take(pa.array(found[2])).to_pylist())(_coded_words(pa.array([text])))
    rows = [(r, words) for r in rows if (words := split(r.text))]
    if not rows:
        return None
    column = {w: i for i, w in enumerate(sorted({w for _, words in rows for w in words}))}
    total = frequencies.max() + 1
    cell_weights = np.log((total + 1) / (frequencies + 1)) + 0.1
    known = pa.array(list(column), pa.large_string())
    weights = cell_weights[word_cells(known)]
    sparse = []
    for _, words in rows:
        at, times = np.unique([column[w] for w in words], return_counts=True)
        sparse.append((at.tolist(), (times * weights[at]).tolist()))
    passages = fresh_table(corpus_passages(docs, known, weights, text), "passages")
    energy = passages.agg(F.sum(F.aggregate("weight", F.lit(0.0), lambda total, w: total + w * w))).first()[0] or 0.0
    # Items and passages count alike, however many there are of each, so that items stay apart.
    scale = float(np.sqrt(energy / sum(w * w for _, weight in sparse for w in weight))) or 1.0
    frame = benchmark.sparkSession.createDataFrame([(at, [w * scale for w in weight]) for at, weight in sparse], passages.schema)
    space = randomised_svd(frame.union(passages), len(column), rank)
    latent = np.array([np.array(weight) @ space[at] for at, weight in sparse])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    answers = [split(r.answer) if r.answer else words[-answer_words:] for r, words in rows]
    # An answer's word outside all items gets a number that no word of a document has.
    numbers = lambda words: [column.get(w, -2) for w in words]
    runs: dict[int, list[tuple[int, int]]] = {}
    for item, (_, words) in enumerate(rows):
        own = np.array(numbers(words))
        if len(own) >= RUN:
            rarest = int(np.argmax(np.convolve(weights[own], np.ones(RUN), "valid")))
            runs.setdefault(int(run_hashes(own[rarest:rarest + RUN])[0]), []).append((item, rarest))
    return Index([r.item_id for r, _ in rows], [numbers(words) for _, words in rows], [*map(numbers, answers)], known,
                 (space * weights[:, None]).astype(np.float32), latent.astype(np.float32), cell_weights, runs)


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", answer: str | None = None, rank: int = 128,
               share: float = 0.2, cosine: float = 0.6, in_order: float = 0.7, answer_words: int = 5, answered: float = 0.6) -> DataFrame:
    """``doc_id``, ``item_id``, ``word`` (where the passage starts), ``cosine`` and ``in_order`` of each item found in a document.

    A passage is a candidate if words of the benchmark carry at least ``share`` of its weight and its latent
    ``cosine`` to an item is high enough. It counts if the text around it has ``in_order`` of the item's words in the
    item's order and ``answered`` of its answer's: column ``answer`` of ``benchmark``, or else the item's last
    ``answer_words`` words. A place with the item's rarest run of four words is a candidate whatever its passage holds. Null and
    wordless texts and items match nothing; repeated rows each match. A benchmark of more than
    ``MOST_BENCHMARK_BYTES`` is searched for in parts, each with a pass over the documents.
    """
    frequencies = passage_frequencies(docs, text)
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // MOST_BENCHMARK_BYTES) or 1
    of_part = lambda k: benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k) if parts > 1 else benchmark
    found = [_find_part(docs, of_part(k), frequencies, doc_id, text, answer, rank, share, cosine, in_order, answer_words, answered) for k in range(parts)]
    return reduce(DataFrame.unionByName, found)


def _find_part(docs: DataFrame, benchmark: DataFrame, frequencies: np.ndarray, doc_id: str, text: str, answer: str | None,
               rank: int, share: float, cosine: float, in_order: float, answer_words: int, answered: float) -> DataFrame:
    """``find_leaks`` for a benchmark that every task can hold."""
    kinds = docs.schema[doc_id].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, word long, cosine double, in_order double"
    index = build_index(docs, benchmark, frequencies, text, rank, answer, answer_words)
    if index is None:
        return docs.sparkSession.createDataFrame([], schema)
    id_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                best: dict[tuple[int, int], tuple[float, int, float]] = {}
                for row, item, word, likeness, around in index.candidates(part.column("text"), share, cosine):
                    words, last = index.items[item], index.answers[item]
                    held = common_subsequence(words, around) / len(words)
                    if held >= in_order and common_subsequence(last, around) >= answered * len(last):
                        best[row, item] = max(best.get((row, item), (0.0, 0, 0.0)), (held, word, likeness))
                found = sorted(best.items())
                items = pa.array([index.ids[k[1]] for k, _ in found], id_type)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array([k[0] for k, _ in found], pa.int64())), items,
                     pa.array([v[1] for _, v in found], pa.int64()), pa.array([v[2] for _, v in found], pa.float64()),
                     pa.array([v[0] for _, v in found], pa.float64())], ["doc_id", "item_id", "word", "cosine", "in_order"])

    return docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text")).mapInArrow(search, schema)
