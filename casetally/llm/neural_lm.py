"""Score texts with a log-bilinear language model trained on the corpus by noise-contrastive estimation.

The most frequent words are classes of their own; all others share classes by their ending, within which a
word has its smoothed relative frequency. The model gives each class a vector for each place in the context and one as
outcome. The context's vectors add up to the one expected next; its products with all outcomes, from batched matrix
products, are normalised to the log-probabilities of the next class. It is trained in numpy by tasks that each go over
their share of the whole training part, and whose models are averaged.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.llm.batches import bounded_slices, fresh_table, settled

#: Words with a class of their own, and classes for the endings of all others.
OWN_CLASSES, ENDING_CLASSES = 672, 96
CLASSES = OWN_CLASSES + ENDING_CLASSES
#: Preceding tokens that a prediction uses, and tokens that each step of training learns from.
CONTEXT, STEP_TOKENS = 4, 4096
#: Tasks that add up the models trained on parts of the corpus.
SUMMING_TASKS = 16
#: Frequent words whose counts travel with the tasks; counts of rarer ones are joined.
HEAD_WORDS = 1 << 18
#: The end of a text counts as a word; real words are never empty.
END = ""


def lower_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts with A-Z lower-cased, each text's followed by ``END``, and the tokens per text."""
    # A copy of its own first: Arrow's lower-casing misplaces the texts of a slice of a longer array.
    own = texts.take(pa.array(np.arange(len(texts)))).cast(pa.large_string()).fill_null("")
    lowered = pc.ascii_lower(own)
    # White space around a text gives empty parts; one more space makes sure that the last part is one.
    nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    parts = pc.ascii_split_whitespace(pc.binary_join_element_wise(lowered, nothing, space))
    ends = parts.offsets.to_numpy()[1:] - 1
    real = pc.not_equal(parts.values, "").to_numpy(zero_copy_only=False)
    real[ends] = True
    lengths = np.diff(np.concatenate([[0], np.cumsum(real)])[parts.offsets.to_numpy()])
    return parts.values.filter(pa.array(real)), lengths


def ending_class(word: Column) -> Column:
    """The class that a word without one of its own shares with others of the same last two letters."""
    return (F.crc32(F.encode(F.substring(word, -2, 2), "UTF-8")) % ENDING_CLASSES + OWN_CLASSES).cast("int")


def _ending_classes(words: pa.Array) -> np.ndarray:
    endings = pc.dictionary_encode(pc.utf8_slice_codeunits(words, -2))
    classes = np.array([zlib.crc32(e.encode()) % ENDING_CLASSES + OWN_CLASSES for e in endings.dictionary.to_pylist()], dtype=np.uint16)
    return classes[endings.indices.to_numpy(zero_copy_only=False)] if len(words) else np.zeros(0, np.uint16)


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n`` over all whole texts, ``END`` included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, "text", 8 << 20):
                found = pc.value_counts(lower_words(part.column("text"))[0])
                yield pa.RecordBatch.from_arrays([found.field(0).cast(pa.string()), found.field(1)], ["word", "n"])

    return docs.select(docs[text].alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Encoder:
    """Frequent words in order of their counts, the first ``OWN_CLASSES`` of which are classes."""

    words: pa.Array
    counts: np.ndarray

    def encode(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Per text: its classes, tokens, known tokens, the logs of known counts, and its rare words with their number."""
        words, lengths = lower_words(texts)
        coded = pc.dictionary_encode(words)
        distinct, codes = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)
        place = pc.fill_null(pc.index_in(distinct, value_set=self.words.cast(pa.large_string())), -1).to_numpy(zero_copy_only=False)
        classes = np.where((place >= 0) & (place < OWN_CLASSES), place, _ending_classes(distinct)).astype("<u2")
        counts = np.concatenate([self.counts, [0]])[place]
        logs = np.log10(counts + 1.0)
        row = np.repeat(np.arange(len(lengths)), lengths)
        total = lambda values: np.bincount(row, weights=values[codes], minlength=len(lengths))
        rare = np.flatnonzero(place[codes] < 0)
        pairs, times = np.unique(row[rare] * len(distinct) + codes[rare], return_counts=True)
        offsets = np.searchsorted(pairs, np.arange(len(lengths) + 1) * max(1, len(distinct)))
        rare_words = pa.StructArray.from_arrays([distinct.take(pa.array(pairs % max(1, len(distinct)))).cast(pa.string()), pa.array(times)], ["word", "times"])
        ends = np.concatenate([[0], np.cumsum(lengths)]) * 2
        return {"classes": pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(classes[codes])]),
                "n_tokens": pa.array(lengths.astype(np.int64)), "n_known": pa.array(total(counts > 0).astype(np.int64)),
                "count_logs": pa.array(total(logs)), "shared_logs": pa.array(total(np.where(classes >= OWN_CLASSES, logs, 0))),
                "rare": pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), rare_words)}


ENCODED = "classes binary, n_tokens long, n_known long, count_logs double, shared_logs double, rare array<struct<word:string,times:long>>"


def encode_texts(docs: DataFrame, keep: list[str], encoder: Encoder, text: str = "text") -> DataFrame:
    """Columns ``keep`` and what ``Encoder.encode`` finds in every whole text."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, "_text"):
                found = encoder.encode(part.column("_text"))
                yield pa.RecordBatch.from_arrays([*map(part.column, range(len(keep))), *found.values()], [*keep, *found])

    source = docs.select(*keep, docs[text].alias("_text"))
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]
    return source.mapInArrow(encode, ", ".join([*kinds, ENCODED]))


def _contexts(classes: np.ndarray, ends: np.ndarray, end_class: int) -> np.ndarray:
    """For each token the classes of the ``CONTEXT`` tokens before it, nearest first; a text starts after ends."""
    starts = np.repeat(ends[:-1], np.diff(ends))
    place = np.arange(len(classes))
    return np.stack([np.where(place - k >= starts, classes[np.maximum(place - k, 0)], np.uint16(end_class)) for k in range(1, CONTEXT + 1)])


def _classes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", "<u2")
    return data[offsets[0] // 2:offsets[-1] // 2], (offsets - offsets[0]) // 2


def pair_counts(encoded: DataFrame, end_class: int) -> np.ndarray:
    """How often each class follows each other one; a matrix of ``CLASSES`` squared, whatever the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES ** 2, np.int64)
        for batch in batches:
            for part in bounded_slices(batch, "classes"):
                classes, ends = _classes_of(part.column("classes"))
                found, times = np.unique(_contexts(classes, ends, end_class)[0].astype(np.int64) * CLASSES + classes, return_counts=True)
                total[found] += times
        found = np.flatnonzero(total)
        for start in range(0, len(found), 1 << 18):
            part = found[start:start + (1 << 18)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(total[part])], ["pair", "n"])

    counted = encoded.select("classes").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(CLASSES ** 2, np.float32)
    matrix[counted.column("pair").to_numpy()] = counted.column("n").to_numpy()
    return matrix.reshape(CLASSES, CLASSES)


@dataclass
class Model:
    """A vector for each class at each place of the context, and a vector and a bias for each class as outcome."""

    context: np.ndarray
    outcome: np.ndarray
    bias: np.ndarray

    def predicted(self, before: np.ndarray) -> np.ndarray:
        """The vector that each token's context (a column of ``before``) leads to expect."""
        return sum(table[classes] for table, classes in zip(self.context, before))

    def flat(self) -> np.ndarray:
        """All values in one row."""
        return np.concatenate([v.ravel() for v in (self.context, self.outcome, self.bias)]).astype(np.float64)

    def with_values(self, flat: np.ndarray) -> Model:
        """A model of the same shape with the values that ``flat`` gave."""
        ends = np.cumsum([self.context.size, self.outcome.size])
        parts = np.split(flat.astype(np.float32), ends)
        return Model(*(part.reshape(v.shape) for part, v in zip(parts, (self.context, self.outcome, self.bias))))

    def score(self, classes: np.ndarray, before: np.ndarray) -> np.ndarray:
        """log10 of each token's probability after its context."""
        logs, share = np.empty(len(classes), np.float32), np.exp(self.bias)
        for start in range(0, len(classes), 256):
            part = slice(start, start + 256)
            scores = self.predicted(before[:, part]) @ self.outcome.T
            logs[part] = scores[np.arange(len(scores)), classes[part]] + self.bias[classes[part]]
            # Scores stay far below what overflows, so that no row's largest has to be taken off.
            logs[part] -= np.log(np.exp(scores, out=scores) @ share)
        return logs / np.float32(np.log(10))


def first_model(pairs: np.ndarray, width: int = 32, noise: float = 20.0, steps: int = 90, rate: float = 0.05, seed: int = 1) -> Model:
    """A model that knows only the nearest token, fitted to how often each class (column) follows each other one (row).

    Each observed outcome is told from ``noise`` draws of the classes' own frequencies, whose expectation is exact.
    """
    rng = np.random.default_rng(seed)
    size, total = len(pairs), max(1.0, float(pairs.sum()))
    frequency = (pairs.sum(axis=0) + 0.5) / (total + 0.5 * size)
    context, outcome = (rng.normal(0, 0.1, (size, width)).astype(np.float32) for _ in range(2))
    bias = np.log(frequency).astype(np.float32)
    # Rare contexts learn as fast as frequent ones would at the square root of their share.
    seen = pairs.sum(axis=1, keepdims=True)
    weight = (1 / np.sqrt(np.maximum(seen, 1) * total / size)).astype(np.float32)
    observed, drawn = pairs * weight, (seen * weight * noise).astype(np.float32) * frequency.astype(np.float32)
    offset = np.log(noise * frequency).astype(np.float32)
    values = [context, outcome, bias]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, steps + 1):
        true = 1 / (1 + np.exp(offset - bias - context @ outcome.T))
        slope = observed - (observed + drawn) * true
        slopes = (slope @ outcome, slope.T @ context, slope.sum(axis=0))
        for value, gradient, (first, second) in zip(values, slopes, moments):
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient ** 2 - second)
            value += rate * (1 - step / (steps + 1)) * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return Model(np.concatenate([context[None], np.zeros((CONTEXT - 1, size, width), np.float32)]), outcome, bias)


def _add_rows(size: int, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A matrix of ``size`` rows with each of ``values`` added to its row."""
    order = np.argsort(rows, kind="stable")
    placed = rows[order]
    first = np.flatnonzero(np.append(True, placed[1:] != placed[:-1]))
    total = np.zeros((size, values.shape[1]), np.float32)
    total[placed[first]] = np.add.reduceat(values[order], first)
    return total


class Learner:
    """Goes on training a copy of a model by noise-contrastive estimation, a few thousand tokens at a time."""

    def __init__(self, model: Model, frequency: np.ndarray, noise: float = 20.0, draws: int = 128, rate: float = 0.05, seed: int = 3) -> None:
        self.model = Model(model.context.copy(), model.outcome.copy(), model.bias.copy())
        self.frequency, self.noise, self.draws, self.rate = frequency, noise, draws, rate
        self.offset = np.log(noise * frequency).astype(np.float32)
        self.rng = np.random.default_rng(seed)
        self.squares = [np.full(v.shape, 1.0, np.float32) for v in (model.context, model.outcome, model.bias)]
        self.tokens = 0

    def learn(self, classes: np.ndarray, before: np.ndarray) -> None:
        """One step up the slope; all tokens share the words drawn as noise."""
        model, size = self.model, len(self.frequency)
        drawn = self.rng.choice(size, self.draws, p=self.frequency)
        expected = model.predicted(before)
        own, other = model.outcome[classes], model.outcome[drawn]
        likely = model.bias - self.offset
        # How far observed words are from being told from noise, and noise from being told from them.
        missed = 1 / (1 + np.exp(np.einsum("ij,ij->i", expected, own) + likely[classes]))
        taken = expected @ -other.T
        taken -= likely[drawn]
        np.exp(taken, out=taken)
        taken += 1
        np.divide(np.float32(self.noise / self.draws), taken, out=taken)
        to_context = missed[:, None] * own - taken @ other
        outcome = _add_rows(size, classes, missed[:, None] * expected) - _add_rows(size, drawn, taken.T @ expected)
        bias = np.bincount(classes, missed, size) - np.bincount(drawn, taken.sum(axis=0), size)
        context = np.stack([_add_rows(size, row, to_context) for row in before])
        for value, slope, squares in zip((model.context, model.outcome, model.bias), (context, outcome, bias.astype(np.float32)), self.squares):
            squares += slope ** 2
            value += self.rate * slope / np.sqrt(squares)
        self.tokens += len(classes)


def train(encoded: DataFrame, end_class: int) -> Model:
    """Fit a model to all encoded texts.

    It starts from the nearest token alone, whose pair counts have a fixed size. Each task then goes on training a copy on
    its whole share of the texts, with all context places, and the copies are averaged by the tokens they have seen.
    """
    pairs = pair_counts(encoded, end_class)
    first = first_model(pairs)
    frequency = pairs.sum(axis=0).astype(np.float64) + 0.5
    start = encoded.sparkSession.sparkContext.broadcast((first, frequency / frequency.sum()))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner(*start.value)
        for batch in batches:
            for part in bounded_slices(batch, "classes"):
                classes, ends = _classes_of(part.column("classes"))
                before = _contexts(classes, ends, end_class)
                for k in range(0, len(classes), STEP_TOKENS):
                    learner.learn(classes[k:k + STEP_TOKENS], before[:, k:k + STEP_TOKENS])
        if learner.tokens:
            yield pa.RecordBatch.from_arrays([pa.array([(learner.model.flat() * learner.tokens).tobytes()], pa.binary()), pa.array([learner.tokens])], ["total", "tokens"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, tokens = np.zeros_like(start.value[0].flat()), 0
        for batch in batches:
            for one, n in zip(batch.column("total"), batch.column("tokens")):
                total += np.frombuffer(one.as_buffer())
                tokens += n.as_py()
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([tokens])], ["total", "tokens"])

    schema = "total binary, tokens long"
    sums = encoded.select("classes").mapInArrow(learn, schema).repartition(SUMMING_TASKS).mapInArrow(add, schema).collect()
    tokens = sum(r.tokens for r in sums)
    return first.with_values(sum(np.frombuffer(r.total) for r in sums) / tokens) if tokens else first


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every row, learning words, counts and the model from the rows for which ``training`` holds.

    Returns ``doc_id``, ``training``, ``n_tokens`` (words and one end), ``n_known`` (tokens met in training), ``train_tokens``,
    ``base_score`` (add-one word frequencies) and ``score``, both log10 probabilities of the text. A null text is empty.
    """
    source = docs.select(docs[doc_id].alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"), docs[text].alias("text"))
    counts = fresh_table(word_counts(source.where("training")), "word-counts")
    n, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    head = counts.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).toArrow().sort_by([("n", "descending"), ("word", "ascending")]).combine_chunks()
    words = head.column("word").combine_chunks() if len(head) else pa.array([], pa.string())
    encoder = Encoder(words, head.column("n").to_numpy())
    own = words.slice(0, OWN_CLASSES).to_pylist()
    end_class = own.index(END) if END in own else zlib.crc32(b"") % ENDING_CLASSES + OWN_CLASSES

    # Within an ending's class a word has its share of the counts, with room for one unseen word.
    shares = np.zeros(CLASSES)
    for row in counts.where(~F.col("word").isin(own)).groupBy(ending_class(F.col("word")).alias("c")).agg(F.sum(F.col("n") + 1).alias("n")).collect():
        shares[row["c"]] = row["n"]
    shares[OWN_CLASSES:] = np.log10(shares[OWN_CLASSES:] + 1)

    encoded = fresh_table(encode_texts(source, ["doc_id", "training"], encoder).withColumn("_row", F.monotonically_increasing_id()), "encoded")
    shared = docs.sparkSession.sparkContext.broadcast((train(encoded.where("training"), end_class), shares))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, shares = shared.value
        for batch in batches:
            for part in bounded_slices(batch, "classes"):
                classes, ends = _classes_of(part.column("classes"))
                logs = model.score(classes, _contexts(classes, ends, end_class)) - shares[classes]
                yield pa.RecordBatch.from_arrays([*map(part.column, range(part.num_columns - 1)), pa.array(np.add.reduceat(logs, ends[:-1]))],
                                                 [*part.schema.names[:-1], "class_score"])

    kept = encoded.select("_row", "doc_id", "training", "n_tokens", "n_known", "count_logs", "shared_logs", "classes")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    scored = settled(kept.mapInArrow(score, kinds + ", class_score double"))
    rare = encoded.select("_row", F.explode("rare").alias("r")).select("_row", F.col("r.word").alias("word"), F.col("r.times").alias("times"))
    # Words that training never met add nothing, so an inner join is enough.
    found = rare.join(counts, "word").groupBy("_row").agg(F.sum("times").alias("_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("_logs"))
    more = lambda name: F.coalesce(F.col(name), F.lit(0))
    return scored.join(found, "_row", "left").select(
        "doc_id", "training", "n_tokens", (F.col("n_known") + more("_known")).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("count_logs") + more("_logs") - F.col("n_tokens") * float(np.log10(n + distinct + 1))).alias("base_score"),
        (F.col("class_score") + F.col("shared_logs") + more("_logs")).alias("score"))
