"""Language-model scores: exact word frequencies, normalised probabilities, and better held-out scores."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from casetally.llm import jobs, neural_lm


def check(rows, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)), None] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, ws in tokens.items() if not held[i] for w in ws)
    n, v = sum(counts.values()), len(counts)
    assert {r.doc_id for r in rows} == texts.keys()
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(w in counts for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
        assert r.score < 0


def test_document_scores(spark, data_dir, monkeypatch):
    monkeypatch.setattr(neural_lm, "HEAD_WORDS", 3000)  # so that rarer words take the join
    rows = jobs.document_scores(spark, f"{data_dir}/sf0.01").collect()
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    check(rows, {r.doc_id: r.text for r in docs.collect()})
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > 0.95 * sum(r.base_score for r in held)


def test_odd_texts(spark, tmp_path):
    """Made-up texts: null, empty, wordless, with unusual white space and letters."""
    texts = {i: t for i, t in enumerate([None, "", " \n", " One two\tONE\x0b", "É é \x1c x y", "a", "zz " * 500, "one two", "ünï 😀"] * 3)}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    check(jobs.document_scores(spark, str(tmp_path)).collect(), texts)


def invented_classes(n: int, size: int = 40, seed: int = 5) -> np.ndarray:
    """Classes that mostly follow from the one two places before."""
    rng = np.random.default_rng(seed)
    classes = rng.integers(0, size, n)
    for i in np.flatnonzero(rng.random(n) < 0.8):
        classes[i] = (classes[i - 2] + 7) % size if i > 1 else 0
    return classes.astype(np.uint16)


def test_first_model_is_normalised_and_learns_pairs():
    pairs = np.ones((40, 40), np.float32)
    pairs[np.arange(40), (np.arange(40) + 1) % 40] = 400
    model = neural_lm.first_model(pairs, steps=200)
    classes = np.arange(40, dtype=np.uint16)
    for c in range(40):
        scores = model.score(classes, np.full((neural_lm.CONTEXT, 40), c, np.uint16))
        assert math.isclose((10.0 ** scores.astype(float)).sum(), 1, rel_tol=1e-4) and scores.argmax() == (c + 1) % 40


def test_more_context_improves_held_out_scores():
    classes, held = invented_classes(200_000), invented_classes(20_000, seed=6)
    before = lambda c: neural_lm._contexts(c, np.array([0, len(c)]), 0)
    pairs = np.zeros((40, 40), np.float32)
    np.add.at(pairs, (before(classes)[0], classes), 1)
    first, frequency = neural_lm.first_model(pairs), pairs.sum(axis=0) / pairs.sum(dtype=float)
    learner = neural_lm.Learner(first, frequency / frequency.sum(dtype=float))
    for k in range(0, len(classes), 4096):
        learner.learn(classes[k:k + 4096], before(classes)[:, k:k + 4096])
    assert learner.model.score(held, before(held)).sum() > 0.7 * first.score(held, before(held)).sum()


def test_scores_against_plain_python():
    """Random vectors and two short texts."""
    rng = np.random.default_rng(7)
    model = neural_lm.Model(*(rng.normal(0, 0.5, shape).astype(np.float32) for shape in ((neural_lm.CONTEXT, 9, 3), (9, 3), (9,))))
    texts = [[3, 1, 4, 1, 5, 8], [2, 8]]
    classes, ends = np.array(sum(texts, []), np.uint16), np.array([0, 6, 8])
    got = model.score(classes, neural_lm._contexts(classes, ends, 8))
    want = []
    for text in texts:
        for i, word in enumerate(text):
            before = [text[i - k] if i >= k else 8 for k in range(1, neural_lm.CONTEXT + 1)]
            expected = [sum(float(model.context[k][c][d]) for k, c in enumerate(before)) for d in range(3)]
            scores = [math.exp(sum(e * float(o) for e, o in zip(expected, model.outcome[c])) + float(model.bias[c])) for c in range(9)]
            want.append(math.log10(scores[word] / sum(scores)))
    assert np.allclose(got, want, atol=1e-5)


def test_words_of_texts():
    words, lengths = neural_lm.lower_words(pa.array(["  Ab c ", None, "x"]))
    assert words.to_pylist() == ["ab", "c", "", "", "x", ""] and lengths.tolist() == [3, 1, 2]


def test_words_of_a_slice():
    texts = pa.array([f"Text {'É' * (i % 9)} {i}" for i in range(500)])
    words, _ = neural_lm.lower_words(texts.slice(300, 100))
    assert words.to_pylist() == [w for i in range(300, 400) for w in [*f"text {'É' * (i % 9)} {i}".split(), ""]]
