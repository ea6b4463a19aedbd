"""Removal of repeated strings against a count of all strings."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from casetally.llm import jobs, repeats


def removed_by_hand(texts: dict[int, bytes], size: int) -> dict[int, tuple]:
    strings = Counter(t[i:i + size] for t in texts.values() for i in range(len(t) - size + 1))
    found = {}
    for key, t in texts.items():
        covered = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - size + 1):
            if strings[t[i:i + size]] > 1:
                covered[i:i + size] = True
        runs = int((covered[1:] & ~covered[:-1]).sum() + covered[0])
        found[key] = (len(t), int(covered.sum()), runs, hashlib.sha256(bytes(np.frombuffer(t, np.uint8)[~covered[:-1]])).hexdigest())
    return found


@pytest.mark.parametrize("table", ["sf0.001"])
def test_documents_without_repeats(spark, data_dir, table):
    docs = spark.read.parquet(f"{data_dir}/{table}/documents.parquet")
    want = removed_by_hand({r.doc_id: (r.text or "").encode() for r in docs.collect()}, 200)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in jobs.documents_without_repeats(spark, f"{data_dir}/{table}").collect()}
    assert got == want


def test_made_up_texts(spark):
    """Invented texts: nested and adjoining repeats, periodic runs, copies, short and null texts."""
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdeé "), 9)) for _ in range(60)]
    line = lambda n: " ".join(rng.choice(words, n))
    shared = [line(30) for _ in range(5)]
    texts = [line(20) + shared[int(rng.integers(5))][int(rng.integers(60)):] + line(10) + shared[int(rng.integers(5))] for _ in range(60)]
    texts += ["a" * 700, "ab" * 260, "a" * 199, "a" * 200, "", None, texts[0], texts[0], shared[0] + shared[0], shared[1][:200]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in repeats.remove_repeats(frame).collect()}
    assert got == removed_by_hand({i: (t or "").encode() for i, t in enumerate(texts)}, 200)


def test_batches_of_any_size_give_the_same_spans(spark):
    """One passage with many different surroundings, sorted in batches of a few rows."""
    rng = np.random.default_rng(4)
    noise = lambda n: "".join(rng.choice(list("qwertyuiop "), n))
    passage = noise(260)
    texts = {i: noise(40 + i % 7) + passage[i % 50:230 + i % 30] + noise(50) for i in range(80)}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in repeats.remove_repeats(frame).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == removed_by_hand({i: t.encode() for i, t in texts.items()}, 200)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
