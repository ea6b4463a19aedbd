"""Search for benchmark items against shared runs of words, and on reworded items made up for the tests."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from casetally.llm import jobs, leaks


def grams(text: str | None, n: int = 5) -> list[tuple[str, ...]]:
    words = re.findall(r"\w+", (text or "").lower())
    return [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]


def test_finds_the_items_that_documents_hold(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    items = {r.item_id: grams(r.text) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()}
    owner = {g: i for i, own in items.items() for g in own}
    leaked, clean = set(), set()
    for r in spark.read.parquet(f"{root}/documents.parquet").collect():
        shared = Counter(owner[g] for g in set(grams(r.text)) if g in owner)
        leaked |= {(r.doc_id, i) for i, n in shared.items() if n >= 0.8 * len(set(items[i]))}
        if not shared:
            clean.add(r.doc_id)
    found = {(r.doc_id, r.item_id) for r in jobs.leaked_benchmark_items(spark, root).collect()}
    assert len(leaked) > 50 and leaked <= found
    assert not {d for d, _ in found} & clean


def test_reworded_items_and_odd_rows(spark):
    """Invented words; every seventh word of a leaked item is replaced."""
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("abcdefghij"), 6)) for _ in range(4000)]
    text = lambda n: " ".join(rng.choice(words, n))
    items = [text(int(rng.integers(14, 60))) for _ in range(40)]
    reword = lambda item: " ".join(w if i % 7 != 3 else "other" for i, w in enumerate(item.split()))
    docs = [(i, f"{text(50)} {reword(item).upper()}, {text(70)}", "x") for i, item in enumerate(items)]
    docs += [(100 + i, text(300), None) for i in range(40)] + [(200, None, None), (201, "", None), (202, items[0], None), (202, items[0], None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([*enumerate(items), (900, None), (901, " ")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id) for r in leaks.find_leaks(frame, benchmark).collect())
    assert got == sorted([(i, i) for i in range(40)] + [(202, 0)] * 2)
    assert leaks.find_leaks(frame, benchmark.limit(0)).count() == 0 == leaks.find_leaks(frame.limit(0), benchmark).count()


def test_common_subsequence():
    assert leaks.common_subsequence(list("abcbdab"), list("bdcaba")) == 4
    assert leaks.common_subsequence([], ["a"]) == 0 == leaks.common_subsequence(["a"], [])


def test_items_of_every_length_are_found(spark, monkeypatch):
    """Items of invented words that many texts use, each copied into one document; the benchmark is searched in parts."""
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(3000)]
    text = lambda n: " ".join(words[min(int(rng.zipf(1.3)), 3000) - 1] for _ in range(n))
    sizes = [4, 6, 8, 10, 12, 16, 24]
    items = [text(sizes[i % 7]) for i in range(210)]
    docs = spark.createDataFrame([(i, f"{text(60)} {item}. {text(60)}") for i, item in enumerate(items)], "doc_id long, text string")
    monkeypatch.setattr(leaks, "MOST_BENCHMARK_BYTES", 6000)
    rows = leaks.find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id int, text string")).collect()
    found = {r.doc_id for r in rows if r.doc_id == r.item_id}
    for k, size in enumerate(sizes):
        assert len([i for i in found if i % 7 == k]) >= 27, size


def test_the_corpus_tells_which_words_are_related(spark, monkeypatch):
    """Invented words of 30 topics that texts keep to. Each topic has one item; in its copy a quarter of the words is replaced by others
    of the topic, which the benchmark itself only holds in items that mix all topics."""
    rng = np.random.default_rng(8)
    topics = [["".join(rng.choice(list("abcdefghij"), 6)) for _ in range(40)] for _ in range(30)]
    text = lambda topic, n: " ".join(rng.choice(topics[topic % 30], n))
    items = [" ".join(topic[:24]) for topic in topics]
    mixed = rng.permutation([w for topic in topics for w in topic]).reshape(-1, 24)
    copies = [" ".join(topics[i][24 + k // 4] if k % 4 == 2 and k < 19 else w for k, w in enumerate(item.split())) for i, item in enumerate(items)]
    # Texts of the topics' words in any order are clean.
    docs = spark.createDataFrame([*enumerate(copies), *((100 + i, text(i, 200)) for i in range(600))], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), *((100 + i, " ".join(words)) for i, words in enumerate(mixed))], "item_id long, text string")

    def likeness() -> float:
        found = leaks.find_leaks(docs, benchmark, rank=30).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(30)}
        return float(np.mean([r.cosine for r in found]))

    with_corpus = likeness()
    of_corpus = leaks.corpus_passages
    monkeypatch.setattr(leaks, "corpus_passages", lambda *given: of_corpus(*given).limit(0))
    assert with_corpus > 0.95 and with_corpus > likeness() + 0.03


def test_the_latent_space_is_fitted_to_all_passages(spark, monkeypatch):
    """Over 100,000 passages of invented words, more than one task reads; the space is that of a plain decomposition of all of them."""
    rng = np.random.default_rng(3)
    words = np.array([f"w{i}" for i in range(60)])
    texts = [" ".join(words[(rng.integers(0, 12, 32 * 200) + 12 * (i % 5))]) for i in range(550)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    benchmark = spark.createDataFrame([(i, " ".join(words[12 * i:12 * i + 12])) for i in range(5)], "item_id int, text string")
    seen = []
    plain = leaks.randomised_svd
    monkeypatch.setattr(leaks, "randomised_svd", lambda rows, *given: seen.append(rows) or plain(rows, *given))
    index = leaks.build_index(docs, benchmark, leaks.passage_frequencies(docs), "text", 5, None, 5)
    assert seen[0].count() == 550 * 200 + 5 and index.space.shape == (60, 5)
    matrix = np.zeros((550 * 200 + 5, 60))
    for i, row in enumerate(seen[0].toLocalIterator()):
        matrix[i, row["at"]] = row["weight"]
    exact = np.linalg.eigh(matrix.T @ matrix)[1][:, -5:]
    found = plain(seen[0], 60, 5)
    assert np.abs(found @ found.T - exact @ exact.T).max() < 1e-3


def test_passages_with_a_single_word_of_the_benchmark_count(spark):
    docs = spark.createDataFrame([("alpha beta other",), ("other alpha other",), ("other",), (None,)], "text string")
    found = leaks.corpus_passages(docs, pa.array(["alpha", "beta"], pa.large_string()), np.array([2.0, 3.0])).collect()
    assert sorted((r["at"], r.weight) for r in found) == [([0], [2.0]), ([0, 1], [2.0, 3.0])]


def test_passage_vectors_add_up_the_known_words_of_each_passage():
    """Overlapping passages of up to 32 words, a short and an empty one; -1 and -2 stand for words outside the benchmark."""
    rng = np.random.default_rng(5)
    space, words = rng.normal(size=(50, 8)).astype(np.float32), rng.integers(-2, 50, 200)
    first, end = np.array([0, 16, 150, 190, 200]), np.array([32, 48, 150 + 5, 200, 200])
    index = leaks.Index([], [], [], pa.array([], pa.large_string()), space, space[:0], np.zeros(1), {})
    plain = [sum((space[w] for w in words[a:b] if w >= 0), np.zeros(8, np.float32)) for a, b in zip(first, end)]
    assert np.array_equal(index.passage_vectors(words, first, end), np.array(plain))
