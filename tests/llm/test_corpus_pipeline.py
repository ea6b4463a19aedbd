"""Each step of the corpus pipeline acts on what the one before kept."""

import re

import numpy as np
import pytest

import corpus_pipeline
from casetally.llm import packing


def test_steps_on_the_small_tables(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    bad = {r.doc_id for r in spark.read.parquet(f"{root}/labels.parquet").where("quality = 0").collect()}
    good = {r.doc_id for r in spark.read.parquet(f"{root}/labels.parquet").where("quality = 1").collect()}
    kept = None
    for name, step in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.fresh_table(step(spark, docs, root), "step")
        assert after.schema == docs.schema
        ids = [r.doc_id for r in after.select("doc_id").collect()]
        assert len(ids) == len(set(ids)) and set(ids) <= {r.doc_id for r in docs.select("doc_id").collect()}
        if name == "quality rules":
            assert len(set(ids) & bad) < 0.3 * len(bad) and len(set(ids) & good) > 0.97 * len(good)
        docs = after
    assert not [m for r in docs.collect() for m in re.findall(r"AKIA[A-Z0-9]{16}|[0-9a-f]{24,}", r.text or "")]
    packed = corpus_pipeline.pack_sequences(spark, docs, root)
    assert packed.where("piece = 0").count() == docs.count()


def test_repetitive_documents_go_without_any_label(spark, data_dir, tmp_path):
    """Texts made up for the test; short ones stay."""
    spark.read.parquet(f"{data_dir}/sf0.001/labels.parquet").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(1, "one two three four " * 30), (2, " ".join(f"word{i}" for i in range(90))), (3, "a short text " * 3), (4, None)], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path)).collect()) == [2, 3, 4]


def test_rows_without_an_id_or_with_a_shared_one(spark, data_dir):
    """Texts and the key in them are made up for the test."""
    root = f"{data_dir}/sf0.001"
    rng = np.random.default_rng(3)
    a, b, c = (" ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(80)) for _ in range(3))
    item = spark.read.parquet(f"{root}/benchmark.parquet").orderBy("item_id").first().text
    rows = lambda *made: spark.createDataFrame([(i, t, "x", len(t)) for i, t in made], "doc_id long, text string, source string, n_chars long")
    texts = lambda step, *made: sorted(r.text for r in step(spark, rows(*made), root).collect())
    assert texts(corpus_pipeline.keep_good_documents, (None, "one two three four " * 30), (None, a)) == [a]
    assert texts(corpus_pipeline.keep_one_of_each_group, (None, a), (None, a), (7, b), (7, c), (7, c), (8, b)) == sorted([a, b, c])
    assert texts(corpus_pipeline.drop_benchmark_leaks, (None, f"{a} {item} {b}"), (1, c), (1, item)) == [c]
    assert texts(corpus_pipeline.mask_credentials, (None, "token = 0123456789abcdef01234567"), (2, a), (2, "password: hunter2hunter2")) == sorted(
        ["token = [secret]", a, "password: [secret]"])


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_odd_and_empty_tables(spark, data_dir, tmp_path, rows):
    """Invented rows: nulls in every column, empty, long and repeated texts, repeated rows and a clashing extra column."""
    rng = np.random.default_rng(8)
    text = " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(300))
    made = [(1, text), (1, text), (2, text + " end"), (None, text), (None, None), (3, None), (4, ""), (5, "long " * 30000),
            (6, f"{text[:900]} token = 0123456789abcdef01234567 {text[-400:]}")] if rows == "odd" else []
    docs = spark.createDataFrame([(i, t, None, None, None, "x") for i, t in made], "doc_id long, text string, lang string, source string, n_chars long, rule string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        (table if rows == "odd" else table.limit(0)).write.parquet(f"{tmp_path}/{name}.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(packed) == (rows == "odd")
    assert len({(r.doc_id, r.piece) for r in packed if r.doc_id}) == len([r for r in packed if r.doc_id])


def test_token_ids_travel_compressed_and_arrive_whole(spark):
    """Invented texts: null, empty, one word, many different words and one word many times; one row is repeated."""
    rng = np.random.default_rng(6)
    texts = [None, "", "word", " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(3000)), "long " * 5000, "word"]
    docs = spark.createDataFrame(list(enumerate(texts[:-1])) + [(2, "word")], "doc_id long, text string")
    pieces, squeezed = packing.token_pieces(docs), packing.token_pieces(docs, squeezed=True)
    size = lambda frame: frame.selectExpr("sum(octet_length(ids))").first()[0]
    assert size(squeezed) < 0.6 * size(pieces)
    restored = packing.plain_ids(squeezed)
    assert restored.schema == pieces.schema and sorted(restored.collect()) == sorted(pieces.collect())
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    assert sorted(packed.select(pieces.columns).collect()) == sorted(pieces.collect())
