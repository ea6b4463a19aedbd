"""From crawled documents to packed training sequences in five steps.

Each step takes (spark, documents, folder of tables) and works on everything its predecessor kept. ``run``
writes every step's result as Parquet to a new folder beside the checkpoints and reads it again, so that a lost
executor costs at most the step that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.llm import credentials, leaks, packing, rules, simhash
from casetally.llm.batches import fresh_table
from casetally.sources.tables import read_table

#: Keys of at most 16 bytes that every executor can hold.
MOST_SENT = 1_000_000


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number ``_row`` of each row's own, written so that it never changes; ids may be null or shared."""
    return fresh_table(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")


def _with_digest(docs: DataFrame) -> DataFrame:
    """``docs`` with a digest ``_text_id`` of each text: where the text alone decides, equal texts share the decision."""
    return docs.withColumn("_text_id", F.unhex(F.md5(F.coalesce("text", F.lit("")))))


def _without(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` isn't in ``dropped``, without that column.

    What is dropped is written and counted first: up to ``MOST_SENT`` keys are sent to the texts, and only more of them
    make Spark shuffle these.
    """
    keys = fresh_table(dropped.select(key).distinct(), "dropped")
    return rows.join(F.broadcast(keys) if keys.count() <= MOST_SENT else keys, key, "left_anti").drop(key)


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that mostly repeat themselves or that a rule learned from the quality labels rejects.

    In a short text a repeated phrase says little, so only a rule drops it.
    """
    rows = _with_digest(docs)
    judged = rules.judge_quality(rows, read_table(spark, root, "labels"), keep=("_text_id",))
    return _without(rows, judged.where(F.col("rule").isNotNull() | ~rules.is_short() & rules.mostly_repeats()), "_text_id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents whose SimHash fingerprints (three-word shingles) link at two bits or fewer, keep the one with the smallest id."""
    rows = _numbered(docs)
    # Rows without an id come last, and those that share one in the order of their numbers.
    ranked = rows.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row").alias("_rank"), "text")
    groups = simhash.near_duplicates(ranked, words=3, max_bits=2, doc_id="_rank")
    return _without(rows, groups.where("doc_id._row <> component_id._row").select("doc_id._row"), "_row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item, verbatim or reworded."""
    rows = _with_digest(docs)
    found = leaks.find_leaks(rows, read_table(spark, root, "benchmark"), doc_id="_text_id")
    return _without(rows, found.select(F.col("doc_id").alias("_text_id")), "_text_id")


def mask_credentials(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace the value of every live-looking credential by ``[secret]``; documents and copied examples stay."""
    rows = _numbered(docs)
    named = rows.select(F.col("_row").alias("doc_id"), F.col("doc_id").alias("_repository"), "source", "text")
    found = credentials.scan_credentials(named, repository="_repository").select(
        F.col("doc_id").alias("_row"), F.filter("spans", lambda s: s["live"]).alias("_spans")).where("size(_spans) > 0")
    masked = credentials.mask_values(F.col("text"), F.col("_spans"))
    return rows.join(fresh_table(found, "live-spans"), "_row", "left").withColumn("text", masked).withColumn(
        "n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the documents and place their pieces in sequences of 2048 tokens; the ids are compressed on the way."""
    return packing.plain_ids(packing.pack(packing.token_pieces(docs, size=2048, squeezed=True), size=2048))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("credentials", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all steps to the table ``documents`` under ``root``; returns the packed pieces with their token ids."""
    docs = read_table(spark, root, "documents")
    for name, step in STAGES:
        docs = fresh_table(step(spark, docs, root), name.replace(" ", "-"))
    return docs
