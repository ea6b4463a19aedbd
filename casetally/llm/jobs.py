"""The text operators applied to whole tables: each job takes (spark, folder of tables) and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.llm import (credentials, filter_audit, leaks, lengths, licenses, main_text, neural_lm, packing, repeats, rules, simhash,
                           tokens, urls)
from casetally.sources.tables import read_table


def token_length_totals(spark: SparkSession, root: str) -> DataFrame:
    """For every context limit, how many documents fit and how many tokens truncation would keep."""
    docs = read_table(spark, root, "documents")
    return lengths.totals_by_limit(lengths.length_histogram(tokens.token_counts(docs, keep=[])))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint (16 hex digits) and the smallest id among its near copies."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document goes in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(read_table(spark, root, "documents"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document and whether it is fit for training, by fixed limits and learned rules."""
    judged = rules.judge_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    failed = rules.is_short() | rules.mostly_repeats()
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("rule").isNull()).alias("kept"), "rule")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length in code points."""
    found = main_text.extract_main_text(read_table(spark, root, "pages"), ["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))


#: Parts of the web that are blocked or allowed; the longest fitting rule wins.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL may be used, by rules and by the addresses it redirects to or names as canonical."""
    pages = read_table(spark, root, "pages")
    return urls.judge_urls(pages.select("page_id", "url"), urls.links_in_pages(pages), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def credential_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts by form, and their places in order of start."""
    found = credentials.scan_credentials(read_table(spark, root, "documents"))
    name = lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, credentials.KINDS)), s["kind"] + 1), s["start"], s["end"])
    base = F.filter("spans", lambda s: s["kind"] < len(credentials.FORMS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(F.array_join(F.transform(base, name), ","), 256).alias("base_sha256"),
                        F.array_join(F.transform("spans", name), ",").alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document once strings of 200 bytes that occur elsewhere are removed."""
    return repeats.remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under word frequencies and under the neural model; a seventh is held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 7 == 2
    return neural_lm.score_texts(docs, ~held_out).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, verbatim or reworded, one row per document and item."""
    return leaks.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every document: plain mentions with their places, all labels, and how sure the best notice is."""
    scanned = licenses.scan_licenses(read_table(spark, root, "documents").select("doc_id", "text"))
    mentions = F.filter("notices", lambda n: n["form"] == "mention")
    starts = F.transform(mentions, lambda n: n["start"].cast("long"))
    shown = F.filter("notices", lambda n: ~n["covered"])
    labels = lambda notices: F.transform(notices, lambda n: n["label"])
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    certainty = F.create_map(*[F.lit(x) for pair in licenses.CERTAINTY.items() for x in pair])
    return scanned.select("doc_id", "n_words", F.size(mentions).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                          F.array_max(starts).alias("last_word"), joined(labels(mentions)).alias("base_labels"),
                          joined(F.concat(labels(mentions), labels(shown))).alias("labels"),
                          F.coalesce(F.array_max(F.transform(shown, lambda n: F.element_at(certainty, n["form"]))), F.lit(0.0)).alias("score"))


def filter_orders(spark: SparkSession, root: str) -> DataFrame:
    """What each of five document filters removes, per language, in every order of applying them."""
    return filter_audit.audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels")).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
