"""Find credentials in texts and tell live-looking ones from widely copied examples by who holds them.

Values are matched by their form. Each value's hash is then counted over the whole corpus by distinct
owners and distinct repositories: an example from a manual turns up with many owners, a leaked key with one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.llm.batches import bounded_slices, settled

#: Forms whose every match counts: kind, pattern, group of the value, its least length.
FORMS = (
    ("assign", re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
#: Forms that count only where few owners hold the value.
OWNED_FORMS = (
    ("private", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"), 0, 0),
    ("service", re.compile(r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|sk_live_[A-Za-z0-9]{20,}|AIza[A-Za-z0-9_-]{35})"), 0, 0),
    ("login", re.compile(r"://[^\s/:@]{1,64}:([^\s/:@]{6,64})@"), 1, 6),
)
KINDS = [form[0] for form in (*FORMS, *OWNED_FORMS)]
#: Texts without any of this hold no match; this search is much faster than the patterns.
HINT = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{24}|PRIVATE KEY|gh[pousr]_|xox[abprs]-|sk_live_|AIza|://[^\s/:@]+:[^\s/:@]+@"
SPAN = "struct<kind:int,start:long,end:long,value_from:long,value:string>"


def spans_in(text: str) -> list[dict]:
    """Matches by place, then kind: positions in code points of the match and its value, and the value's hash."""
    found = []
    for kind, (_, pattern, group, least) in enumerate((*FORMS, *OWNED_FORMS)):
        for match in pattern.finditer(text):
            if len(match[group]) >= least:
                found.append({"kind": kind, "start": match.start(), "end": match.end(), "value_from": match.start(group),
                              "value": hashlib.sha256(match[group].encode()).hexdigest()})
    return sorted(found, key=lambda s: (s["start"], s["kind"]))


def find_spans(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` and ``spans``, every match in the whole text; none in a null one."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, "_text", 16 << 20):
                texts = part.column("_text")
                hinted = pc.fill_null(pc.match_substring_regex(texts, HINT), False).to_pylist()
                spans = [spans_in(texts[i].as_py()) if hint else [] for i, hint in enumerate(hinted)]
                kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("value_from", pa.int64()), ("value", pa.string())]))
                yield pa.RecordBatch.from_arrays([*map(part.column, range(len(keep))), pa.array(spans, kind)], [*keep, "spans"])

    source = docs.select(*keep, docs[text].alias("_text"))
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]
    return source.mapInArrow(scan, ", ".join([*kinds, f"spans array<{SPAN}>"]))


def scan_credentials(docs: DataFrame, owner: str = "source", repository: str = "doc_id", text: str = "text",
                     most_owners: int = 2) -> DataFrame:
    """Per row ``doc_id`` and ``spans``, sorted by start and kind, each with ``live``, ``owners`` and ``repositories``.

    ``live`` says that at most ``most_owners`` owners hold the value; a value held by more is an example. Of the forms
    in ``OWNED_FORMS`` only live values are returned. A null owner or repository counts as one of its own; a null text
    has no spans; repeated rows each get theirs.
    """
    named = docs.select(docs["doc_id"], docs[owner].cast("string").alias("_owner"), docs[repository].cast("string").alias("_repository"), docs[text].alias("_text"))
    rows = settled(find_spans(named, ["doc_id", "_owner", "_repository"], "_text").withColumn("_row", F.monotonically_increasing_id()))
    found = rows.where(F.size("spans") > 0).select("_row", "_owner", "_repository", F.explode("spans").alias("span"))
    # Distinct holders first, so that a value copied into very many texts is a few rows when it meets its count.
    holders = found.groupBy(F.col("span.value").alias("value"), "_owner", "_repository").agg(F.lit(1).alias("_one"))
    owners = holders.groupBy("value", "_owner").agg(F.count("_one").alias("_repositories"))
    counts = owners.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("_repositories").alias("repositories"))
    judged = (found.withColumn("value", F.col("span.value")).join(counts, "value")
              .withColumn("live", F.col("owners") <= most_owners)
              .where(F.col("live") | (F.col("span.kind") < len(FORMS))))
    spans = judged.groupBy("_row").agg(F.array_sort(F.collect_list(F.struct(
        "span.start", "span.kind", "span.end", "span.value_from", "live", "owners", "repositories"))).alias("spans"))
    kind = spans.schema["spans"].dataType.simpleString()
    return rows.select("doc_id", "_row").join(spans, "_row", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(kind)).alias("spans"))


def mask_values(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with the values of ``spans`` (of ``scan_credentials``) replaced; a null list leaves it as it is.

    Spans may overlap, as when a hexadecimal key stands behind ``token=``: what they cover together is masked once.
    """
    ranges = F.array_sort(F.transform(spans, lambda s: F.struct(s["value_from"].alias("start"), s["end"].alias("end"))))
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("end"))

    def add(so_far: Column, span: Column) -> Column:
        gap = F.substring(text, (so_far["end"] + 1).cast("int"), (span["start"] - so_far["end"]).cast("int"))
        return F.when(span["start"] >= so_far["end"], F.struct(F.concat(so_far["done"], gap, F.lit(mask)).alias("done"), span["end"].alias("end"))).otherwise(
            F.struct(so_far["done"].alias("done"), F.greatest(so_far["end"], span["end"]).alias("end")))

    rest = lambda done: F.concat(done["done"], F.substring(text, (done["end"] + 1).cast("int"), F.length(text)))
    return F.when(spans.isNull(), text).otherwise(F.aggregate(ranges, start, add, rest))
