"""Randomized checks against plain-Python versions: label repair and CSV field splitting."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casetally.functions.labels import AGE_RULES, repair_label
from casetally.sources.case_files import split_fields, well_formed
from tests.brute_csv import fields_of

# Java's '.' (without DOTALL) does not match these line terminators; Python's only excludes '\n'.
_ANY = "[^\n\r\x85\u2028\u2029]"
PY_RULES = [(re.compile(pattern.replace(".", _ANY)), band) for pattern, band in AGE_RULES]


def py_repair(label):
    if label is None:
        return None
    trimmed = label.strip(" ")
    for pattern, band in PY_RULES:
        if pattern.search(trimmed):
            return band
    return trimmed


LABEL_CHARS = st.sampled_from(list("0124569-–_ >=≥Mayâ‰¥ \n\rUNK"))
labels = st.lists(st.one_of(st.none(), st.text(LABEL_CHARS, max_size=9)), min_size=1, max_size=60)
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(labels)
def test_repair_matches_python(spark, batch):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(batch)], "i int, raw string")
    got = {r.i: r.band for r in df.select("i", repair_label(F.col("raw")).alias("band")).collect()}
    assert got == {i: py_repair(x) for i, x in enumerate(batch)}


def serialize(values):
    """One CSV line: NULL empty, empty text quoted, values with commas, quotes or outer spaces quoted."""
    out = []
    for v in values:
        if v is None:
            out.append("")
        elif v == "" or any(c in v for c in ',"') or v != v.strip(" ") or v.startswith('"'):
            out.append('"' + v.replace('"', '""') + '"')
        else:
            out.append(v)
    return ",".join(out)


FIELD_CHARS = st.sampled_from(list('ab1-, "≥'))
rows = st.lists(st.lists(st.one_of(st.none(), st.text(FIELD_CHARS, max_size=6)), min_size=1, max_size=6),
                min_size=1, max_size=40)


@SLOW
@given(rows)
def test_split_round_trips_serialized_fields(spark, batch):
    lines = [serialize(values) for values in batch]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    parsed = df.select("i", split_fields(F.col("line")).alias("f"), well_formed(F.col("line")).alias("ok")).collect()
    for r in parsed:
        assert r.ok, lines[r.i]
        assert list(r.f) == batch[r.i], lines[r.i]


garbage = st.lists(st.text(st.sampled_from(list('ab,"\' 1')), max_size=12), min_size=1, max_size=40)


@SLOW
@given(garbage)
def test_split_matches_brute_force_on_any_text(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    parsed = df.select("i", split_fields(F.col("line")).alias("f"), well_formed(F.col("line")).alias("ok")).collect()
    for r in parsed:
        expected = fields_of(lines[r.i])
        assert r.ok == (expected is not None), lines[r.i]
        if expected is not None:
            assert list(r.f) == expected, lines[r.i]
