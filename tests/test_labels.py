import pytest
from pyspark.sql import functions as F

from casetally.functions.labels import AGE_ORDER, display_order, repair_label
from casetally.functions.names import name_key
from casetally.functions.text import grouped_digits, one_decimal, peak_caption, winner_caption

# (raw label, expected band), including damaged forms and labels no rule matches.
LABELS = [
    ("0-4", "0-4"), ("5-14", "5-14"), ("15-19", "15-19"), ("20-24", "20-24"), ("25-49", "25-49"), ("≥50", "≥50"),
    (">=50", "≥50"), ("â‰¥50", "≥50"),
    ("04", "0-4"), ("0–4", "0-4"), ("00-04", "0-4"),
    ("14-May", "5-14"), ("05-14", "5-14"), (" 5-14 ", "5-14"),
    ("1519", "15-19"), (" 20-24 ", "20-24"), ("25 49", "25-49"), ("25_49", "25-49"),
    ("40-44", "0-4"), ("40-49", "0-4"), ("2024", "0-4"), ("14-May-2024", "0-4"),
    ("0 - 4", "0 - 4"), ("≥ 50", "≥ 50"), ("50+", "50+"), ("May-14", "May-14"), ("14-may", "14-may"),
    ("30-34", "30-34"), (" UNKNOWN ", "UNKNOWN"), ("", ""), ("25-49 ", "25-49"),
    (None, None),
]


def test_repair_label_table(spark):
    df = spark.createDataFrame([(raw,) for raw, _ in LABELS], "raw string")
    got = dict((r.raw, r.band) for r in df.select("raw", repair_label(F.col("raw")).alias("band")).collect())
    for raw, want in LABELS:
        assert got[raw] == want, raw


def test_repair_is_idempotent_and_keeps_known_bands(spark):
    df = spark.createDataFrame([(raw,) for raw, _ in LABELS], "raw string")
    once = df.select(repair_label(F.col("raw")).alias("b"))
    twice = once.select("b", repair_label(F.col("b")).alias("bb"))
    assert all(r.b == r.bb for r in twice.collect())
    known = spark.createDataFrame([(b,) for b in AGE_ORDER], "b string")
    assert [r.x for r in known.select(repair_label(F.col("b")).alias("x")).collect()] == list(AGE_ORDER)


def test_no_break_space_is_not_trimmed(spark):
    df = spark.createDataFrame([("UNKNOWN\u00a0",), ("25-49\u00a0",)], "raw string")
    assert [r[0] for r in df.select(repair_label(F.col("raw"))).collect()] == ["UNKNOWN\u00a0", "25-49"]


def test_display_order(spark):
    bands = ["UNKNOWN", None, "≥50", "0-4", "5-14", "ABC", "15-19"]
    df = spark.createDataFrame([(b,) for b in bands], "band string")
    ordered = [r.band for r in df.orderBy(*display_order(F.col("band"))).collect()]
    assert ordered == ["0-4", "5-14", "15-19", "≥50", "ABC", "UNKNOWN", None]


@pytest.mark.parametrize("value, text", [(6.25, "6.2"), (0.15, "0.1"), (43.75, "43.8"), (100.0, "100.0"),
                                         (0.0, "0.0"), (12345.66, "12345.7"), (2.5, "2.5")])
def test_one_decimal_matches_printf(spark, value, text):
    assert spark.range(1).select(one_decimal(F.lit(value))).first()[0] == text == "%.1f" % value


def test_grouped_digits(spark):
    row = spark.range(1).select(grouped_digits(F.lit(18851)), grouped_digits(F.lit(-1204)),
                                grouped_digits(F.lit(0)), grouped_digits(F.lit(1234567890123))).first()
    assert tuple(row) == ("18,851", "-1,204", "0", "1,234,567,890,123")


def test_captions(spark):
    row = spark.range(1).select(
        winner_caption(F.lit(35), F.lit(43.75)).alias("w"),
        winner_caption(F.lit(None).cast("bigint"), F.lit(None).cast("double")).alias("none"),
        peak_caption(F.lit(80), F.lit(100.0), F.lit(40)).alias("p"),
        peak_caption(F.lit(7), F.lit(None).cast("double"), F.lit(0)).alias("first"),
    ).first()
    assert row.w == "35 kasus (43.8% dari total)"
    assert row.none is None
    assert row.p == "80 kasus — 100.0% naik dari 40"
    assert row.first == "7 kasus — Tidak ada data sebelumnya"


def test_name_key(spark):
    df = spark.createDataFrame([(" kota\u00a0 muno ",), ("Kota\tMuno",), ("KOTA\u00a0MUNO",), (None,)], "n string")
    assert [r[0] for r in df.select(name_key(F.col("n"))).collect()] == ["KOTA MUNO", "KOTA MUNO", "KOTA MUNO", None]

