"""Operators on the small made-up table: NULL districts, empty slices, grouping by selection."""

import pytest
from pyspark.sql import functions as F

from casetally.operators import aggregate, rank, slicing
from casetally.operators.clean import clean_cases, rename_columns
from casetally.plans.quality import reporting_delay_triangle_of
from tests.small_tables import cases_small

REGION, YEAR, COUNT = "nama_kabupaten_kota", "tahun", "jumlah_kasus"


@pytest.fixture(scope="module")
def cases(spark):
    return cases_small(spark)


def ids(df):
    return sorted(r.id for r in df.collect())


def test_null_district_never_passes(cases):
    assert 10 not in ids(slicing.filter_members(cases, REGION))
    assert ids(slicing.filter_members(cases, REGION, ["KOTA C", None])) == [8, 9, 12]
    assert ids(slicing.filter_members(cases, REGION, [])) == []


def test_select_and_latest_slice(cases):
    assert ids(slicing.select_slice(cases, YEAR, 2022, REGION)) == [5, 6, 7, 8, 9]
    assert ids(slicing.latest_slice(cases, YEAR, REGION)) == [11, 12, 14]
    assert ids(slicing.latest_slice(cases, YEAR, REGION, ["KOTA D"])) == [14]


def test_empty_slice_gives_zeros(cases):
    empty = slicing.select_slice(cases, YEAR, 2019, REGION, ["KOTA B"])
    assert tuple(empty.agg(aggregate.row_count(), aggregate.grand_total(COUNT), aggregate.distinct_count(REGION)).first()) == (0, 0, 0)
    assert tuple(aggregate.headline(empty, [], COUNT, REGION).first()) == (0, 0, "0", 0)
    assert aggregate.trend(empty, YEAR, COUNT).count() == 0


def test_all_null_counts_total_zero_but_group_total_null(cases):
    sliced = slicing.select_slice(cases, YEAR, 2023, REGION, ["KOTA C"])
    assert tuple(aggregate.headline(sliced, [], COUNT, REGION).first()) == (1, 0, "0", 1)
    assert aggregate.trend(sliced, YEAR, COUNT).first().total is None


def test_grouped_operators_match_single_slices(cases):
    named = slicing.filter_members(cases, REGION)
    grouped = {r.tahun: tuple(r)[1:] for r in aggregate.headline(named, [YEAR], COUNT, REGION).collect()}
    for year in (2019, 2020, 2022, 2023):
        single = tuple(aggregate.headline(slicing.select_slice(cases, YEAR, year, REGION), [], COUNT, REGION).first())
        assert grouped[year] == single


def test_members_label(spark):
    df = spark.createDataFrame([(["A", "B", "C", "D", "E"],), (["A", "B", "C", "D"],), (["A", "B"],), (["A"],), ([],)],
                               "names array<string>")
    labels = [r[0] for r in df.select(aggregate.members_label(F.col("names"), F.lit(5))).collect()]
    assert labels == ["Semua Kota/Kabupaten", "A, B, C dan 1 lainnya", "A, B", "A", ""]
    two = [r[0] for r in df.select(aggregate.members_label(F.col("names"), F.lit(9), max_names=2)).collect()]
    assert two == ["A, B dan 3 lainnya", "A, B dan 2 lainnya", "A, B", "A", ""]


def test_period_change_previous_row_not_previous_year(spark):
    series = spark.createDataFrame([(2019, 40), (2020, 40), (2022, 80), (2023, 80), (None, 5)], "year int, total long")
    changed = {r.year: (r.prev_year, r.change_pct) for r in rank.period_change(series).collect()}
    assert changed == {2019: (None, None), 2020: (2019, 0.0), 2022: (2020, 100.0), 2023: (2022, 0.0),
                       None: (None, None)}


def test_peak_ties_go_to_earliest_and_null_year_counts_first(spark):
    series = spark.createDataFrame([(None, 80), (2022, 80), (2020, 10)], "year int, total long")
    assert rank.peak_period(series).first().year is None


def test_clean_keeps_columns_and_order(cases):
    cleaned = clean_cases(cases)
    assert cleaned.columns == ["id", "Kabupaten_Kota", "Kelompok_Umur", "Jenis_Kelamin", "Jumlah_Kasus", "Tahun"]
    assert cleaned.count() == cases.count()
    assert rename_columns(cases, {"absent": "x"}).columns == cases.columns


def test_number_rows_is_a_global_order(spark):
    values = [f"name {i:04d}" for i in range(0, 3000, 7)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(5)
    numbered = aggregate.number_rows(df, [F.col("v").asc_nulls_first()])
    got = [r.v for r in numbered.orderBy("position").collect()]
    assert got == [None] + sorted(v for v in values if v is not None)
    assert sorted(r.position for r in numbered.collect()) == list(range(1, len(values) + 1))


def test_upload_year_is_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
    try:
        # 20:00 UTC on 31 December is already 1 January in Jakarta.
        cases = spark.sql("SELECT 2020 AS tahun, TIMESTAMP '2020-12-31 20:00:00Z' AS diunggah_pada, 5 AS jumlah_kasus")
        row = reporting_delay_triangle_of(cases, "Asia/Jakarta").first()
        assert (row.year, row.upload_year, row.total, row.cum_total) == (2020, 2020, 5, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_number_rows_of_empty_frame(spark):
    empty = spark.createDataFrame([], "v string")
    numbered = aggregate.number_rows(empty, [F.col("v").asc_nulls_first()])
    assert numbered.columns == ["v", "position"] and numbered.count() == 0
