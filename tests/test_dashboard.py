"""One selection's page data on the small made-up table."""

import os

from casetally.plans import requests
from casetally.plans.dashboard import dashboard_view_of, selection_page_of
from tests.small_tables import cases_small


def test_default_view_is_latest_year_all_districts(spark):
    view = dashboard_view_of(cases_small(spark))
    summary = view.summary.first()
    assert (summary.year, summary.n_rows, summary.total, summary.n_regions, summary.region_label) == (
        2023, 3, 80, 3, "Semua Kota/Kabupaten")
    assert summary.peak_caption == "80 kasus — 100.0% naik dari 40"
    assert sorted((r.year, r.total) for r in view.trend.collect()) == [(2019, 40), (2020, 40), (2022, 80), (2023, 80)]


def test_one_year_and_some_districts(spark):
    view = dashboard_view_of(cases_small(spark), 2022, ["KOTA A", "KOTA B"])
    summary = view.summary.first()
    assert (summary.n_rows, summary.total, summary.region_label, summary.dominant_age) == (
        3, 75, "KOTA A, KOTA B", "5-14")
    assert [(r.band, r.total) for r in view.age_breakdown.orderBy("position").collect()] == [
        ("5-14", 35), ("15-19", 35), ("≥50", 5)]
    assert sorted((r.sex, r.total) for r in view.sex_breakdown.collect()) == [("LAKI-LAKI", 40), ("PEREMPUAN", 35)]


def test_empty_selection_has_zeros_and_no_breakdowns(spark):
    view = dashboard_view_of(cases_small(spark), 2019, ["KOTA B"])
    summary = view.summary.first()
    assert (summary.n_rows, summary.total, summary.n_regions, summary.dominant_age) == (0, 0, 0, None)
    assert view.age_breakdown.count() == 0 and view.trend.count() == 0


def test_single_view_equals_bulk_answer(spark):
    cases = cases_small(spark)
    # A made-up submitted selection, answered in bulk and as a single view.
    reqs = spark.createDataFrame([(1, 2022, ["KOTA C", "KOTA A"], "JSON")],
                                 "request_id long, tahun int, kota_pilih array<string>, format_pilih string")
    bulk = requests.answers_of(requests.RequestFacts.build(reqs, cases)).drop("request_id").first()
    single = dashboard_view_of(cases, 2022, ["KOTA C", "KOTA A"]).summary.first()
    assert tuple(bulk) == tuple(single)


def test_selection_page_holds_everything_in_one_row(spark, scratch):
    [page] = selection_page_of(cases_small(spark), 2022, ["KOTA B", "KOTA A", "KOTA B"], f"{scratch}/page", "20240105").collect()
    assert page.selection == ["KOTA B", "KOTA A", "KOTA B"]
    assert (page.year, page.n_rows, page.total, page.region_label) == (2022, 3, 75, "KOTA B, KOTA A")
    assert [tuple(x) for x in page.age_totals] == [("5-14", 35), ("15-19", 35), ("≥50", 5)]
    assert [tuple(x) for x in page.sex_totals] == [("LAKI-LAKI", 40), ("PEREMPUAN", 35)]
    assert [tuple(x) for x in page.trend] == [(2019, 40), (2020, 40), (2022, 75), (2023, 73)]
    assert downloads(scratch) == ["kasus_2022_filtered_20240105"]
    held = spark.read.option("header", True).csv(f"{scratch}/page/kasus_2022_filtered_20240105")
    assert held.count() == 3


def test_empty_selection_page_has_no_download(spark, scratch):
    [page] = selection_page_of(cases_small(spark), None, ["KOTA B"], f"{scratch}/page").collect()
    assert (page.year, page.n_rows, page.age_totals, page.sex_totals, page.trend) == (2023, 0, [], [], [])
    assert downloads(scratch) == []


def downloads(scratch):
    return [name for name in os.listdir(f"{scratch}/page") if not name.startswith((".", "_"))]


def test_answers_read_the_cases_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    table = cases_small(spark)
    asked = spark.createDataFrame([(1, None, ["KOTA A"], "CSV")],
                                  "request_id long, tahun int, kota_pilih array<string>, format_pilih string")
    answers = requests.answers_of(requests.RequestFacts.build(asked, table.mapInArrow(count, table.schema)))
    assert answers.first().year == 2023
    assert read.value == table.count()
