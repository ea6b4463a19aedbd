"""Edge cases on a small hand-made table: ties, gaps, zero and NULL totals, NULL districts."""

import pytest

from casetally.plans import regional, requests, yearly
from tests.small_tables import cases_small


@pytest.fixture(scope="module")
def cases(spark):
    return cases_small(spark)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_distinct_years_and_regions(cases):
    assert [(r.position, r.year) for r in yearly.distinct_years_of(cases).orderBy("position").collect()] == [
        (1, 2023), (2, 2022), (3, 2020), (4, 2019)]
    regions = [r.region for r in yearly.distinct_regions_of(cases).orderBy("position").collect()]
    assert regions == [None, "KOTA A", "KOTA B", "KOTA C", "KOTA D", "KOTA E"]


def test_year_kpis_skip_unnamed_rows(cases):
    kpis = {r.year: (r.n_rows, r.total, r.total_text, r.n_regions) for r in yearly.year_kpis_of(cases).collect()}
    assert kpis[2023] == (3, 80, "80", 3)
    assert kpis[2022] == (5, 80, "80", 3)


def test_latest_slice_is_latest_year_of_whole_table(cases):
    assert sorted(r.id for r in yearly.latest_slice_of(cases).collect()) == [11, 12, 14]


def test_age_totals_and_shares(cases):
    shares = {r.band: (r.total, r.pct) for r in yearly.age_shares_by_year_of(cases).collect() if r.year == 2022}
    assert {b: t for b, (t, _) in shares.items()} == {"5-14": 35, "15-19": 35, "≥50": 5, "UNKNOWN": 4, None: 1}
    assert shares["≥50"][1] == 6.25
    assert sum(p for _, p in shares.values()) == pytest.approx(100.0)


def test_ordered_bands(cases):
    order = [r.band for r in yearly.ordered_age_totals_of(cases).filter("year = 2022").orderBy("position").collect()]
    assert order == ["5-14", "15-19", "≥50", "UNKNOWN", None]


def test_dominant_band_tie_goes_to_display_order(cases):
    won = {r.year: (r.band, r.total) for r in yearly.dominant_age_by_year_of(cases).collect()}
    assert won[2022] == ("5-14", 35)


def test_dominant_sex_tie_goes_to_smaller_value(cases):
    won = {r.year: (r.sex, r.total, r.pct) for r in yearly.dominant_sex_by_year_of(cases).collect()}
    assert won[2022] == ("LAKI-LAKI", 40, 50.0)


def test_trend_and_peak(cases):
    assert rows(yearly.yearly_trend_of(cases), "year", "total") == sorted(
        [(2019, 40), (2020, 40), (2022, 80), (2023, 80)], key=repr)
    peak = yearly.peak_year_overall_of(cases).collect()
    assert [tuple(p) for p in peak] == [(2022, 80, 2020, 40, 100.0)]


def test_insight_captions(cases):
    report = {r.year: r for r in yearly.insight_report_by_year_of(cases).collect()}
    r2022 = report[2022]
    assert r2022.age_caption == "35 kasus (43.8% dari total)"
    assert r2022.sex_caption == "40 kasus (50.0% dari total)"
    assert r2022.peak_year == 2022 and r2022.peak_caption == "80 kasus — 100.0% naik dari 40"
    assert report[2023].peak_caption == r2022.peak_caption


def test_region_peaks_with_zero_and_null_previous(cases):
    peaks = {r.region: (r.year, r.total, r.prev_year, r.prev_total, r.change_pct)
             for r in regional.peak_year_by_region_of(cases).collect()}
    assert peaks["KOTA C"] == (2022, 5, None, None, None)
    assert peaks["KOTA D"] == (2023, 7, 2020, 0, None)
    assert peaks["KOTA E"] == (2020, 0, 2019, None, None)


def test_region_year_slices_without_winner(cases):
    report = {(r.region, r.year): r for r in regional.insight_report_by_region_year_of(cases).collect()}
    empty = report[("KOTA C", 2023)]
    assert (empty.n_rows, empty.total, empty.dominant_age, empty.age_caption) == (1, 0, None, None)
    zero = {(r.region, r.year): r for r in regional.dominant_age_by_region_year_of(cases).collect()}
    assert (zero[("KOTA D", 2020)].band, zero[("KOTA D", 2020)].total, zero[("KOTA D", 2020)].pct) == ("0-4", 0, 0.0)


def test_region_year_change_skips_gaps(cases):
    change = {(r.region, r.year): (r.prev_year, r.change_pct) for r in regional.region_year_change_of(cases).collect()}
    assert change[("KOTA A", 2022)] == (2020, 75.0)
    assert change[("KOTA A", 2019)] == (None, None)


def test_ranking_ties_share_a_rank(cases):
    ranked = {(r.year, r.region): r.rank for r in regional.region_ranking_by_year_of(cases).collect()}
    assert [ranked[(2020, r)] for r in ("KOTA A", "KOTA B", "KOTA D", "KOTA E")] == [1, 1, 3, 3]
    assert [ranked[(2022, r)] for r in ("KOTA B", "KOTA A", "KOTA C")] == [1, 2, 3]


# Requests made up for the tests: all districts, four, two, an empty slice, an empty list, repeats and NULLs.
REQUESTS = [
    (1, None, ["KOTA A", "KOTA B", "KOTA C", "KOTA D", "KOTA E"]),
    (2, 2022, ["KOTA A", "KOTA B", "KOTA C", "KOTA D"]),
    (3, 2022, ["KOTA A", "KOTA B"]),
    (4, 2019, ["KOTA B"]),
    (5, 2022, []),
    (6, 2020, ["KOTA D", None, "KOTA D", "NOWHERE"]),
    (7, 2022, ["KOTA B", "KOTA A", "KOTA B"]),
]


@pytest.fixture(scope="module")
def facts(spark, cases):
    reqs = spark.createDataFrame([(i, y, names, "CSV") for i, y, names in REQUESTS],
                                 "request_id long, tahun int, kota_pilih array<string>, format_pilih string")
    return requests.RequestFacts.build(reqs, cases)


def test_request_labels_and_kpis(facts, cases):
    kpis = {r.request_id: (r.year, r.n_rows, r.total, r.n_regions, r.region_label)
            for r in requests.kpis_of(facts).collect()}
    assert kpis[1] == (2023, 3, 80, 3, "Semua Kota/Kabupaten")
    assert kpis[2] == (2022, 5, 80, 3, "KOTA A, KOTA B, KOTA C dan 1 lainnya")
    assert kpis[3] == (2022, 3, 75, 2, "KOTA A, KOTA B")
    assert kpis[4] == (2019, 0, 0, 0, "KOTA B")
    assert kpis[5] == (2022, 0, 0, 0, "")
    assert kpis[6] == (2020, 1, 0, 1, "KOTA D, NOWHERE")


def test_request_breakdowns_only_for_non_empty_slices(facts):
    ages = requests.age_breakdowns_of(facts)
    assert {r.request_id for r in ages.collect()} == {1, 2, 3, 6, 7}
    r2 = {r.band: (r.position, r.total) for r in ages.collect() if r.request_id == 2}
    assert r2 == {"5-14": (1, 35), "15-19": (2, 35), "≥50": (3, 5), "UNKNOWN": (4, 4), None: (5, 1)}


def test_request_trend_ignores_selected_year(facts):
    trend = {(r.request_id, r.year): r.total for r in requests.trends_of(facts).collect()}
    assert trend[(3, 2019)] == 40 and trend[(3, 2020)] == 40 and trend[(3, 2022)] == 75 and trend[(3, 2023)] == 73
    assert not any(k[0] == 4 for k in trend)


def test_request_answers(facts, cases):
    answers = {r.request_id: r for r in requests.answers_of(facts).collect()}
    assert answers[2].dominant_age == "5-14" and answers[2].age_caption == "35 kasus (43.8% dari total)"
    assert answers[2].peak_caption == "80 kasus — 100.0% naik dari 40"
    assert answers[4].dominant_age is None and answers[4].peak_caption is None
    assert answers[6].dominant_age == "0-4" and answers[6].age_caption == "0 kasus (0.0% dari total)"


def test_identical_selections_share_answers(facts, cases):
    selection = {r.request_id: r.selection for r in facts.selected.collect()}
    assert selection[3] == selection[7] != selection[2]
    answers = {r.request_id: tuple(r)[1:] for r in requests.answers_of(facts).collect()}
    assert answers[3][:4] == answers[7][:4] and answers[3][5:] == answers[7][5:]
    assert answers[3][4] == "KOTA A, KOTA B" and answers[7][4] == "KOTA B, KOTA A"
    ages = sorted((r.band, r.total) for r in requests.age_breakdowns_of(facts).collect() if r.request_id == 7)
    assert ages == sorted((r.band, r.total) for r in requests.age_breakdowns_of(facts).collect() if r.request_id == 3)
