"""Laws the jobs must obey on the real tables: totals add up, shares sum to 100, layout does not matter."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from casetally.operators import aggregate
from casetally.plans import quality, regional, requests, yearly
from casetally.sources.tables import read_case_counts, read_table
from tests.folders import table_folder


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return table_folder(data_dir, request.param)


@pytest.fixture(scope="module")
def cases(spark, root):
    return read_case_counts(spark, root)


def test_breakdowns_add_up_to_year_total(cases):
    totals = {r.year: r.total for r in yearly.year_kpis_of(cases).collect()}
    for breakdown in (yearly.age_totals_by_year_of(cases), yearly.sex_totals_by_year_of(cases)):
        sums = defaultdict(int)
        for r in breakdown.collect():
            sums[r.year] += r.total or 0
        assert dict(sums) == totals


def test_district_totals_add_up_to_trend(cases):
    trend = {r.year: r.total or 0 for r in yearly.yearly_trend_of(cases).collect()}
    sums = defaultdict(int)
    for r in regional.region_year_totals_of(cases).collect():
        sums[r.year] += r.total or 0
    assert dict(sums) == trend


def test_shares_sum_to_100(cases):
    by_year = defaultdict(list)
    for r in yearly.age_shares_by_year_of(cases).collect():
        by_year[r.year].append(r)
    for rows in by_year.values():
        if all(r.total is not None for r in rows) and sum(r.total for r in rows) != 0:
            assert sum(r.pct for r in rows) == pytest.approx(100.0)


def test_repartitioning_changes_nothing(cases):
    shuffled = cases.repartition(7, "id")
    for job in (yearly.year_kpis_of, yearly.dominant_age_by_year_of, regional.peak_year_by_region_of):
        assert sorted(map(tuple, job(cases).collect()), key=repr) == sorted(map(tuple, job(shuffled).collect()), key=repr)


def test_delay_triangle_ends_at_year_total(cases):
    last = {}
    for r in quality.reporting_delay_triangle_of(cases).orderBy(F.col("upload_year").asc_nulls_last()).collect():
        last[r.year] = r.cum_total
    sums = {r.tahun: r.s for r in cases.groupBy("tahun").agg(F.coalesce(F.sum("jumlah_kasus"), F.lit(0)).alias("s")).collect()}
    assert last == sums


def test_as_of_after_last_upload_equals_current(cases):
    # Rows without an upload time never count as uploaded, so the law holds over the others.
    uploaded = cases.filter(F.col("diunggah_pada").isNotNull())
    now = yearly.year_kpis_of(uploaded).select("year", "n_rows", "total", "n_regions")
    later = yearly.year_kpis_as_of_of(cases, "2999-01-01T00:00:00Z")
    assert sorted(map(tuple, now.collect())) == sorted(map(tuple, later.collect()))


def test_approximate_district_counts_within_five_percent(cases):
    exact = {r.year: r for r in yearly.year_kpis_of(cases).collect()}
    estimated = yearly.approx_regions_by_year_of(cases).collect()
    assert sorted(r.year for r in estimated) == sorted(exact)
    for r in estimated:
        assert (r.n_rows, r.total) == (exact[r.year].n_rows, exact[r.year].total)
        assert abs(r.n_regions_est - exact[r.year].n_regions) <= 0.05 * exact[r.year].n_regions


def test_request_answers_equal_single_slices(spark, root, cases):
    reqs = read_table(spark, root, "dashboard_requests")
    facts = requests.RequestFacts.build(reqs, cases)
    answers = {r.request_id: r for r in requests.kpis_of(facts).collect()}
    for req in reqs.orderBy("request_id").limit(8).collect():
        year = answers[req.request_id].year
        names = sorted({n for n in req.kota_pilih if n is not None})
        sliced = cases.filter((F.col("tahun") == year) & F.col("nama_kabupaten_kota").isin(names)) if names \
            else cases.filter(F.lit(False))
        single = aggregate.headline(sliced.withColumn("_k", F.lit(1)), ["_k"], "jumlah_kasus",
                                    "nama_kabupaten_kota").collect()
        got = answers[req.request_id]
        want = (single[0].n_rows, single[0].total, single[0].n_regions) if single else (0, 0, 0)
        assert (got.n_rows, got.total, got.n_regions) == want
