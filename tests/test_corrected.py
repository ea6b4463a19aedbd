"""Corrected cases, totals fit for publication, and forecasts; all rows are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from casetally.plans.corrected import corrected_cases, hide_small_totals, publishable_totals
from casetally.plans.outlook import expected_cases
from casetally.sources.tables import read_case_counts, read_table
from tests.folders import table_folder

CASES = "id long, kode_kabupaten_kota int, nama_kabupaten_kota string, kelompok_umur string, jenis_kelamin string, jumlah_kasus int, tahun int"
DISTRICTS = "kode_kabupaten_kota int, nama_kabupaten_kota string, kode_provinsi int, nama_provinsi string"


def test_each_case_is_corrected_or_set_aside(spark, scratch):
    cases = spark.createDataFrame([
        (1, 9, " kota  a", "50+", "\tp ", 3, 2020), (1, 9, " kota  a", "50+", "\tp ", 3, 2020),
        (2, 2, "KOTA X", "UNKNOWN", "LAKI LAKI", 0, 2020),            # found by its code
        (3, 9, None, "0-4", "L", 1, 2020), (4, 1, "KOTA A", "0-4", "L", 1, None),
        (5, 1, "KOTA A", "0-4", "L", None, 2020), (6, 1, None, "0-4", "L", -1, 2020)], CASES)
    districts = spark.createDataFrame([(1, "KOTA A", 10, "X"), (2, "KOTA B", 10, "X")], DISTRICTS)
    good, bad = corrected_cases(cases, districts, f"{scratch}/out")
    assert sorted(map(tuple, good.collect())) == [
        (1, 1, "KOTA A", "≥50", "PEREMPUAN", 3, 2020), (2, 2, "KOTA B", None, None, 0, 2020)]
    assert sorted((r.id, r.nama_kabupaten_kota, r.reason) for r in bad.collect()) == [
        (3, None, "no_district"), (4, "KOTA A", "no_year"), (5, "KOTA A", "no_count"), (6, None, "negative_count")]


def derivable(shown: np.ndarray) -> list[tuple[int, int]]:
    """Hidden cells that the sums over regions and bands (the last row and column) determine, by linear algebra."""
    hidden = [tuple(c) for c in np.argwhere(~shown)]
    rows = np.zeros((sum(shown.shape), len(hidden)))
    for k, (i, j) in enumerate(hidden):
        rows[i, k] = -1 if j == shown.shape[1] - 1 else 1
        rows[shown.shape[0] + j, k] = -1 if i == shown.shape[0] - 1 else 1
    free = np.linalg.svd(rows)[2][np.linalg.matrix_rank(rows):] if hidden else np.zeros((0, 0))
    return [cell for k, cell in enumerate(hidden) if np.abs(free[:, k]).max(initial=0) < 1e-9]


def check_year(totals: dict[tuple[str, str], int], published: dict[tuple[str, str], int | None], limit: int) -> None:
    regions = sorted({r for r, _ in totals} - {"ALL"}) + ["ALL"]
    bands = sorted({b for _, b in totals} - {"ALL"}) + ["ALL"]
    assert published.keys() == totals.keys()
    small = [c for c, n in totals.items() if 1 <= n <= limit]
    hidden = [c for c, n in published.items() if n is None]
    assert set(small) <= set(hidden) and all(n is None or n == totals[c] for c, n in published.items())
    assert len(hidden) <= (2 * len(small) + 16 if small else 0)
    assert not derivable(np.array([[published[r, b] is not None for b in bands] for r in regions]))


def test_hidden_totals_cannot_be_worked_out(spark):
    random, tables = np.random.default_rng(5), {}
    for year in range(60):
        counts = random.poisson(random.choice([0.1, 1, 5, 40]), (random.integers(1, 7), 7)) * random.integers(0, 2, (1, 7))
        counts = np.vstack([counts, counts.sum(0)])
        counts = np.hstack([counts, counts.sum(1, keepdims=True)])
        regions = [*map(str, range(len(counts) - 1)), "ALL"]
        tables[year] = {(r, b): int(counts[i, j]) for i, r in enumerate(regions) for j, b in enumerate([*"abcdefg", "ALL"])}
    cells = spark.createDataFrame([(y, r, b, n) for y, t in tables.items() for (r, b), n in t.items()],
                                  "year int, region string, band string, total long")
    for limit in (0, 4):
        rows = hide_small_totals(cells, limit).collect()
        for year, totals in tables.items():
            check_year(totals, {(r.region, r.band): r.total for r in rows if r.year == year}, limit)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_table_adds_up_and_hides(spark, data_dir, folder):
    root = table_folder(data_dir, folder)
    cases, districts = read_case_counts(spark, root), read_table(spark, root, "districts")
    exact, published = publishable_totals(cases, districts, 0).collect(), publishable_totals(cases, districts).collect()
    assert all(r.total is not None for r in exact)
    for year in {r.year for r in exact}:
        totals = {(r.region, r.band): r.total for r in exact if r.year == year}
        assert len(totals) == 8 * (districts.count() + 1)
        for region in {r for r, _ in totals}:
            assert 2 * totals[region, "ALL"] == sum(n for (r, _), n in totals.items() if r == region)
        check_year(totals, {(r.region, r.band): r.total for r in published if r.year == year}, 4)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecasts_hold_and_use_only_earlier_years(spark, data_dir, folder):
    root = table_folder(data_dir, folder)
    cases, districts = read_case_counts(spark, root), read_table(spark, root, "districts")
    rows = expected_cases(cases, districts).collect()
    assert len(rows) == districts.count() * (10 - 2 + 1) and all(0 <= r.low <= r.expected <= r.high for r in rows)
    past = [r for r in rows if r.cases is not None]
    assert 0.88 <= np.mean([r.low <= r.cases <= r.high for r in past]) <= 0.98
    by_year = {(r.region, r.year): r.cases for r in past}
    errors = [(abs(r.cases - r.expected), abs(r.cases - by_year[r.region, r.year - 1])) for r in past if (r.region, r.year - 1) in by_year]
    ours, last_year = np.median(errors, axis=0)
    assert ours <= max(1, 0.95 * last_year)
    assert all(r.surge == (None if r.cases is None else r.cases > r.high) for r in rows)

    changed = cases.withColumn("jumlah_kasus", F.when(F.col("tahun") >= 2020, F.col("id").cast("int") % 50).otherwise(F.col("jumlah_kasus")))
    again = {(r.region, r.year): r for r in expected_cases(changed, districts).collect()}
    for r in rows:
        if r.year <= 2020:
            assert again[r.region, r.year][3:6] == r[3:6]


def test_forecast_after_a_single_year(spark):
    cases = spark.createDataFrame([(1, 1, "KOTA A", "0-4", "L", 8, 2020)], CASES)
    districts = spark.createDataFrame([(1, "KOTA A", 10, "X"), (2, "KOTA B", 10, "X")], DISTRICTS)
    rows = {r.region: r for r in expected_cases(cases, districts).collect()}
    assert tuple(rows["KOTA A"]) == ("KOTA A", 2021, None, 8.0, 2.0, 14.0, None)
    assert rows["KOTA B"].expected == 0 and rows["KOTA B"].surge is None
    assert expected_cases(cases.limit(0), districts).count() == 0
