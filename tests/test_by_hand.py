"""Jobs whose expected rows were worked out by hand, on small tables made up for the tests."""

import datetime as dt

import pytest

from casetally.plans import canonical, quality, requests, yearly

CASES = "id long, nama_kabupaten_kota string, kode_kabupaten_kota int, kode_provinsi int, kelompok_umur string, jenis_kelamin string, jumlah_kasus int, tahun int, diunggah_pada timestamp"


def cases(spark, rows):
    return spark.createDataFrame(rows, CASES)


def case(i, region="KOTA A", code=1, count=1, year=2020, band="0-4", uploaded=dt.datetime(2021, 2, 1)):
    return (i, region, code, 32, band, "PEREMPUAN", count, year, uploaded)


@pytest.fixture
def districts(spark):
    return spark.createDataFrame([(1, "KOTA A", 32, "JAWA"), (2, "KOTA B", 32, "JAWA"), (3, "KOTA C", 32, "JAWA")],
                                 "kode_kabupaten_kota int, nama_kabupaten_kota string, kode_provinsi int, nama_provinsi string")


def test_years_without_a_named_district_keep_a_zero_row(spark):
    table = cases(spark, [case(1, count=5), case(2, region=None, count=7, year=2021)])
    assert sorted(map(tuple, yearly.year_kpis_of(table).collect())) == [(2020, 1, 5, "5", 1), (2021, 0, 0, "0", 0)]
    assert sorted(map(tuple, yearly.year_kpis_as_of_of(table, "2023-01-01").collect())) == [(2020, 1, 5, 1), (2021, 0, 0, 0)]
    assert sorted(map(tuple, yearly.approx_regions_by_year_of(table).collect())) == [(2020, 1, 5, 1), (2021, 0, 0, 0)]
    report = {r.year: r for r in yearly.insight_report_by_year_of(table).collect()}
    assert (report[2020].n_rows, report[2020].dominant_age, report[2020].peak_year) == (1, "0-4", 2020)
    assert (report[2021].n_rows, report[2021].total, report[2021].n_regions, report[2021].dominant_age) == (0, 0, 0, None)
    [opening] = yearly.default_view_report_of(table).collect()
    assert (opening.year, opening.n_rows, opening.age_caption, opening.peak_year) == (2021, 0, None, 2020)


def test_spellings_count_as_one_district(spark, districts):
    table = cases(spark, [case(1), case(2, region=" kota  a"), case(3, region="KOTA B", code=2)])
    assert [tuple(r) for r in canonical.province_year_totals_of(table, districts).collect()] == [(32, "JAWA", 2020, 3, 3, 2)]


def test_a_row_with_a_code_but_no_name_reports_for_its_district(spark, districts):
    table = cases(spark, [case(1), case(2, region=None, code=2), case(3, region="kota c", code=None, year=2021)])
    missing = canonical.missing_district_reports_of(table, districts).select("year", "region").collect()
    assert sorted(map(tuple, missing)) == [(2020, "KOTA C"), (2021, "KOTA A"), (2021, "KOTA B")]


def test_requests_for_every_district(spark, districts):
    table = cases(spark, [case(1), case(2, region="Kota a"), case(3, region="KOTA B")])
    at = dt.datetime(2024, 5, 1)
    asked = spark.createDataFrame([(1, "s", at, 2020, ["KOTA A", "KOTA B", "KOTA C"], "CSV"), (2, "s", at, None, ["KOTA A"], "CSV")],
                                  "request_id long, session_id string, requested_at timestamp, tahun int, kota_pilih array<string>, format_pilih string")
    [summary] = requests.session_summary_of(asked, table, districts).collect()
    assert (summary.n_requests, summary.n_all_districts, summary.n_years) == (2, 1, 1)


def test_implausible_counts(spark):
    rows = [case(i, count=2) for i in range(200)] + [case(900, count=20), case(901, count=21), case(901, count=21), case(902, count=-1),
                                                    case(903, count=None), case(904, count=11, band=None), case(905, count=1000, band=None)]
    found = {r.id: (r.band, r.typical_max, r.n_copies, r.contribution) for r in quality.implausible_counts_of(cases(spark, rows)).collect()}
    assert found == {901: ("0-4", 2, 2, 42), 902: ("0-4", 2, 1, -1)}


def test_final_year_estimates(spark):
    at = lambda year: dt.datetime(year, 6, 1)
    rows = [case(1, count=10, year=2018, uploaded=at(2019)), case(2, count=10, year=2018, uploaded=at(2020)),
            case(3, count=30, year=2019, uploaded=at(2020)), case(4, count=5, year=2020, uploaded=at(2020)),
            case(5, count=9, year=2020, uploaded=None), case(6, region=None, count=9, year=2017)]
    got = {r.year: (r.reported, r.factor, r.estimate) for r in quality.final_year_estimates_of(cases(spark, rows)).collect()}
    # Delay 0 to 1: nothing was in after 0 years, so 1; delay 1 to 2: 2018 grew from 10 to 20.
    assert got == {2018: (20, 1.0, 20.0), 2019: (30, 2.0, 60.0), 2020: (5, 2.0, 10.0)}
