"""Physical plans: filters and column pruning reach the Parquet scan; no Python runs per row."""

import contextlib
import io
import os

import pytest

from casetally.plans import canonical, quality, regional, requests, yearly

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_year_figures_push_filters_and_prune_columns(spark, root):
    # Sums over named rows skip the others in the scan; headline figures must see every year.
    text = plan_text(yearly.sex_totals_by_year(spark, root))
    assert "PushedFilters: [IsNotNull(nama_kabupaten_kota), IsNotNull(tahun)]" in text
    text = plan_text(yearly.year_kpis(spark, root))
    assert "PushedFilters: [IsNotNull(tahun)]" in text
    assert "ReadSchema: struct<nama_kabupaten_kota:string,jumlah_kasus:int,tahun:int>" in text


def test_latest_year_reaches_the_scan(spark, root):
    text = plan_text(yearly.latest_age_distribution(spark, root))
    assert "EqualTo(tahun,ScalarSubquery" in text
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_partial_aggregation_before_shuffle(spark, root):
    text = plan_text(yearly.age_totals_by_year(spark, root))
    assert "partial_sum" in text and "partial_count" in text


@pytest.mark.parametrize("job", [yearly.insight_report_by_year, regional.insight_report_by_region_year,
                                 requests.answer_requests, quality.case_quality_report,
                                 regional.unknown_region_names, yearly.distinct_regions,
                                 canonical.missing_district_reports])
def test_no_python_in_plans(spark, root, job):
    text = plan_text(job(spark, root))
    assert not any(node in text for node in PYTHON_NODES)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_aggregation_runs_in_generated_code(spark, root):
    df = yearly.year_kpis(spark, root)
    df.collect()
    text = plan_text(df)
    assert "[codegen id : " in text and "* HashAggregate" in text
