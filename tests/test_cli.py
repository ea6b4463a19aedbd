"""The command-line runner finds every job and only jobs."""

import os

import pytest

from casetally.__main__ import jobs, main


def test_list(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(jobs())
    assert any(line.startswith("year_kpis ") for line in listed)


def test_one_selection_from_the_command_line(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr("casetally.__main__.build_session", lambda master: spark)
    root = os.path.join(data_dir, "sf0.001")
    [name] = spark.read.parquet(f"{root}/districts.parquet").select("nama_kabupaten_kota").first()
    assert main(["dashboard_for_selection", root, f"{scratch}/page", "--year", "2022", "--district", name]) == 0
    [page] = spark.read.parquet(f"{scratch}/page").collect()
    assert (page.year, page.selection, page.region_label) == (2022, [name], name)


def test_other_jobs_take_no_selection():
    with pytest.raises(SystemExit):
        main(["year_kpis", "tables", "out", "--year", "2022"])
