"""Streaming jobs on made-up deliveries: restart without loss or double counting, re-deliveries."""

import collections
import datetime as dt
import os
import time

from casetally.plans import regional, yearly
from casetally.plans.ingest import ingest
from casetally.streaming import jobs
from casetally.streaming.common import read_deliveries, read_version, write_version

SCHEMA = ("id long, nama_kabupaten_kota string, kelompok_umur string, jenis_kelamin string, jumlah_kasus int, "
          "tahun int, diunggah_pada timestamp")


def upload(year, day):
    return dt.datetime(year, 1, 1) + dt.timedelta(days=day)


# Made-up deliveries in upload order; the last ones hold late rows for old years and repeated rows.
DELIVERIES = [
    [(1, "KOTA A", "0-4", "L", 3, 2020, upload(2021, 1)), (2, "KOTA B", "14-May", "P", None, 2020, upload(2021, 2))],
    [(3, "KOTA A", ">=50", "P", 5, 2021, upload(2022, 1)), (4, None, "0-4", "L", 9, 2021, upload(2022, 2))],
    [(5, "KOTA C", "25 49", "L", 0, 2021, upload(2022, 3)), (6, "KOTA A", "0-4", "L", 2, None, upload(2022, 4))],
    [(7, "KOTA B", "0-4", "P", 4, 2022, upload(2023, 1))],
    [(8, "KOTA C", "0-4", "P", 1, 2020, upload(2024, 1)), (8, "KOTA C", "0-4", "P", 1, 2020, upload(2024, 1))],
    [(9, "kota a", "5-14", "L", -1, 2021, upload(2024, 5)), (10, "KOTA B", "0-4", "L", None, 2022, upload(2024, 6))],
]


def land(spark, landing, deliveries, start):
    for i, rows in enumerate(deliveries):
        path = os.path.join(landing, f"delivery-{start + i:03d}.parquet")
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path + ".tmp")
        part = next(f for f in os.listdir(path + ".tmp") if f.startswith("part-"))
        os.rename(os.path.join(path + ".tmp", part), path)
        stamp = time.time() - 1000 + start + i
        os.utime(path, (stamp, stamp))


def run_in_two_phases(spark, scratch, start):
    landing, out, checkpoint = (os.path.join(scratch, n) for n in ("landing", "out", "checkpoint"))
    os.makedirs(landing)
    schema = spark.createDataFrame([], SCHEMA).schema
    land(spark, landing, DELIVERIES[:3], 0)
    start(read_deliveries(spark, landing, schema), out, checkpoint, True).awaitTermination()
    land(spark, landing, DELIVERIES[3:], 3)
    start(read_deliveries(spark, landing, schema), out, checkpoint, True).awaitTermination()
    return out


def all_rows(spark):
    return spark.createDataFrame([r for rows in DELIVERIES for r in rows], SCHEMA)


def table(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_year_figures_stream_equals_batch(spark, scratch):
    out = run_in_two_phases(spark, scratch, jobs.start_year_kpis)
    assert table(jobs.current_year_kpis(spark, out)) == table(yearly.year_kpis_of(all_rows(spark)))


def test_region_totals_stream_equals_batch(spark, scratch):
    out = run_in_two_phases(spark, scratch, jobs.start_region_year_totals)
    assert table(jobs.current_region_year_totals(spark, out)) == table(regional.region_year_totals_of(all_rows(spark)))


def test_clean_stream_keeps_every_row_once(spark, scratch):
    out = run_in_two_phases(spark, scratch, jobs.start_clean_stream)
    cleaned = jobs.current_clean_table(spark, out)
    assert cleaned.count() == sum(len(rows) for rows in DELIVERIES)
    assert sorted(r.Kelompok_Umur for r in cleaned.collect() if r.id in (2, 3, 5)) == ["25-49", "5-14", "≥50"]


def test_newest_version_is_read(spark, scratch):
    schema = "k string, v long"
    assert read_version(spark, os.path.join(scratch, "versions"), schema).count() == 0
    for batch_id, rows in enumerate([[("a", 1)], [("a", 2), ("b", 1)], [("a", 3), ("b", 1)], [("a", 4), ("b", 7)]]):
        write_version(spark.createDataFrame(rows, schema), os.path.join(scratch, "versions"), batch_id)
        assert table(read_version(spark, os.path.join(scratch, "versions"), schema)) == rows
    # A replayed batch replaces its earlier attempt.
    write_version(spark.createDataFrame([("a", 5)], schema), os.path.join(scratch, "versions"), 3)
    assert table(read_version(spark, os.path.join(scratch, "versions"), schema)) == [("a", 5)]


LINES_SCHEMA = "file_name string, line_no int, line string, received_at timestamp"
# Made-up uploaded files; f1 is delivered again after a restart and must be ignored then.
F1 = [("f1.csv", 1, "id,tahun,nama_kabupaten_kota,jumlah_kasus"), ("f1.csv", 2, "1,2021,KOTA A,3"),
      ("f1.csv", 3, "2,2021,KOTA A,n/a")]
F2 = [("f2.csv", 1, "id,TAHUN,nama_kabupaten_kota"), ("f2.csv", 2, "3,2022,KOTA B"), ("f2.csv", 3, "")]


def test_file_stream_ignores_redelivery_after_restart(spark, scratch):
    landing, out, checkpoint = (os.path.join(scratch, n) for n in ("landing", "out", "checkpoint"))
    os.makedirs(landing)
    schema = spark.createDataFrame([], LINES_SCHEMA).schema

    def deliver(name, rows, at, order):
        path = os.path.join(landing, name)
        spark.createDataFrame([(*r, at) for r in rows], LINES_SCHEMA).coalesce(1).write.parquet(path + ".tmp")
        part = next(f for f in os.listdir(path + ".tmp") if f.startswith("part-"))
        os.rename(os.path.join(path + ".tmp", part), path)
        os.utime(path, (time.time() - 100 + order,) * 2)

    deliver("d1.parquet", F1, dt.datetime(2024, 1, 1), 1)
    jobs.start_case_files_stream(read_deliveries(spark, landing, schema), out, checkpoint, True).awaitTermination()
    deliver("d2.parquet", F2, dt.datetime(2024, 2, 1), 2)
    deliver("d3.parquet", F1, dt.datetime(2024, 3, 1), 3)
    jobs.start_case_files_stream(read_deliveries(spark, landing, schema), out, checkpoint, True).awaitTermination()
    streamed = collections.Counter(map(tuple, jobs.current_case_rows(spark, out).collect()))
    lines = spark.createDataFrame([(*r, dt.datetime(2024, 1, 1)) for r in F1 + F2], LINES_SCHEMA)
    batch_rows, batch_rejects = ingest(spark, lines, os.path.join(scratch, "batch"))
    assert streamed == collections.Counter(map(tuple, batch_rows.collect()))
    rejected = collections.Counter(map(tuple, jobs.current_quarantine(spark, out).collect()))
    assert rejected == collections.Counter(map(tuple, batch_rejects.collect()))
    assert sum(streamed.values()) == 2 and sum(rejected.values()) == 1
