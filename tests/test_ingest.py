"""The Spark ingest of uploaded CSV lines against a brute-force Python reading of the same lines."""

import collections
import datetime as dt
import os

import duckdb
import pytest

from casetally.plans import ingest
from casetally.sources import case_files
from tests.brute_csv import ingest as brute_ingest
from tests.folders import table_folder

T0, T1 = dt.datetime(2024, 2, 1, 8), dt.datetime(2024, 3, 1, 8)
HEADER = "id,kode_provinsi,nama_provinsi,kode_kabupaten_kota,nama_kabupaten_kota,kelompok_umur,jenis_kelamin," \
         "jumlah_kasus,satuan,tahun,keterangan"

# Upload files made up for the tests, covering every kind of defect the ingest must handle.
FILES = {
    "ok_bom_cr.csv": ["\ufeff" + HEADER + "\r", '1,32,JAWA,3201,KOTA A,0-4,L,5,KASUS,2022,\r',
                      '2,32,JAWA,3201," KOTA A",25_49,"LAKI-LAKI ",0,KASUS,2022,"catatan, ""cek"""\r', "\r"],
    "reordered.csv": ["TAHUN,jumlah_kasus,ID,nama_kabupaten_kota", "2021,7,3,KOTA B", "2021,-2,4,KOTA B",
                      '"2021",8,5,"KOTA ""B"""', ""],
    "defects.csv": [HEADER, "6,32,JAWA,3201,KOTA C,0-4,P,n/a,KASUS,2020,", "7,32,JAWA,3201,KOTA C,0-4,P,1.234,KASUS,2020,",
                    "8,32,JAWA,3201,KOTA C,0-4,P,12a,KASUS,2020,", "9,32,JAWA,3201,KOTA C,0-4,P,7.0,KASUS,2020,",
                    "10,32,JAWA,3201,KOTA C,0-4,P,3,KASUS,3000000000,", "11,32,JAWA,3201,KOTA C,0-4,P,3,KASUS,2020",
                    "12,32,JAWA,3201,KOTA C,0-4,P,3,KASUS,2020,,extra", '13,32,JAWA,3201,"KOTA C,0-4,P,3,KASUS,2020,',
                    '14,32,JAWA,3201,KOTA C,0-4,P,3,KASUS,2020,"x"y', "15,32,JAWA,3201,KOTA C,0-4,P, 3,KASUS,2020,",
                    "99999999999999999999,32,JAWA,3201,KOTA C,0-4,P,3,KASUS,2020,",
                    '16,32,JAWA,3201,KOTA C,0-4,P,"",KASUS,2020,', "17,,,,,,,,,,"],
    "dup_header.csv": ["id,tahun,TAHUN", "18,2020,2020"],
    "unknown_header.csv": ["id,tahun,kabupaten", "19,2020,X"],
    "no_header.csv": [None, "20,32,JAWA,3201,KOTA D,0-4,P,1,KASUS,2020,"],
}


def lines_frame(spark, redeliver: bool = True):
    rows = []
    for name, lines in FILES.items():
        for number, line in enumerate(lines, start=1):
            if line is not None:
                rows.append((name, number, line, T0))
                if redeliver and name == "reordered.csv":
                    rows.append((name, number, line, T1))
    return rows, spark.createDataFrame(rows, "file_name string, line_no int, line string, received_at timestamp")


def _run(spark, scratch, frame):
    cases, quarantine = ingest.ingest(spark, frame, os.path.join(scratch, "out"))
    accepted = collections.Counter(tuple(r) for r in cases.collect())
    rejected = collections.Counter(tuple(r) for r in quarantine.collect())
    return accepted, rejected


def test_ingest_matches_brute_force(spark, scratch):
    rows, frame = lines_frame(spark)
    accepted, rejected = _run(spark, scratch, frame)
    want_accepted, want_rejected = brute_ingest(rows)
    assert accepted == want_accepted
    assert rejected == want_rejected
    reasons = collections.Counter(r[2] for r in rejected.elements())
    assert reasons == {"bad_integer": 7, "field_count": 4, "bad_header": 3}


def test_ingest_details(spark, scratch):
    _, frame = lines_frame(spark)
    accepted, rejected = _run(spark, scratch, frame)
    by_line = {(r[0], r[1]): r for r in accepted}
    assert by_line[("ok_bom_cr.csv", 3)][6] == " KOTA A"
    assert by_line[("ok_bom_cr.csv", 3)][12] == 'catatan, "cek"'
    assert by_line[("reordered.csv", 4)][2] == 5 and by_line[("reordered.csv", 4)][6] == 'KOTA "B"'
    assert by_line[("reordered.csv", 3)][9] == -2 and by_line[("reordered.csv", 3)][3] is None
    assert by_line[("defects.csv", 14)][2:] == (17,) + (None,) * 10
    assert sum(1 for r in accepted if r[0] == "reordered.csv") == 3


def test_every_line_lands_once(spark, scratch):
    rows, frame = lines_frame(spark)
    accepted, rejected = _run(spark, scratch, frame)
    data_lines = {(n, no) for n, no, line, t in rows if no > 1 and line.rstrip("\r") != ""}
    landed = [(r[0], r[1]) for r in accepted.elements()] + [(r[0], r[1]) for r in rejected.elements()]
    assert sorted(landed) == sorted(data_lines)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_ingest_tables_match_brute_force(spark, data_dir, scratch, folder):
    root = table_folder(data_dir, folder)
    rows = duckdb.connect().execute(
        f"SELECT file_name, line_no, line, received_at FROM read_parquet('{root}/case_files.parquet')").fetchall()
    accepted, rejected = _run(spark, scratch, spark.read.parquet(f"{root}/case_files.parquet"))
    want_accepted, want_rejected = brute_ingest(rows)
    assert accepted == want_accepted and rejected == want_rejected


def test_only_one_carriage_return_is_dropped(spark, scratch):
    """Made-up lines: a second carriage return belongs to the last field, which is then no integer."""
    lines = ["id,tahun", "1,2020\r", "2,2020\r\r", '3,"2020"\r\r']
    frame = spark.createDataFrame([("a.csv", i, line, T0) for i, line in enumerate(lines, 1)],
                                  "file_name string, line_no int, line string, received_at timestamp")
    reasons = {r.line_no: r.reason for r in case_files.classify_lines(frame).collect()}
    assert reasons == {2: None, 3: "bad_integer", 4: "field_count"}
