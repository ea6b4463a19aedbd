"""Uploaded files merged into the case table; all rows and lines are made up for the test."""

import datetime as dt

from casetally.plans.ingest import merge_effect, merge_uploads

CASES = "id long, nama_kabupaten_kota string, kode_fasyankes long, jumlah_kasus int, diunggah_pada timestamp"


def day(n):
    return dt.datetime(2024, 1, n)


def test_latest_version_of_each_id_wins(spark, scratch):
    cases = spark.createDataFrame([
        (1, "A", 9, 1, day(5)), (1, "A", 9, 1, day(5)),   # a repeated row, older than the upload
        (2, "B", 9, 2, day(20)),                          # newer than the upload
        (3, "C", 9, 3, day(10)),                          # as old as the upload: stays
        (4, "D", 9, 4, None),                             # no upload time: oldest
        (None, "E", 9, 5, day(1))], CASES)
    files = {("a.csv", 10): ["id,jumlah_kasus", "1,10", "2,20", "3,30", "4,40", ",50", "6,60", "7,x"],
             ("a.csv", 15): ["id,jumlah_kasus", "1,99"],     # a repeated delivery counts once, when it first came
             ("b.csv", 10): ["id,jumlah_kasus", "6,61", "8,80", "8,81"]}
    lines = spark.createDataFrame([(name, i, line, day(at)) for (name, at), texts in files.items() for i, line in enumerate(texts, 1)],
                                  "file_name string, line_no int, line string, received_at timestamp")
    merged, unmatched = merge_uploads(cases, lines, f"{scratch}/one")
    want = [(1, None, None, 10, day(10)), (2, "B", 9, 2, day(20)), (3, "C", 9, 3, day(10)), (4, None, None, 40, day(10)),
            (6, None, None, 60, day(10)), (8, None, None, 80, day(10))]
    assert sorted(map(tuple, merged.collect())) == want
    assert [(r.file_name, r.line_no, r.jumlah_kasus) for r in unmatched.collect()] == [("a.csv", 6, 50)]

    again, _ = merge_uploads(merged, lines, f"{scratch}/two")
    assert sorted(map(tuple, again.collect())) == want
    alone, _ = merge_uploads(cases, lines.limit(0), f"{scratch}/three")
    assert sorted(r.id for r in alone.collect()) == [1, 2, 3, 4]


def test_changed_totals_are_explained(spark):
    columns = "id long, nama_kabupaten_kota string, tahun int, jumlah_kasus int"
    old = spark.createDataFrame([(1, "A", 2020, 5), (1, "A", 2020, 5), (2, "A", 2020, 3), (3, None, None, None)], columns)
    new = spark.createDataFrame([(1, "A", 2020, 5), (2, "B", 2020, 4), (3, None, None, 2), (4, "A", 2020, 7)], columns)
    assert sorted(map(tuple, merge_effect(old, new).collect()), key=str) == [
        ("A", 2020, 13, 5, 7, -3, 12), ("B", 2020, 0, 0, 0, 4, 4), (None, None, 0, 0, 0, 2, 2)]
    assert {r[3:6] for r in merge_effect(old, old.distinct()).collect()} == {(5, 0, 0), (0, 0, 0)}
