"""Export round trips: byte-order mark in every CSV part, quoting, NULL versus empty text, JSON nulls."""

import contextlib
import datetime as dt
import glob
import io
import json
import os

import pytest
from casetally.sinks import exports

SCHEMA = "id long, note string, label string, n int, at timestamp"
# Values made up for the tests: quotes, commas, outer spaces, empty text, NULL, non-ASCII text, a line break.
ROWS = [
    (1, 'a"b,c', "≥50", 3, dt.datetime(2024, 3, 1, 12, 30, 15, 123456)),
    (2, " p ", "0-4", None, None),
    (3, "", "5-14", 0, dt.datetime(2023, 1, 1)),
    (4, None, None, -7, dt.datetime(2022, 12, 31, 23, 59, 59)),
    (5, "first line\nsecond, line", "UNKNOWN", 1, None),
]


def frame(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def test_csv_round_trip_and_bom(spark, scratch):
    path = os.path.join(scratch, "csv")
    df = frame(spark)
    exports.export_csv(df, path)
    parts = [p for p in glob.glob(os.path.join(path, "part-*")) if os.path.getsize(p) > 0]
    assert len(parts) >= 2
    for part in parts:
        with open(part, "rb") as fh:
            head = fh.read()
        assert head.startswith("\ufeffid,note".encode("utf-8"))
    text = b"".join(open(p, "rb").read() for p in parts).decode("utf-8")
    assert '"a""b,c"' in text and '1,"a""b,c",≥50' in text
    back = exports.read_csv_export(spark, path, df.schema)
    got = sorted(tuple(r) for r in back.collect())
    want = sorted((i, None if note == "" else note, label, n, at) for i, note, label, n, at in ROWS)
    assert got == want


def test_json_round_trip_keeps_nulls(spark, scratch):
    path = os.path.join(scratch, "json")
    df = frame(spark)
    exports.export_json(df, path)
    lines = [json.loads(line) for p in glob.glob(os.path.join(path, "part-*")) for line in open(p, encoding="utf-8")]
    assert all(set(obj) == {"id", "note", "label", "n", "at"} for obj in lines)
    raw = "".join(open(p, encoding="utf-8").read() for p in glob.glob(os.path.join(path, "part-*")))
    assert "≥50" in raw and "\\u" not in raw
    back = exports.read_json_export(spark, path, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(ROWS)


def test_export_refuses_to_overwrite(spark, scratch):
    path = os.path.join(scratch, "twice")
    exports.export_csv(frame(spark), path)
    try:
        exports.export_csv(frame(spark), path)
    except Exception as err:
        assert "already exists" in str(err).lower() or "PATH_ALREADY_EXISTS" in str(err)
    else:
        raise AssertionError("second export into the same folder must fail")
