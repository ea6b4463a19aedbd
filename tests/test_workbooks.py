"""Excel workbooks: cells as a spreadsheet stores them, round trips, full sheets, and nothing left after a failure."""

import datetime as dt
import glob
import os
import re
import zipfile

import pytest
from casetally.sinks import workbooks

SCHEMA = "id long, note string, amount double, at timestamp, N int"
# Texts made up for the tests: formulas, numbers, marks, control characters, codes of these, outer spaces, line breaks.
TEXTS = ["=1+1", "007", " outer ", "a<b>&\"c\"", "x\r\ny\tz\n", "\x00\x01\x1f", "_x0041_x0042_", "_x", "≥50 😀", "2024-01-01", None, "", "\ufffe", "z" * 32_767]


def rows() -> list[tuple]:
    at = dt.datetime(2024, 3, 1, 12, 30, 15, 123456)
    return [(10 ** (i + 3) - 1, text, i / 8 if i % 3 else None, at if i % 2 else None, -i) for i, text in enumerate(TEXTS)]


def sheets(path: str) -> list[str]:
    found = []
    for name in glob.glob(os.path.join(path, "**", "*.xlsx"), recursive=True):
        with zipfile.ZipFile(name) as book:
            assert book.testzip() is None and re.findall('<sheet name="(.*?)"', book.read("xl/workbook.xml").decode()) == ["Data"]
            found.append(book.read("xl/worksheets/sheet1.xml").decode())
    return found


def test_round_trip(spark, scratch):
    path = os.path.join(scratch, "books")
    df = spark.createDataFrame(rows(), SCHEMA).repartition(3)
    workbooks.export_excel(df, path)
    back = workbooks.read_excel_export(spark, path, df.schema)
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect())) == sorted((i, text or None, *rest) for i, text, *rest in rows())
    with pytest.raises(FileExistsError):
        workbooks.export_excel(df, path)


def test_kinds_of_cells(spark, scratch):
    path = os.path.join(scratch, "cells")
    workbooks.export_excel(spark.createDataFrame([(999_999_999_999_999, "12", float("nan"), None, -5), (1_000_000_000_000_000, None, 0.5, None, 0)], SCHEMA).coalesce(1), path)
    xml = "".join(sheets(path))
    assert sorted(re.findall("<v>(.*?)</v>", xml)) == ["-5", "0", "0.5", "999999999999999"]
    texts = re.findall("<t [^>]*>(.*?)</t>", xml)
    assert {"id", "note", "amount", "at", "N", "12", "NaN", "1000000000000000"} == set(texts)
    assert re.findall('<c r="(.)1"', xml)[:5] == list("ABCDE") and not re.findall('<c r="D[^1]"', xml)


def test_full_sheets_go_on_in_further_workbooks(spark, scratch):
    rows = spark.range(95).selectExpr("id", "concat('district=', id % 2) as district").coalesce(1)
    path = os.path.join(scratch, "full")
    workbooks.export_excel(rows, path, sheet_rows=11)
    counts = [x.count("<row ") for x in sheets(path)]
    assert sum(counts) - len(counts) == 95 and max(counts) == 11
    assert sorted(r.id for r in workbooks.read_excel_export(spark, path, rows.schema).collect()) == list(range(95))
    workbooks.export_excel(rows, path + "-split", "district", sheet_rows=11)
    for k in (0, 1):
        back = workbooks.read_excel_export(spark, f"{path}-split/district={k}", rows.select("id").schema)
        assert sorted(r.id for r in back.collect()) == list(range(k, 95, 2))


def test_no_workbook_is_left_when_a_text_is_too_long(spark, scratch):
    for text in ("z" * 32_768, "😀" * 16_384):
        with pytest.raises(Exception, match="longer than the 32767 characters"):
            workbooks.export_excel(spark.createDataFrame([(1, "fits"), (2, text)], "id long, note string"), os.path.join(scratch, "long"))
        assert os.listdir(scratch) == []
    with pytest.raises(TypeError, match="tags"):
        workbooks.export_excel(spark.createDataFrame([([1],)], "tags array<int>"), os.path.join(scratch, "long"))


def test_empty_table_gives_a_header(spark, scratch):
    path = os.path.join(scratch, "empty")
    df = spark.createDataFrame([], SCHEMA)
    workbooks.export_excel(df, path)
    assert [x.count("<row ") for x in sheets(path)] == [1]
    assert workbooks.read_excel_export(spark, path, df.schema).count() == 0
