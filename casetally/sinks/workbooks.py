"""Excel workbooks of DataFrames, written and read back by the executors.

Each task streams its rows into workbooks of its own, straight to the shared
file system, so neither the driver nor a task ever holds a whole slice. The
driver only moves finished workbooks into place.
"""

from __future__ import annotations

import re
import uuid
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, NumericType, StructType, TimestampType, VariantType

from casetally.sinks.exports import TIMESTAMP_FORMAT

#: What one sheet holds: rows with the header, and characters (UTF-16 units) in a cell.
SHEET_ROWS, CELL_CHARACTERS = 1_048_576, 32_767
#: Digits that a spreadsheet keeps of a number; longer ones are written as text.
EXACT_DIGITS = 15
#: Size at which a sheet ends before its row limit: readers expect less than 2 GB.
SHEET_BYTES = 1 << 30

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_KIND = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_SHEET = "xl/worksheets/sheet1.xml"
_FIXED_PARTS = {
    "[Content_Types].xml":
        f'<Types xmlns="{_PACKAGE}/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_KIND}.sheet.main+xml"/>'
        f'<Override PartName="/{_SHEET}" ContentType="{_KIND}.worksheet+xml"/></Types>',
    "_rels/.rels":
        f'<Relationships xmlns="{_PACKAGE}/relationships">'
        f'<Relationship Id="rId1" Type="{_LINKS}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
    "xl/workbook.xml":
        f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}"><sheets><sheet name="Data" sheetId="1" r:id="rId1"/></sheets></workbook>',
    "xl/_rels/workbook.xml.rels":
        f'<Relationships xmlns="{_PACKAGE}/relationships">'
        f'<Relationship Id="rId1" Type="{_LINKS}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
}
# Characters that XML can't hold are written as _xHHHH_, so an underscore that would start such a code is, too.
_UNSAFE = "[\x00-\x08\x0b-\x1f\ufffe\uffff]|_x[0-9A-Fa-f]{4}_"
_TO_CODE = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_FROM_CODE = re.compile("_x([0-9A-Fa-f]{4})_")


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI as tasks open it, and the path within it."""
    local = re.fullmatch(r"(?:file:(?://)?)?(/.*)", path)
    return (fs.LocalFileSystem(), local[1]) if local else fs.FileSystem.from_uri(path)


def _column_letters(place: int) -> str:
    letters = ""
    while place >= 0:
        place, letter = place // 26 - 1, chr(65 + place % 26)
        letters = letter + letters
    return letters


def _join(*parts: pa.Array | str) -> pa.Array:
    """Texts joined row by row; null where one is null."""
    return pc.binary_join_element_wise(*(pa.scalar(p, pa.large_string()) if isinstance(p, str) else p for p in parts),
                                       pa.scalar("", pa.large_string()))


def _escaped(texts: pa.Array) -> pa.Array:
    """Texts as XML content; fails if one is longer than a cell can be."""
    for text in texts.filter(pc.greater(pc.utf8_length(texts), CELL_CHARACTERS // 2)).to_pylist():
        if len(text.encode("utf-16-le")) // 2 > CELL_CHARACTERS:
            raise ValueError(f"a text is longer than the {CELL_CHARACTERS} characters that a cell can hold: {text[:40]!r}...")
    if pc.any(pc.match_substring_regex(texts, _UNSAFE)).as_py():
        texts = pa.array([t and _TO_CODE.sub(lambda m: f"_x{ord(m[0]):04X}_", t) for t in texts.to_pylist()], pa.large_string())
    for mark, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        texts = pc.replace_substring(texts, mark, entity)
    return texts


def _plain_numbers(values: pa.Array) -> pa.Array:
    """Which of the numbers, given as text, a spreadsheet keeps exactly."""
    digits = pc.utf8_ltrim(pc.replace_substring_regex(values, "E.*|[-.]", ""), "0")
    return pc.and_(pc.match_substring_regex(values, r"^-?[0-9.]+(E-?[0-9]+)?$"), pc.less_equal(pc.utf8_length(digits), EXACT_DIGITS))


class _Workbook:
    """One workbook, written front to back."""

    def __init__(self, path: str, names: list[str]) -> None:
        files, place = _file_system(path)
        self.stream = files.open_output_stream(place)
        self.package = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1)
        for part, content in _FIXED_PARTS.items():
            self.package.writestr(part, content)
        self.sheet = self.package.open(_SHEET, "w")
        self.letters = [_column_letters(i) for i in range(len(names))]
        self.rows, self.bytes = 0, 0
        self._write(f'<worksheet xmlns="{_MAIN}"><sheetData>')
        self.append([pa.array([name], pa.large_string()) for name in names], [False] * len(names))

    def _write(self, xml: str) -> None:
        content = xml.encode()
        self.bytes += len(content)
        self.sheet.write(content)

    def append(self, columns: list[pa.Array], numeric: list[bool]) -> None:
        row = pa.array(np.arange(self.rows + 1, self.rows + 1 + len(columns[0]))).cast(pa.large_string())
        cells = []
        for letter, values, number in zip(self.letters, columns, numeric):
            at = _join(f'<c r="{letter}', row)
            cell = _join(at, '" t="inlineStr"><is><t xml:space="preserve">', _escaped(values), "</t></is></c>")
            if number:
                cell = pc.if_else(_plain_numbers(values), _join(at, '"><v>', values, "</v></c>"), cell)
            cells.append(pc.fill_null(cell, ""))
        self._write("".join(_join('<row r="', row, '">', *cells, "</row>").to_pylist()))
        self.rows += len(row)

    def close(self) -> None:
        self._write("</sheetData></worksheet>")
        self.sheet.close()
        self.package.close()
        self.stream.close()


def export_excel(df: DataFrame, path: str, folder: str | None = None, sheet_rows: int = SHEET_ROWS) -> None:
    """Write ``df`` as .xlsx workbooks with one sheet 'Data' each: a header, then rows; fails if ``path`` exists.

    Numbers of up to 15 digits are numeric cells, everything else is text
    (timestamps in ISO-8601 with their offset), NULL is an empty cell. Every row is in exactly one
    workbook; a further one starts where a sheet has ``sheet_rows``, its header included. With ``folder``, that column names the
    folder below ``path`` that a row goes to, and isn't written itself. Without rows there is one workbook with a header,
    or none with ``folder``.
    ``path`` appears only once all workbooks are whole: if writing fails, as it
    does for a text of over 32,767 characters, nothing is left. Executors must reach ``path`` as a mounted folder or
    through a file system that Arrow supports.
    """
    written = [f for f in df.schema if f.name != folder]
    unsupported = [f.name for f in written if isinstance(f.dataType, (ArrayType, BinaryType, MapType, StructType, VariantType))]
    if unsupported:
        raise TypeError(f"a spreadsheet cell can't hold the values of {', '.join(unsupported)}")
    spark, names = df.sparkSession, [f.name for f in written]
    numeric = [isinstance(f.dataType, NumericType) for f in written]
    staging = f"{path.rstrip('/')}-writing-{uuid.uuid4().hex}"
    cells = [F.date_format(f.name, TIMESTAMP_FORMAT) if isinstance(f.dataType, TimestampType) else F.col(f.name).cast("string") for f in written]
    rows = df.select((F.lit("") if folder is None else F.col(folder)).alias("folder"), *(c.alias(f"c{i}") for i, c in enumerate(cells)))
    if folder is not None:
        rows = rows.hint("rebalance", "folder").sortWithinPartitions("folder")
    else:
        rows = rows.hint("rebalance")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, held, name = None, None, ""
        finished = []
        for batch in batches:
            folders = pc.run_end_encode(batch.column(0))
            start = 0
            for end, into in zip(folders.run_ends.to_pylist(), folders.values.to_pylist()):
                while start < end:
                    if book is None or held != into or book.rows >= sheet_rows or book.bytes >= SHEET_BYTES:
                        if book:
                            book.close()
                            finished.append((held, name))
                        held, name = into, f"data-{uuid.uuid4().hex}.xlsx"
                        book = _Workbook(f"{staging}/{name}", names)
                    part = batch.slice(start, min(end - start, sheet_rows - book.rows))
                    book.append([c.cast(pa.large_string()) for c in part.columns[1:]], numeric)
                    start += part.num_rows
        if book:
            book.close()
            finished.append((held, name))
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in finished], pa.string()) for i in (0, 1)], ["folder", "name"])

    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target, work = hadoop_path(path), hadoop_path(staging)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target):
        raise FileExistsError(f"{path} already exists")
    ready = hadoop_path(work, "ready")
    files.mkdirs(ready)
    try:
        books = [(r.folder, r.name) for r in rows.mapInArrow(write, "folder string, name string").collect()]
        if not books and folder is None:
            books = [("", "data.xlsx")]
            _Workbook(f"{staging}/data.xlsx", names).close()
        # Only what finished tasks report is taken: a lost or repeated task may leave workbooks behind.
        for into, name in books:
            place = hadoop_path(ready, into) if into else ready
            if not (files.mkdirs(place) and files.rename(hadoop_path(work, name), hadoop_path(place, name))):
                raise OSError(f"could not move {name} to {place}")
        if not files.rename(ready, target):
            raise OSError(f"could not move the finished workbooks to {path}")
    finally:
        files.delete(work, True)


def _read_sheet(path: str, letters: dict[str, int]) -> Iterator[list[str | None]]:
    """The rows of a workbook below its header, as texts."""
    files, place = _file_system(path)
    with files.open_input_file(place) as stream, zipfile.ZipFile(stream) as package, package.open(_SHEET) as sheet:
        rows = None
        header = True
        for event, element in ElementTree.iterparse(sheet, ("start", "end")):
            if event == "start" and element.tag == f"{{{_MAIN}}}sheetData":
                rows = element
            elif event == "end" and element.tag == f"{{{_MAIN}}}row":
                if not header:
                    values: list[str | None] = [None] * len(letters)
                    for cell in element:
                        text = "".join(cell.itertext())
                        values[letters[cell.get("r").rstrip("0123456789")]] = _FROM_CODE.sub(lambda m: chr(int(m[1], 16)), text) or None
                    yield values
                header = False
                rows.clear()


def read_excel_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all workbooks that ``export_excel`` wrote below ``path``, with the table's types; empty text comes back NULL."""
    letters = {_column_letters(i): i for i in range(len(schema))}
    names = [f"c{i}" for i in range(len(schema))]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[list[str | None]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in zip(*rows)], names)

        for batch in batches:
            for book in batch.column(0).to_pylist():
                rows = []
                for row in _read_sheet(book, letters):
                    rows.append(row)
                    if len(rows) == 4096:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    # Only the names of the workbooks are read here; tasks then stream their contents.
    books = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.xlsx").load(path).select("path")
    cells = books.mapInArrow(read, ", ".join(f"{n} string" for n in names))
    return cells.select(*(F.col(n).cast(f.dataType).alias(f.name) for n, f in zip(names, schema)))
