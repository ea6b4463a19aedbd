"""Parse uploaded raw CSV files (one table row per physical line) into typed case rows.

Each upload is a file of one district and year; a file name delivered more
than once counts once (its earliest delivery). Line 1 is the header, whose
names map to columns ignoring case, in any order and possibly with some
columns missing. Data lines are split into fields with JVM regular
expressions (no Python per line), checked against the header, and either
typed into case rows or set aside with a reason:

* ``bad_header``: the file's header names an unknown column or one twice (or the file has no header line);
* ``field_count``: the line has another number of fields than the header, or an unclosed quote;
* ``bad_integer``: an integer column holds anything but an optional minus and digits within its type.

All joins are on the file name; a very large file is split by adaptive
execution's skew handling instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns a case file may carry, with their types, in output order.
CASE_FILE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("id", "bigint"),
    ("kode_provinsi", "int"),
    ("nama_provinsi", "string"),
    ("kode_kabupaten_kota", "int"),
    ("nama_kabupaten_kota", "string"),
    ("kelompok_umur", "string"),
    ("jenis_kelamin", "string"),
    ("jumlah_kasus", "int"),
    ("satuan", "string"),
    ("tahun", "int"),
    ("keterangan", "string"),
)

# One field: a quoted value ("" inside stands for one quote), or unquoted text without commas.
# Possessive quantifiers keep the matcher linear and its stack flat on long values.
_QUOTED = '"(?:[^"]++|"")*+"'
_FIELD = f'(?:{_QUOTED}|[^,"][^,]*+|)'
# The end is \\z: $ would also match before a line terminator that ends the text.
_WELL_FORMED = f"^{_FIELD}(?:,{_FIELD})*+\\z"
_TOKEN = f',({_QUOTED}|[^,]*+)'
_INTEGER = "^-?[0-9]+\\z"


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def strip_line(line: Column, line_no: Column) -> Column:
    """Drop one trailing carriage return, and a leading U+FEFF on line 1."""
    no_cr = strip_cr(line)
    return F.when((line_no == 1) & no_cr.startswith("\ufeff"), no_cr.substr(F.lit(2), F.length(no_cr))).otherwise(no_cr)


def split_fields(line: Column) -> Column:
    """The line's fields as an array: quotes removed, "" as one quote, an empty unquoted field NULL.

    Lines without a double quote (nearly all) are split on commas directly;
    only lines holding a quote go through the quote-aware tokenizer.
    """
    def plain(token: Column) -> Column:
        return F.when(token == "", F.lit(None).cast("string")).otherwise(token)

    def value(token: Column) -> Column:
        quoted = token.startswith('"') & token.endswith('"') & (F.length(token) >= 2)
        inner = F.regexp_replace(F.substring(token, F.lit(2), F.length(token) - 2), '""', '"')
        return F.when(token == "", F.lit(None).cast("string")).when(quoted, inner).otherwise(token)

    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_TOKEN), 1)
    return F.when(line.contains('"'), F.transform(tokens, value)).otherwise(
        F.transform(F.split(line, ",", -1), plain))


def well_formed(line: Column) -> Column:
    """True when every field is either properly quoted or unquoted text not starting with a quote."""
    return ~line.contains('"') | line.rlike(_WELL_FORMED)


def headers(lines: DataFrame) -> DataFrame:
    """Per file name: its earliest delivery time, its header names lower-cased, and whether they are valid.

    The earliest delivery is found without the lines' text, and only lines
    numbered 1 are read for the header; a file without a line 1 has no header. The header is valid when it is well formed and names
    known columns, each once.
    """
    known = F.array(*[F.lit(name) for name, _ in CASE_FILE_COLUMNS])
    deliveries = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    first_lines = lines.filter(F.col("line_no") == 1).groupBy("file_name").agg(F.min_by("line", "received_at").alias("_first"))
    files = deliveries.join(first_lines, "file_name", "left")
    text = strip_line(F.col("_first"), F.lit(1))
    names = F.transform(split_fields(text), lambda n: F.lower(n))
    valid = (well_formed(text) & (F.size(F.array_distinct(names)) == F.size(names))
             & F.forall(names, lambda n: n.isNotNull() & F.array_contains(known, n)))
    return files.select("file_name", "received_at", names.alias("header"), valid.alias("header_ok"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line of every file's first delivery, parsed and classified.

    Columns: ``file_name, line_no, received_at, reason`` (NULL when accepted), ``line`` (the
    text of rejected lines), then the typed case columns. The typed columns
    are only meaningful for accepted lines; ``accepted_rows`` and
    ``rejected_lines`` select the two outputs.
    """
    lines = lines.select("file_name", "line_no", "line", "received_at")
    text = strip_cr(F.col("line"))
    data = lines.filter(F.col("line_no") > 1).select("file_name", "received_at", "line_no", text.alias("line"))
    # The inner join on (file name, earliest delivery time) keeps only each name's first delivery
    # and attaches its header in the same step.
    joined = data.filter(F.col("line") != "").join(headers(lines), ["file_name", "received_at"]).withColumn(
        "fields", split_fields(F.col("line")))
    fields = F.col("fields")
    shaped = F.col("header_ok") & well_formed(F.col("line")) & (F.size(fields) == F.size("header"))
    # Field by column name; only built for lines whose header is valid (names known, each once).
    by_name = F.when(shaped, F.map_from_arrays(F.col("header"), fields))
    parsed = joined.select("file_name", "line_no", "received_at", "line", F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
                           shaped.alias("shaped"), by_name.alias("by_name"))
    # Each column's text, then its typed value, as columns of their own: the integer check and the
    # output both read them instead of repeating the lookup and the cast.
    # An empty field is NULL in an integer column, quoted or not.
    value_of = lambda name, kind: F.col("by_name")[name] if kind == "string" else F.nullif(F.col("by_name")[name], F.lit(""))
    raw = parsed.select("file_name", "line_no", "received_at", "line", "header_ok", "shaped",
                        *[value_of(name, kind).alias(name) for name, kind in CASE_FILE_COLUMNS])
    integers = [name for name, kind in CASE_FILE_COLUMNS if kind != "string"]
    typed = raw.select("*", *[F.col(name).try_cast(kind).alias("_typed_" + name)
                             for name, kind in CASE_FILE_COLUMNS if kind != "string"])
    integers_ok = F.lit(True)
    for name in integers:
        integers_ok = integers_ok & (F.col(name).isNull() | (F.col(name).rlike(_INTEGER)
                                                             & F.col("_typed_" + name).isNotNull()))
    values = [(F.col("_typed_" + name) if kind != "string" else F.col(name)).alias(name)
              for name, kind in CASE_FILE_COLUMNS]
    reason = (F.when(~F.col("header_ok"), F.lit("bad_header"))
              .when(~F.coalesce(F.col("shaped"), F.lit(False)), F.lit("field_count"))
              .when(~integers_ok, F.lit("bad_integer")))
    classified = typed.select("file_name", "line_no", "received_at", reason.alias("reason"), "line", *values)
    return classified.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Typed case rows of the accepted lines."""
    return classified.filter(F.col("reason").isNull()).select(
        "file_name", "line_no", *[name for name, _ in CASE_FILE_COLUMNS])


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The quarantined lines with their reason."""
    return classified.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
