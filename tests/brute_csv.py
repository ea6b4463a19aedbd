"""A plain-Python reading of uploaded case files, line by line, to check the Spark ingest against."""

from __future__ import annotations

import collections

COLUMNS = ["id", "kode_provinsi", "nama_provinsi", "kode_kabupaten_kota", "nama_kabupaten_kota", "kelompok_umur",
           "jenis_kelamin", "jumlah_kasus", "satuan", "tahun", "keterangan"]
INTEGER_LIMITS = {"id": 2 ** 63, "kode_provinsi": 2 ** 31, "kode_kabupaten_kota": 2 ** 31, "jumlah_kasus": 2 ** 31,
                  "tahun": 2 ** 31}


def fields_of(text: str):
    """Fields of a line, or None when a quote is unclosed or text follows a closing quote."""
    out, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                k = text.find('"', j)
                if k < 0:
                    return None
                buf.append(text[j:k])
                if k + 1 < n and text[k + 1] == '"':
                    buf.append('"')
                    j = k + 2
                    continue
                j = k + 1
                break
            if j < n and text[j] != ",":
                return None
            out.append("".join(buf))
            i = j
        else:
            k = text.find(",", i)
            k = n if k < 0 else k
            value = text[i:k]
            out.append(value if value != "" else None)
            i = k
        if i >= n:
            return out
        i += 1
        if i == n:
            out.append(None)
            return out


def ingest(rows):
    """(accepted, rejected) multisets from (file_name, line_no, line, received_at) rows."""
    first = {}
    for name, _, _, received in rows:
        first[name] = min(first.get(name, received), received)
    files = collections.defaultdict(dict)
    for name, number, line, received in rows:
        if received == first[name]:
            files[name][number] = line
    accepted, rejected = collections.Counter(), collections.Counter()
    for name, lines in files.items():
        header = None
        if 1 in lines:
            head = lines[1][:-1] if lines[1].endswith("\r") else lines[1]
            head = head[1:] if head.startswith("\ufeff") else head
            names = fields_of(head)
            if names is not None:
                names = [x.lower() if x is not None else None for x in names]
                if all(x in COLUMNS for x in names) and len(set(names)) == len(names):
                    header = names
        for number, line in lines.items():
            if number == 1:
                continue
            text = line[:-1] if line.endswith("\r") else line
            if text == "":
                continue
            if header is None:
                rejected[(name, number, "bad_header", text)] += 1
                continue
            values = fields_of(text)
            if values is None or len(values) != len(header):
                rejected[(name, number, "field_count", text)] += 1
                continue
            record, bad = dict(zip(header, values)), False
            for column, limit in INTEGER_LIMITS.items():
                value = record.get(column)
                if not value:  # an empty field, quoted or not
                    record[column] = None
                    continue
                digits = value[1:] if value.startswith("-") else value
                if not (digits.isascii() and digits.isdigit()) or not (-limit <= int(value) < limit):
                    bad = True
                else:
                    record[column] = int(value)
            if bad:
                rejected[(name, number, "bad_integer", text)] += 1
            else:
                accepted[(name, number, *[record.get(c) for c in COLUMNS])] += 1
    return accepted, rejected
