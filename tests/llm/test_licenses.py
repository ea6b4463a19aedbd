"""License notices against plain Python that tries every signature at every word."""

import re

import pytest

from casetally.llm import jobs, licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Made-up notices: overlapping names, repeated phrases, marks between words, other scripts, cut-off ones.
TEXTS = [None, "", " .\n", "MIT License", "the mit-license, the MIT licence and (MIT) license", "mit license mit license mit license",
         "Licensed under the GNU Lesser General Public License v2.1 or later.", "SPDX-License-Identifier: Apache-2.0", "general public\tlicense é license",
         "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files",
         "three-clause BSD license; 2-clause BSD", "released CC BY-NC-SA 4.0 and cc by nc", "mit" * 3 + " license apache license apache", "Kartoffeln mit Soße " * 300,
         "redistribute it and/or modify it under the terms of the GNU General Public License", "under the apache license, version 2.0 " * 40]


def notices(text: str | None) -> tuple[int, list[tuple]]:
    words = WORD.findall((text or "").lower())
    found = []
    for i, word in enumerate(words):
        context = " ".join(words[i:i + licenses.WINDOW]) + " "
        key = licenses.GRANTING[0] if word in licenses.GRANTING else word
        for rule in licenses.signatures().get(key, []):
            if match := re.match(rule["pattern"], context):
                found.append((i, i + len(match[0].split()), rule["label"], rule["form"], rule["rank"]))
    covered = [any(o[4] < n[4] and o[0] <= n[0] and o[1] >= n[1] for o in found) for n in found]
    return len(words), sorted((*n, c) for n, c in zip(found, covered))


def test_notices_equal_those_of_plain_python(spark):
    docs = spark.createDataFrame([(i, text, 7) for i, text in enumerate([*TEXTS, TEXTS[4]])], "doc_id long, text string, words int")
    rows = licenses.scan_licenses(docs).orderBy("doc_id").collect()
    assert [(r.n_words, sorted(map(tuple, r.notices))) for r in rows] == [notices(t) for t in [*TEXTS, TEXTS[4]]]
    labels = [{n.label for n in r.notices if not n.covered} for r in rows]
    assert labels[6:12] == [{"lgpl"}, {"apache"}, {"gpl"}, {"mit"}, {"bsd-3-clause", "bsd-2-clause"}, {"cc-by-nc-sa", "cc-by-nc"}]


def test_every_signature_is_a_pattern_that_starts_with_its_word():
    table = licenses.signatures()
    assert sum(map(len, table.values())) > 300
    for word, rules in table.items():
        assert all(re.compile(r["pattern"]) for r in rules) and re.fullmatch(r"\w+", word)
        assert [r["rank"] for r in rules] == sorted(r["rank"] for r in rules)


@pytest.mark.parametrize("texts", [[], TEXTS])
def test_mentions_of_documents(spark, tmp_path, texts):
    spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string").write.parquet(f"{tmp_path}/documents.parquet")
    phrases = {"mit": "mit license".split(), "apache": "apache license".split(), "gpl": "general public license".split()}
    rows = {r.doc_id: r for r in jobs.licensed_documents(spark, str(tmp_path)).collect()}
    assert rows.keys() == set(range(len(texts)))
    for i, text in enumerate(texts):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = sorted((k, label) for label, phrase in phrases.items() for k in range(len(words)) if words[k:k + len(phrase)] == phrase)
        row, names = rows[i], sorted({label for _, label in found})
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(found), ",".join(names))
        assert (row.first_word, row.last_word) == ((found[0][0], found[-1][0]) if found else (None, None))
        assert set(names) <= set(row.labels.split(",")) or not names
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
