"""Every order of the document filters against applying them one after another."""

import re
from collections import defaultdict
from itertools import permutations

from casetally.llm import filter_audit, jobs

LONG = " ".join(f"w{i}" for i in range(120))
#: Made-up rows: nulls, copies, a repeated row, an id with two texts, symbols, capitals, one text that fails everything.
DOCS = [(1, "en", LONG), (2, "en", LONG), (2, "en", LONG), (3, None, LONG), (4, "", "A A A #"), (5, "en", "A A A #"), (6, "de", None), (7, "de", ""),
        (8, "de", "x " * 150), (9, "de", LONG.upper()), (9, "en", "ß" * 9 + "A"), (None, "en", LONG), (10, "en", LONG + " &"), (11, "en", "A b\x1cc " * 60)]
LABELS = [(1, 1, 0), (2, 1, 1), (2, 1, 1), (4, None, 1), (9, 0, 0), (10, 1, None), (77, 1, 1), (None, 1, 1)]


def failures(docs):
    firsts = {}
    for doc, _, text in docs:
        if doc is not None:
            firsts[text or ""] = min(doc, firsts.get(text or "", doc))
    for doc, lang, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), doc is not None and doc > firsts[text]]
        yield doc, lang or "", {f for f, failed in zip("ABCDE", fails) if failed}


def brute_force(docs, labels):
    good, toxic = ({label[0] for label in labels if label[k] == 1 and label[0] is not None} for k in (1, 2))
    parts, steps, shapley = defaultdict(list), {}, defaultdict(int)
    for doc, part, failed in failures(docs):
        parts[part].append((doc, failed))
    for part, rows in parts.items():
        for order in permutations("ABCDE"):
            left, gone = rows, []
            for step, f in enumerate(order, 1):
                out = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                shapley[part, f] += len(out)
                steps[part, "".join(order), step] = (len(left), len(out), sum(f in r[1] for r in gone), sum(r[1] == {f} for r in rows),
                                                     sum(r[0] in good for r in out), sum(r[0] in toxic for r in out))
                gone = gone + out
    return {key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in steps.items()}


def found(rows):
    return {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley) for r in rows}


def test_orders_equal_filtering_in_turn(spark):
    docs = spark.createDataFrame([(*d, "x", 0) for d in DOCS], "doc_id long, lang string, text string, part string, failed int").repartition(3)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    assert found(filter_audit.audit_filters(docs, labels).collect()) == brute_force(DOCS, LABELS)
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
    assert filter_audit.audit_filters(docs, labels.limit(0)).where("good_lost > 0").count() == 0


def test_orders_of_the_smallest_tables(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang", "text").collect()]
    labels = [tuple(r) for r in spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality", "toxic").collect()]
    assert found(jobs.filter_orders(spark, root).collect()) == brute_force(docs, labels)
