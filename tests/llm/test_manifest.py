"""The manifest and its proofs against a tree built in plain Python."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from casetally.llm import manifest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def grow(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the digests to the left and right of its way, from the leaf up."""
    ways, nodes, members = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for node in run:
                for leaf in members[node]:
                    ways[leaf].append(("".join(nodes[i] for i in run if i < node), "".join(nodes[i] for i in run if i > node)))
        members = [[leaf for node in run for leaf in members[node]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0] if nodes else "", ways


def expected(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for key, source, leaf, received in rows:
        groups[source].append((key is not None, key or 0, leaf, received, key))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {source: grow([r[2] for r in sorted(groups[source])]) for source in order}
    root, above = grow([trees[source][0] for source in order])
    out = []
    for k, source in enumerate(order):
        for (_, _, leaf, received, key), way in zip(sorted(groups[source]), trees[source][1]):
            folded = received
            for left, right in way + above[k]:
                folded = digest(left + folded + right)
            out.append((key, leaf, trees[source][0], root, digest("".join(map("".join, way + above[k]))), folded, folded == root))
    return out


def check(spark, rows):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, leaf string, received string, tree string, rank int")
    found = manifest.verify_rows(table.repartition(5)).collect()
    by_text = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, found), key=by_text) == sorted(expected(rows), key=by_text)


def test_groups_of_many_sizes(spark):
    sizes = {"lone": 1, "two": 2, "full": 16, "over": 17, "é": 256, "z": 257, "": 40, None: 300}
    rows = [(i, source, digest(f"{source} {i}"), digest(f"{source} {i}" + "!" * (i % 7 == 0))) for source, n in sizes.items() for i in range(n)]
    check(spark, rows)


@pytest.mark.parametrize("n", [0, 1, 40])
def test_repeated_rows_and_null_keys(spark, n):
    check(spark, [(None if i % 3 else 5, "a", digest("same"), digest("same")) for i in range(n)])


def test_many_groups(spark):
    check(spark, [(i, f"s{i % 300}", digest(str(i)), digest(str(i))) for i in range(700)])


def test_digest_of_a_row(spark):
    row = spark.createDataFrame([(5, None, "ä b", "")], "a long, b string, c string, d string")
    assert row.select(manifest.row_digest(*map(F.col, "abcd"))).first()[0] == digest("1:5-4:ä b0:")
