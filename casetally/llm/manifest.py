"""A Merkle manifest of a dataset: one root digest that any row can be checked against.

Rows are hashed to leaves. Per group of rows (such as a source), runs of 16 digests are hashed to the next level until
one is left, and the groups' digests are hashed to the root in the same way. The tree is kept as content-addressed
records: a digest and what it is the digest of, its children's digests in order. To prove rows, requests descend from
the root by the digits of their rank. Requests that take the same way travel as one row until they part, and collect
the records that they pass. Read backwards, these lead from the leaf to the root.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetally.llm.batches import fresh_table

#: Children of a node, and the characters of a digest in hex.
FANOUT, DIGEST = 16, 64


def row_digest(*fields: Column) -> Column:
    """SHA-256 (hex) over all fields, each as its UTF-8 length, a colon and its text; ``-`` for null."""
    def part(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)), 256)


def ranked(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """Add ``rank`` (from 0 in ``order``) within each ``tree``, never null, and ``nodes``, the tree's number of rows.

    Rows are sorted by range, so that a tree may fill many tasks; what each range holds of a tree gives the offsets.
    """
    ranges = fresh_table(rows.repartitionByRange(tree, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    whole = Window.partitionBy(tree)
    held = ranges.groupBy(tree, "_range").agg(F.count(F.lit(1)).alias("_held"))
    offsets = held.select(tree, "_range", F.sum("_held").over(whole).alias("nodes"),
                          (F.sum("_held").over(whole.orderBy("_range")) - F.col("_held")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range", tree).orderBy(*order))
    return ranges.withColumn("_place", place).join(offsets, ["_range", tree]).withColumn(
        "rank", F.col("_before") + F.col("_place") - 1).drop("_range", "_place", "_before")


def grow_trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash ``leaves`` (tree, rank, nodes, digest) upwards: records (digest, children) and roots (tree, digest, height)."""
    spark, height = leaves.sparkSession, 0
    level = leaves.select("tree", "rank", "nodes", "digest")
    records = spark.createDataFrame([], "digest string, children string")
    roots = level.where("nodes = 1").select("tree", "digest", F.lit(0).alias("height"))
    while not (level := level.where("nodes > 1")).isEmpty():
        height += 1
        runs = level.groupBy("tree", F.floor(F.col("rank") / FANOUT).alias("rank"), F.ceil(F.col("nodes") / FANOUT).alias("nodes"))
        in_order = F.array_sort(F.collect_list(F.struct("rank", "digest")))
        level = fresh_table(runs.agg(F.array_join(F.transform(in_order, lambda child: child["digest"]), "").alias("children"))
                            .withColumn("digest", F.sha2("children", 256)), "level")
        records = records.unionByName(level.select("digest", "children"))
        roots = roots.unionByName(level.where("nodes = 1").select("tree", "digest", F.lit(height).alias("height")))
    return records, roots


@dataclass
class Manifest:
    """The tree over a table: ``records`` (digest, children), ``roots`` of the groups, and the whole table's ``root``.

    ``groups`` has each group's ``tree``, ``digest``, ``height`` and ``rank`` among the groups, and ``root`` one row
    with ``digest`` and ``height``; both are empty for an empty table.
    """

    records: DataFrame
    groups: DataFrame
    root: DataFrame

    def _descend(self, at: DataFrame) -> DataFrame:
        """Go one level down from ``at`` (digest, low, path): its children, each with its place added to the digits."""
        deeper = at.join(self.records, "digest")
        places = F.sequence(F.lit(0), (F.length("children") / DIGEST).cast("int") - 1)
        return deeper.withColumn("_place", F.explode(places)).withColumns({
            "path": F.array_append("path", F.struct("children", F.col("_place").alias("place"))),
            "digest": F.substring("children", F.col("_place") * DIGEST + 1, F.lit(DIGEST)),
            "low": F.col("low") * FANOUT + F.col("_place"), "height": F.col("height") - 1}).drop("children", "_place")

    def prove(self, requests: DataFrame) -> DataFrame:
        """Add ``group_digest``, ``root`` and ``path`` to ``requests``, which name leaves by ``tree`` and ``rank``.

        ``path`` leads from the leaf to the root: each step has a node's ``children`` and the ``place`` among them
        that the way takes. Requests join where their last digit selects the leaf, so a path is copied once a run.
        """
        spark = requests.sparkSession
        start = F.array().cast("array<struct<children:string,place:int>>")
        way = self.root.select("digest", "height", F.lit(0).cast("long").alias("low"), start.alias("path"), F.col("digest").alias("root"))
        for _ in range((self.root.agg(F.max("height")).first()[0] or 0)):
            way = self._descend(way)
        way = fresh_table(way.select(F.col("low").alias("rank"), "path", "root").join(self.groups, "rank").select(
            "tree", "digest", "height", F.lit(0).cast("long").alias("low"), "path", "root", F.col("digest").alias("group_digest")), "way")
        # A group's way waits at its root until the level is reached where its tree begins.
        for height in range(way.agg(F.max("height")).first()[0] or 0, 1, -1):
            way = fresh_table(self._descend(way.where(F.col("height") == height)).unionByName(way.where(F.col("height") < height)), "way")
        runs = way.join(self.records, "digest", "left").select(
            "tree", F.col("low").alias("_run"), "height", "path", "root", "group_digest", "children")
        place = F.pmod("rank", F.lit(FANOUT)).cast("int")
        # A lone row is its group's root: no record of the group lies above it.
        last = F.when(F.col("height") == 0, F.col("path")).otherwise(F.array_append("path", F.struct("children", place.alias("place"))))
        return requests.withColumn("_run", F.floor(F.col("rank") / FANOUT)).join(runs, ["tree", "_run"]).withColumn(
            "path", F.reverse(last)).drop("_run", "height", "children")


def build_manifest(leaves: DataFrame) -> Manifest:
    """The manifest of ``leaves`` (tree, rank, nodes, digest), as ``ranked`` numbers them; groups follow each other by ``tree``."""
    records, groups = grow_trees(leaves)
    groups = fresh_table(ranked(groups.withColumn("_all", F.lit("")), "_all", ["tree"]), "groups")
    above, root = grow_trees(groups.select(F.col("_all").alias("tree"), "rank", "nodes", "digest"))
    return Manifest(fresh_table(records.unionByName(above).dropDuplicates(["digest"]), "records"), groups.drop("_all", "nodes"), root.drop("tree"))


def siblings(path: Column) -> Column:
    """The digests beside the way, level by level from the leaf up and from left to right, as one text."""
    beside = F.transform(path, lambda step: F.concat(F.substring(step["children"], F.lit(1), step["place"] * DIGEST),
                                                     F.substring(step["children"], (step["place"] + 1) * DIGEST + 1, F.lit(FANOUT * DIGEST))))
    return F.array_join(beside, "")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the digests beside its way."""
    def up(digest: Column, step: Column) -> Column:
        before = F.substring(step["children"], F.lit(1), step["place"] * DIGEST)
        after = F.substring(step["children"], (step["place"] + 1) * DIGEST + 1, F.lit(FANOUT * DIGEST))
        return F.sha2(F.concat(before, digest, after), 256)

    return F.aggregate(path, leaf, up)


def verify_rows(rows: DataFrame, group: str = "source", key: str = "doc_id") -> DataFrame:
    """Build the manifest of ``rows`` and check a received copy of each row against it.

    ``leaf`` is the row's digest and ``received`` that of its copy. Rows with an equal key follow each other by digest; a null
    group or key comes first. Returns ``key``, ``leaf``, ``subroot`` (its group's digest), ``root``, ``proof_sha256`` (of the
    digests beside its way), ``folded_root`` (what the copy leads to) and ``verified``. An empty table gives no row.
    """
    # A null group sorts before the empty one.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    # Written first, as sorting by range reads its input twice, and the texts behind the digests are much larger.
    hashed = fresh_table(rows.select(tree.alias("tree"), F.col(key).alias("_key"), F.col("leaf").alias("digest"), "received"), "hashed")
    leaves = fresh_table(ranked(hashed, "tree", ["_key", "digest", "received"]), "leaves")
    proved = build_manifest(leaves).prove(leaves.select("tree", "rank", "_key", F.col("digest").alias("leaf"), "received"))
    return proved.select(F.col("_key").alias(key), "leaf", F.col("group_digest").alias("subroot"), "root",
                         F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"), fold(F.col("received"), F.col("path")).alias("folded_root")
                         ).withColumn("verified", F.col("folded_root") == F.col("root"))
