"""Content-addressed manifest of a dataset: who holds a row and its proof can check the row alone.

Every row is a leaf with a digest.  The leaves of a group form a tree of runs of ``FAN``
consecutive nodes; the tops of all groups form one more tree with a single root.  The
manifest stores, by digest, the children of every run.  A proof is found by descending
from the root along the digits of a leaf's rank, keeping the children passed by.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.staging import stage

BITS = 3
FAN = 1 << BITS
# The tree above all groups; groups themselves start with another character.
TOP = ""


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 over the values of a row: ``-`` for a null, else byte count, ``:`` and the value as text."""
    def field(c: Column | str) -> Column:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def ranked(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``rank`` (from 0) in its tree, by key and then digest, and the tree's ``last`` rank.

    The table is sorted in ranges over all tasks, so a tree of any size needs no task of its own.
    """
    order = [F.asc("tree"), F.asc("key"), F.asc("digest"), F.asc("row")]
    placed = stage(
        leaves.withColumn("row", F.monotonically_increasing_id())
        .repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
        .withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33)), "ranked")
    # One row for each part and tree in it.
    sizes = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree").orderBy("part").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first"))
                          .alias("shift"), (F.sum("n").over(whole) - 1).alias("last"))
    return placed.join(before, ["tree", "part"]).withColumn("rank", F.col("place") + F.col("shift")).drop(
        "place", "part", "shift")


@dataclass
class Manifest:
    """Digests of a dataset.

    ``leaves`` has tree, rank, digest and the carried columns of every row; ``runs[k]`` digest
    and children of all nodes of height k + 1; ``tops`` tree, rank, height and digest of the top
    of each group; ``root`` height and digest of the whole, in one row.
    """

    leaves: DataFrame
    runs: list[DataFrame]
    tops: DataFrame
    root: DataFrame


def _grow(leaves: DataFrame, runs: list[DataFrame]) -> DataFrame:
    """Build the trees over ranked leaves, adding their runs by height; returns tree, height, digest."""
    level = leaves.select("tree", "rank", "last", "digest")
    largest = level.agg(F.max("last")).first()[0]
    tops = level.where("last = 0").select("tree", F.lit(0).alias("height"), "digest")
    height = 0
    while largest is not None and largest >> height * BITS:
        children = F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"]
        level = stage(level.where(F.shiftright("last", height * BITS) > 0)
                      .groupBy("tree", F.shiftright("rank", BITS).alias("rank"))
                      .agg(F.first("last").alias("last"), children.alias("children"))
                      .withColumn("digest", F.sha2(F.concat_ws("", "children"), 256)), "runs")
        found = level.select("digest", "children")
        runs[height:height + 1] = [found.unionByName(runs[height]) if height < len(runs) else found]
        height += 1
        tops = tops.unionByName(level.where(F.shiftright("last", height * BITS) == 0)
                                .select("tree", F.lit(height).alias("height"), "digest"))
    return tops


def build_manifest(rows: DataFrame, group: str, key: str, digest: str, *carry: str) -> Manifest:
    """Manifest of all rows: their ``digest`` columns are the leaves, grouped and in order of ``key``.

    Groups are ordered by their text, bytewise, with the null group first.  Rows of equal key
    are ordered by digest and stay leaves of their own, null keys come first.  The key and the
    columns named by ``carry`` are kept beside each leaf, in ``carried``.  An empty table has no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))  # '-' sorts before '='
    found = stage(rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"),
                              F.struct(key, *carry).alias("carried")), "leaves")
    leaves = stage(ranked(found).drop("key"), "leaves")
    runs: list[DataFrame] = []
    tops = _grow(leaves, runs).select(F.lit(TOP).alias("tree"), F.col("tree").alias("key"), "digest", "height")
    tops = stage(ranked(tops), "tops")
    root = _grow(tops, runs).select("height", "digest")
    return Manifest(leaves, runs, tops.select(F.col("key").alias("tree"), "rank", "height", "digest"), root)


def prove(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """The path of each requested leaf: tree, rank, digest and carried with subroot, root and ``path``.

    ``requests`` are rows of ``manifest.leaves`` (all of them if not given).  ``path`` goes
    from the leaf up: for each run, the joined digests ``left`` and ``right`` of the node
    passed.  Requests that share a run descend to it together, so its record is read once.
    """
    requests = (manifest.leaves if requests is None else requests).select("tree", "rank", "carried")
    groups = manifest.tops.join(requests.select("tree").distinct(), "tree").select(
        F.lit(TOP).alias("tree"), "rank", F.struct(
            "tree", F.col("height").alias("height"), F.col("digest").alias("subroot")).alias("carried"))
    path = F.array().cast("array<struct<left: string, right: string>>").alias("path")
    start = manifest.root.select(F.lit(TOP).alias("tree"), "height", "digest", path, F.struct(
        F.col("digest").alias("root")).alias("tops"))
    heads = stage(_descend(manifest.runs, start, groups).select(
        "carried.tree", "carried.height", "digest", "path", F.struct("carried.subroot", "tops.root").alias("tops")), "heads")
    return _descend(manifest.runs, heads, requests).select(
        "tree", "rank", "digest", "carried", "tops.subroot", "tops.root", F.reverse("path").alias("path"))


def _descend(runs: list[DataFrame], tops: DataFrame, requests: DataFrame) -> DataFrame:
    """Follow the ranks of requests from the tops of their trees, one digit at a time.

    Each step opens a run by its digest, takes the child that the digit names, and adds the
    others to the path.
    """
    asked = [requests]
    for _ in runs:
        asked.append(asked[-1].select("tree", F.shiftright("rank", BITS).alias("rank")).distinct())
    at_top = [asked[k].join(tops.where(F.col("height") == k).drop("height"), "tree") for k in range(len(asked))]
    here = at_top[-1]
    for k in reversed(range(len(runs))):
        # Equal runs have equal records, so one of each is enough.
        records = runs[k].groupBy("digest").agg(F.first("children").alias("children"))
        opened = here.withColumnRenamed("rank", "parent").join(records, "digest").drop("digest")
        digit = (F.col("rank") % FAN + 1).cast("int")
        passed = F.struct(F.concat_ws("", F.slice("children", F.lit(1), digit - 1)).alias("left"),
                          F.concat_ws("", F.slice("children", digit + 1, F.lit(FAN))).alias("right"))
        here = (asked[k].withColumn("parent", F.shiftright("rank", BITS)).join(opened, ["tree", "parent"])
                .withColumns({"digest": F.element_at("children", digit), "path": F.concat("path", F.array(passed))})
                .drop("parent", "children").unionByName(at_top[k]))
    return here


def folded(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def path_digest(path: str = "path") -> Column:
    """SHA-256 over all digests of a path, from the leaf up."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda s: F.concat(s["left"], s["right"]))), 256)
