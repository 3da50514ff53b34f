import hashlib
from itertools import batched

import pytest
from pyspark.sql import functions as F

from tillcast.llm.manifest import build_manifest, folded, path_digest, prove, row_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Top of a tree, and the siblings of each leaf from the leaf up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = list(batched(nodes, 8))
        for path, k in zip(paths, at):
            run = runs[k // 8]
            path.extend(run[:k % 8] + run[k % 8 + 1:])
        at = [k // 8 for k in at]
        nodes = [sha(*run) for run in runs]
    return nodes[0], paths


def expected(rows):
    """(key, digest, subroot, root, digest of the path) of rows (group, key, digest), by brute force."""
    groups = {}
    for group, key, digest in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, digest))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = [tree([x[2] for x in sorted(groups[g])]) for g in names]
    root, above = tree([t for t, _ in tops])
    return [(key if known else None, digest, top, root, sha(*path, *up))
                  for g, (top, paths), up in zip(names, tops, above)
                  for (known, key, digest), path in zip(sorted(groups[g]), paths)], root


CASES = {
    "one row": [("en", 1, "a")],
    "one group": [("en", i * 7 % 100, str(i)) for i in range(100)],
    "heights from 0 to 4": [(g, i, f"{g}{i}") for g, n in
                            [(None, 1), ("", 9), ("é", 8), ("zz", 65), ("z", 520), ("Z", 2)] for i in range(n)],
    "more groups than fit a run": [(f"g{i % 11}", i, str(i)) for i in range(90)],
    "repeated and null keys": [("en", 5, "same")] * 20 + [("en", None, "x"), ("en", None, "x"), ("de", 5, "same")],
}


@pytest.mark.parametrize("name", CASES)
def test_proofs_lead_from_every_leaf_to_the_root(spark, name):
    rows = [(g, k, sha(d)) for g, k, d in CASES[name]]
    made = build_manifest(spark.createDataFrame(rows, "tree string, rank long, digest string").repartition(3),
                          "tree", "rank", "digest")
    found = prove(made).select("carried.rank", "digest", "subroot", "root", path_digest(), folded("digest")).collect()
    want, root = expected(rows)
    key = lambda r: (r[0] is not None, r[0] or 0, *r[1:])
    assert sorted((tuple(r[:5]) for r in found), key=key) == sorted(want, key=key)
    assert {r[5] for r in found} == {root}


def test_only_requested_leaves_are_proved_and_changes_show(spark):
    rows = [("en" if i % 3 else "de", i, sha(str(i)), sha("changed" if i == 40 else str(i))) for i in range(200)]
    made = build_manifest(spark.createDataFrame(rows, "g string, k long, d string, received string"),
                          "g", "k", "d", "received")
    wanted = made.leaves.where(F.col("carried.k").isin(3, 40, 41))
    found = prove(made, wanted).select("carried.k", (folded("carried.received") == F.col("root")).alias("whole"))
    assert sorted(map(tuple, found.collect())) == [(3, True), (40, False), (41, True)]


def test_an_empty_table_has_no_root(spark):
    made = build_manifest(spark.createDataFrame([], "g string, k long, d string"), "g", "k", "d")
    assert made.root.collect() == [] and prove(made).collect() == []


def test_digest_tells_nulls_empty_texts_and_borders_apart(spark):
    rows = [("ab", "c", 1), ("a", "bc", 1), (None, "", -3), ("", None, None), ("é", "-", 10)]
    found = spark.createDataFrame(rows, "a string, b string, c int").select(row_digest("a", "b", "c")).collect()
    want = [sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r)) for r in rows]
    assert [r[0] for r in found] == want and len(set(want)) == 5
