import random
import re
from collections import Counter

import numpy as np
import pytest

from tillcast.llm.components import components
from tillcast.llm.near_duplicates import VALUES, bag_minhash, near_duplicate_classes


def shingles(text):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return Counter(tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))) if w else Counter()


def similarity(a, b):
    return (a & b).total() / max((a | b).total(), 1)


def expected(rows, least=0.8):
    """Classes from a comparison of all pairs."""
    bags = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if bags[i] and group[i] != group[j] and similarity(bags[i], bags[j]) >= least:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {}
    for (doc, _), g in zip(rows, group):
        if doc is not None:
            first[g] = min(first.get(g, doc), doc)
    return sorted(((doc, first.get(g)) for (doc, _), g in zip(rows, group)), key=repr)


def classes(spark, rows, **options):
    docs = spark.createDataFrame([(d, t, 1, 2) for d, t in rows],
                                 "doc_id long, text string, content long, band int").repartition(4)
    return sorted(map(tuple, near_duplicate_classes(docs, **options).collect()), key=repr)


@pytest.mark.parametrize("a, b", [
    ({1: 1, 2: 1, 3: 1}, {1: 1, 2: 1, 4: 1}), ({1: 5, 2: 1}, {1: 3, 2: 1}), ({1: 100, 2: 7}, {1: 60, 2: 20}),
    ({i: 1 + i % 3 for i in range(90)}, {i: 1 + i % 4 for i in range(100)})])
def test_signatures_agree_as_often_as_bags_overlap(a, b):
    trials, equal = 60, 0
    for t in range(trials):
        bags = [np.array([(side << 44) + k * 1_000_003 + t * 7_919 for k in sorted(bag)], np.uint64)
                for side, bag in enumerate((a, b))]
        count = np.array([bag[k] for bag in (a, b) for k in sorted(bag)])
        found = bag_minhash(np.concatenate(bags), count, 2)
        assert np.isfinite(found).all()
        equal += (found[0] == found[1]).sum()
    exact = similarity(Counter(a), Counter(b))
    assert abs(equal / (trials * VALUES) - exact) < 5 * (0.25 / (trials * VALUES)) ** 0.5 + 0.01


def edited(rng, text, share):
    return " ".join(rng.choice("pqrstu") * 3 if rng.random() < share else w for w in text.split())


def test_matches_a_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    rows = []
    for family in range(12):
        base = " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(rng.randint(8, 200)))
        rows += [(len(rows) + i, edited(rng, base, rng.choice([0, 0, 0.005, 0.02, 0.05]))) for i in range(14)]
    rows += [(1000 + i, " ".join(rng.choices("abc", k=rng.randint(1, 12)))) for i in range(60)]
    assert classes(spark, rows) == expected(rows)


def test_odd_rows(spark):
    long = " ".join(f"w{i * i % 9973}" for i in range(100_000))
    rows = [(5, "One two, three."), (2, "one two three"), (7, None), (8, ""), (9, "..."), (None, "one two three"),
            (None, "nobody else says this"), (3, "other words here"), (3, "one TWO three"), (3, "other words here"),
            (11, long), (12, long + " end"), (13, "the " * 5000), (14, "the " * 4100), (15, "the " * 300)]
    assert classes(spark, rows) == expected(rows)
    assert classes(spark, []) == []


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(200, 230)] + [(5, 5), (205, 1)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 1 for i in [1, *range(200, 230)]}
