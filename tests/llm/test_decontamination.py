import random
import re

import pytest

from tillcast.llm.decontamination import find_benchmark_text


def split(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(docs, items, length=10):
    out = []
    for doc, text in docs:
        w, hits, found = split(text), set(), set()
        for item, phrase in items:
            p = split(phrase)
            n = min(length, len(p))
            windows = {tuple(p[i:i + n]) for i in range(len(p) - n + 1)} if p and item is not None else set()
            for i in range(len(w) - n + 1) if windows else ():
                if tuple(w[i:i + n]) in windows:
                    hits.update(range(i, i + n))
                    found.add(item)
        out.append((doc, len(w), sorted(hits), sorted(found)))
    return sorted(out, key=repr)


def searched(spark, docs, items, **options):
    d = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, item_id string").repartition(3)
    b = spark.createDataFrame([(*r, "x") for r in items], "item_id long, text string, doc_id string")
    rows = find_benchmark_text(d, b, **options).collect()
    return rows, sorted(((r["doc_id"], r["n_words"], r["hits"], r["items"]) for r in rows), key=repr)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(3)
    word = lambda: rng.choice(["The", "of", "a", "Über", "x1", "naïve", "tree", "River", "stone", "42"])
    items = [(i, " ".join(word() for _ in range(rng.choice([1, 2, 9, 10, 11, 30])))) for i in range(12, 40)]
    docs = []
    for i in range(80):
        parts = [" ".join(word() for _ in range(rng.randint(0, 30)))]
        if i % 3 == 0:
            p = rng.choice(items)[1].split()
            parts.append("; ".join(p[rng.randint(0, 3):]).upper())
        docs.append((i, " - ".join(parts)))
    return docs, items


def test_matches_a_search_of_every_text(spark, tables):
    assert searched(spark, *tables)[1] == expected(*tables)


def test_blocks_of_items_change_nothing(spark, tables):
    assert searched(spark, *tables, block_bytes=700)[1] == expected(*tables)


def test_odd_rows(spark):
    phrase = "one two three four five six seven eight nine ten eleven"
    docs = [(1, phrase), (1, phrase), (None, phrase + " end"), (2, None), (3, ""), (4, "..."),
            (5, "ten eleven"), (6, "one two three four five"), (7, "six seven eight nine ten eleven"),
            (8, "filler " * 250_000 + phrase)]
    items = [(10, phrase), (10, phrase), (9, phrase), (None, phrase), (11, None), (12, "!!"), (13, "eleven")]
    assert searched(spark, docs, items)[1] == expected(docs, items)
    assert searched(spark, docs, [])[1] == expected(docs, [])
    assert searched(spark, [], items)[1] == []


def test_scattered_words_count_as_near(spark):
    item = [(1, "alpha beta gamma delta epsilon zeta eta theta iota kappa")]
    near = "gamma said beta while alpha delta kappa iota theta epsilon eta zeta"
    docs = [(1, near), (2, item[0][1]), (3, "alpha " + "filler " * 40 + near.replace("alpha", ""))]
    rows = {r["doc_id"]: r for r in searched(spark, docs, item, reach=12)[0]}
    assert rows[1]["near"] == [1] and rows[1]["items"] == []
    assert rows[2]["near"] == [] and rows[2]["items"] == [1]
