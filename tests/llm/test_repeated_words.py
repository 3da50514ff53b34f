import random
import re

import pytest

from tillcast.llm.repeated_words import remove_repeated_words

SCHEMA = "doc_id long, text string, source string, start int"


def expected(rows, length):
    """The same rule, word by word."""
    words = [(d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in rows]
    first = {}
    for doc, w in words:
        for i in range(len(w) - length + 1):
            key = tuple(w[i:i + length])
            if doc is not None:
                first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, w in words:
        gone = set()
        for i in range(len(w) - length + 1):
            if doc is not None and first[tuple(w[i:i + length])] < doc:
                gone.update(range(i, i + length))
        out.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=repr)


def judged(spark, rows, length):
    docs = spark.createDataFrame([(d, t, "s", 1) for d, t in rows], SCHEMA).repartition(4)
    return sorted(map(tuple, remove_repeated_words(docs, length).collect()), key=repr)


@pytest.mark.parametrize("length", [2, 5, 13])
def test_matches_the_word_by_word_rule(spark, length):
    rng = random.Random(length)
    passages = [" ".join(rng.choices("abcdef", k=rng.randint(3, 40))) for _ in range(12)]
    rows = []
    for doc in range(60):
        parts = rng.choices(passages, k=rng.randint(0, 4)) + [" ".join(rng.choices("uvwxyzé", k=9))]
        rng.shuffle(parts)
        rows.append((doc, rng.choice([" ", "\n", " \t\x0b"]).join(parts)))
    assert judged(spark, rows, length) == expected(rows, length)


def test_odd_rows(spark):
    long = " ".join(f"w{i % 977}" for i in range(300_000))
    same = "one two three four five six"
    rows = [(3, same), (3, same), (4, None), (5, ""), (6, "  \n "), (None, same), (7, "x " + same),
            (8, long), (9, "a b one"), (2, "six")]
    assert judged(spark, rows, 4) == expected(rows, 4)


def test_empty_table(spark):
    assert judged(spark, [], 13) == []
