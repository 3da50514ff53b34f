import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.llm import suffix_dedup
from tillcast.llm.suffix_dedup import common_prefixes, remove_repeated_bytes, suffix_array


def bytes_of(text):
    return np.frombuffer(text, np.uint8)


@pytest.mark.parametrize("text", [
    b"", b"a", b"banana", b"aaaaaaaaaaaa" * 9, b"ab" * 300, bytes(50) + b"\x01" + bytes(50),
    bytes(random.Random(1).choices(b"abc", k=3000)), bytes(random.Random(2).choices(range(256), k=3000))])
def test_suffixes_are_sorted_with_their_common_prefixes(text):
    order = suffix_array(bytes_of(text))
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    shared = common_prefixes(bytes_of(text), order, 40)
    for k, (a, b) in enumerate(zip(order, order[1:]), 1):
        same = 0
        while same < 40 and text[a + same:a + same + 1] == text[b + same:b + same + 1] != b"":
            same += 1
        assert shared[k] == same


def expected(rows, length):
    """The same rule, string by string."""
    first = {}
    for doc, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - length + 1 if doc is not None else 0):
            key = raw[i:i + length]
            first[key] = min(first.get(key, (doc, i)), (doc, i))
    out = []
    for doc, text in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - length + 1 if doc is not None else 0):
            if first[raw[i:i + length]] < (doc, i):
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out.append((doc, len(raw), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[0]), kept))
    return sorted(out, key=repr)


def judged(spark, rows, length=100):
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows],
                                 "doc_id long, text string, start int, key string").repartition(4)
    found = remove_repeated_bytes(docs, length, ["key"]).collect()
    assert all(r["carried"]["key"] == "x" for r in found)
    return sorted(((*r[:4], bytes(r["kept"])) for r in found), key=repr)


@pytest.mark.parametrize("length", [5, 40, 100])
def test_matches_the_string_by_string_rule(spark, length):
    rng = random.Random(length)
    passages = ["".join(rng.choices("abcdeé \n", k=rng.randint(length // 2, 4 * length))) for _ in range(15)]
    rows = []
    for doc in range(50):
        parts = rng.choices(passages, k=rng.randint(0, 5)) + ["".join(rng.choices("uvwxyz", k=20))]
        rng.shuffle(parts)
        rows.append((doc, "".join(parts)))
    assert judged(spark, rows, length) == expected(rows, length)


def test_anchor_with_more_strings_than_a_shard_holds(spark):
    rng = random.Random(8)
    noise = lambda: "".join(rng.choices("abcd", k=3))
    line = "the same line stands in every one of these many documents"
    rows = [(i, noise() * 9 + noise() + line + noise() + "zz" * 20) for i in range(9000)]
    assert judged(spark, rows, 64) == expected(rows, 64)


@pytest.mark.parametrize("most", [0, 1 << 17])
def test_a_common_anchor_is_not_left_to_one_task(spark, monkeypatch, most):
    monkeypatch.setattr(suffix_dedup, "ANCHOR_BYTES", most, raising=False)
    search, sizes = suffix_dedup.search_shards, []

    def measured(strings, length):
        size = strings.groupBy("key").agg(F.sum(F.length("string")).alias("n")).agg(F.max("n"))
        sizes.append(size.first()[0] or 0)
        return search(strings, length)

    monkeypatch.setattr(suffix_dedup, "search_shards", measured)
    rng = random.Random(9)
    noise = lambda n: "".join(rng.choices("abcd", k=n))
    line = "the same line stands in every one of these many documents"
    passages = [noise(90) for _ in range(20)]
    rows = [(i, noise(30) + line + noise(30) + rng.choice(passages)) for i in range(3000)] + [(7, "no " * 50), (7, None)]
    assert judged(spark, rows, 64) == expected(rows, 64)
    assert max(sizes) <= most


def test_odd_rows(spark):
    text = "".join(random.Random(4).choices("abcdef", k=150))
    rows = [(3, text), (3, text), (4, None), (5, ""), (None, text), (6, text[20:]), (2, "x" * 500),
            (7, text[:99]), (8, "né" * 40_000), (3, "y" * 30 + text)]
    assert judged(spark, rows) == expected(rows, 100)
    assert judged(spark, []) == []


def test_no_character_is_left_in_part(spark):
    shared = "\u00e9" * 6
    rows = [(1, f"a{shared}"), (2, f"\ufffdb\u00a9{shared[1:]}"), (3, f"{shared}x\ufffd")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r["doc_id"]: bytes(r["kept"]).decode() for r in remove_repeated_bytes(docs, 11, whole_characters=True).collect()}
    assert out == {1: f"a{shared}", 2: "\ufffdb", 3: "x\ufffd"}
