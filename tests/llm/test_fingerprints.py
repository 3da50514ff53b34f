import random

import numpy as np
import pytest

from tillcast.llm.fingerprints import edited_fingerprints, fingerprint_documents, lexicon

SCHEMA = "doc_id long, text string, block string, n long"


def frame(spark, rows):
    return spark.createDataFrame([(d, t, "x", 0) for d, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(2000)]
    return [(7 * i, " ".join(rng.choices(vocabulary, k=rng.randint(30, 300)))) for i in range(300)]


def test_edit_and_neighbour_follow_the_ids(spark, corpus):
    rows = corpus + [(5001, None), (5002, ""), (5003, "é" * 7), (None, "last words")]
    out = {r["doc_id"]: r for r in edited_fingerprints(frame(spark, rows), 0.001, 0.5, blocks=5).collect()}
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0]), reverse=True)
    assert len(out) == len(rows)
    for (doc, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        k = len(text) // 3
        assert out[doc]["n_chars"] == len(text)
        assert out[doc]["edited"] == text[:len(text) - k] + after[:k]


def test_an_edited_text_stays_closer_than_its_neighbour(spark, corpus):
    out = edited_fingerprints(frame(spark, corpus), 0.001, 0.5, blocks=3).collect()
    near, far = (np.array([r[k] for r in out]) for k in ("near_edited", "near_next"))
    assert (near > far).mean() > 0.97
    assert near.mean() > 0.35 and far.mean() < 0.1
    assert near.min() >= 0 and near.max() <= 1


def test_equal_texts_and_only_they_agree(spark, corpus):
    rows = corpus + [(9000 + i, t) for i, (_, t) in enumerate(corpus[:50])] + [(1, "Tiny one."), (2, "tiny two")]
    out = {r["doc_id"]: r["fingerprint"] for r in fingerprint_documents(frame(spark, rows)).collect()}
    assert all(out[9000 + i] == out[d] for i, (d, _) in enumerate(corpus[:50]))
    assert len(set(out.values())) == len(corpus) + 2


def test_lexicon_keeps_the_band(spark):
    rows = [(i, "all " + ("half " if i % 2 else "") + f"only{i} half" * (i % 2)) for i in range(20)]
    assert len(lexicon(frame(spark, rows), 0.3, 0.7)) == 1
    assert len(lexicon(frame(spark, rows), 0.3, 1.0)) == 2


def test_odd_tables(spark):
    assert edited_fingerprints(frame(spark, [])).collect() == []
    assert len(edited_fingerprints(frame(spark, [(1, "alone here"), (1, "alone here"), (1, None)])).collect()) == 3
    (row,) = edited_fingerprints(frame(spark, [(1, "abcdef")])).collect()
    assert row["edited"] == "abcdab" and row["near_next"] == 1.0
