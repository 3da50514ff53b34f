import os
import zlib

import numpy as np
import pytest

from tillcast.llm.packing import pack, plan_sequences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def model():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(PATH)


def ids_of(model, text):
    return model.encode(text or "", add_special_tokens=False).ids + [0]


@pytest.mark.parametrize("histogram", [{1: 1}, {7: 3}, {900: 5, 200: 5, 3: 40}, {i: i for i in range(1, 64)}])
def test_plan_places_every_id_once_and_fills_sequences(histogram):
    width = 1024 if max(histogram) > 64 else 64
    ids, used = {}, {}
    for length, a, b, skip, part, first, offset in plan_sequences(histogram, width, 0.0):
        for k in range(b - a + 1):
            ids.setdefault((length, a + k), []).append((skip, part))
            used.setdefault(first + k, []).append((offset, part))
    assert {length: sum(1 for x in ids if x[0] == length) for length in histogram} == histogram
    for (length, _), parts in ids.items():
        assert _gapless(parts) == length
    ends = [_gapless(parts) for parts in used.values()]
    assert max(ends) <= width and len(ends) == -(-sum(ends) // width)


def _gapless(parts):
    end = 0
    for start, n in sorted(parts):
        assert start == end
        end += n
    return end


def test_pack_round_trip_with_odd_rows(spark, model):
    long = "word and other words, " * 900
    rows = [(1, "short text", "x"), (2, None, "x"), (3, "", None), (4, long, "x"), (4, long, "x"),
            (None, "no id here", "x"), (5, "tie one two", "x"), (6, "tie one two", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    out = pack(docs, PATH, width=64).collect()
    texts = {r[0]: r[1] for r in rows}
    by_doc, by_sequence = {}, {}
    for r in out:
        assert len(r["ids"]) == 4 * r["length"] and r["length"] > 0
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert set(by_doc) == set(texts)
    for doc, parts in by_doc.items():
        want = ids_of(model, texts[doc])
        assert sum(r["length"] for r in parts) == len(want) * (2 if doc == 4 else 1)
        for r in parts:
            assert r["doc_tokens"] == len(want)
            exact = np.array(want[r["start"]:r["start"] + r["length"]], dtype="<u4").tobytes()
            assert zlib.crc32(bytes(r["ids"])) == zlib.crc32(exact)
    assert all(_gapless(parts) <= 64 for parts in by_sequence.values())


def test_pack_of_an_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
