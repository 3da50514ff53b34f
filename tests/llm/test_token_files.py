import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tillcast.llm.token_files import read_token_files, token_checksums, write_token_files
from tillcast.llm.tokens import TextEncoder
from tillcast.session import new_run_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = [
    "", " ", "a  b", "a\n\nb c", " a b ", "a \n b", "\n\n a", "don't  stop, it's", "a\r\nb c\nd", "x\n",
    "e\n\tf g", "日本 語 x", "p q\n ", "naïve café 12 34!? ...", "it's we'll\nit's", "a b  c",
    "x  y  z", "a <|endoftext|> b.", "<|endoftext|>", "– dash « quote » “x”", None, "a　 b", "à b à",
    "12,5 (x) 'tis 'S's", "\x1c a\x1fb c"]


@pytest.fixture(scope="module")
def model():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(PATH)


def ids_of(model, text, end):
    return [*model.encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("remember", [4, 600_000])
def test_batches_have_the_ids_of_each_whole_text(model, remember):
    encode = TextEncoder(PATH, remember)
    for texts in (ODD_TEXTS, ODD_TEXTS[::-1], [""], [None], []):
        ids, bounds = encode(pa.array(["skipped words", *texts], pa.string())[1:], 7)
        got = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
        assert got == [ids_of(model, t, 7) for t in texts]


def test_files_give_back_all_ids_in_order(spark, model):
    long = "many words and, other words; " * 3000
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(900, long, "x"), (-5, "first", None), (901, "last", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4)
    path = new_run_dir(spark, "test")
    write_token_files(docs, PATH, path, end=2, block=500)
    got = sorted(read_token_files(spark, path).collect())
    start = 0
    for r, (doc, text, _) in zip(got, sorted(rows), strict=True):
        want = ids_of(model, text, 2)
        assert (r["doc_id"], r["start"], r["n_tokens"]) == (doc, start, len(want))
        assert np.frombuffer(r["ids"], "<u4").tolist() == want
        start += len(want)
    one, = read_token_files(spark, path, doc_id=900).collect()
    assert one == next(r for r in got if r["doc_id"] == 900)
    assert read_token_files(spark, path, doc_id=12345).collect() == []


def test_rows_without_or_with_equal_ids_stay(spark, model):
    rows = [(None, "no id"), (3, "same"), (3, "same"), (3, "other"), (None, None)]
    path = new_run_dir(spark, "test")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), PATH, path, end=2)
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == [3, 3, 3, None, None]
    assert sum(r["n_tokens"] for r in got) == sum(len(ids_of(model, t, 2)) for _, t in rows)
    assert [r["start"] for r in got] == np.cumsum([0, *(r["n_tokens"] for r in got)]).tolist()[:-1]


def test_an_empty_table(spark):
    path = new_run_dir(spark, "test")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), PATH, path, end=2)
    assert read_token_files(spark, path).collect() == []


def test_frames_of_another_dictionary_are_refused(spark):
    path, other = new_run_dir(spark, "test"), new_run_dir(spark, "test")
    for p, text in ((path, "one text"), (other, "quite another text")):
        write_token_files(spark.createDataFrame([(1, text)], "doc_id long, text string"), PATH, p, end=2)
    mixed = new_run_dir(spark, "test")
    for table, source in (("blocks", path), ("parts", path), ("dictionary", other)):
        spark.read.parquet(f"{source}/{table}").write.parquet(f"{mixed}/{table}")
    with pytest.raises(Exception, match="another dictionary"):
        read_token_files(spark, mixed).collect()


def test_checksums_of_stored_documents(spark, sf_small, model):
    texts = dict(spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect())
    start, got = 0, sorted(token_checksums(spark, sf_small).collect())
    for r, doc in zip(got, sorted(texts), strict=True):
        want = np.array(ids_of(model, texts[doc], 2), "<u4")
        assert tuple(r) == (doc, start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)
