import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_each_stage_keeps_the_columns_and_takes_effect(spark, tmp_path, data_dir):
    """Small documents of the given tables, with rows added that each stage must act on."""
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    phrase = spark.read.parquet(f"{root}/benchmark.parquet").orderBy(F.desc(F.length("text"))).first()["text"]
    clean = " ".join(f"thand{i} onhe{i * 7 % 31} erth" for i in range(60))
    passage = "a passage of more than one hundred bytes that two otherwise different documents have in common, word by word"
    first, last = (" ".join(f"{w}{i * i}" for i in range(40)) for w in ("first", " last \ufffd"))
    added = [(9001, clean), (9002, clean + " end"), (9003, first + passage), (9004, passage + last),
             (9005, "quoted: " + phrase), (9006, None), (None, "a text without an id"),
             (None, "quoted without an id: " + phrase)]
    docs = docs.unionByName(spark.createDataFrame([(d, t, "en", "made up", len(t or "")) for d, t in added],
                                                  docs.schema))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    items = items.unionByName(spark.createDataFrame([(items.first()["item_id"], "thand")], items.select("item_id", "text").schema),
                              allowMissingColumns=True)  # one word, which many documents have
    items.write.parquet(f"{tmp_path}/benchmark.parquet")

    state, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, function in corpus_pipeline.STAGES[1:-1]:
        out = function(spark, state, str(tmp_path))
        assert out.columns == docs.columns
        path = f"{tmp_path}/{name}"
        out.write.parquet(path)
        state = spark.read.parquet(path)
        kept[name] = {r["doc_id"]: r for r in state.collect()}
    assert 9001 in kept["near_duplicates"] and 9002 not in kept["near_duplicates"]
    cut = kept["repeated_passages"]
    assert cut[9003]["text"] == first + passage and cut[9004]["text"] == last and cut[9004]["n_chars"] == len(last)
    assert 9005 in cut and 9005 not in kept["benchmark_text"]
    assert {None, 9001, 9003, 9004} <= set(kept["benchmark_text"])
    assert [r["text"] for r in state.where("doc_id is null").collect()] == ["a text without an id"]


def test_run_returns_packed_pieces(spark, data_dir):
    out = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    sizes = out.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n"), F.count("*")).first()
    assert 0 < sizes[0] <= 1024 and sizes[1] > 10
