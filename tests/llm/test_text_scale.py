"""What text operators move between tasks. All texts are made up for the tests."""

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from delaycast.llm import repeated_passages
from delaycast.llm.batches import BATCH_SETTING, SLICE_BYTES


def test_texts_without_repeated_passages_stay_in_place(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    texts = [f"first {passage}", f"second {passage}", "a short text", None, "unlike all others " + " ".join(map(str, range(200)))]
    out = repeated_passages.remove_repeated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    kept = {r["doc_id"]: bytes(r["kept"]).decode() for r in out.collect()}
    assert kept == {0: "first", 1: "second", 2: texts[2], 3: "", 4: texts[4]}
    plan = out._jdf.queryExecution().optimizedPlan()
    while plan.children().size() == 1:
        plan = plan.children().apply(0)
    assert plan.nodeName() == "Union"
    assert "Join" not in plan.children().apply(1).toString()


def test_pipeline_stages_get_texts_in_small_batches(spark, tmp_path, monkeypatch):
    texts = spark.range(0, 2000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 2000).alias("text"))
    texts.write.parquet(str(tmp_path / "documents.parquet"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    before = spark.conf.get(BATCH_SETTING)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", lambda _, docs, __: docs.mapInArrow(sizes, "size long"))])
    found = [r["size"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sum(found) > 2000 * 10_000 and max(found) < 2 * SLICE_BYTES
    assert spark.conf.get(BATCH_SETTING) == before
