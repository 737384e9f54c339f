"""The corpus pipeline from end to end, and each stage on odd rows."""

import pytest

import corpus_pipeline
from cardseg.llm.quality import document_quality, fit_quality, held_out, score_quality

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG, score STRING"


def test_stages_run_on_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, spark.createDataFrame(stage(spark, kept, sf0001).collect(), docs.schema)
        assert kept.columns == docs.columns
        assert kept.join(before, docs.columns, "left_anti").count() == 0
        if name != "mixing":
            assert 0.5 * before.count() < kept.count() <= before.count()
    result = corpus_pipeline.run(spark, sf0001).collect()
    assert sorted(r["doc_id"] for r in result) == sorted(r["doc_id"] for r in kept.collect())


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows(spark, sf0001, name, stage):
    rows = [
        (1, "the same words here today", None, None, None, "x"),
        (1, "the same words here today", None, None, None, "x"),
        (None, "no id at all", "en", "a", 3, None),
        (2, None, "en", "a", None, None),
        (3, "", "en", "b", 0, None),
        (4, "long text " * 100_000, "en", "b", 0, None),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = stage(spark, docs, sf0001)
    assert name == "token_files" or out.columns == docs.columns
    assert out.count() >= 1 and stage(spark, docs.limit(0), sf0001).count() == 0


def test_quality_is_learnt_for_unseen_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = document_quality(spark, data_dir)
    unseen = scored.where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert len(unseen) > 80 and sum(r["predicted"] == r["quality"] for r in unseen) >= 0.95 * len(unseen)
    assert scored.where("score < 0 OR score > 1").count() == 0


def test_quality_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id LONG, text STRING")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id LONG, quality INT")
    model = fit_quality(docs, labels.where(~held_out(labels["doc_id"])))
    assert [r["score"] for r in score_quality(docs, model).collect()] == [0.5, 0.5]
