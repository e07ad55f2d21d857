"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from keelson.llm.quality import score_quality
from keelson.sources.tables import read_table


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = read_table(spark, folder, "documents").withColumn("_id", F.lit(1)).withColumn("score", F.lit("x"))
    labels = {r.doc_id: r for r in read_table(spark, folder, "labels").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, out = docs.count(), stage(spark, docs, folder)
        assert out.columns == docs.columns
        docs = out.cache()
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        if name == "quality classifier":
            assert sum(r.quality == 1 for i, r in labels.items() if i not in ids) <= 0.01 * len(labels)
        if name == "MinHash near-dedup":
            assert len(ids) <= before
            unique = ids
        if name == "mixing sources to target weights":
            assert ids == unique
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert encoded.where("not restored").isEmpty() and encoded.count() == docs.count()


def test_empty_documents_pass_through(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_repeated_and_missing_ids_are_judged_row_by_row(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = read_table(spark, folder, "documents")
    scored = score_quality(docs, read_table(spark, folder, "labels"), keep=["text"]).orderBy("score").collect()
    bad, good = scored[0].text, scored[-1].text
    same = spark.createDataFrame([(None, bad), (None, good), (-1, bad), (-1, good)], "doc_id long, text string")
    left = corpus_pipeline.quality_classifier(spark, docs.select("doc_id", "text").unionByName(same), folder)
    assert [r.text for r in left.where("doc_id is null or doc_id = -1").collect()] == [good, good]

    copy = "rain fell over old stone roofs and nobody in town slept well"
    rows = [(5, copy, "a")] * 3 + [(None, copy, "a")] * 3 + [(4, copy, "a"), (5, "another text of five words", "a")]
    repeated = spark.createDataFrame(rows, "doc_id long, text string, source string")
    unique = corpus_pipeline.near_duplicate_removal(spark, repeated, folder)
    assert sorted(r.doc_id for r in unique.collect()) == [4, 5]
    assert corpus_pipeline.source_mixing(spark, repeated, folder).count() == len(rows)
