"""Every stage of the corpus pipeline on made-up documents with odd rows and clashing columns."""

from __future__ import annotations

import corpus_pipeline
from meteoflow.session import scratch_path
from tests.llm.made_up import SCHEMA, documents

CLASHING = "score long, row string, keep boolean"


def test_stages(spark):
    folder = scratch_path(spark, "pipeline_test")
    docs = spark.createDataFrame([(*r, 1, "x", None) for r in documents()], f"{SCHEMA}, {CLASHING}")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] >= sizes[2] > sizes[3] == sizes[4] > 0
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_no_documents(spark):
    folder = scratch_path(spark, "empty_pipeline_test")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
