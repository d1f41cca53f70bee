"""The whole corpus pipeline, stage by stage."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_drop_what_they_should(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    counts, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, odd_dir), name)
        counts.append(docs.count())
        assert docs.columns == columns or name == "packing"
    start, safe, lines, single, passages, pieces = counts
    assert start > safe == lines > single == passages > 0 and pieces >= passages
    assert {r.doc_id for r in docs.select("doc_id").distinct().collect()}


def test_tables_without_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_dir)
        assert docs.count() == 0
