"""The whole pipeline on a table of given documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_pack_everything(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() > 0.5 * docs.count()
