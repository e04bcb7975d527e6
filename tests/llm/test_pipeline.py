"""The whole pipeline: every stage's decisions take effect."""

import corpus_pipeline


def test_stages_keep_columns_and_narrow_the_corpus(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir).cache()
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and left < ids, name
        ids = left


def test_odd_and_empty_documents(spark, data_root):
    data_dir = f"{data_root}/odd"
    assert corpus_pipeline.run(spark, data_dir).count() > 0
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data_dir)
        assert docs.count() == 0
