import os

import corpus_pipeline


def test_every_stage_keeps_its_contract(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).cache()
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        before = docs.count()
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept
