"""The pipeline's stages take effect and leave clean documents alone."""

import corpus_pipeline


def test_stages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    before = ids(docs)
    calm = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert calm.columns == docs.columns
    gone = before - ids(calm)
    assert sum(labels.get(i) == 0 for i in gone) <= 1 and sum(labels.get(i) == 1 for i in gone) >= 0.9 * sum(labels.values())
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "ids"] and 0 < out.count() < len(before - gone)
    assert out.where("size(ids) = 0 and length(text) > 0").count() == 0
