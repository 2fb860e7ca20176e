import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, sf_small):
    sharded = corpus_pipeline.run(spark, sf_small)
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    assert sharded.columns == [*docs.columns, "shard"]
    assert 0.3 < sharded.select("doc_id").distinct().count() / docs.count() <= 1


def test_stages_take_odd_rows(spark, sf_small, docs, no_docs):
    for rows in (docs, no_docs):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, rows, sf_small).columns == docs.columns, name
            stage(spark, rows, sf_small).count()
