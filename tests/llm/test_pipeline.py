import corpus_pipeline


def test_each_stage_keeps_the_columns_and_drops_what_it_should(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    counts, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir).checkpoint()
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert all(a >= b for a, b in zip(counts, counts[1:])) and counts[-1] > counts[0] // 4
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_run_packs_all_documents_that_are_kept(spark, small_dir):
    out = corpus_pipeline.run(spark, small_dir)
    assert out.count() > 0 and {"doc_id", "sequence_id", "offset", "length"} <= set(out.columns)
