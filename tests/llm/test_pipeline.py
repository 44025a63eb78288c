import os

import corpus_pipeline
from wherewise.llm import jobs


def test_stages_drop_what_they_find(spark, documents, scratch_dir):
    words = lambda k: " ".join(f"w{(i * 7 + k * 131) % 997}" for i in range(200))
    passage = " ".join(f"item{i}" for i in range(15))
    rows = [(k, words(k)) for k in range(12)]
    rows += [(20, words(0).upper()), (21, words(1) + " more"), (22, f"{words(50)} {passage}")]
    # Made-up insults mark the toxic texts.
    rows += [(100 + k, f"{words(60 + k)} " + "zwuff grobnik " * 4) for k in range(30)]
    docs = documents(rows)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 100)) for i, _ in rows], "doc_id long, toxic int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    left = [docs]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left.append(stage(spark, left[-1], scratch_dir))
        assert left[-1].columns == docs.columns
    ids = [sorted(r.doc_id for r in d.select("doc_id").collect()) for d in left]
    assert ids[1] == [*range(12), 20, 21, 22]
    assert ids[2] == [*range(1, 12), 20, 21, 22]
    assert ids[3] == [*range(1, 12), 20, 22]
    assert ids[4] == [*range(1, 12), 20]
    got = corpus_pipeline.run(spark, scratch_dir).collect()
    assert sorted(r.doc_id for r in got) == ids[4] and all(r.lossless for r in got)


def test_jobs_on_odd_tables(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    n = jobs.table(spark, source, "documents").count()
    for job in (jobs.near_duplicates, jobs.toxicity_scores, jobs.exact_duplicates, jobs.secrets, jobs.benchmark_leaks,
                jobs.piece_tokens, jobs.license_labels, jobs.personal_data):
        assert job(spark, source).count() == n, job.__name__
    assert jobs.page_texts(spark, source).count() == jobs.table(spark, source, "pages").count()
