import corpus_pipeline
from diaryfuse.llm.tables import read


def test_stages_filter_and_keep_the_columns(spark, data_root):
    table = f"{data_root}/sf0.01"
    docs = read(spark, table, "documents")
    kept = {docs.count()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, table).cache()
        assert docs.dtypes == before.dtypes, name
        kept.add(docs.count())
    assert len(kept) == 4  # removing lines drops no document, the other three do
    assert corpus_pipeline.STAGES[-1][1](spark, docs, table).select("doc_id").distinct().count() == docs.count()


def test_one_near_duplicate_stays_where_ids_are_missing_or_repeated(spark, docs_of):
    a, b, c, d, e = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcde")
    rows = [(1, a), (1, a), (None, a), (None, b), (None, b), (2, c), (2, d), (4, c), (4, e)]
    kept = corpus_pipeline.keep_one_near_duplicate(spark, docs_of(rows), "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(a, 1), (b, None), (c, 2), (d, 2), (e, 4)]


def test_run(spark, data_root):
    assert corpus_pipeline.run(spark, f"{data_root}/sf0.001").count() > 0
