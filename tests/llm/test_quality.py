import zlib

import numpy as np
from pyspark.sql import functions as F

from diaryfuse.llm import jobs, quality


def test_held_out_documents_are_told_apart(spark, data_root):
    table = f"{data_root}/sf0.1"
    scored = jobs.score_quality(spark, table)
    assert scored.count() == spark.read.parquet(f"{table}/documents.parquet").count()
    rows = scored.join(spark.read.parquet(f"{table}/labels.parquet"), "doc_id").where("held_out").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in rows)
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert (good[:, None] > bad).mean() > 0.99
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.98


def test_texts_without_words_get_a_score(spark, docs_of):
    model = quality.fit(np.array([quality.features(t) for t in ("a b c.", "x y z.", "% % %", "$ $ $")]), np.array([1, 1, 0, 0], bool))
    docs = docs_of([(1, None), (2, ""), (3, "a b c."), (4, "% $ %")])
    scores = {r.doc_id: r.score for r in docs.select("doc_id", quality.scorer(model)("text").alias("score")).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[1] == scores[2]
    assert scores[3] > scores[4]


def test_without_both_labels_all_is_accepted(spark, docs_of):
    docs = docs_of([(1, "a"), (2, "b")])
    for rows in ([], [(1, 1), (2, 1), (None, 0), (2, None)]):
        model = quality.train(docs, spark.createDataFrame(rows, "doc_id long, quality int"))
        assert docs.where(quality.scorer(model)("text") >= quality.ACCEPTED).count() == 2


def test_every_labelled_document_counts(spark):
    """Of 20,100 made-up texts only the last two, in the order of a hash of their id, are labelled bad."""
    ids = [r.id for r in spark.range(20_100).orderBy(F.xxhash64("id")).collect()]
    bad = f"id IN ({ids[-1]}, {ids[-2]})"
    docs = spark.range(20_100).selectExpr("id AS doc_id", f"if({bad}, '% $ %', 'a b c.') AS text")
    labels = spark.range(20_100).selectExpr("id AS doc_id", f"if({bad}, 0, 1) AS quality")
    model = quality.train(docs, labels)
    good, worse = model.score(np.array([quality.features("a b c."), quality.features("% $ %")]))
    assert good >= quality.ACCEPTED > worse


def test_fit_is_the_best_over_all_pairs():
    """The slope of the loss over all pairs, listed one by one, is zero at the fitted weights."""
    draw = np.random.default_rng(1)
    rows, ridge = draw.normal(size=(300, 3)), 1e-3
    good = rows @ [1, -2, 0.5] + draw.normal(size=300) > 0
    model = quality.fit(rows, good, ridge)
    expanded = model._expanded(rows)
    ahead = (expanded[good][:, None] - expanded[~good]).reshape(-1, 6)
    slope = ahead.T @ (1 / (1 + np.exp(ahead @ model.weights))) / len(ahead) - ridge * model.weights
    assert np.abs(slope).max() < 1e-3
