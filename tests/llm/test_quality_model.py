"""The quality model: held-out accuracy, and texts without words."""

from __future__ import annotations

import numpy as np

from txwait.llm.quality_model import fit_additive_model, score_quality, scored_documents, train_quality_model


def test_held_out_accuracy(spark, data_root):
    folder = str(data_root / "sf0.1")
    scored = scored_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = scored.join(labels, "doc_id").filter("held_out").collect()
    assert len(rows) > 1000
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.98
    good, bad = (np.array([r.score for r in rows if r.quality == q]) for q in (1, 0))
    assert (good[:, None] > bad[None, :]).mean() > 0.99


def test_finds_an_interaction():
    """Invented rows whose label is the exclusive or of two features: no feature tells anything alone."""
    rng = np.random.default_rng(3)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    model = fit_additive_model(x[:3000], y[:3000])
    assert (0, 1) in model.pairs
    assert ((model.scores(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.9


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5.0), (2, "", 5.0), (3, " \n", 5.0), (None, "some words", 5.0), (4, "x" * 100_000, 5.0), (4, "x" * 100_000, 5.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 0), (2, None), (3, 1), (3, 1), (None, 1)], "doc_id long, quality int")
    rows = score_quality(docs, train_quality_model(docs, labels)).collect()
    assert len(rows) == 6 and all(0 <= r.score <= 1 for r in rows)
    assert len({r.score for r in rows if r.doc_id in (1, 2, 3)}) == 1


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    model = train_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert score_quality(docs, model).count() == 0
    assert score_quality(spark.createDataFrame([(1, "a b")], docs.schema), model).first().score == 0.5
