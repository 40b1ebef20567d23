"""The stages in a row, and each stage on odd rows."""

from __future__ import annotations

import pytest

from corpus_pipeline import STAGES, run

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = "a plain sentence of quite different words that goes on for a while, so that one change matters little to it. "


def test_pipeline_keeps_good_documents_once(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] == sizes[4] > sizes[0] / 2
    packed = run(spark, small_dir)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.collect()}


@pytest.mark.parametrize("stage", range(len(STAGES)))
def test_stages_on_odd_rows(spark, small_dir, stage):
    rows = [(1, LONG * 3, "en", None, 5), (1, LONG * 3, "en", None, 5), (2, None, None, None, None), (3, "", "en", "s", 0),
            (None, LONG.upper() * 3, "en", "s", 1), (None, None, None, None, None), (7, LONG * 3 + " More.", "en", "s", 3)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as name", "'x' as kept")
    _, function = STAGES[stage]
    kept = function(spark, docs, small_dir)
    if stage < len(STAGES) - 1:
        assert kept.columns == docs.columns
    ids = sorted((r.doc_id for r in kept.collect()), key=str)
    if stage == 1:
        assert ids == [1, 3, 7]
    elif stage == 2:
        assert ids == [1, 1, 2, 3, None, None]
    elif stage == 3:
        assert len(ids) == len(rows)
    assert function(spark, spark.createDataFrame([], SCHEMA), small_dir).count() == 0
