"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, "made up", len(text or "")) for i, text, lang in rows], SCHEMA)


def test_unlabelled_documents_keep_their_text(spark):
    docs = documents(spark, [(1, "plain words", None), (2, "né à Âge", None), (3, "数据", None), (4, "12 !?", None), (5, "", None), (6, None, None)])
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text, r.lang) for r in kept.collect()} == {(1, "plain words", None), (2, "né à Âge", None), (3, "数据", None)}


def test_rows_loaded_twice_stay_once(spark):
    rows = [(1, "first text of its own", "en"), (2, "second text, quite another", "en"), (3, "first text of its own", "en")]
    docs = documents(spark, [*rows, *rows, (2, "same id but different words", "en")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [
        (1, "first text of its own"), (2, "same id but different words"), (2, "second text, quite another")]
