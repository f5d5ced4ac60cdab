"""Held-out accuracy of the language and quality models, and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from astrolabe.llm import language_id, quality_classifier
from astrolabe.llm.language_id import fit_languages, predict_languages
from astrolabe.llm.quality_classifier import fit_quality, score_quality


def test_languages_of_unseen_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang")
    found = language_id.identified_documents(spark, small)
    assert found.count() == docs.count()
    right = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right >= 0.97


def test_quality_of_unseen_documents(spark, small):
    labels = spark.read.parquet(f"{small}/labels.parquet")
    scored = quality_classifier.scored_documents(spark, small).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in scored) >= 0.9 * len(scored)


def test_texts_without_letters_have_no_language(odd_docs, no_docs):
    model = fit_languages(odd_docs)
    found = {r.doc_id: (r.lang_pred, r.score) for r in predict_languages(odd_docs, model).collect()}
    assert {doc for doc, (lang, _) in found.items() if lang == "und"} == {20, 21, 22, 40}
    assert all(0 <= score <= 1 for _, score in found.values())
    nothing = fit_languages(no_docs)
    assert {r.lang_pred for r in predict_languages(odd_docs, nothing).collect()} == {"und"}


def test_odd_texts_get_a_quality_score(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(5, 1), (40, 0), (20, 1), (None, 1), (9, None)], "doc_id long, quality int")
    for model in (fit_quality(odd_docs, labels), fit_quality(no_docs, labels)):
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in score_quality(odd_docs, model).collect())
