"""Held-out accuracy of what is learned from the corpus, and odd rows."""

from pyspark.sql import functions as F

from larder.llm.language import document_languages, identify_languages, learn_languages
from larder.llm.quality import document_quality, score_documents


def test_languages_of_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, sf001).join(truth, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_quality_of_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/labels.parquet")
    found = document_quality(spark, sf001).join(truth, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.93


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, None, "en"), (3, "", None), (4, "12 34 !", "de"), (5, "der Hund und die Katze", "de"), (5, "der Hund und die Katze", "de"), (None, "é", "fr")]
    docs = spark.createDataFrame([(*r, 7.0) for r in rows], "doc_id bigint, text string, lang string, score double")
    found = identify_languages(docs, learn_languages(docs)).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in found if r.doc_id) == [(1, "en"), (2, "und"), (3, "und"), (4, "und"), (5, "de"), (5, "de")]
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in identify_languages(docs, learn_languages(docs.limit(0))).collect()} == {"und"}
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id bigint, quality int")
    scored = score_documents(docs.withColumn("statistics", F.lit("mine")), labels, F.lit(True))
    assert scored.columns == ["doc_id", "text", "lang", "statistics", "score", "predicted"] and scored.count() == len(rows)
    assert scored.where("statistics = 'mine'").count() == len(rows)
    assert all(0 <= r.score <= 1 for r in scored.collect())
