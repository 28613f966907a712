"""Languages of held-out documents, and texts without a language."""

from __future__ import annotations

from moodflow.llm.jobs import document_languages
from moodflow.llm.language import fit_languages, identify_language


def test_held_out_documents(spark, medium_tables):
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet").select("doc_id", "lang")
    got = document_languages(spark, medium_tables).where("held_out").join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.95 * len(got)
    assert all(0 <= r.score <= 1 for r in got)


def test_texts_without_letters(spark):
    texts = [None, "", "12 + 3 \n", "der die das und", "the and of", "x", "б"]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, language string")
    known = spark.createDataFrame([("der die das und", "de"), ("the and of", "en"), ("no label", None), (None, "fr")], "text string, lang string")
    profiles = fit_languages(known)
    got = [r.language for r in identify_language(docs, profiles).collect()]
    assert got[:5] == ["und", "und", "und", "de", "en"] and set(got[5:]) <= {"de", "en"}
    assert {r.language for r in identify_language(docs, {}).collect()} == {"und"}
    assert identify_language(docs.limit(0), profiles).collect() == []
