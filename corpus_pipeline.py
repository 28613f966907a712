"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those
that it keeps, in the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodflow.llm import jobs, language, near_duplicates, packing, toxicity
from moodflow.llm.stored import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half, by a model learnt from the labels table."""
    model = jobs.toxicity_model(docs, jobs.read(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where("toxicity < 0.5").select(*COLUMNS)


def drop_without_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written in some language: those without text or without any letter go."""
    profiles = language.fit_languages(docs)
    return language.identify_language(docs, profiles).where(f"language != '{language.UNKNOWN}'").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that share four fifths of their five-word runs."""
    return near_duplicates.without_near_duplicates(docs).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents selected to target weights by length class, language and source."""
    return jobs.mixture(docs).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents in training sequences, with their token ids."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_without_language),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each stage's result stored before the next reads it."""
    docs = jobs.read(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
