"""Jobs over a folder of corpus tables: ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each job takes (spark, tables_dir), runs one operator over a whole table and
returns its result as a compact table keyed by the row's own id.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm import (
    digest_index,
    held_out_gain,
    language,
    licenses,
    mixing,
    near_duplicates,
    ngram_model,
    packing,
    periodic_runs,
    prefix_trie,
    toxicity,
    vector_graph,
    warc,
)
from moodflow.sources.storage import work_dir
from moodflow.sources.tables import table_path

# Times that a document may be chosen to bring a scarce group of the mixture up to its share.
EPOCHS = 16

# A fifth of the documents is kept out of training; which one differs by job.
FOLDS = 5


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def fold() -> Column:
    """The document's fold, 0 to 4, from a checksum of its id (a null id is in fold 0)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS, F.lit(0))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model learnt from the labels and texts outside fold 0; their toxic share is the class prior."""
    known = labels.where((fold() != 0) & F.col("toxic").isNotNull())
    share = known.agg(F.avg("toxic")).first()[0]
    prior = min(max(share if share is not None else 0.1, 0.01), 0.9)
    return toxicity.fit_toxicity(docs.where(fold() != 0), known.where("toxic = 1"), prior)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, and whether it was held out of training."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, read(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id",
        (fold() == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by profiles learnt from the documents outside fold 0."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    profiles = language.fit_languages(docs.where(fold() != 0))
    return language.identify_language(docs.drop("lang"), profiles).select(
        "doc_id", (fold() == 0).alias("held_out"), F.col("language").alias("lang_pred"), F.col("likeness").alias("score")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    docs = read(spark, tables_dir, "documents")
    return near_duplicates.near_duplicate_groups(docs, threshold=Fraction(9, 10), words=3)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of every document under a model of those outside fold 1."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    scored = ngram_model.score_texts(docs, fold() != 1)
    return scored.select("doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def held_out_ngram_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, what context adds to the prediction of words in every seventh document, by all the others."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return held_out_gain.context_gain(docs, F.col("doc_id") % 7 == 0, "source")


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License statements in every document: where plain phrases stand, and the labels of all rules."""
    found = licenses.find_licenses(read(spark, tables_dir, "documents").select("doc_id", "text"))
    phrases = F.filter("licenses", lambda h: h.phrase)
    starts = F.transform(phrases, lambda h: h.start)

    def labels(hits: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(hits, lambda h: h.label))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda h: h.confidence)), F.lit(0.0)).alias("score"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archive files and read back: what its record says."""
    pages = read(spark, tables_dir, "pages").select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("none")).alias("record_id"),
        F.col("page_id").alias("order"),
        F.col("url").alias("target_uri"),
        F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"),
    )
    files = warc.write_archives(warc.with_revisits(pages))
    return warc.read_archives(files).where("last").select(
        F.expr("try_cast(record_id as bigint)").alias("page_id"),
        F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        F.expr("try_cast(refers_to as bigint)").alias("refers_to"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth one."""
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return vector_graph.search(vector_graph.build_graphs(vectors), vectors.where("vec_id % 100 = 0"), k=10)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences: the pieces, with a checksum of their token ids."""
    pieces = packing.pack(read(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )


def length_class() -> Column:
    """Short notes, articles and long texts: the top level of the mixture."""
    n = F.coalesce(F.length("text"), F.lit(0))
    return F.when(n < 1000, "note").when(n < 10_000, "article").otherwise("long")


def mixture(docs: DataFrame) -> DataFrame:
    """Documents selected so that classes, languages and sources weigh as the root of their sizes.

    The class that is most above its share is taken once, and the others repeat up to theirs.
    """
    levels = {"class": length_class(), "language": F.col("lang"), "origin": F.col("source")}
    return mixing.mix(docs, levels, weights=[F.sqrt("tokens")] * 3, budget=None, epochs=EPOCHS)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that the mixture selects, without their texts."""
    return mixture(read(spark, tables_dir, "documents")).drop("text")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays for its text: that with the largest id.

    The documents come to a new index in two batches, the upper half of the ids
    first, so what the index already holds is always the larger id.
    """
    digests = digest_index.text_digests(read(spark, tables_dir, "documents"))
    index = digest_index.open_index(spark, work_dir(spark, "digest_index"))
    middle = digests.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    upper = F.coalesce(F.col("doc_id") >= F.lit(middle), F.lit(False))
    for batch in (upper, ~upper):
        digest_index.add_digests(index, digests.where(batch))
    return digest_index.look_up(index, digests).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Per document: its runs, the one with the most periods, and checksums of all runs and of the text without repeats."""
    found = periodic_runs.collapse_runs(docs)

    def stronger(a: Column, b: Column) -> Column:
        """The run with more periods, compared without rounding; the earlier one if equal."""
        return F.when(a.isNull() | (b.length * a.period > a.length * b.period), b).otherwise(a)

    run = found.schema["runs"].dataType.elementType.simpleString()
    best = F.reduce("runs", F.lit(None).cast(run), stronger)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.select("*", best.alias("best")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def shared_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What conversations share: every node of their trie, with a checksum of those that end there."""
    trie = prefix_trie.build_trie(turns, conversations)
    digests = prefix_trie.member_digests(trie.ends).withColumnRenamed("node_conv_id", "conv_id")
    return trie.nodes.withColumnRenamed("saved_bytes", "saved_tokens").join(digests, ["conv_id", "depth"], "left").fillna(
        hashlib.sha256(b"").hexdigest(), ["ends_sha256"]
    )
