"""Jobs over a folder of text tables, one Parquet file or folder for each table."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    decontamination, embeddings, language_model, lexical_search, main_text, mixing, pii, quality, secret_scan,
    sharding, simhash, toxicity,
)
from marketlens.llm.labelled import in_fold
from marketlens.plans.warehouse import checkpoint_folder

#: A document counts as of the predicted class from this score on.
DECISION = 0.7
SHARDS = 16


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _decided(score: Column) -> Column:
    return (score >= DECISION).cast("int")


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out for evaluation."""
    documents, held_out = _table(spark, root, "documents"), in_fold(F.col("doc_id"), 4, 2)
    model = quality.fit_quality(documents, _table(spark, root, "labels"), ~held_out)
    return (documents.select("doc_id", held_out.alias("held_out"),
                             quality.quality_score(spark, model, F.col("text")).alias("score"))
            .withColumn("predicted", _decided(F.col("score"))))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in a mix that evens out the sizes of sources."""
    mixed = mixing.mix_sources(_table(spark, root, "documents").select("doc_id", "source"))
    return mixed.select("document.doc_id", "source", "phase", "block", "slot", "position")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out for evaluation."""
    documents, held_out = _table(spark, root, "documents"), in_fold(F.col("doc_id"), 3, 1)
    model = toxicity.fit_toxicity(documents, _table(spark, root, "labels"), ~held_out)
    return (documents.select("doc_id", held_out.alias("held_out"),
                             toxicity.toxicity_score(spark, model, F.col("text")).alias("score"))
            .withColumn("predicted", _decided(F.col("score"))))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-likelihood of every document under a model trained on all of them."""
    documents = _table(spark, root, "documents")
    counts = language_model.word_counts(documents)
    vocabulary = language_model.build_vocabulary(counts)
    encoded = language_model.encode_documents(documents, vocabulary)
    network = language_model.fit_network(encoded)
    return language_model.score_documents(encoded, network, vocabulary, counts).withColumn(
        "per_token", F.try_divide("log_likelihood", "n_tokens"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how much of it consists of benchmark passages, and of which items."""
    found = decontamination.benchmark_overlap(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    found = simhash.duplicate_groups(_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    documents = _table(spark, root, "documents")
    ratios = secret_scan.fit_ratios(secret_scan.labelled_strings(documents))
    found = secret_scan.find_secrets(documents, ratios)
    kinds = [p[0] for p in secret_scan.PATTERNS]

    def by_start(spans: Column) -> Column:
        order = F.array(*map(F.lit, [*kinds, secret_scan.RANDOM]))
        placed = F.array_sort(F.transform(spans, lambda s: F.struct(
            s["start"], F.array_position(order, s["kind"]), s["end"], s["kind"])))
        return _digest(placed)

    return found.select("doc_id", *(_count(F.col("known"), k).alias(f"n_{k}") for k in kinds),
                        F.sha2(by_start(F.col("known")), 256).alias("base_sha256"),
                        by_start(F.concat("known", "random")).alias("spans"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, root, "pages")
    return (pages.select("page_id", "url", main_text.extracted_text(spark, F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's number of near-duplicates and its group."""
    return embeddings.duplicate_vectors(_table(spark, root, "embeddings"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = _table(spark, root, "documents").select(
        "doc_id", pii.personal_data(spark, F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["pattern"])
    counts = [_count(base, k).alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(_digest(base), 256).alias("base_sha256"),
                        _digest(F.col("found")).alias("spans"))


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return lexical_search.rank_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in the shuffled shards, with its size and checksum as written there."""
    folder = f"{checkpoint_folder(spark)}/shards-{uuid.uuid4().hex}"
    written = sharding.write_shards(_table(spark, root, "documents"), folder, SHARDS)
    doc_id, text = F.col("document.doc_id"), F.coalesce("document.text", F.lit(""))
    return written.select(
        doc_id, (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", sharding.shard_of(doc_id, SHARDS + 1).alias("grown_shard"))
