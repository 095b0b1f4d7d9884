"""Queries that run the corpus operators with standard settings on the tables in a data directory.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``,
``quality``, ``toxic``) and ``benchmark`` (``item_id``, ``text``). Each query returns one row per
document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from cabstand.llm.columns import in_fold, text_or_empty
from cabstand.llm.decontamination import find_contamination
from cabstand.llm.language import fit_language_model
from cabstand.llm.mixing import plan_mix, cyclic_weights
from cabstand.llm.near_duplicates import find_near_duplicates
from cabstand.llm.odd_sketch import Similarity
from cabstand.llm.pii import fit_pii_model
from cabstand.llm.pii_candidates import PII_KINDS
from cabstand.llm.pii_examples import generate_synthetic_examples
from cabstand.llm.quality_classifier import fit_quality_model, text_metadata
from cabstand.llm.quality_rules import score_quality
from cabstand.llm.sharding import assign_shards, stored_size
from cabstand.llm.toxicity import fit_toxicity_model
from cabstand.sources.tables import read_table, read_tables

NUM_SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus a size and checksum for verifying written shards.

    ``law`` names the layout's guarantee: shards of nearly equal size in bytes. Changing the number
    of shards requires a full repack, so ``grown_shard`` is always null.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        stored_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(docs, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII ``spans``, with counts and a hash of those marked ``certain``."""
    docs = read_table(spark, data_dir, "documents")
    detections = fit_pii_model(generate_synthetic_examples(spark)).find(docs)
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return detections.select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(_format_spans_by_kind(certain_spans), 256).alias("base_sha256"),
        _format_spans_by_kind(col("spans")).alias("spans"),
    )


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and the result of the rule-based quality filter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
        "objections",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    prediction = fit_language_model(docs.filter(~held_out)).identify("text")
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        _format_spans(col("found.spans"), "lang").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of five folds from training."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    held_out = in_fold(0, 5)
    train_labels = labels.filter(~held_out).select(
        "doc_id", col("toxic").alias("label")
    )
    return _build_predictions(
        docs, held_out, fit_toxicity_model(docs, train_labels).score("text")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of three folds from training."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    held_out = in_fold(1, 3)
    train_labels = labels.filter(~held_out).select(
        "doc_id", col("quality").alias("label")
    )
    model = fit_quality_model(docs, train_labels, text_metadata())
    return _build_predictions(docs, held_out, model.score("text", text_metadata()))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a data mix the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)).report()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with benchmark items and a hash of the matched item IDs."""
    docs, benchmark = read_tables(spark, data_dir, "documents", "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        zeroifnull(array_max("matches.length")).alias("longest_match"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, Similarity(shingle_words=4))


def _build_predictions(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _format_spans(spans: Column, label_field: str) -> Column:
    entries = transform(
        spans, lambda span: concat_ws(":", span[label_field], span.start, span.end)
    )
    return array_join(entries, ",")


def _format_spans_by_kind(spans: Column) -> Column:
    def add_kind_rank(span: Column) -> Column:
        rank = array_position(lit(list(PII_KINDS)), span["kind"])
        return struct(rank.alias("rank"), span.alias("span"))

    return _format_spans(sort_array(transform(spans, add_kind_rank))["span"], "kind")
