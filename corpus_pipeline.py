"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the previous stage's output and the data directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabstand.llm.columns import pack_row
from cabstand.llm.decontamination import remove_contaminated
from cabstand.llm.mixing import plan_mix, cyclic_weights
from cabstand.llm.near_duplicates import drop_near_duplicates
from cabstand.llm.quality_classifier import fit_quality_model, text_metadata
from cabstand.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS
from cabstand.llm.sharding import assign_shards
from cabstand.scratch import materialize
from cabstand.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. Null text is scored as empty."""
    labels = read_table(spark, sf_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    model = fit_quality_model(docs, labels, text_metadata())
    return docs.filter(model.score("text", text_metadata()) >= 0.5)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the least id of each group of near copies. Texts without words are in no group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% overlap with benchmark items."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. Each appears up to three times with its original ID."""
    packed_df = docs.select(pack_row(docs), "doc_id", "source", "text")
    return (
        plan_mix(packed_df, cyclic_weights(SOURCE_WEIGHTS))
        .apply(packed_df)
        .select("row.*")
    )


def pack_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (``shard``, ``slot``) pair to every row, including duplicates."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
    ("sharding", pack_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
