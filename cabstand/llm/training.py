"""Size-limited stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, xxhash64

from cabstand.llm.columns import text_or_empty
from cabstand.scratch import materialize


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of rows and bytes of text per label in a training sample."""

    rows: int = 8_000
    text_bytes: int = 32 * 2**20


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return a materialized, deterministic sample of ``docs`` with ``label`` and ``weight`` added.

    ``labels`` has ``doc_id`` and ``label``; values other than 0 and 1, including null, are ignored.
    Identical texts are deduplicated and take the majority label, with ties resolved to 1. Sampling
    is stratified by label so that a rare class is well represented, and the weights, which have
    mean 1, restore the original class proportions. ``digest`` is a sort key for the sample that
    does not depend on partitioning.
    """
    docs = docs.withColumn("digest", xxhash64(text_or_empty()))
    valid_labels = labels.select("doc_id", col("label").cast("double")).filter(
        col("label").isin(0, 1)
    )
    texts = (
        docs.select("doc_id", "digest", octet_length(text_or_empty()).alias("bytes"))
        .join(valid_labels, "doc_id")
        .groupBy("digest", "bytes")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.round(avg("label")).cast("int").alias("label"),
        )
    )
    texts = materialize(texts, "labelled-texts")
    label_counts = dict(texts.groupBy("label").count().collect())
    strata = [
        _take_sample(texts.filter(col("label") == label), limits) for label in (0, 1)
    ]
    sample_fraction = sum(map(len, strata)) / max(sum(label_counts.values()), 1)
    weights = [
        sample_fraction * label_counts.get(label, 0) / max(len(strata[label]), 1)
        for label in (0, 1)
    ]

    sampled_keys = docs.sparkSession.createDataFrame(
        pa.concat_tables(strata).combine_chunks()
    )
    sample = docs.join(broadcast(sampled_keys.drop("bytes")), ["doc_id", "digest"])
    sample = sample.dropDuplicates(["digest"]).withColumn(
        "weight", lit(weights)[col("label")]
    )
    return materialize(sample, "labelled-sample")


def _take_sample(texts: DataFrame, limits: SampleLimits) -> pa.Table:
    eligible = texts.filter(col("bytes") <= limits.text_bytes)
    candidates = eligible.orderBy("digest").limit(limits.rows).toArrow()
    return candidates.filter(
        np.cumsum(candidates["bytes"].to_numpy(), dtype=np.int64) <= limits.text_bytes
    )
