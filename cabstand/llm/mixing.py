"""Mix sources to target weights with weighted fair queueing, using only DataFrame functions.

Each source is a queue of documents, reshuffled for each epoch. A document's virtual finish time is
the source's cumulative token count through that document, divided by the source's target. Sorting
all queues by finish time interleaves them so that every contiguous range has the target
proportions. The mix is the prefix of that order that fits the token budget.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cabstand.llm.columns import pack_row, word_count
from cabstand.llm.ordering import add_running_totals
from cabstand.operators.skew import broadcast_if_small, join_null_safe
from cabstand.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using the key ``None`` for the null source."""
    _validate_weights([*weights.values(), default])
    weight = lit(float(default))
    for name, value in weights.items():
        weight = when(col("source").eqNullSafe(name), float(value)).otherwise(weight)
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(pattern: Sequence[float]) -> Weighting:
    """Assign the ``pattern`` weights round-robin to sources in code point order, nulls last."""
    _validate_weights(pattern)

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = add_running_totals(
            sources, [], [asc_nulls_last("source")], rank=lit(1)
        )
        weights = lit([float(value) for value in pattern])
        return ranked.withColumn(
            "weight", weights[(col("rank") - 1) % len(pattern)]
        ).drop("rank")

    return add_weights


@dataclass(frozen=True)
class MixPlan:
    """A data mix plan: document sizes, per-source token targets and the sampling schedule."""

    sized: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return each input row's size, its source's size and target, and its sampled tokens."""
        copy_counts = self.schedule.groupBy("identity").agg(count("*").alias("copies"))
        with_counts = self.sized.join(copy_counts, "identity", "left").fillna(
            0, "copies"
        )
        return join_null_safe(with_counts, self.targets, ["source"], "inner").select(
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * col("copies")).alias("taken"),
            "source",
            "copies",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return a row of ``docs`` per sampled copy, with 0-based ``epoch`` and ``position``."""
        return (
            docs.select(pack_row(docs, "epoch", "position"), _document_key())
            .join(self.schedule, "identity")
            .select("row.*", "epoch", "position")
        )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: int | None = None,
    max_epochs: int = 3,
    token_count: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` tokens by ``source``; the default budget is the size of ``docs``.

    The budget is allocated by weight. Each target is capped at ``max_epochs`` times its source's
    size, and the excess is redistributed to the other sources. Documents are never split, so each
    source ends within one document of its target, and the mix never exceeds the budget.
    ``token_count`` gives a document's size and defaults to its word count. The mix is deterministic
    for the same rows and ``seed``.

    A null source is treated like any other. Null and empty texts have size 0 and are not sampled.
    Rows with the same ``doc_id`` (including null), source and text are all counted and are sampled
    together, at one position. Ties in finish time are broken by hash. Empty input gives an empty
    mix.
    """
    if max_epochs < 1 or (budget or 0) < 0:
        raise ValueError(
            "A mix needs at least one epoch, and its budget cannot be negative."
        )
    size = (
        word_count(col("text"))
        if token_count is None
        else zeroifnull(token_count).cast("long")
    )
    doc_sizes = materialize(
        docs.select(_document_key(), "source", size.alias("size")), "mix-sizes"
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(weighting(sources), "mix-sources")
    source_count, corpus_size = sources.agg(count("*"), F.sum("source_size")).first()
    if budget is None:
        budget = corpus_size or 0
    targets = broadcast_if_small(
        _allocate_token_targets(sources, budget, max_epochs), source_count
    )
    return MixPlan(
        doc_sizes, targets, _schedule(doc_sizes, targets, budget, max_epochs, seed)
    )


def _document_key() -> Column:
    return struct("doc_id", xxhash64("source", "text").alias("content")).alias(
        "identity"
    )


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError("Weights must be given, finite and not negative.")


def _allocate_token_targets(
    sources: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Allocate by water-filling: raise tokens per unit weight until no more sources are capped."""
    cap = col("source_size") * max_epochs
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight.cast("decimal(28,12)"))),
        ).first()
        next_level = (
            (budget - (capped_tokens or 0)) / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", least(cap.cast("double"), weight * level)
            )
        level = next_level


def _schedule(
    doc_sizes: DataFrame, targets: DataFrame, budget: int, max_epochs: int, seed: int
) -> DataFrame:
    unique_docs = doc_sizes.groupBy("identity", "source").agg(
        F.sum("size").alias("size")
    )
    n_epochs = least(ceil(col("target") / col("source_size")), lit(max_epochs))
    queued = (
        join_null_safe(unique_docs, targets, ["source"], "inner")
        .filter((col("size") > 0) & (col("target") > 0))
        .withColumn("epoch", explode(sequence(lit(0), n_epochs.cast("int") - 1)))
        .select("identity", "source", "size", "target", "epoch")
    )
    random_order = ["epoch", xxhash64(lit(seed), "epoch", "identity"), "identity"]
    # End each queue at the document that reaches its target, so no source uses another's budget.
    with_finish_time = (
        add_running_totals(queued, ["source"], random_order, served=col("size"))
        .filter(col("served") - col("size") < col("target"))
        .withColumn("finish_time", col("served") / col("target"))
        .select("identity", "epoch", "size", "finish_time")
    )
    finish_order = ["finish_time", *random_order]
    interleaved = add_running_totals(
        with_finish_time, [], finish_order, used=col("size"), rank=lit(1)
    )
    return interleaved.filter(col("used") <= budget).select(
        "identity", "epoch", "finish_time", (col("rank") - 1).alias("position")
    )
