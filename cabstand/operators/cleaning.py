"""Validate and deduplicate trips using a rule set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from cabstand.functions.logic import all_of
from cabstand.operators.dedup import deduplicate
from cabstand.operators.rules import RuleSet, first_failed_rule
from cabstand.operators.skew import join_groups, repeated_keys
from cabstand.schemas import RECORD_ID


def clean(trips: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the deduplicated rows that pass ``rules``, unchanged, in one scan and one shuffle."""
    eligible_df = trips.filter(all_of(rules.basic.values()))
    return deduplicate(eligible_df, rules.key).filter(
        all_of(rules.plausibility.values())
    )


def add_drop_reason(
    trips: DataFrame, rules: RuleSet, duplicate_flag_col: str | None = None
) -> DataFrame:
    """Add a ``reason`` column stating why :func:`clean` drops each row, or null if it is kept.

    The reason is the name of the first failed rule, or 'duplicate'. For duplicates,
    ``duplicate_of`` and ``duplicate_of_file`` identify the row that deduplication retained.

    ``duplicate_flag_col`` names a column that flags rows sharing their key with another row,
    regardless of which rules either fails. The column is added if ``trips`` lacks it. If it
    already exists, only flagged rows are checked for duplicates.
    """
    # Within one file, the row index alone finds the first occurrence and is cheaper to aggregate.
    is_per_file = "source_file" in rules.key
    position = col("row_index") if is_per_file else struct(*RECORD_ID)
    first_position = col("_first")
    first_file, first_row = (
        (col("source_file"), first_position)
        if is_per_file
        else (first_position.source_file, first_position.row_index)
    )

    is_eligible = all_of(rules.basic.values())
    has_flag_col = duplicate_flag_col in trips.columns
    # If the flag is a partition column, a plain read infers it as a string, so cast it.
    may_be_duplicate = (
        col(duplicate_flag_col).cast("boolean") if has_flag_col else lit(True)
    )
    if duplicate_flag_col and not has_flag_col:
        is_candidate = lit(True)
        aggregations = {
            "_first": F.min(when(is_eligible, position)),
            duplicate_flag_col: lit(True),
        }
    else:
        is_candidate = is_eligible & may_be_duplicate
        aggregations = {"_first": F.min(position)}

    # Salt non-candidate rows with a per-row hash so they spread evenly and cannot skew the join.
    salted_df = trips.withColumn(
        "_apart", when(is_candidate, 0).otherwise(xxhash64(*RECORD_ID))
    )
    join_key = (*rules.key, "_apart")
    duplicate_groups = repeated_keys(
        salted_df.filter(is_candidate), join_key, **aggregations
    )
    reason = coalesce(
        first_failed_rule(rules.basic),
        when(position > first_position, "duplicate"),
        first_failed_rule(rules.plausibility),
    )
    is_duplicate = col("reason") == "duplicate"
    labelled_df = (
        join_groups(
            salted_df, duplicate_groups, join_key, "left", among=may_be_duplicate
        )
        .withColumn("reason", reason)
        .withColumn("duplicate_of", when(is_duplicate, first_row))
        .withColumn("duplicate_of_file", when(is_duplicate, first_file))
        .drop("_first", "_apart")
    )
    return (
        labelled_df.fillna(False, duplicate_flag_col)
        if duplicate_flag_col
        else labelled_df
    )
