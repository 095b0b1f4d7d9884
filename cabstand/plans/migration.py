"""Migrate state from a legacy installation that stored it as JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct, when

from cabstand.schemas import RUN_STAGE_SCHEMA
from cabstand.sources import json_state
from cabstand.sources.state import Manifest, RunLog, ValidationLog


def migrate_json_state(documents: DataFrame, state_dir: str) -> None:
    """Populate the state tables in ``state_dir`` from one installation's JSON documents.

    Files listed in the JSON manifest will not be ingested again. Non-empty tables are skipped,
    so an interrupted migration is safe to rerun.
    """
    duplicate = documents.groupBy("doc_name").count().filter(col("count") > 1).first()
    if duplicate:
        raise ValueError(
            f"Got more than one {duplicate.doc_name}; pass one installation's state."
        )
    manifest_df = json_state.parse_manifest_entries(documents)
    if not manifest_df.filter(~col("readable")).isEmpty():
        raise ValueError(
            "The JSON manifest is damaged; without it every file would load again."
        )

    spark = documents.sparkSession
    migrations = (
        (Manifest(spark, state_dir), manifest_df.filter(col("filename").isNotNull())),
        (
            ValidationLog(spark, state_dir),
            json_state.parse_rejection_entries(documents),
        ),
        (
            RunLog(spark, state_dir),
            _group_stages_into_runs(json_state.parse_run_stages(documents)),
        ),
    )
    for table, df in migrations:
        if table.entries().isEmpty():
            table.adopt(df)


def _group_stages_into_runs(stages: DataFrame) -> DataFrame:
    """Aggregate one document's stage rows into one row per run, with an ordered stage array."""
    stage = struct(*RUN_STAGE_SCHEMA.names).alias("record")
    numbered_stage = when(col("stage_no") > 0, struct("stage_no", stage))
    run_cols = (
        col("run_no").alias("run_seq"),
        "run_id",
        "run_type",
        "total_elapsed_seconds",
    )
    return stages.groupBy(*run_cols).agg(
        sort_array(collect_list(numbered_stage)).record.alias("stages")
    )
