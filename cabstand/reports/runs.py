"""Reports built from the run log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    concat,
    count,
    desc,
    lit,
    max_by,
    posexplode,
    row_number,
    size,
    struct,
    try_divide,
    when,
)

from cabstand.functions.logic import is_finite
from cabstand.operators.dedup import deduplicate
from cabstand.operators.ordered import aggregate_preceding_rows
from cabstand.operators.percentiles import exact_percentiles

TOTAL = "TOTAL"
_STAGE_KEY = ("run_type", "stage")


def latest_run_per_type(runs: DataFrame) -> DataFrame:
    """Return the most recently appended run and the run count for each run type."""
    run_struct = struct(
        "run_seq",
        "run_id",
        "total_elapsed_seconds",
        size("stages").alias("stage_count"),
    )
    return (
        runs.groupBy("run_type")
        .agg(F.max(run_struct).alias("latest"), count("*").alias("run_count"))
        .select("run_type", "latest.*", "run_count")
    )


def compare_run_types(
    runs: DataFrame, first_type: str = "initial", second_type: str = "incremental"
) -> DataFrame:
    """Compare the latest runs of two run types, with one row per stage and a final total row."""

    def pivot_seconds_by_type(seconds_col: str, order_col: str) -> list[Column]:
        return [
            max_by(
                seconds_col, when(col("run_type") == run_type, col(order_col))
            ).alias(f"{run_type}_seconds")
            for run_type in (first_type, second_type)
        ]

    selected_runs = runs.filter(col("run_type").isin(first_type, second_type))
    latest_runs = deduplicate(selected_runs, ["run_type"], [desc("run_seq")])
    stage_order = F.min(struct(col("run_type") != first_type, "position")).alias(
        "appearance"
    )
    stages_df = (
        _explode_stages(latest_runs)
        .groupBy("stage")
        .agg(*pivot_seconds_by_type("elapsed_seconds", "position"), stage_order)
    )
    total_df = latest_runs.agg(
        lit(TOTAL).alias("stage"),
        *pivot_seconds_by_type("total_elapsed_seconds", "run_seq"),
    )
    # An unpartitioned window is safe here because only the stages of two runs remain.
    line_no = row_number().over(Window.orderBy(asc_nulls_last("appearance")))
    report_df = stages_df.unionByName(total_df, allowMissingColumns=True)
    return report_df.select(line_no.alias("line_no"), "*").drop("appearance")


def run_summaries(runs: DataFrame) -> DataFrame:
    """Summarize each run as one row per stage and a final row with its total elapsed time."""
    total_line = struct(
        lit(TOTAL).alias("stage"),
        col("total_elapsed_seconds").alias("elapsed_seconds"),
        lit(None).cast("bigint").alias("row_count"),
        lit("").alias("notes"),
    )
    lines = posexplode(concat("stages", array(total_line))).alias("position", "line")
    return runs.select("run_seq", "run_id", "run_type", lines).select(
        "run_seq",
        (col("position") + 1).alias("line_no"),
        "run_id",
        "run_type",
        "line.stage",
        "line.elapsed_seconds",
        "line.row_count",
    )


def stage_time_profile(runs: DataFrame) -> DataFrame:
    """Compute the p50 and p95 elapsed time and the throughput for each run type and stage."""
    timed_df = _timed_stages(runs)
    percentiles_df = exact_percentiles(
        timed_df,
        _STAGE_KEY,
        "elapsed_seconds",
        "executions",
        p50_seconds=50,
        p95_seconds=95,
    )
    rate = try_divide(F.sum(col("row_count").cast("double")), F.sum("elapsed_seconds"))
    throughput_df = (
        timed_df.filter(col("row_count").isNotNull())
        .groupBy(*_STAGE_KEY)
        .agg(rate.alias("rows_per_second"))
    )
    return percentiles_df.join(throughput_df, list(_STAGE_KEY), "left")


def slow_stage_alerts(
    runs: DataFrame,
    factor: float = 2,
    lookback_runs: int = 10,
    min_baseline_runs: int = 3,
) -> DataFrame:
    """Return stages that took over ``factor`` times their mean in preceding runs of that type."""
    executions_df = (
        _timed_stages(runs)
        .groupBy("run_seq", "stage", "run_type")
        .agg(max_by("elapsed_seconds", "position").alias("elapsed_seconds"))
    )
    baseline_df = aggregate_preceding_rows(
        executions_df,
        _STAGE_KEY,
        "run_seq",
        lookback_runs,
        baseline_seconds=avg("elapsed_seconds"),
        baseline_runs=count("*"),
    )
    return (
        baseline_df.filter(col("baseline_runs") >= min_baseline_runs)
        .filter(col("elapsed_seconds") > factor * col("baseline_seconds"))
        .withColumn("baseline_runs", col("baseline_runs").cast("int"))
    )


def _explode_stages(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per stage, dropping stages with a null name."""
    return (
        runs.select(
            "run_seq", "run_type", posexplode("stages").alias("position", "step")
        )
        .select("run_seq", "run_type", "position", "step.*")
        .filter(col("stage").isNotNull())
    )


def _timed_stages(runs: DataFrame) -> DataFrame:
    return _explode_stages(runs).filter(
        is_finite("elapsed_seconds") & (col("elapsed_seconds") >= 0)
    )
