"""Per-stage timing and row count metrics for a run."""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, first, java_method, lit

from cabstand.sources.state import RunRecord, StageRecord

_RUN_ID_FORMAT = "%Y%m%dT%H%M%SZ"


class CountedRows(NamedTuple):
    """A DataFrame whose exact row count is already known, e.g. from Parquet footers."""

    rows: DataFrame
    row_count: int


RowSource = Callable[[], DataFrame | CountedRows]


class _PlannedStage(NamedTuple):
    name: str
    planning_seconds: float
    observation: Observation


class RunMonitor:
    """Collects metrics for one run without rereading or recomputing data.

    Transformations are lazy and only execute on write. The monitor observes that single pass,
    recording each stage's output row count and the time of its first output row. A stage's
    duration is its time to first row, which covers nearly all the work of a stage that shuffles.
    Work that is pipelined into the output files is attributed to the write.
    """

    def __init__(self, run_type: str = "initial", *, explain: bool = False) -> None:
        self.run_type = run_type
        self._explain = explain
        self.started_at = datetime.now(UTC)
        self._start = time.perf_counter()
        self._planned: list[_PlannedStage] = []
        self._finished: list[StageRecord] = []

    def read(self, stage: str, source: RowSource) -> DataFrame:
        """Read a source and record its row count, counting only if the source provides none.

        Counting scans no Parquet columns, but triggers a job that opens every file.
        """
        start = self._elapsed()
        result = source()
        df, row_count = (
            result if isinstance(result, CountedRows) else (result, result.count())
        )
        self.record(stage, self._elapsed() - start, row_count)
        self._show_plan(stage, df)
        return df

    def transform(self, stage: str, transform_fn: Callable[[], DataFrame]) -> DataFrame:
        """Plan a transformation whose metrics are collected by the next :meth:`write`."""
        start = self._elapsed()
        observation = Observation()
        metrics = count("*").alias("rows"), first(_executor_epoch_seconds()).alias(
            "first_row_at"
        )
        df = transform_fn().observe(observation, *metrics)
        self._planned.append(_PlannedStage(stage, self._elapsed() - start, observation))
        self._show_plan(stage, df)
        return df

    def write(self, stage: str, sink: Callable[[], None]) -> None:
        """Run the action that executes the planned stages, and attribute its runtime to them."""
        stage_start = self._elapsed()
        sink()
        write_end = self._elapsed()
        for planned in self._planned:
            metrics = planned.observation.get
            first_row_offset = (
                metrics["first_row_at"] or 0
            ) - self.started_at.timestamp()
            # Clamp to handle executor clock skew and empty stages, which have no first row.
            stage_end = min(max(first_row_offset, stage_start), write_end)
            self.record(
                planned.name,
                planned.planning_seconds + stage_end - stage_start,
                metrics["rows"],
            )
            stage_start = stage_end
        self._planned.clear()
        self.record(stage, write_end - stage_start)

    def record(
        self, stage: str, seconds: float, row_count: int | None = None, notes: str = ""
    ) -> None:
        """Record a completed stage, such as one timed by the caller."""
        self._finished.append(StageRecord(stage, round(seconds, 3), row_count, notes))

    def finish(self) -> RunRecord:
        """Return the run record with the stages completed so far."""
        run_id = self.started_at.strftime(_RUN_ID_FORMAT)
        return RunRecord(
            run_id, self.run_type, round(self._elapsed(), 3), list(self._finished)
        )

    def _elapsed(self) -> float:
        return time.perf_counter() - self._start

    def _show_plan(self, stage: str, df: DataFrame) -> None:
        if self._explain:
            print(f"After {stage}:")
            df.explain()


def _executor_epoch_seconds() -> Column:
    """Return the executor's wall-clock time; ``current_timestamp`` is fixed at query planning."""
    return (
        java_method(lit("java.lang.System"), lit("currentTimeMillis")).cast("long")
        / 1e3
    )
