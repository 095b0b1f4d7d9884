"""Data quality jobs: quarantine dropped rows and audit cleaned rows before publishing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, greatest, lit, when

from cabstand.functions.logic import all_of, is_true
from cabstand.functions.trips import speed_mph
from cabstand.operators.cleaning import add_drop_reason
from cabstand.operators.rules import RuleSet
from cabstand.schemas import DROPOFF_LOCATION, PICKUP_LOCATION
from cabstand.scratch import materialize
from cabstand.session import bounded_tasks, temporary_setting
from cabstand.sources import files
from cabstand.sources.tables import read_or_empty
from cabstand.sources.versioned import VersionedTable

_MAX_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


class AuditError(RuntimeError):
    """Raised when staged rows violate a rule or contain duplicate keys."""


@dataclass(frozen=True)
class QuarantineResult:
    """The stored kept and quarantined tables; each input row is in exactly one of them."""

    kept: DataFrame
    quarantined: DataFrame


def quarantine(
    trips: DataFrame, rules: RuleSet, path: str, *, mark_copies: bool = False
) -> QuarantineResult:
    """Write valid rows to one table and dropped rows, with their drop reason, to another.

    The tables are the ``outcome=kept`` and ``outcome=quarantined`` partitions of ``path``, which
    must not exist yet. Both are written in a single pass and retain all raw columns.

    With ``mark_copies``, both tables get a partition column that flags rows with a non-unique
    key. :func:`replay_quarantine` then deduplicates only the flagged rows, whichever rule is
    disabled. The trade-off is that the keys of rows failing a basic rule are also shuffled here.
    """
    flag_col = _duplicate_flag_name(rules) if mark_copies else None
    partition_cols = ["outcome", flag_col] if flag_col else ["outcome"]
    outcome = when(col("reason").isNull(), "kept").otherwise("quarantined")
    # A task writes at most four partitions. Allowing more concurrent writers avoids a sort.
    with bounded_tasks(trips), temporary_setting(
        trips.sparkSession, _MAX_CONCURRENT_WRITERS_CONF, "5"
    ):
        labelled_df = add_drop_reason(trips, rules, flag_col)
        labelled_df.withColumn("outcome", outcome).write.partitionBy(
            *partition_cols
        ).parquet(path)
    spark = trips.sparkSession
    unlabelled_df = (
        labelled_df.drop("reason", "duplicate_of", "duplicate_of_file")
        if flag_col
        else trips
    )
    return QuarantineResult(
        kept=read_or_empty(
            spark, files.join(path, "outcome=kept"), unlabelled_df.schema
        ),
        quarantined=read_or_empty(
            spark, files.join(path, "outcome=quarantined"), labelled_df.schema
        ),
    )


def replay_quarantine(
    previous: QuarantineResult, rules: RuleSet, disabled_rule: str, path: str
) -> tuple[QuarantineResult, DataFrame]:
    """Revalidate the ``previous`` rows without ``disabled_rule`` and write them to a new ``path``.

    The inbox is not reread. Returns the new tables and the rows that moved between them, with
    ``movement`` set to 'readmitted', or to 'displaced' for a previously kept row that is now a
    duplicate of an earlier one.
    """
    columns = previous.kept.columns
    combined_df = previous.kept.withColumn("was_kept", lit(True)).union(
        previous.quarantined.select(*columns, lit(False))
    )
    replayed = quarantine(
        combined_df,
        rules.without(disabled_rule),
        path,
        mark_copies=_duplicate_flag_name(rules) in columns,
    )
    was_kept = col("was_kept")
    readmitted_df = replayed.kept.filter(~was_kept).select(*columns, lit("readmitted"))
    displaced_df = replayed.quarantined.filter(was_kept).select(
        *columns, lit("displaced")
    )
    result = QuarantineResult(
        replayed.kept.drop("was_kept"), replayed.quarantined.drop("was_kept")
    )
    return result, readmitted_df.union(displaced_df).toDF(*columns, "movement")


def _duplicate_flag_name(rules: RuleSet) -> str:
    """Name the duplicate flag after the dedup key, so rule sets with another key ignore it."""
    return "_".join(["shares", *rules.key])


def write_audit_publish(
    trips: DataFrame, rules: RuleSet, table: VersionedTable
) -> DataFrame:
    """Stage ``trips``, audit the staged version, and publish it to ``table`` if it passes.

    Returns the :func:`audit` report. On any violation, raises :class:`AuditError` and leaves the
    published version unchanged.
    """
    staged_version = table.stage(trips)
    report_df = materialize(audit(table.read_version(staged_version), rules), "audit")
    failure = report_df.filter(col("violations") > 0).first()
    if failure:
        raise AuditError(
            f"Not published: {failure.source_file} has {failure.violations} bad rows."
        )
    table.publish(staged_version)
    return report_df


def audit(trips: DataFrame, rules: RuleSet) -> DataFrame:
    """Count invalid or duplicate rows per file, with min/max statistics for diagnostics."""
    stats = {
        "min_passengers": (F.min, col("passenger_count").try_cast("int")),
        "min_distance": (F.min, col("trip_distance")),
        "min_total_amount": (F.min, col("total_amount")),
        "max_location": (
            F.max,
            greatest(PICKUP_LOCATION, DROPOFF_LOCATION).try_cast("int"),
        ),
        "max_speed_mph": (F.max, speed_mph()),
    }
    per_key_df = trips.groupBy(*dict.fromkeys([*rules.key, "source_file"])).agg(
        count("*").alias("rows"),
        bool_or(is_true(all_of(rules.conditions.values()))).alias("has_good_row"),
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in stats.items()),
    )
    # One valid row is allowed per key. Every other row is either invalid or a duplicate.
    return per_key_df.groupBy("source_file").agg(
        F.sum("rows").alias("rows_checked"),
        (F.sum("rows") - count_if("has_good_row")).alias("violations"),
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in stats.items()),
    )
