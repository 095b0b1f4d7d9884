"""Entry points that run each report against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.operators.cleaning import clean, add_drop_reason
from cabstand.operators.conform import cast_with_loss_count
from cabstand.operators.enrich import ZoneLookup
from cabstand.operators.rules import lenient_rules, strict_rules
from cabstand.operators.validation import is_trip_file, validate_schemas
from cabstand.reports import cleaning, demand, duplicates, inbox, profiles, routes, runs
from cabstand.sources import json_state
from cabstand.sources.tables import read_table, read_tables


def _read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def _read_zone_lookup(spark: SparkSession, data_dir: str) -> ZoneLookup:
    return ZoneLookup(read_table(spark, data_dir, "zones"))


# Inbox and pipeline state


def list_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files pending for the next incremental run, with their load order."""
    table_names = "inbox_files", "processed_files", "validation_log", "trips"
    return inbox.next_run_preview(*read_tables(spark, data_dir, *table_names))


def validate_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each trip file for the required columns and types, reporting any failure reason."""
    return validate_schemas(
        read_table(spark, data_dir, "inbox_files").filter(is_trip_file())
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing, added and retyped columns relative to the baseline schema."""
    return inbox.schema_drift(read_table(spark, data_dir, "inbox_files"))


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files that have not been loaded, or were removed or changed after loading."""
    table_names = "processed_files", "inbox_files", "trips"
    return inbox.manifest_reconciliation(*read_tables(spark, data_dir, *table_names))


def rejection_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rejection count, reasons and outcome of each rejected file."""
    table_names = "validation_log", "processed_files", "inbox_files"
    return inbox.rejection_history(*read_tables(spark, data_dir, *table_names))


def cast_legacy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast legacy trips to the outbox types and count the values that fail to cast."""
    return cast_with_loss_count(read_table(spark, data_dir, "legacy_trips"))


def import_manifest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the loaded file entries from saved JSON manifests."""
    return json_state.parse_manifest_entries(read_table(spark, data_dir, "state_files"))


def import_rejection_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rejections from saved JSON validation logs."""
    return json_state.parse_rejection_entries(
        read_table(spark, data_dir, "state_files")
    )


def import_run_log_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the runs and stages from saved JSON run logs."""
    return json_state.parse_run_stages(read_table(spark, data_dir, "state_files"))


# Run log


def latest_run_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently logged run of each type."""
    return runs.latest_run_per_type(read_table(spark, data_dir, "run_log"))


def compare_run_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest initial run with the latest incremental run."""
    return runs.compare_run_types(read_table(spark, data_dir, "run_log"))


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duration and row counts per stage, with a total for each run."""
    return runs.run_summaries(read_table(spark, data_dir, "run_log"))


def stage_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and tail durations and throughput per stage and run type."""
    return runs.stage_time_profile(read_table(spark, data_dir, "run_log"))


def slow_stage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stages that took more than twice as long as in preceding runs."""
    return runs.slow_stage_alerts(read_table(spark, data_dir, "run_log"))


# Cleaning rules


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows in each file that violate each strict rule."""
    return cleaning.rule_violation_counts(_read_trips(spark, data_dir), strict_rules())


def file_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining in each file after each stage of strict cleaning."""
    return cleaning.cleaning_funnel(_read_trips(spark, data_dir), strict_rules())


def compare_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily trip counts under the strict and lenient rules."""
    return cleaning.compare_rule_sets(
        _read_trips(spark, data_dir), strict_rules(), lenient_rules()
    )


def rebuild_dropped_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows dropped by the full job's rules, with the reason and any superseding record."""
    labelled_trips = add_drop_reason(_read_trips(spark, data_dir), lenient_rules())
    return labelled_trips.dropna(subset="reason").select(
        "source_file", "row_index", "reason", "duplicate_of_file", "duplicate_of"
    )


def impossible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips with a negative total or an average speed above 100 mph."""
    return cleaning.impossible_trips(
        _read_trips(spark, data_dir), _read_zone_lookup(spark, data_dir)
    )


def speed_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips per vendor that alternative speed thresholds would filter out."""
    return cleaning.speed_limit_sweep(_read_trips(spark, data_dir))


def zone_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report location IDs missing from the lookup or rejected by the rules, and unused zones."""
    return cleaning.zone_lookup_coverage(
        _read_trips(spark, data_dir), _read_zone_lookup(spark, data_dir)
    )


def total_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips whose total differs from the sum of its components, by file and vendor."""
    return cleaning.total_amount_mismatches(_read_trips(spark, data_dir))


# Data profiling


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, range, mean and cardinality of each file's measured columns."""
    return profiles.column_profile(_read_trips(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pickup months in each monthly file with the month in its filename."""
    return profiles.late_arrivals(_read_trips(spark, data_dir))


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than three hours in which a vendor reported no pickups."""
    return profiles.vendor_reporting_gaps(_read_trips(spark, data_dir))


def file_distance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the drift of each file's trip distance distribution against all other files."""
    return profiles.distance_drift(_read_trips(spark, data_dir))


def review_sample_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 100 raw rows per file, with sample weights."""
    return profiles.sample_per_file(_read_trips(spark, data_dir)).select(
        "source_file",
        "draw_no",
        "row_index",
        "trip_distance",
        "total_amount",
        "file_rows",
        "sample_weight",
    )


# Duplicate records


def duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicated trips and whether their records have conflicting values."""
    return duplicates.duplicate_trip_groups(_read_trips(spark, data_dir))


def file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of files that share trips."""
    return duplicates.file_overlap(_read_trips(spark, data_dir))


def near_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that duplicate a trip with the pickup time shifted by up to 90 seconds."""
    return duplicates.near_duplicates(_read_trips(spark, data_dir))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the charge it reverses, if any."""
    return duplicates.match_refunds(_read_trips(spark, data_dir))


def link_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the records that refer to the same trip."""
    return duplicates.link_records(_read_trips(spark, data_dir))


# Demand


def peak_hour_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup hours by trip count within each borough and weekday."""
    cleaned_trips = clean(_read_trips(spark, data_dir), strict_rules())
    return demand.peak_hours(cleaned_trips, _read_zone_lookup(spark, data_dir))


def high_value_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cleaned trips by total amount for each pickup date."""
    cleaned_trips = clean(_read_trips(spark, data_dir), strict_rules())
    return demand.high_value_trips(cleaned_trips, _read_zone_lookup(spark, data_dir))


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrivals minus departures per zone and hour, with a daily running total."""
    return demand.hourly_net_flow(_read_trips(spark, data_dir))


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per hour."""
    return demand.trips_in_progress(_read_trips(spark, data_dir))


def zone_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's daily pickups with the prior week and flag surges."""
    return demand.demand_trend(_read_trips(spark, data_dir))


# Routes


def borough_flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by borough pair, with subtotals."""
    return routes.borough_flow_totals(
        _read_trips(spark, data_dir), _read_zone_lookup(spark, data_dir)
    )


def top_routes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top twenty routes by trip count, with their prior-month rank."""
    return routes.top_routes_per_month(
        _read_trips(spark, data_dir), _read_zone_lookup(spark, data_dir)
    )


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and 90th percentile trip duration per route."""
    return routes.duration_percentiles(_read_trips(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare is a high outlier for their route."""
    return routes.fare_outliers(_read_trips(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of trip duration per pickup zone."""
    return routes.approx_duration_quantiles(_read_trips(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.15% of rows with a non-null route."""
    return routes.frequent_routes(_read_trips(spark, data_dir))
