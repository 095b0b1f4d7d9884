"""Anomaly scoring to detect implausible trips that pass the fixed validation rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    log1p,
    percentile,
    posexplode,
    rint,
    signum,
    sqrt,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from cabstand.functions.logic import all_of, count_true, finite_or_null, is_true
from cabstand.functions.times import DAY
from cabstand.functions.trips import has_valid_zones, trip_minutes
from cabstand.models.duration import DurationModel
from cabstand.models.fitting import is_in_training_range
from cabstand.models.storage import JsonPersistenceMixin
from cabstand.models.tariff import Tariff
from cabstand.operators.rules import strict_rules
from cabstand.operators.skew import broadcast_if_small
from cabstand.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    MAX_ROUTES,
    PICKUP,
    RECORD_ID,
    ROUTE_KEY,
    STRING,
    build_schema,
)
from cabstand.scratch import materialize
from cabstand.sources import files

SCORE_SCHEMA = build_schema(
    source_file=STRING,
    row_index=BIGINT,
    anomaly_score=DOUBLE,
    main_signal=STRING,
    missing_signals=INT,
    passes_rules=BOOLEAN,
)
_ROUTE_DISTANCE_SCHEMA = build_schema(
    pulocationid=BIGINT, dolocationid=BIGINT, usual_log_miles=DOUBLE
)
_MIN_ROUTE_TRIPS = 5

# The central 95% of a normal distribution lies within 1.96 standard deviations of the mean.
_QUANTILES = [0.025, 0.5, 0.975]
_QUANTILE_Z_SCORE = 1.96
_BIN_WIDTH = 0.002
_MIN_SPREAD = 0.05


@dataclass(frozen=True)
class BaselineRanges(JsonPersistenceMixin):
    """The lower quantile, median and upper quantile of each signal among valid trips."""

    quantiles: dict[str, list[float] | None]

    @classmethod
    def fit(cls, trips: DataFrame, signals: Mapping[str, Column]) -> BaselineRanges:
        """Estimate quantiles from one histogram per signal. Log scaling keeps the bin count low."""
        values = posexplode(array(*signals.values())).alias("signal", "value")
        quantiles_by_index = dict(
            trips.select(values)
            .groupBy(
                "signal", (rint(col("value") / _BIN_WIDTH) * _BIN_WIDTH).alias("value")
            )
            .count()
            .groupBy("signal")
            .agg(percentile("value", _QUANTILES, col("count")))
            .collect()
        )
        return cls(
            {name: quantiles_by_index.get(index) for index, name in enumerate(signals)}
        )

    def deviation(self, signal: str) -> Column:
        """Return a signal's distance from its median, in standard deviations estimated per side."""
        if self.quantiles[signal] is None:
            return lit(None).cast("double")
        lower, median, upper = self.quantiles[signal]
        lower_std, upper_std = (
            max(spread / _QUANTILE_Z_SCORE, _MIN_SPREAD)
            for spread in (median - lower, upper - median)
        )
        return greatest(
            (median - col(signal)) / lower_std, (col(signal) - median) / upper_std
        )


@dataclass(frozen=True)
class AnomalyModel:
    """Scores trips by comparing each field with the value expected from the other fields.

    The signals are duration given distance and hour, fare given the tariff, total given the fare,
    distance given the route, passenger count and date.
    """

    duration: DurationModel
    tariff: Tariff
    route_lengths: DataFrame
    ranges: BaselineRanges

    @classmethod
    def fit(cls, trips: DataFrame) -> AnomalyModel:
        """Fit on the trips that pass the strict rules. No labels are needed."""
        training_df = trips.filter(_passes_rules() & is_in_training_range())
        duration = DurationModel.fit(training_df)
        tariff = Tariff.fit(training_df)
        route_distances = materialize(
            _compute_route_distances(training_df), "route-lengths"
        )
        enriched_df = _join_route_distances(training_df, route_distances)
        ranges = BaselineRanges.fit(enriched_df, _build_signals(duration, tariff))
        return cls(duration, tariff, route_distances, ranges)

    def score(self, trips: DataFrame) -> DataFrame:
        """Return each trip's ``anomaly_score`` and its largest contributor, ``main_signal``.

        The score is the L2 norm of the deviations: about 2 for a typical trip and rarely above 6.
        Signals that cannot be computed contribute zero and are counted in ``missing_signals``.
        """
        signals = _build_signals(self.duration, self.tariff)
        deviations = (
            _join_route_distances(trips, self.route_lengths)
            .withColumns(signals)
            .withColumns({name: self.ranges.deviation(name) for name in signals})
        )
        named_deviations = [
            when(
                isnotnull(name), struct(col(name).alias("size"), lit(name).alias("of"))
            )
            for name in signals
        ]
        squared_deviations = [zeroifnull(col(name) * col(name)) for name in signals]
        return deviations.select(
            *RECORD_ID,
            sqrt(sum(squared_deviations)).alias("anomaly_score"),
            greatest(*named_deviations)["of"].alias("main_signal"),
            count_true(map(isnull, signals)).alias("missing_signals"),
            is_true(_passes_rules()).alias("passes_rules"),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to a new directory."""
        self.duration.save(spark, files.join(model_dir, "duration.json"))
        self.tariff.save(spark, files.join(model_dir, "tariff.json"))
        self.route_lengths.write.parquet(files.join(model_dir, "route_lengths"))
        self.ranges.save(spark, files.join(model_dir, "ranges.json"))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> AnomalyModel:
        """Load a model written by :meth:`save`."""
        route_lengths_path = files.escape_glob(files.join(model_dir, "route_lengths"))
        return cls(
            DurationModel.load(spark, files.join(model_dir, "duration.json")),
            Tariff.load(spark, files.join(model_dir, "tariff.json")),
            spark.read.schema(_ROUTE_DISTANCE_SCHEMA).parquet(route_lengths_path),
            BaselineRanges.load(spark, files.join(model_dir, "ranges.json")),
        )


def _passes_rules() -> Column:
    return all_of(strict_rules().conditions.values())


def _signed_log(value: Column) -> Column:
    """Apply a sign-preserving log1p, so anomalous zero and negative values can still be scored."""
    return signum(value) * log1p(F.abs(value))


def _build_signals(duration: DurationModel, tariff: Tariff) -> dict[str, Column]:
    log_fare = _signed_log(finite_or_null("fare_amount"))
    return {
        "duration": _signed_log(trip_minutes()) - log1p(duration.minutes()),
        "fare": log_fare - log1p(tariff.fare()),
        "total": _signed_log(finite_or_null("total_amount")) - log_fare,
        "distance": _signed_log(finite_or_null("trip_distance"))
        - col("usual_log_miles"),
        "passengers": _signed_log(finite_or_null("passenger_count")),
        # Measured in decades, so _MIN_SPREAD keeps files from the next months from being flagged.
        "date": unix_seconds(PICKUP) / (3650 * DAY),
    }


def _compute_route_distances(training_df: DataFrame) -> DataFrame:
    return (
        training_df.filter(has_valid_zones())
        .groupBy(*ROUTE_KEY)
        .agg(
            avg(log1p("trip_distance")).alias("usual_log_miles"),
            count("*").alias("trips"),
        )
        .filter(col("trips") >= _MIN_ROUTE_TRIPS)
        .to(_ROUTE_DISTANCE_SCHEMA)
    )


def _join_route_distances(trips: DataFrame, route_distances: DataFrame) -> DataFrame:
    return trips.join(
        broadcast_if_small(route_distances, MAX_ROUTES), list(ROUTE_KEY), "left"
    )
