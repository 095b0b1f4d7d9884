"""Predict trip duration from features known at pickup time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    explode,
    expr,
    hour,
    least,
    lit,
    log,
    when,
)

from cabstand.functions.logic import clamp
from cabstand.functions.times import iso_weekday
from cabstand.functions.trips import has_valid_zones, trip_minutes
from cabstand.models.fitting import (
    MAX_MILES,
    MAX_MINUTES,
    MIN_MINUTES,
    collect_cell_means,
    is_in_training_range,
    log_bin,
    fit_robust_regression,
)
from cabstand.models.storage import JsonPersistenceMixin
from cabstand.schemas import MAX_ZONE_ID, PICKUP, ROUTE_KEY

# 24 weekday hours followed by 24 weekend hours.
_TIME_SLOTS = 48
# Keeps the logarithm of a very short distance from dominating the fit.
_MILES_OFFSET = 0.1
_SLOT_PRIOR_TRIPS = 2
_ZONE_PRIOR_TRIPS = 10
_MAX_TRIPS_PER_SLOT = 10
_MAX_LOG_ERROR = 0.7


@dataclass(frozen=True)
class DurationModel(JsonPersistenceMixin):
    """Models duration as a power law of distance, scaled by time slot and zone effects.

    All parameters are in log space. Time slots and zones not seen in training have no effect.
    """

    intercept: float
    distance_exponent: float
    slot_effects: list[float]
    zone_effects: list[float]

    @classmethod
    def fit(cls, trips: DataFrame) -> DurationModel:
        """Fit on trips in the training range in two passes: distance and time slot, then zones."""
        training_df = trips.filter(is_in_training_range())
        cells = collect_cell_means(
            training_df,
            [_time_slot(), log_bin(col("trip_distance")), log_bin(trip_minutes())],
            slot=_time_slot(),
            log_miles=_log_miles(),
            log_minutes=log(trip_minutes()),
        )
        one_hot_slots = np.eye(_TIME_SLOTS)[cells["slot"].round().astype(int)]
        features = np.column_stack(
            [np.ones(len(one_hot_slots)), cells["log_miles"], one_hot_slots]
        )
        penalty = np.array([0, 0] + [_SLOT_PRIOR_TRIPS] * _TIME_SLOTS)
        intercept, exponent, *slot_effects = fit_robust_regression(
            features, cells["log_minutes"], cells["rows"], penalty
        ).tolist()
        base_model = cls(intercept, exponent, slot_effects, [0.0])
        return replace(
            base_model, zone_effects=_fit_zone_effects(training_df, base_model)
        )

    def minutes(self) -> Column:
        """Predict the duration in minutes using only pickup time, locations and distance."""
        zone_effect = sum(
            _lookup_effect(self.zone_effects, col(name)) for name in ROUTE_KEY
        ) / len(ROUTE_KEY)
        slot_effect = _lookup_effect(self.slot_effects, _time_slot())
        log_minutes = (
            self.intercept
            + self.distance_exponent * _log_miles()
            + slot_effect
            + zone_effect
        )
        return clamp(exp(log_minutes), MIN_MINUTES, MAX_MINUTES)


def _fit_zone_effects(training_df: DataFrame, base_model: DurationModel) -> list[float]:
    """Return the smoothed mean log residual of trips from and to each zone, indexed by zone ID.

    The weight of each time slot is capped, so a heavily duplicated trip cannot dominate a zone.
    """
    residual = clamp(
        log(trip_minutes() / base_model.minutes()), -_MAX_LOG_ERROR, _MAX_LOG_ERROR
    )
    weight = least(count("*"), lit(_MAX_TRIPS_PER_SLOT))
    effects = dict(
        training_df.filter(has_valid_zones())
        .withColumns({"slot": _time_slot(), "error": residual})
        .withColumn("zone", explode(array(*ROUTE_KEY)))
        .groupBy("zone", "slot")
        .agg(avg("error").alias("error"), weight.alias("weight"))
        .groupBy("zone")
        .agg(
            F.sum(col("error") * col("weight")) / (F.sum("weight") + _ZONE_PRIOR_TRIPS)
        )
        .collect()
    )
    return [effects.get(zone, 0.0) for zone in range(MAX_ZONE_ID + 1)]


def _time_slot() -> Column:
    return hour(PICKUP) + when(iso_weekday(PICKUP) > 5, 24).otherwise(0)


def _log_miles() -> Column:
    return log(clamp(col("trip_distance"), 0, MAX_MILES) + _MILES_OFFSET)


def _lookup_effect(effects: Sequence[float], index: Column) -> Column:
    """Return ``effects[index]``, or zero if the index is null or out of range."""
    effects_array = expr(f"array({', '.join(f'{effect!r}D' for effect in effects)})")
    return when(
        index.between(0, len(effects) - 1), effects_array[index.cast("int")]
    ).otherwise(0.0)
