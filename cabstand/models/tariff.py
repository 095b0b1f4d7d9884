"""Estimate the taxi tariff from observed fares."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from cabstand.functions.logic import clamp
from cabstand.functions.trips import trip_minutes
from cabstand.models.fitting import (
    collect_cell_means,
    is_in_training_range,
    log_bin,
    fit_robust_regression,
)
from cabstand.models.storage import JsonPersistenceMixin

MIN_FARE = 0.01
MAX_FARE = 1000


def known_fare() -> Column:
    """Return the fare if it is positive and at most ``MAX_FARE``, otherwise null."""
    fare = col("fare_amount")
    return when((fare > 0) & (fare <= MAX_FARE), fare)


@dataclass(frozen=True)
class Tariff(JsonPersistenceMixin):
    """A linear fare model: a base fare plus per-mile and per-minute rates."""

    base_fare: float
    per_mile: float
    per_minute: float

    @classmethod
    def fit(cls, trips: DataFrame) -> Tariff:
        """Fit in one pass on trips that are in the training range and have a valid fare."""
        fare = known_fare()
        measures = {
            "miles": col("trip_distance"),
            "minutes": trip_minutes(),
            "fare": fare,
        }
        training_df = trips.filter(is_in_training_range() & fare.isNotNull())
        cells = collect_cell_means(
            training_df, [log_bin(value) for value in measures.values()], **measures
        )
        features = np.column_stack(
            [np.ones(len(cells["rows"])), cells["miles"], cells["minutes"]]
        )
        return cls(
            *fit_robust_regression(features, cells["fare"], cells["rows"]).tolist()
        )

    def fare(self) -> Column:
        """Predict the fare using only distance and duration."""
        metered_fare = (
            self.per_mile * col("trip_distance") + self.per_minute * trip_minutes()
        )
        return clamp(self.base_fare + metered_fare, MIN_FARE, MAX_FARE)
