"""Declarative cleaning rules shared by the jobs and the data quality reports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from cabstand.functions.logic import is_true
from cabstand.functions.trips import MAX_SPEED_MPH, exceeds_speed_limit
from cabstand.schemas import (
    CHARGE_KEY,
    DROPOFF_LOCATION,
    DROPOFF,
    MIN_ZONE_ID,
    MAX_ZONE_ID,
    PICKUP_LOCATION,
    PICKUP,
    TRIP_KEY,
)

Rules = Mapping[str, Column]


@dataclass(frozen=True)
class RuleSet:
    """Named validation rules applied before and after deduplication.

    Rows that pass ``basic`` are deduplicated on ``key``, keeping the first one delivered, which
    must then pass ``plausibility``. A trip whose first record is implausible is therefore dropped,
    not replaced by a later duplicate. A condition that evaluates to null counts as a failure.
    """

    basic: Rules
    key: tuple[str, ...]
    plausibility: Rules

    @property
    def conditions(self) -> Rules:
        """All rules, in evaluation order."""
        return {**self.basic, **self.plausibility}

    def requiring(self, **conditions: Column) -> RuleSet:
        """Return a copy with additional plausibility rules."""
        return replace(self, plausibility={**self.plausibility, **conditions})

    def without(self, name: str) -> RuleSet:
        """Return a copy with the named rule removed."""
        if name not in self.conditions:
            raise ValueError(
                f"No rule is called {name!r}; there are {', '.join(self.conditions)}."
            )
        basic, plausibility = (
            {
                rule_name: condition
                for rule_name, condition in rules.items()
                if rule_name != name
            }
            for rules in (self.basic, self.plausibility)
        )
        return RuleSet(basic, self.key, plausibility)


def strict_rules(
    max_speed_mph: float = MAX_SPEED_MPH,
    zones: tuple[int, int] = (MIN_ZONE_ID, MAX_ZONE_ID),
) -> RuleSet:
    """Return the incremental job's rules, which deduplicate within each file only."""
    passenger_count = col("passenger_count")
    return RuleSet(
        basic={
            "missing_pickup": col(PICKUP).isNotNull(),
            "missing_dropoff": col(DROPOFF).isNotNull(),
            # Positive after truncation to 32 bits. Written without a cast to allow predicate pushdown.
            "passengers": (passenger_count >= 1) & (passenger_count < 2**31),
            "distance": col("trip_distance") > 0,
            "pickup_location": col(PICKUP_LOCATION).between(*zones),
            "dropoff_location": col(DROPOFF_LOCATION).between(*zones),
        },
        key=(*TRIP_KEY, "source_file"),
        plausibility={
            "amount": col("total_amount") >= 0,
            "speed": ~exceeds_speed_limit(max_speed_mph),
        },
    )


def lenient_rules() -> RuleSet:
    """Return the full job's rules, which allow any location or speed and deduplicate across files."""
    return RuleSet(
        basic={
            "passengers": col("passenger_count") > 0,
            "distance": col("trip_distance") >= 0,
            "time_order": col(PICKUP) <= col(DROPOFF),
            "amount": col("total_amount") >= 0,
        },
        key=CHARGE_KEY,
        plausibility={},
    )


def first_failed_rule(rules: Rules) -> Column:
    """Return the name of the first rule that a row fails, or null if it passes all of them."""
    failures = [when(~is_true(condition), name) for name, condition in rules.items()]
    return coalesce(*failures, lit(None).cast("string"))
