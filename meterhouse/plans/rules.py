"""Cleaning rules that filter trips for the staging and fact tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when

from meterhouse.sources.datasets import DROPOFF, PICKUP

# Bounds for a valid trip. Meters began reporting in 2009; the marts cover 2024 onward.
FIRST_STAGED_YEAR = 2009
FIRST_FACT_YEAR = 2024
MAX_FARE = 500
MAX_MILES = 100

# The columns referenced by the rules.
CHECKED_COLUMNS = (PICKUP, DROPOFF, "fare_amount", "trip_distance", "tip_amount")


@dataclass(frozen=True)
class Rule:
    """A SQL predicate that a trip must satisfy, named after the violation it detects.

    Rows where the predicate is null are also dropped. ``null_is_fault`` controls whether they count as violations.
    """

    name: str
    layer: str
    requirement: str
    null_is_fault: bool = False

    def is_broken(self) -> Column:
        """Return a non-null boolean column that is true where a row violates this rule."""
        return expr(
            f"({self.requirement}) IS {'NOT TRUE' if self.null_is_fault else 'FALSE'}"
        )


def staging_rules(first_year: int = FIRST_STAGED_YEAR) -> tuple[Rule, ...]:
    """Return the timestamp rules that a raw trip must pass to enter the staging table."""
    return (
        Rule("null_time", "staging", f"{PICKUP} IS NOT NULL AND {DROPOFF} IS NOT NULL"),
        Rule("cross_year", "staging", f"year({PICKUP}) = year({DROPOFF})"),
        Rule("inverted", "staging", f"{PICKUP} <= {DROPOFF}"),
        _min_year_rule(first_year, "staging"),
    )


def fact_rules(
    first_year: int = FIRST_FACT_YEAR,
    max_fare: float = MAX_FARE,
    max_miles: float = MAX_MILES,
) -> tuple[Rule, ...]:
    """Return the fare, distance, tip and year rules that a staged trip must pass to enter the fact table."""
    return (
        Rule(
            "fare",
            "intermediate",
            f"fare_amount > 0 AND fare_amount <= {max_fare}",
            null_is_fault=True,
        ),
        Rule(
            "distance",
            "intermediate",
            f"trip_distance > 0 AND trip_distance <= {max_miles}",
            null_is_fault=True,
        ),
        # NaN sorts above every number, but Parquet statistics ignore it. isnan() stops its row group being pruned.
        Rule(
            "tip",
            "intermediate",
            "tip_amount >= 0 OR isnan(tip_amount)",
            null_is_fault=True,
        ),
        _min_year_rule(first_year, "intermediate"),
    )


def passes(rules: Sequence[Rule]) -> Column:
    """Return a condition that requires all rules to pass, in a form that supports predicate pushdown."""
    return expr(" AND ".join(f"({rule.requirement})" for rule in rules) or "true")


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """Return the 1-based index of the first rule a row violates, or null if there is none."""
    return coalesce(
        *(when(rule.is_broken(), index) for index, rule in enumerate(rules, start=1))
    )


def _min_year_rule(year: int, layer: str) -> Rule:
    return Rule(
        f"before_{year}", layer, f"{PICKUP} >= TIMESTAMP_NTZ '{year:04d}-01-01'"
    )


STAGING_RULES = staging_rules()
FACT_RULES = fact_rules()
ALL_RULES = STAGING_RULES + FACT_RULES
