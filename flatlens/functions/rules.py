"""Outlier rules for cleaning, as predicates over listing columns that must not contain NaN."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RangeRule:
    """A valid range for one column. Bounds are inclusive and nulls pass."""

    issue_type: str
    column: str
    minimum: float | None = None
    maximum: float | None = None

    def holds(self) -> Column:
        """Return whether the row passes this rule. The result is never null."""
        value = F.col(self.column)
        in_range = F.lit(True)
        if self.minimum is not None:
            in_range &= value >= self.minimum
        if self.maximum is not None:
            in_range &= value <= self.maximum
        return value.isNull() | in_range


# Plausible ranges for a listing. A dropped row is logged under the first rule it violates.
OUTLIER_RULES = (
    RangeRule("area_out_of_range", "area_m2", minimum=10, maximum=500),
    RangeRule("price_too_low", "total_price", minimum=100_000_000),
    RangeRule("bedrooms_outlier", "bedrooms", maximum=10),
)
STRICT_RULES = (
    *OUTLIER_RULES,
    RangeRule("price_too_high", "price_per_m2", maximum=500_000_000),
)


def passes_rules(rules: Sequence[RangeRule] = OUTLIER_RULES) -> Column:
    """Return whether the row passes all rules."""
    return reduce(and_, (rule.holds() for rule in rules))


def first_issue(rules: Sequence[RangeRule] = OUTLIER_RULES) -> Column:
    """Return the issue type of the first violated rule, or null if all rules pass."""
    return F.coalesce(*(F.when(~rule.holds(), rule.issue_type) for rule in rules))


def offending_value(rules: Sequence[RangeRule] = OUTLIER_RULES) -> Column:
    """Return the column value for the first violated rule."""
    return F.coalesce(
        *(F.when(~rule.holds(), F.col(rule.column).cast("double")) for rule in rules)
    )
