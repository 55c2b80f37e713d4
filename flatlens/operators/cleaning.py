"""Cleaning crawled listings: decoding, outlier rules, the audit log and validation.

These functions accept any subset of the listing columns. Rows loaded from files with differing
headers list the columns missing from their source file in an ``absent_columns`` array.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flatlens.functions import codes
from flatlens.functions.places import normalize_district
from flatlens.functions.prices import price_band, unit_price
from flatlens.functions.rules import (
    OUTLIER_RULES,
    RangeRule,
    first_issue,
    offending_value,
    passes_rules,
)
from flatlens.schemas import LISTINGS_SCHEMA, conform_to_schema

# Sentinel used in the audit log when the source has no listing_id column.
NO_LISTING_ID = -1

# Columns whose absence is reported in the error summary.
EXPECTED_COLUMNS = ("district", "direction")

LOG_COLUMNS = ("listing_id", "issue_type", "original_value", "decision")


def is_column_absent(listings: DataFrame, column: str) -> Column:
    """Check whether ``column`` was missing from each row's source schema."""
    if column not in listings.columns:
        return F.lit(True)
    if "absent_columns" in listings.columns:
        return F.array_contains("absent_columns", column)
    return F.lit(False)


def decode(listings: DataFrame) -> DataFrame:
    """Add the normalised district, labels and model codes, and recompute ``price_per_m2``.

    The unit price reported by the site is often stale, so it is kept only when the source lacks a
    column needed to recompute it.
    """
    cannot_recompute = is_column_absent(listings, "total_price") | is_column_absent(
        listings, "area_m2"
    )
    recomputed = unit_price(F.col("total_price"), F.col("area_m2"))
    price = F.when(cannot_recompute, F.col("price_per_m2")).otherwise(recomputed)
    return conform_to_schema(listings, LISTINGS_SCHEMA).withColumns(
        {"price_per_m2": price, **_build_decoded_columns()}
    )


@cache
def _build_decoded_columns() -> dict[str, Column]:
    return {
        "district_clean": normalize_district("district"),
        "direction_clean": codes.code_to_label(F.col("direction"), codes.DIRECTIONS),
        "furnishing_label": codes.code_to_label(
            F.col("furnishing_status"), codes.FURNISHINGS
        ),
        "legal_label": codes.code_to_label(F.col("legal_status"), codes.LEGAL_STATUSES),
        "direction_code": F.col("direction").try_cast("double"),
        "balcony_code": F.col("balcony_direction").try_cast("double"),
        "furnishing_code": F.col("furnishing_status").try_cast("double"),
        "legal_code": F.col("legal_status").try_cast("double"),
    }


def clean(listings: DataFrame, rules: Sequence[RangeRule] = OUTLIER_RULES) -> DataFrame:
    """Decode the listings and keep those that pass all rules."""
    return decode(listings).filter(passes_rules(rules)).drop("absent_columns")


def filter_priced(cleaned: DataFrame) -> DataFrame:
    """Keep listings with a non-null unit price, as required by statistics and models."""
    return cleaned.filter(F.col("price_per_m2").isNotNull())


def with_cleaning_decision(
    listings: DataFrame, rules: Sequence[RangeRule] = OUTLIER_RULES
) -> DataFrame:
    """Decode every row and add ``decision``, ``issue_type`` and ``original_value``."""
    is_valid = passes_rules(rules)
    needs_sentinel_id = ~is_valid & is_column_absent(listings, "listing_id")
    return decode(listings).withColumns(
        {
            "listing_id": F.when(needs_sentinel_id, NO_LISTING_ID).otherwise(
                F.col("listing_id")
            ),
            "price_per_m2": F.when(is_valid, F.col("price_per_m2")),
            "decision": F.when(is_valid, "keep").otherwise("drop"),
            "issue_type": first_issue(rules),
            "original_value": offending_value(rules),
        }
    )


def drop_log(
    listings: DataFrame,
    rules: Sequence[RangeRule] = OUTLIER_RULES,
    row_key: Sequence[str] = ("id",),
) -> DataFrame:
    """Return one audit row for every listing that ``clean`` drops."""
    dropped = with_cleaning_decision(listings, rules).filter(
        F.col("decision") == "drop"
    )
    return dropped.select(*row_key, *LOG_COLUMNS)


def compute_cleaning_counts(
    listings: DataFrame, rules: Sequence[RangeRule] = OUTLIER_RULES
) -> DataFrame:
    """Return a single row of reconciliation counts for a cleaning run."""
    flags = {
        f"lacks_{name}": is_column_absent(listings, name) for name in EXPECTED_COLUMNS
    }
    issue = F.col("issue_type")
    return with_cleaning_decision(listings.withColumns(flags), rules).agg(
        F.count("*").alias("raw_rows"),
        *(
            F.count_if(issue == rule.issue_type).alias(rule.issue_type)
            for rule in rules
        ),
        F.count(issue).alias("logged_rows"),
        F.count_if(issue.isNull()).alias("kept_rows"),
        F.count("price_per_m2").alias("priced_rows"),
        F.count_if(F.col("district_clean").isNull()).alias("missing_district"),
        *(F.count_if(flag).alias(flag) for flag in flags),
    )


def format_error_summary(counts: Row) -> list[str]:
    """Format a ``compute_cleaning_counts`` row as text: logged outliers, then structural errors."""
    logged = f"{counts.logged_rows} rows" if counts.logged_rows else "none"
    errors = [
        f"column '{name}' is absent for {counts[f'lacks_{name}']} rows"
        for name in EXPECTED_COLUMNS
        if counts[f"lacks_{name}"]
    ]
    if blank_districts := counts.missing_district - counts.lacks_district:
        errors.append(f"{blank_districts} rows have no district")
    heading = "Structural errors:" if errors else "Structural errors: none"
    return [
        f"Logged as outliers: {logged}",
        heading,
        *(f"- {error}" for error in errors),
    ]


def validate(listings: DataFrame) -> DataFrame:
    """Set ``price_band`` if area and unit price are positive, and ``invalid_reason`` otherwise."""
    area = F.col("area_m2")
    price = F.col("price_per_m2")
    reason = F.when(area.isNull() | (area <= 0), "area").when(
        price.isNull() | (price <= 0), "price"
    )
    band = F.when(reason.isNull(), price_band(price))
    return decode(listings).withColumns({"invalid_reason": reason, "price_band": band})


def find_price_mismatches(listings: DataFrame, tolerance_pct: float = 1.0) -> DataFrame:
    """Find cleaned listings whose stated unit price is null or differs from the recomputed one."""
    stated = F.col("stated_price")
    recomputed = F.col("recomputed_price")
    return (
        filter_priced(clean(listings.withColumn("stated_price", F.col("price_per_m2"))))
        .select(
            "id", "listing_id", stated, F.col("price_per_m2").alias("recomputed_price")
        )
        .withColumn("diff_pct", F.try_divide(100 * (stated - recomputed), recomputed))
        .filter(stated.isNull() | (F.abs(F.round("diff_pct", 6)) > tolerance_pct))
    )
