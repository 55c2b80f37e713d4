"""Unit prices and price bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLION = 1e6
BILLION = 1e9

# Exclusive upper bound of each price band in VND per square metre, in ascending order.
PRICE_BANDS = {
    "thap": 50 * MILLION,
    "trung_cap": 90 * MILLION,
    "trung_cao": 150 * MILLION,
    "cao": float("inf"),
}


def unit_price(total_price: Column, area: Column) -> Column:
    """Return the price per square metre, or null unless there is a price and a positive area."""
    return F.when(area > 0, total_price / area)


def price_band(price_per_m2: Column) -> Column:
    """Return the band for a unit price. Boundary values fall into the higher band."""
    return F.coalesce(
        *(F.when(price_per_m2 < upper, band) for band, upper in PRICE_BANDS.items())
    )


def log_price(price: Column) -> Column:
    """Return ``ln(1 + price)``, treating negative prices as 0. Invert with ``expm1``."""
    return F.log1p(F.when(price < 0, 0.0).otherwise(price))
