"""Numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exceeds -log(smallest positive double), so shifted logs are always positive.
_LOG_SHIFT = 746.0


def magnitude_bucket(value: Column, resolution: int) -> Column:
    """Assign values to order-preserving log-scale buckets of relative width ``1 / resolution``.

    The edges are fixed, so bucketing needs no pass over the data and is consistent across tables.
    """
    bucket = F.ceil((F.log(F.abs(value)) + _LOG_SHIFT) * resolution)
    return F.when(value > 0, bucket).when(value < 0, -bucket).when(value == 0, 0)


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp ``value`` to the range ``[low, high]``."""
    return F.least(F.greatest(value, low), high)
