"""Calendar period helpers for local timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_of(time: Column | str) -> Column:
    """Return the month as ``yyyy-MM``, regardless of the session time zone."""
    return F.date_format(F.to_date(time), "yyyy-MM")
