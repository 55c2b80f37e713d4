"""Helpers for district and ward names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that exporters write for missing values (case-insensitive).
PLACEHOLDER_PATTERN = r"(?i)\A(?:nan|none|null)?\z"


def normalize_district(district: Column | str) -> Column:
    """Trim whitespace from a district name. Return null if it is empty or a placeholder."""
    trimmed = F.btrim(district, F.lit(WHITESPACE))
    return F.when(~trimmed.rlike(PLACEHOLDER_PATTERN), trimmed)


def location_label(district: Column | str, ward: Column | str) -> Column:
    """Return ``district/ward``, or null if either is null."""
    return F.concat(district, F.lit("/"), ward)
