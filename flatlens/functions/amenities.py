"""Amenity categories for map features, and the score computed from their counts."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class AmenityGroup(NamedTuple):
    """The map tags of an amenity category and its score weight per matching feature."""

    tag_key: str
    tag_values: tuple[str, ...]
    weight: float


# Map tags and score weights for the five amenity count columns.
AMENITY_GROUPS = {
    "school_count": AmenityGroup("amenity", ("school", "kindergarten"), 0.3),
    "hospital_count": AmenityGroup("amenity", ("hospital", "clinic", "doctors"), 0.5),
    "supermarket_count": AmenityGroup("shop", ("supermarket", "convenience"), 0.2),
    "park_count": AmenityGroup("leisure", ("park", "garden"), 0.4),
    "bus_stops_count": AmenityGroup("highway", ("bus_stop",), 0.1),
}
BASE_SCORE = 1.0


def amenity_group(tag_key: Column, tag_value: Column) -> Column:
    """Return the name of the count column for a tag, or null if it is not an amenity tag."""
    return F.coalesce(
        *(
            F.when((tag_key == group.tag_key) & tag_value.isin(*group.tag_values), name)
            for name, group in AMENITY_GROUPS.items()
        )
    )


def amenity_score() -> Column:
    """Compute the weighted score from the five count columns, rounded to two decimals."""
    weighted_counts = (
        F.col(name) * group.weight for name, group in AMENITY_GROUPS.items()
    )
    return F.round(sum(weighted_counts, F.lit(BASE_SCORE)), 2)
