"""Edge-case rows (boundary values, ties, duplicates and nulls) added to the smallest sample."""

from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from flatlens.schemas import TABLE_SCHEMAS
from tests.support import (
    CRAWLED_AT,
    NAN,
    make_arrow_table,
    make_listing,
    make_profile,
    get_sample_dir,
)

POSTED_AT = datetime(2024, 3, 31, 23, 59, 59, 999999)
HOUR = timedelta(hours=1)

_LISTINGS = [
    # Seven identical offers, more than fit in the top five recommendations.
    *({} for _ in range(7)),
    {"area_m2": 10.0, "total_price": 100_000_000, "bedrooms": 10.0},
    {"area_m2": 500.0, "total_price": 250_000_000_000},
    {"area_m2": 9.99, "total_price": 1, "bedrooms": 11.0},
    {"area_m2": NAN, "total_price": 99_999_999, "bedrooms": 11.0},
    {"area_m2": None, "total_price": None, "bedrooms": 10.5},
    {"area_m2": NAN, "bedrooms": NAN, "price_per_m2": 5e7},
    {"area_m2": None},
    {"area_m2": 0.0},
    {"area_m2": 20.0, "total_price": 10_000_000_001},
    {"total_price": 2_400_000_000, "bedrooms": 1.0, "price_per_m2": 40_400_000.0},
    {"total_price": 3_600_000_000, "bedrooms": 3.0, "ward": "Second"},
    {"total_price": 3_600_000_001, "ward": "Best"},
    {"bedrooms": 3.5, "ward": "Best"},
    {"bedrooms": None, "ward": None},
    {
        "district": "\u3000North\u00a0\n",
        "ward": "",
        "direction": 5.9,
        "legal_status": 3.0,
    },
    {
        "district": " NaN ",
        "direction": -0.5,
        "furnishing_status": 4.99,
        "project_name": "missing",
    },
    {"district": None, "direction": 9.0, "project_name": ""},
    {
        "district": "Bleak",
        "title": 'a "b", c\\',
        "description": " x\r\ny\n\rz\U0001f3e1 ",
    },
    {"district": "\U0001f3e1", "title": "", "description": '"'},
    {"district": "\uff21", "title": "\\", "description": '\\""\r'},
    # Duplicates of one listing with a tie on posted_at.
    {"listing_id": 77, "posted_at": POSTED_AT, "area_m2": 61.0},
    {"listing_id": 77, "posted_at": POSTED_AT, "area_m2": 62.0, "district": "South"},
    {"listing_id": 77, "posted_at": None, "area_m2": 63.0},
    # A chain of reposts that alternately change the price and the coordinates.
    *(
        {
            "listing_id": 1000 + (step * 5) % 12,
            "area_m2": 88.0,
            "total_price": 4_000_000_000 + step // 2,
            "latitude": float((step + 1) // 2),
            "longitude": 1.0,
        }
        for step in range(12)
    ),
]

_RECRAWLS = [
    {"listing_id": 9000, "total_price": 2_900_000_000},
    {"listing_id": 9001, "crawled_at": CRAWLED_AT - HOUR, "status": "stale"},
    {"listing_id": 9002, "crawled_at": CRAWLED_AT + HOUR, "area_m2": 5.0},
    {"listing_id": 9009, "crawled_at": CRAWLED_AT + HOUR, "posted_at": POSTED_AT},
    {"listing_id": 55, "district": "Gone", "posted_at": POSTED_AT},
    {
        "listing_id": 55,
        "district": "Unseen",
        "project_name": "Unseen",
        "total_price": None,
    },
    {"listing_id": 56, "db_updated_at": CRAWLED_AT + 24 * HOUR, "bathrooms": NAN},
    {
        "listing_id": 57,
        "db_updated_at": CRAWLED_AT + 24 * HOUR + timedelta(microseconds=1),
    },
]

_AMENITIES = [
    {
        "district_clean": "North",
        "ward": "First",
        "amenity_score": 4.0,
        "school_count": 1,
    },
    {
        "district_clean": "North",
        "ward": "First",
        "amenity_score": 4.01,
        "school_count": None,
    },
    {
        "district_clean": "North",
        "ward": "First",
        "amenity_score": NAN,
        "school_count": 4,
    },
    {"district_clean": "North", "ward": "Second", "amenity_score": 0.0},
    {"district_clean": "North", "ward": "Best", "amenity_score": 50.0},
    {"district_clean": "North", "ward": "", "amenity_score": -1.0},
    {"district_clean": "North", "ward": None, "amenity_score": 9.0},
    {"district_clean": None, "ward": "First", "amenity_score": 9.0},
    {"district_clean": "Bleak", "ward": "First", "amenity_score": -2.0},
    {"district_clean": "Half", "ward": "First", "amenity_score": 2.675},
    {"district_clean": "Unscored", "ward": "First", "amenity_score": None},
]

_PROFILES = [
    {"preferred_districts": ["North", "North", None], "preferred_cluster": 1},
    {"preferred_districts": [], "preferred_cluster": 99},
    {"preferred_districts": None, "target_area_m2": 0.0},
    {"preferred_districts": [None]},
    {"preferred_districts": ["", "north", "Nowhere", "Nowhere"]},
    {"preferred_districts": ["Bleak"]},
    {"preferred_districts": ["Bleak", "Nowhere"], "target_bedrooms": 8},
    {"preferred_districts": ["Bleak"], "budget_vnd": 9e9},
    {"budget_vnd": 0.0},
    {"budget_vnd": -3e9},
    {"budget_vnd": 1.7e308},
    {"budget_vnd": NAN},
    {"target_bedrooms": None},
]


def _make_tags(**tags: str) -> list[dict]:
    return [{"k": key, "v": value} for key, value in tags.items()]


_MAP_ELEMENTS = [
    ("node", 1, "North", _make_tags(amenity="school", leisure="park")),
    ("node", 1, "North", _make_tags(amenity="kindergarten") * 2),
    ("way", 1, "North", _make_tags(amenity="school")),
    ("node", 1, "South", _make_tags(amenity="school")),
    (
        "node",
        2,
        "North",
        _make_tags(amenity="School", shop="school", highway="bus_stop;x"),
    ),
    ("node", 3, "Bare", None),
    ("node", 4, "Bare", [None, {"k": "amenity", "v": None}]),
    ("node", 5, "Không rõ", _make_tags(highway="bus_stop")),
]


def build_edge_case_tables() -> dict[str, pa.Table]:
    """Return all sample input tables with the edge-case rows appended."""
    recrawls = [
        make_listing(8000 + i, **overrides) for i, overrides in enumerate(_RECRAWLS)
    ]
    edge_case_rows = {
        "listings": [
            make_listing(9000 + i, **overrides) for i, overrides in enumerate(_LISTINGS)
        ],
        "listing_recrawls": [*recrawls, *recrawls[:3]],
        "neighborhood_amenities": _AMENITIES,
        "buyer_profiles": [
            make_profile(9000 + i, **overrides) for i, overrides in enumerate(_PROFILES)
        ],
        "map_elements": [
            dict(
                zip(("element_type", "element_id", "district", "tags"), row),
                fetched_at=CRAWLED_AT,
            )
            for row in _MAP_ELEMENTS
        ],
    }
    samples = {
        name: pq.read_table(f"{get_sample_dir('sf0.001')}/{name}.parquet")
        for name in TABLE_SCHEMAS
    }
    return {
        name: make_arrow_table(
            name, [*sample.to_pylist(), *edge_case_rows.get(name, [])]
        )
        for name, sample in samples.items()
    }
