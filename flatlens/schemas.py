"""Input table schemas. Timestamps are local, without a time zone; monetary values are in VND."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIME = TimestampNTZType()
BINARY = BinaryType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LISTINGS_SCHEMA = build_schema(
    id=LONG,
    listing_id=LONG,
    title=TEXT,
    description=TEXT,
    property_type=TEXT,
    apartment_type=INT,
    project_name=TEXT,
    province=TEXT,
    district=TEXT,
    ward=TEXT,
    street=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    area_m2=DOUBLE,
    bedrooms=DOUBLE,
    bathrooms=DOUBLE,
    direction=DOUBLE,
    balcony_direction=DOUBLE,
    furnishing_status=DOUBLE,
    legal_status=DOUBLE,
    total_price=LONG,
    price_text=TEXT,
    price_per_m2=DOUBLE,
    posted_at=TIME,
    updated_at=TIME,
    image_count=INT,
    status=TEXT,
    source=TEXT,
    url=TEXT,
    crawled_at=TIME,
    created_at=TIME,
    db_updated_at=TIME,
)

# CSV and spreadsheet exports may write prices with decimals or in scientific notation.
EXPORTED_LISTINGS_SCHEMA = build_schema(
    **{field.name: field.dataType for field in LISTINGS_SCHEMA}
    | {"total_price": DOUBLE}
)

LISTING_FILES_SCHEMA = build_schema(file_id=LONG, file_name=TEXT, body=TEXT)

LISTING_WORKBOOKS_SCHEMA = build_schema(
    workbook_id=LONG, file_name=TEXT, content=BINARY
)

AMENITIES_SCHEMA = build_schema(
    ward=TEXT,
    district_clean=TEXT,
    school_count=INT,
    hospital_count=INT,
    supermarket_count=INT,
    park_count=INT,
    bus_stops_count=INT,
    amenity_score=DOUBLE,
)

MAP_ELEMENTS_SCHEMA = build_schema(
    element_id=LONG,
    element_type=TEXT,
    district=TEXT,
    tags=ArrayType(build_schema(k=TEXT, v=TEXT)),
    fetched_at=TIME,
)

BUYER_PROFILES_SCHEMA = build_schema(
    profile_id=LONG,
    name=TEXT,
    budget_vnd=DOUBLE,
    target_bedrooms=INT,
    target_area_m2=DOUBLE,
    preferred_districts=ArrayType(TEXT),
    preferred_cluster=LONG,
)

SEGMENT_CENTERS_SCHEMA = build_schema(
    cluster_id=LONG,
    area_m2=DOUBLE,
    bedrooms=DOUBLE,
    bathrooms=DOUBLE,
    direction_code=DOUBLE,
    balcony_code=DOUBLE,
    furnishing_code=DOUBLE,
    legal_code=DOUBLE,
    image_count=DOUBLE,
    apartment_type=DOUBLE,
)

TABLE_SCHEMAS = {
    "listings": LISTINGS_SCHEMA,
    "listing_recrawls": LISTINGS_SCHEMA,
    "listing_files": LISTING_FILES_SCHEMA,
    "listing_workbooks": LISTING_WORKBOOKS_SCHEMA,
    "neighborhood_amenities": AMENITIES_SCHEMA,
    "map_elements": MAP_ELEMENTS_SCHEMA,
    "buyer_profiles": BUYER_PROFILES_SCHEMA,
    "segment_centers": SEGMENT_CENTERS_SCHEMA,
}


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any ``schema`` columns missing from ``df`` as typed nulls."""
    existing_columns = set(df.columns)
    missing_columns = {
        f.name: F.lit(None).cast(f.dataType)
        for f in schema
        if f.name not in existing_columns
    }
    return df.withColumns(missing_columns) if missing_columns else df


def nan_to_null(df: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """Replace NaN with null in double columns, as Spark treats NaN as larger than any number."""
    replacements = {
        field.name: F.expr(f"nanvl(`{field.name}`, NULL)")
        for field in df.schema
        if field.dataType == DOUBLE and (columns is None or field.name in columns)
    }
    return df.withColumns(replacements) if replacements else df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Ensure every ``schema`` column is present and free of NaN. Extra columns are preserved."""
    return add_missing_columns(nan_to_null(df, schema.names), schema)
