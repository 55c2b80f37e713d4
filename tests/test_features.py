import numpy as np
import pytest

from flatlens.models.features import FeaturePreparation
from flatlens.models.split import split_priced_listings
from flatlens.operators.cleaning import clean
from flatlens.plans.features import feature_matrix
from tests.brute_force import to_dense_features
from tests.support import make_dataframe, make_listing, collect_sorted_tuples


def test_saved_feature_vectors_match_vocabulary(spark, data_dir, matrix, tmp_path):
    feature_matrix(spark, data_dir, str(tmp_path))
    features_pdf = spark.read.parquet(f"{tmp_path}/feature_matrix.parquet").toPandas()
    vectors = np.array([vector.toArray() for vector in features_pdf.features])
    assert np.allclose(vectors, to_dense_features(features_pdf, matrix.preparation))


def test_infrequent_categories_are_grouped_and_unseen_categories_encode_as_zeros(spark):
    project_names = ["Common"] * 10 + ["Rare"] * 9 + [None]
    train_df = spark.createDataFrame(
        [
            (n, name, [1.0, 2.0, 3.0, 10.0, None][n % 5])
            for n, name in enumerate(project_names)
        ],
        "id long, project_name string, area_m2 double",
    )
    preparation = FeaturePreparation.fit(train_df)
    area, bedrooms = preparation.scaling.features[:2]
    assert (area.missing_count, area.fill_value) == (4, 2.5)
    assert (bedrooms.missing_count, bedrooms.fill_value, bedrooms.scale) == (20, 0, 1)
    assert collect_sorted_tuples(
        preparation.features(), "feature_index", "feature_name", "train_rows"
    )[8:] == [
        (8, "apartment_type", 20),
        (9, "district_clean_missing", 20),
        (10, "direction_clean_missing", 20),
        (11, "project_name_Common", 10),
        (12, "project_name_infrequent", 10),
    ]

    test_df = spark.createDataFrame(
        enumerate(["Common", "Rare", None, "New"]), ["id", "project_name"]
    )
    encoded_rows = (
        preparation.with_vectors(preparation.encode(test_df)).orderBy("id").collect()
    )
    project_features = [list(row.features.toArray()[11:]) for row in encoded_rows]
    assert project_features == [[1, 0], [0, 1], [0, 1], [0, 0]]


def test_duplicate_listings_share_split_and_fold(spark):
    duplicates = [
        make_listing(row_id, listing_id=row_id % 500) for row_id in range(1500)
    ]
    split_df = split_priced_listings(
        clean(make_dataframe(spark, "listings", duplicates)), test_share=0.4
    )
    assignments = collect_sorted_tuples(
        split_df.select("listing_id", "split", "fold").distinct()
    )
    assert len(assignments) == 500
    assert sum(split == "test" for _, split, _ in assignments) == pytest.approx(
        200, abs=30
    )
    with pytest.raises(ValueError, match="test_share"):
        split_priced_listings(split_df, test_share=1)
