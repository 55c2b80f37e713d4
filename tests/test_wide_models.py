"""Test that model results do not depend on parallelism or on the weights fitting in memory."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from flatlens.models import linear
from flatlens.models.features import FeatureMatrix
from flatlens.models.pricing import PriceModel, PriceRegressor
from flatlens.operators.cleaning import clean
from flatlens.sources.outputs import OutputFolder
from tests.brute_force import (
    to_dense_features,
    predict_least_squares,
    find_nearest_centers,
)
from tests.support import (
    SMALL_TREE_SETTINGS,
    assert_same_rows,
    make_dataframe,
    make_listing,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def matrix(spark):
    listings = [
        make_listing(
            n,
            district=f"D{n % 2}",
            project_name=f"P{n % 4}" if n % 7 else None,
            area_m2=40.0 + n % 11,
            total_price=2_000_000_000 + (n * n % 13 + 5 * (n % 4)) * 100_000_000,
        )
        for n in range(80)
    ]
    return FeatureMatrix.build(
        clean(make_dataframe(spark, "listings", listings)), test_share=0
    )


def test_distributed_fit_matches_least_squares(spark, matrix, tmp_path, monkeypatch):
    in_memory_model = PriceRegressor().fit(matrix.rows, matrix.preparation)
    monkeypatch.setattr(linear, "MAX_FETCHED_PRODUCTS", 0)
    PriceRegressor().fit(matrix.rows, matrix.preparation).save(
        OutputFolder(spark, str(tmp_path))
    )
    distributed_model = PriceModel.load(spark, str(tmp_path))
    predictions = distributed_model.predict(matrix.rows).toPandas()
    features = to_dense_features(predictions, matrix.preparation)
    expected_log_prices, _ = predict_least_squares(
        features, np.log1p(predictions.price_per_m2), features
    )
    assert np.allclose(
        predictions.predicted_price, np.expm1(expected_log_prices), rtol=1e-5
    )
    unseen_df = clean(
        make_dataframe(spark, "listings", [make_listing(1, project_name="New")])
    )
    prices = [
        model.value(unseen_df).first().predicted_price
        for model in (distributed_model, in_memory_model)
    ]
    assert np.isfinite(prices[0]) and prices[0] == pytest.approx(prices[1])


@pytest.mark.parametrize(
    "limit", [0, linear.MAX_FETCHED_PRODUCTS], ids=["tables", "memory"]
)
def test_fit_raises_when_not_converged(matrix, monkeypatch, limit):
    monkeypatch.setattr(linear, "MAX_FETCHED_PRODUCTS", limit)
    monkeypatch.setattr(linear, "MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        PriceRegressor().fit(matrix.rows, matrix.preparation)


def test_normal_equations_are_not_collected_to_driver(matrix, monkeypatch):
    def fail_on_collect(df):
        raise AssertionError(f"{df.columns} were fetched")

    with monkeypatch.context() as patch:
        patch.setattr(type(matrix.rows), "toArrow", fail_on_collect)
        model = PriceRegressor().fit(matrix.rows, matrix.preparation)
    assert model.learner.weights.table.count() == matrix.preparation.feature_count + 1


def assert_converged(segmenter, matrix):
    rows = segmenter.label(matrix.rows).toPandas()
    features = pd.DataFrame(to_dense_features(rows, matrix.preparation))
    points = features / features.std(ddof=0).replace(0, 1)
    for k, inertia in segmenter.inertias.items():
        labels = np.array([clusters[k] for clusters in rows.clusters])
        centers = points.groupby(labels).mean().to_numpy()
        assert (
            len(centers) == k
            and (find_nearest_centers(points.to_numpy(), centers) == labels).all()
        )
        assert inertia == pytest.approx(((points - centers[labels]) ** 2).sum().sum())
    return dict(zip(rows.id, rows.clusters))


@pytest.mark.parametrize("name", ["rf", "gbr"])
def test_ensemble_predictions_are_independent_of_partition_count(
    matrix, configured, name
):
    def fit_and_predict(num_partitions):
        spark_conf = {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with configured(spark_conf):
            df = matrix.rows.repartition(num_partitions)
            model = PriceRegressor(name, trees=SMALL_TREE_SETTINGS).fit(
                df, matrix.preparation
            )
            return collect_sorted_tuples(model.predict(df), "id", "predicted_price")

    assert_same_rows(fit_and_predict(1), fit_and_predict(7))
