import hashlib
import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from flatlens.models.pricing import MODEL_NAMES, PriceModel, PriceRegressor
from flatlens.models.split import holdout_rows, train_rows
from flatlens.operators.cleaning import filter_priced
from flatlens.plans.stages import cleaned_listings
from flatlens.sources.outputs import OutputFolder
from flatlens.sources.tables import load
from tests.brute_force import to_dense_features, predict_least_squares
from tests.support import (
    SMALL_TREE_SETTINGS,
    read_text,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def runs(run_jobs):
    small_tree_options = {"trees": SMALL_TREE_SETTINGS}
    return run_jobs(
        linear_price_model={},
        linear_cross_validation={},
        log_target_comparison={},
        price_model_experiment={},
        score_recrawled_listings={},
        forest_price_model=small_tree_options,
        boosted_price_model=small_tree_options,
        worst_predictions=small_tree_options,
        prediction_error_causes=small_tree_options,
    )


@pytest.fixture(scope="module")
def rows(matrix):
    return matrix.rows.toPandas().set_index("id")


@pytest.fixture(scope="module")
def assert_least_squares(matrix):
    """Check predictions for encoded rows against a dense least-squares fit, where it is unique."""

    def check_predictions(predicted, encoded, train, log_target=True):
        target = np.log1p(train.price_per_m2) if log_target else train.price_per_m2
        features = (
            to_dense_features(pdf, matrix.preparation) for pdf in (train, encoded)
        )
        expected, is_unique = predict_least_squares(
            next(features), target, next(features)
        )
        expected = np.expm1(expected) if log_target else expected
        predicted = predicted.set_index("id").predicted_price[encoded.index].to_numpy()
        assert np.isfinite(predicted).all() and is_unique.mean() > 0.8
        assert np.allclose(predicted[is_unique], expected[is_unique], rtol=1e-3)

    return check_predictions


@pytest.mark.parametrize("name", ["dummy", "rf", "gbr"])
def test_save_and_load_preserves_predictions(spark, matrix, tmp_path, name):
    model = PriceRegressor(name, trees=SMALL_TREE_SETTINGS).fit(
        train_rows(matrix.rows), matrix.preparation
    )
    model.save(OutputFolder(spark, str(tmp_path)))
    before, after = (
        collect_sorted_tuples(
            price_model.predict(holdout_rows(matrix.rows)), "id", "predicted_price"
        )
        for price_model in (model, PriceModel.load(spark, str(tmp_path)))
    )
    assert before == after


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_models_handle_constant_target_and_empty_training_set(matrix, name):
    constant_price_df = matrix.rows.withColumn("price_per_m2", F.lit(5e7))
    for train_df, expected in [
        (constant_price_df, pytest.approx(5e7)),
        (constant_price_df.limit(0), None),
    ]:
        model = PriceRegressor(name).fit(train_df, matrix.preparation)
        assert model.predict(matrix.rows).first().predicted_price == expected
