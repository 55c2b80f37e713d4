"""Brute-force reference implementations of the model computations, using dense arrays."""

import numpy as np
import pandas as pd

from flatlens.models.features import FeaturePreparation
from flatlens.models.scaling import NUMERIC_FEATURES
from flatlens.models.vocabulary import INDEX_COLUMNS


def to_dense_features(
    encoded: pd.DataFrame, preparation: FeaturePreparation
) -> np.ndarray:
    """Expand encoded rows into dense feature vectors."""
    numeric_columns = preparation.scaling.columns
    vectors = np.zeros((len(encoded), preparation.feature_count))
    vectors[:, : len(numeric_columns)] = encoded[numeric_columns]
    for column in INDEX_COLUMNS.values():
        is_known = encoded[column].notna().to_numpy()
        vectors[is_known.nonzero()[0], encoded[column][is_known].astype(int)] = 1
    return vectors


def prepare_reference_features(
    train: pd.DataFrame, rows: pd.DataFrame, numeric_columns=NUMERIC_FEATURES
) -> np.ndarray:
    """Build unscaled features for ``rows``; fit imputation and rare-category grouping on ``train``."""
    numeric_columns = list(numeric_columns)
    columns = [
        rows[numeric_columns]
        .fillna(train[numeric_columns].median())
        .fillna(0)
        .to_numpy()
    ]
    for name in INDEX_COLUMNS:
        counts, values = train[name].fillna("missing").value_counts(), rows[
            name
        ].fillna("missing")
        columns += [values == category for category in counts.index[counts >= 10]]
        columns.append(values.isin(counts.index[counts < 10]))
    return np.column_stack(columns)


def predict_least_squares(
    x_train: np.ndarray, y_train, x_test: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return predictions for ``x_test`` and a mask of where all least-squares solutions agree."""
    x_train, x_test = (np.column_stack([x, np.ones(len(x))]) for x in (x_train, x_test))
    pseudoinverse = np.linalg.pinv(x_train, rcond=1e-10)
    is_unique = np.abs(x_test - x_test @ pseudoinverse @ x_train).max(axis=1) < 1e-8
    return x_test @ pseudoinverse @ np.asarray(y_train), is_unique


def regression_metrics(actual, predicted) -> tuple[float, float, float]:
    """Return MAE, RMSE and R-squared."""
    errors = np.asarray(actual) - np.asarray(predicted)
    mse = (errors**2).mean()
    return np.abs(errors).mean(), np.sqrt(mse), 1 - mse / np.var(np.asarray(actual))


def find_nearest_centers(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest center."""
    return ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)


def compute_point_silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette coefficient from all pairwise distances."""
    scores = np.zeros(len(points))
    cluster_masks = [labels == label for label in np.unique(labels)]
    for index, point in enumerate(points):
        distances, same_cluster = (
            np.linalg.norm(points - point, axis=1),
            labels == labels[index],
        )
        if same_cluster.sum() > 1:
            intra_distance = distances[same_cluster].sum() / (same_cluster.sum() - 1)
            inter_distance = min(
                distances[mask].mean() for mask in cluster_masks if not mask[index]
            )
            scores[index] = (inter_distance - intra_distance) / (
                max(intra_distance, inter_distance) or 1
            )
    return scores
