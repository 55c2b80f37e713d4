import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from flatlens.models.features import model_inputs_from_deliveries
from flatlens.models.stored_segments import StoredSegments
from flatlens.operators.cleaning import clean
from flatlens.plans.segments import segment_recrawled_listings
from flatlens.sources.tables import load
from tests.brute_force import (
    to_dense_features,
    find_nearest_centers,
    compute_point_silhouettes,
)
from tests.support import (
    assert_same_rows,
    make_dataframe,
    read_text,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def runs(run_jobs):
    return run_jobs(
        choose_segment_count={},
        segment_listings={},
        segment_recrawled_listings={},
        fit_segment_centers={},
        assign_stored_segments={},
        segment_silhouette={},
        refine_segment_centers={},
    )


@pytest.fixture(scope="module")
def rows(matrix):
    return matrix.rows.toPandas().set_index("id")


@pytest.fixture(scope="module")
def features(matrix, rows):
    return pd.DataFrame(to_dense_features(rows, matrix.preparation), rows.index)


@pytest.fixture(scope="module")
def standardized(features, rows):
    train_features = features[rows.split == "train"]
    return (features - train_features.mean()) / train_features.std(ddof=0).replace(0, 1)


def test_clustering_scores_match_saved_labels(spark, runs, features, standardized):
    result_df, output_dir = runs["choose_segment_count"].result()
    scores = result_df.collect()
    saved_labels = (
        spark.read.parquet(f"{output_dir}/segment_labels.parquet")
        .toPandas()
        .set_index("id")
    )
    assert [score.k for score in scores] == [3, 4, 5, 6]
    for score in scores:
        labels = saved_labels.cluster_id[saved_labels.k == score.k]
        points = standardized.loc[labels.index]
        cluster_sizes = labels.value_counts()
        inertia = ((points - points.groupby(labels).transform("mean")) ** 2).sum().sum()
        silhouette = compute_point_silhouettes(
            features.loc[labels.index].to_numpy(), labels.to_numpy()
        ).mean()
        assert len(cluster_sizes) == score.k
        assert score[1:5] == pytest.approx(
            (len(labels), inertia, cluster_sizes.min(), silhouette), rel=1e-5
        )
        assert score.is_chosen == (
            score.silhouette == max(row.silhouette for row in scores)
        )
    [chosen_k] = [score.k for score in scores if score.is_chosen]
    assert (
        json.loads(read_text(output_dir / "segment_scores.json"))["chosen_k"]
        == chosen_k
    )


def test_listings_are_assigned_to_nearest_training_center(runs, rows, standardized):
    result_df, _ = runs["segment_listings"].result()
    actual = result_df.toPandas().set_index("id")
    labels = actual.cluster_id[rows.index]
    centers = standardized[rows.split == "train"].groupby(labels).mean()
    best_score = runs["choose_segment_count"].result()[0].where("is_chosen").first()
    assert len(actual) == len(rows) and set(actual.k) == {best_score.k} == {
        len(centers)
    }
    assert np.allclose(actual.silhouette, best_score.silhouette)
    assert (
        find_nearest_centers(standardized.to_numpy(), centers.to_numpy()) == labels
    ).all()


def test_recrawls_are_labelled_by_saved_segment_model(
    spark, data_dir, runs, matrix, rows, features
):
    result_df, output_dir = runs["segment_recrawled_listings"].result()
    labels = result_df.toPandas().set_index(["origin", "id"]).cluster_id
    recrawls = model_inputs_from_deliveries(load(spark, data_dir, "listing_recrawls"))
    recrawls = matrix.preparation.encode(recrawls).toPandas().set_index("id")
    train_features = features[rows.split == "train"]
    scale = train_features.std(ddof=0).replace(0, 1).to_numpy()
    centers = train_features.groupby(labels["train"]).mean().to_numpy()
    expected = find_nearest_centers(
        to_dense_features(recrawls, matrix.preparation) / scale, centers / scale
    )
    assert len(labels) == len(rows) + len(recrawls)
    assert (labels["recrawl"][recrawls.index] == expected).all()

    rerun_df = segment_recrawled_listings(
        spark, data_dir, model_dir=f"{output_dir}/segment_model"
    )
    assert collect_sorted_tuples(rerun_df) == collect_sorted_tuples(result_df)
    with pytest.raises(FileNotFoundError, match="No fitted segment model"):
        segment_recrawled_listings(spark, data_dir, model_dir=f"{output_dir}/absent")


def test_centers_and_means_match_saved_labels(spark, runs, rows, features):
    result_df, output_dir = runs["fit_segment_centers"].result()
    actual = result_df.toPandas()
    labels = (
        spark.read.parquet(f"{output_dir}/segment_labels.parquet")
        .toPandas()
        .set_index("id")
    )
    cluster_stats = actual.pivot(index="cluster_id", columns="feature_index")
    train_by_cluster = features[rows.split == "train"].groupby(labels.cluster_id)
    assert np.allclose(cluster_stats.center, train_by_cluster.mean())
    assert np.allclose(
        cluster_stats.mean_value, features.groupby(labels.cluster_id).mean()
    )
    assert list(cluster_stats.train_rows[0]) == list(train_by_cluster.size())


def test_stored_segment_silhouettes_match_brute_force(runs, matrix, rows):
    assigned_df, _ = runs["assign_stored_segments"].result()
    result_df, _ = runs["segment_silhouette"].result()
    labels = assigned_df.toPandas().set_index("id").cluster_id
    points = rows.loc[labels.index, matrix.preparation.scaling.columns].to_numpy()
    point_silhouettes = pd.Series(
        compute_point_silhouettes(points, labels.to_numpy()), labels.index
    )
    actual = result_df.collect()
    assert len(actual) == labels.nunique() + 1
    for cluster_id, size, silhouette in actual:
        expected = (
            point_silhouettes
            if cluster_id is None
            else point_silhouettes[labels == cluster_id]
        )
        assert (size, silhouette) == (
            len(expected),
            pytest.approx(expected.mean(), abs=1e-6),
        )


def test_refined_centers_match_reference_kmeans(spark, data_dir, runs, matrix, rows):
    refined_df, _ = runs["refine_segment_centers"].result()
    scaling = matrix.preparation.scaling
    mean, scale = np.array(
        [(feature.mean, feature.scale) for feature in scaling.features]
    ).T
    stored_centers = (
        load(spark, data_dir, "segment_centers").toPandas().set_index("cluster_id")
    )
    points = rows.loc[rows.split == "train", scaling.columns].to_numpy()
    centers, center_shift, iterations = (
        (stored_centers.to_numpy() - mean) / scale,
        np.inf,
        0,
    )
    while center_shift > 1e-4:
        labels = find_nearest_centers(points, centers)
        new_centers = np.array(
            [points[labels == k].mean(axis=0) for k in range(len(centers))]
        )
        centers, center_shift, iterations = (
            new_centers,
            ((new_centers - centers) ** 2).sum(),
            iterations + 1,
        )
    expected = [
        (cluster_id, *(centers[k] * scale + mean), (labels == k).sum(), iterations)
        for k, cluster_id in enumerate(stored_centers.index)
    ]
    assert_same_rows(collect_sorted_tuples(refined_df), expected)


def test_refine_breaks_ties_by_lowest_id_and_preserves_empty_cluster_center(matrix):
    identical_segments = StoredSegments(
        matrix.preparation.scaling, {7: (9.0,) * 9, -3: (9.0,) * 9}
    )
    refined = identical_segments.refine(matrix.rows, max_iterations=1)
    assert refined.sizes == {-3: matrix.rows.count()}
    assert refined.segments.centers[7] == identical_segments.centers[7]


def test_empty_centers_table_raises(spark, matrix):
    with pytest.raises(ValueError, match="no segment centres"):
        StoredSegments.of(
            make_dataframe(spark, "segment_centers", []), matrix.preparation.scaling
        )
