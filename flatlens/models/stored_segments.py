"""Segments defined by stored cluster centres over the nine numeric features."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from math import dist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.models.scaling import NumericScaling
from flatlens.schemas import DOUBLE, INT, LONG, build_schema
from flatlens.sources.tables import create_local_dataframe

# Centres are inlined into the query plan, so their number must stay small.
MAX_CENTERS = 1000

CONVERGENCE_TOLERANCE = 1e-4
MAX_ITERATIONS = 300


@dataclass(frozen=True)
class StoredSegments:
    """Cluster centres keyed by cluster id and standardised with ``scaling``."""

    scaling: NumericScaling
    centers: Mapping[int, tuple[float, ...]]

    @classmethod
    def of(cls, centers_df: DataFrame, scaling: NumericScaling) -> "StoredSegments":
        """Collect and standardise centres given in the original feature units."""
        rows = centers_df.take(MAX_CENTERS + 1)
        if not rows:
            raise ValueError("There are no segment centres to assign listings to")
        if len(rows) > MAX_CENTERS:
            raise ValueError(f"At most {MAX_CENTERS} segment centres are supported")
        scaled_centers = {
            row.cluster_id: tuple(f.standardize(row[f.name]) for f in scaling.features)
            for row in rows
        }
        return cls(scaling, scaled_centers)

    def assign(self, scaled_df: DataFrame) -> DataFrame:
        """Add the nearest centre's ``cluster_id`` and ``distance``, breaking ties by lowest id."""

        def build_candidate_sql(cluster_id: int, center: tuple[float, ...]) -> str:
            diffs = [
                f"({column} - {coord!r}D)"
                for column, coord in zip(self.scaling.columns, center)
            ]
            squared_distance = " + ".join(f"{diff} * {diff}" for diff in diffs)
            return f"struct({squared_distance} AS _square, {cluster_id}L AS cluster_id)"

        candidates = ", ".join(
            build_candidate_sql(*item) for item in self.centers.items()
        )
        # Using a generator stops Spark from inlining the search into downstream cluster filters.
        nearest = F.expr(f"inline(array(array_min(array({candidates}))))")
        return (
            scaled_df.select("*", nearest)
            .withColumn("distance", F.sqrt("_square"))
            .drop("_square")
        )

    def label(self, cleaned_df: DataFrame) -> DataFrame:
        """Add only ``cluster_id`` to unscaled listings."""
        return self.assign(self.scaling.transform(cleaned_df)).select(
            *cleaned_df.columns, "cluster_id"
        )

    def refine(
        self, scaled_df: DataFrame, max_iterations: int = MAX_ITERATIONS
    ) -> "Refinement":
        """Refine the centres with Lloyd's algorithm. Empty clusters keep their previous centre.

        MLlib's K-Means does not accept initial centres. Each iteration here is a single
        aggregation that returns one row per centre.
        """
        columns, segments = self.scaling.columns, self
        agg_exprs = F.count("*"), *map(F.avg, columns)
        points_df = scaled_df.select(*columns).persist()
        try:
            for iteration in range(1, max_iterations + 1):
                stats = (
                    segments.assign(points_df)
                    .groupBy("cluster_id")
                    .agg(*agg_exprs)
                    .collect()
                )
                means = {cluster_id: tuple(mean) for cluster_id, _, *mean in stats}
                shift = sum(
                    dist(mean, segments.centers[key]) ** 2
                    for key, mean in means.items()
                )
                segments = replace(segments, centers={**segments.centers, **means})
                if shift <= CONVERGENCE_TOLERANCE:
                    break
        finally:
            points_df.unpersist()
        return Refinement(segments, {row[0]: row[1] for row in stats}, iteration)


@dataclass(frozen=True)
class Refinement:
    """Refined centres, cluster sizes from the last iteration, and the iteration count."""

    segments: StoredSegments
    sizes: Mapping[int, int]
    iterations: int

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the centres in the original feature units, using the stored centres' layout."""
        features = self.segments.scaling.features
        rows = [
            (
                cluster_id,
                *(feature.restore(coord) for feature, coord in zip(features, center)),
                self.sizes.get(cluster_id, 0),
                self.iterations,
            )
            for cluster_id, center in self.segments.centers.items()
        ]
        feature_types = {feature.name: DOUBLE for feature in features}
        schema = build_schema(
            cluster_id=LONG, **feature_types, train_rows=LONG, round_count=INT
        )
        return create_local_dataframe(spark, rows, schema)
