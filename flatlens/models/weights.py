"""Model weights stored as a table, so scoring requires neither feature vectors nor a broadcast."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlens.models.features import FeaturePreparation
from flatlens.operators.joins import fits_broadcast, lookup_join
from flatlens.sources.storage import materialize

# The index of the constant feature, whose weight is the intercept.
INTERCEPT_INDEX = -1


@dataclass(frozen=True)
class WeightTable:
    """Linear functions of the feature vector, with an array of ``weights`` per feature index."""

    table: DataFrame
    preparation: FeaturePreparation

    @cached_property
    def _dense_weights(self) -> dict[int, list[float]]:
        """Weights of the intercept and numeric features, which apply to every row."""
        is_dense = F.col("feature_index") < len(self.preparation.scaling.features)
        return dict(self.table.filter(is_dense).collect())

    def _weights_of(self, index_col: str) -> DataFrame:
        """Return all weights if they fit a broadcast, else the column's subset, which still may."""
        if fits_broadcast(self.table):
            return self.table
        first, last = self.preparation.vocabulary.index_ranges[index_col]
        return materialize(
            self.table.filter(F.col("feature_index").between(first, last))
        )

    def apply(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        """Add an array column with the score of each linear function."""
        numeric_cols = self.preparation.scaling.columns
        dense = self._dense_weights
        weight_cols = {
            index_col: f"_{index_col}_weights"
            for index_col in self.preparation.index_columns
        }
        for index_col, weight_col in weight_cols.items():
            lookup_df = self._weights_of(index_col).toDF(index_col, weight_col)
            encoded_df = lookup_join(encoded_df, lookup_df, [index_col], spread_by="id")

        def build_score_expr(output_idx: int, intercept: float) -> Column:
            terms = [
                f"`{column}` * {dense[i][output_idx]}D"
                for i, column in enumerate(numeric_cols)
                if i in dense
            ]
            terms += [
                f"coalesce(`{weight_col}`[{output_idx}], 0D)"
                for weight_col in weight_cols.values()
            ]
            return F.expr(" + ".join([f"{intercept}D", *terms]))

        scores = F.array(
            *(build_score_expr(*item) for item in enumerate(dense[INTERCEPT_INDEX]))
        )
        return encoded_df.withColumn(output_col, scores).drop(*weight_cols.values())

    def with_smallest(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        """Add the zero-based index of the linear function with the lowest score."""
        argmin = F.array_position(output_col, F.array_min(output_col)) - 1
        return self.apply(encoded_df, output_col).withColumn(output_col, argmin)
