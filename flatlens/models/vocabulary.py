"""One-hot feature indexes for categorical columns, by default district, direction and project.

District and project cardinality grows with the market, so the vocabulary is a lookup table joined
to the listings. Unlike with MLlib's ``StringIndexer``, it is never collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens.operators.joins import fits_broadcast, lookup_join
from flatlens.operators.ranking import with_global_rank
from flatlens.schemas import INT, LONG, TEXT, build_schema, add_missing_columns
from flatlens.sources.storage import materialize
from flatlens.sources.tables import create_local_dataframe

# Maps each categorical column to its feature index column, in feature vector order.
INDEX_COLUMNS = {
    "district_clean": "district_index",
    "direction_clean": "direction_index",
    "project_name": "project_index",
}

MISSING_CATEGORY = "missing"
MIN_CATEGORY_ROWS = 10

_CATEGORIES_SCHEMA = build_schema(
    source_column=TEXT, category=TEXT, train_rows=LONG, kind=TEXT, feature_index=INT
)


def _add_missing_category_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return add_missing_columns(df, build_schema(**dict.fromkeys(columns, TEXT)))


@dataclass(frozen=True)
class Vocabulary:
    """Every category seen in training, with its ``kind``, ``train_rows`` and ``feature_index``.

    Each frequent category has its own index; infrequent categories share one index per column.
    """

    categories: DataFrame
    columns: Sequence[str] = tuple(INDEX_COLUMNS)

    @property
    def index_columns(self) -> list[str]:
        """Names of the columns added by ``transform``."""
        return [INDEX_COLUMNS.get(name, f"{name}_code_index") for name in self.columns]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        first_index: int,
        min_rows: int = MIN_CATEGORY_ROWS,
        columns: Sequence[str] = tuple(INDEX_COLUMNS),
    ) -> "Vocabulary":
        """Assign indexes from ``first_index`` by column, then category, infrequent group last."""
        if not columns:
            return cls(
                create_local_dataframe(train_df.sparkSession, [], _CATEGORIES_SCHEMA),
                columns,
            )
        is_frequent = F.col("train_rows") >= min_rows
        counts_df = materialize(
            _add_missing_category_columns(train_df, columns)
            .select(*(F.col(name).cast(TEXT) for name in columns))
            .unpivot([], list(columns), "source_column", "category")
            .fillna(MISSING_CATEGORY)
            .groupBy("source_column", "category")
            .agg(F.count("*").alias("train_rows"))
            .withColumn("kind", F.when(is_frequent, "frequent").otherwise("infrequent"))
        )
        infrequent_groups_df = (
            counts_df.filter(~is_frequent).select("source_column", "kind").distinct()
        )
        features_df = counts_df.filter(is_frequent).unionByName(
            infrequent_groups_df, allowMissingColumns=True
        )
        column_position = F.array_position(F.lit(list(columns)), F.col("source_column"))
        indexed_df = with_global_rank(
            features_df, [column_position, "kind", "category"], "feature_index"
        ).withColumn("feature_index", F.col("feature_index") + (first_index - 1))
        is_infrequent = F.col("kind") == "infrequent"
        # Safe to broadcast: at most one row per source column.
        shared_indexes_df = F.broadcast(
            indexed_df.filter(is_infrequent).select("source_column", "feature_index")
        )
        infrequent_df = counts_df.filter(is_infrequent).join(
            shared_indexes_df, "source_column"
        )
        return cls(
            materialize(indexed_df.filter(~is_infrequent).unionByName(infrequent_df)),
            columns,
        )

    @cached_property
    def index_ranges(self) -> dict[str, tuple[int, int]]:
        """Inclusive feature index range for each index column."""
        bounds = F.struct(F.min("feature_index"), F.max("feature_index"))
        ranges = dict(self.categories.groupBy("source_column").agg(bounds).collect())
        column_pairs = zip(self.columns, self.index_columns)
        return {
            index_col: tuple(ranges.get(source_col, (0, -1)))
            for source_col, index_col in column_pairs
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the index columns, using null for categories not seen in training.

        A vocabulary too large to broadcast is materialised per column, so the input is shuffled
        only for columns whose own lookup table is still too large.
        """
        df = _add_missing_category_columns(df, self.columns)
        can_broadcast = fits_broadcast(self.categories)
        for source_col, index_col in zip(self.columns, self.index_columns):
            lookup_df = self.categories.filter(
                F.col("source_column") == source_col
            ).select(
                F.col("category").alias("_category"),
                F.col("feature_index").alias(index_col),
            )
            lookup_df = lookup_df if can_broadcast else materialize(lookup_df)
            category = F.coalesce(F.col(source_col).cast(TEXT), F.lit(MISSING_CATEGORY))
            keyed_df = df.withColumn("_category", category)
            df = lookup_join(keyed_df, lookup_df, ["_category"], spread_by="id")
        return df.drop("_category")

    def features(self) -> DataFrame:
        """Return one row per one-hot feature, with its name and training row count."""
        category = F.when(F.col("kind") == "frequent", F.col("category")).alias(
            "category"
        )
        feature_name = F.concat_ws("_", "source_column", F.coalesce("category", "kind"))
        return (
            self.categories.groupBy("feature_index", "source_column", "kind", category)
            .agg(F.sum("train_rows").alias("train_rows"))
            .withColumn("feature_name", feature_name)
        )
