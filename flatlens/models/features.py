"""Feature preprocessing shared by the price models and market segmentation."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from flatlens.models.scaling import NUMERIC_FEATURES, NumericFeature, NumericScaling
from flatlens.models.split import (
    FOLD_COUNT,
    SEED,
    TEST_SHARE,
    split_priced_listings,
    train_rows,
)
from flatlens.models.vocabulary import INDEX_COLUMNS, MIN_CATEGORY_ROWS, Vocabulary
from flatlens.operators.cleaning import clean
from flatlens.parallel import run_concurrently
from flatlens.schemas import INT, TEXT, build_schema
from flatlens.sources.outputs import OutputFolder
from flatlens.sources.storage import materialize, materialized
from flatlens.sources.tables import create_local_dataframe, read_json_document

MODEL_INPUTS = (*NUMERIC_FEATURES, *INDEX_COLUMNS)


@dataclass(frozen=True)
class InputColumns:
    """The columns of the cleaned listings used as model inputs."""

    numeric: Sequence[str] = NUMERIC_FEATURES
    categorical: Sequence[str] = tuple(INDEX_COLUMNS)

    @property
    def columns(self) -> list[str]:
        """All input column names, deduplicated."""
        return list(dict.fromkeys([*self.numeric, *self.categorical]))

    def check(self, cleaned_df: DataFrame) -> None:
        """Raise ``ValueError`` if inputs are empty, unknown, wrongly typed or leak the target."""
        numeric_columns = {
            f.name for f in cleaned_df.schema if isinstance(f.dataType, NumericType)
        }
        violations = {
            "unknown": set(self.columns) - set(cleaned_df.columns),
            "not numeric": set(self.numeric) - numeric_columns,
            "the target": {"price_per_m2"} & set(self.columns),
        }
        for reason, names in violations.items():
            if names:
                raise ValueError(
                    f"Model inputs that are {reason}: {', '.join(sorted(names))}"
                )
        if not self.columns:
            raise ValueError("A model needs at least one input")


def feature_entry(feature_index: int, value: Column) -> Column:
    """Build a struct that can be appended to the ``FeaturePreparation.entries`` array."""
    return F.struct(F.lit(feature_index).alias("feature_index"), value.alias("value"))


@dataclass(frozen=True)
class FeaturePreparation:
    """Imputation, scaling and category indexing for model inputs, fitted on training data."""

    scaling: NumericScaling
    vocabulary: Vocabulary

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        min_category_rows: int = MIN_CATEGORY_ROWS,
        inputs: InputColumns = InputColumns(),
    ) -> "FeaturePreparation":
        """Fit on cleaned listings. Missing input columns are treated as all null."""
        numeric = tuple(inputs.numeric)
        categorical = tuple(inputs.categorical)
        fit_tasks = [
            lambda: NumericScaling.fit(train_df, numeric),
            lambda: Vocabulary.fit(
                train_df, len(numeric), min_category_rows, categorical
            ),
        ]
        return cls(*run_concurrently(train_df.sparkSession, fit_tasks))

    @property
    def index_columns(self) -> list[str]:
        """The columns that hold the feature index of each categorical input."""
        return self.vocabulary.index_columns

    @property
    def columns(self) -> list[str]:
        """The names of the columns that ``encode`` adds."""
        return [*self.scaling.columns, *self.index_columns]

    def encode(self, cleaned_df: DataFrame) -> DataFrame:
        """Add a ``z_`` column per numeric input and an index column per categorical input."""
        return self.scaling.transform(self.vocabulary.transform(cleaned_df))

    def encode_once(self, inputs_df: DataFrame) -> DataFrame:
        """Like ``encode``, but materialize the vocabulary joins for reuse across repeated reads."""
        return self.scaling.transform(materialize(self.vocabulary.transform(inputs_df)))

    @cached_property
    def feature_count(self) -> int:
        """The length of a full feature vector."""
        max_index = self.vocabulary.categories.agg(F.max("feature_index")).first()[0]
        return len(self.scaling.features) if max_index is None else max_index + 1

    def entries(self) -> Column:
        """Return an encoded row's sparse vector as an array of ``(feature_index, value)`` structs.

        Omitted features are zero.
        """
        indices, values = self._sparse_parts()
        return F.arrays_zip(indices.alias("feature_index"), values.alias("value"))

    def with_vectors(self, encoded_df: DataFrame) -> DataFrame:
        """Add a ``features`` column containing each encoded row as a sparse MLlib vector.

        ``OneHotEncoder`` and ``VectorAssembler`` would add metadata for every feature to the
        schema, which is serialized with every task. Parsing JSON is the only built-in way to
        construct a vector from indices and values.
        """
        indices, values = self._sparse_parts()
        fields = {"type": F.lit(0), "size": F.lit(self.feature_count)}
        fields |= {"indices": indices, "values": values}
        vector = F.struct(
            *(column.alias(name) for name, column in fields.items())
        ).alias("vector")
        parsed = F.from_json(
            F.to_json(F.struct(vector)), build_schema(vector=VectorUDT())
        )
        return encoded_df.withColumn("features", parsed.vector)

    def _sparse_parts(self) -> tuple[Column, Column]:
        scaled_columns = self.scaling.columns
        category_indices = F.array_compact(
            F.array(*self.index_columns).cast("array<int>")
        )
        ones = F.array_repeat(F.lit(1.0), F.array_size(category_indices))
        return F.concat(
            F.lit(list(range(len(scaled_columns)))), category_indices
        ), F.concat(F.array(*scaled_columns), ones)

    def features(self) -> DataFrame:
        """Return metadata for each feature in the vector, including its name and source column."""
        one_hot_df = self.vocabulary.features()
        numeric_df = create_local_dataframe(
            one_hot_df.sparkSession,
            [
                (index, f.name, f.name, "numeric")
                for index, f in enumerate(self.scaling.features)
            ],
            build_schema(
                feature_index=INT, feature_name=TEXT, source_column=TEXT, kind=TEXT
            ),
        )
        first_column_df = one_hot_df.filter(
            F.col("source_column").isin(*self.vocabulary.columns[:1])
        )
        train_row_count = first_column_df.agg(
            F.zeroifnull(F.sum("train_rows"))
        ).scalar()
        numeric_defaults = {
            "category": F.lit(None).cast(TEXT),
            "train_rows": train_row_count,
        }
        return numeric_df.withColumns(numeric_defaults).unionByName(one_hot_df)

    def save(self, folder: OutputFolder) -> None:
        """Save the scaling parameters and vocabulary to a dedicated folder."""
        features = list(map(asdict, self.scaling.features))
        folder.document(
            "scaling", {"features": features, "categorical": self.vocabulary.columns}
        )
        folder.table("categories", self.vocabulary.categories)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeaturePreparation":
        """Load a ``FeaturePreparation`` written by ``save``."""
        metadata = read_json_document(spark, f"{path}/scaling.json")
        scaling = NumericScaling(
            tuple(NumericFeature(**feature) for feature in metadata["features"])
        )
        categories_df = spark.read.parquet(f"{path}/categories.parquet")
        return cls(
            scaling,
            Vocabulary(
                categories_df, tuple(metadata.get("categorical", INDEX_COLUMNS))
            ),
        )


@dataclass(frozen=True)
class FeatureMatrix:
    """All priced listings, split and encoded, with the preprocessing fitted on the training set."""

    rows: DataFrame
    preparation: FeaturePreparation
    fold_count: int = FOLD_COUNT

    @classmethod
    def build(
        cls,
        cleaned_df: DataFrame,
        test_share: float = TEST_SHARE,
        min_category_rows: int = MIN_CATEGORY_ROWS,
        *,
        inputs: InputColumns = InputColumns(),
        seed: int = SEED,
        fold_count: int = FOLD_COUNT,
    ) -> "FeatureMatrix":
        """Scan the listings once to build a narrow, encoded table reused by every model fit."""
        split_df = split_priced_listings(cleaned_df, test_share, seed, fold_count)
        with materialized(_select_input_columns(split_df, inputs)) as inputs_df:
            preparation = FeaturePreparation.fit(
                train_rows(inputs_df), min_category_rows, inputs
            )
            return cls(preparation.encode_once(inputs_df), preparation, fold_count)


def model_inputs(cleaned_df: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Assign priced listings to train/test splits and select the columns needed for modelling."""
    return _select_input_columns(
        split_priced_listings(cleaned_df, test_share), InputColumns()
    )


def _select_input_columns(split_df: DataFrame, inputs: InputColumns) -> DataFrame:
    columns = ["id", "listing_id", "price_per_m2", "split", "fold", *inputs.columns]
    return split_df.select(*dict.fromkeys(columns))


def model_inputs_from_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Clean deliveries, select the model inputs and deduplicate by ``id``. Supports streaming."""
    inputs_df = clean(deliveries_df).select(
        "id", "listing_id", "price_per_m2", *MODEL_INPUTS
    )
    return inputs_df.dropDuplicates(["id"])
