"""Median imputation and standardisation of numeric features."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from math import sqrt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flatlens.operators.quantiles import summarize
from flatlens.schemas import DOUBLE, LONG, TEXT, conform_to_schema, build_schema
from flatlens.sources.tables import create_local_dataframe

NUMERIC_FEATURES = (
    "area_m2",
    "bedrooms",
    "bathrooms",
    "direction_code",
    "balcony_code",
    "furnishing_code",
    "legal_code",
    "image_count",
    "apartment_type",
)

_SCHEMA = build_schema(
    feature_name=TEXT, missing_count=LONG, fill_value=DOUBLE, mean=DOUBLE, scale=DOUBLE
)


@dataclass(frozen=True)
class NumericFeature:
    """A feature's median, plus its mean and population standard deviation after imputation."""

    name: str
    missing_count: int = 0
    fill_value: float = 0.0
    mean: float = 0.0
    scale: float = 1.0

    @classmethod
    def from_summary(cls, summary: Row) -> "NumericFeature":
        """Combine the mean and variance of the observed and imputed values."""
        missing_count = summary.rows - summary.present
        if not summary.present:
            return cls(summary.name, missing_count)
        if summary.is_constant:
            return cls(summary.name, missing_count, summary.median, summary.median)
        missing_rate = missing_count / summary.rows
        offset = summary.median - summary.mean
        variance = (1 - missing_rate) * (summary.variance + missing_rate * offset**2)
        mean = summary.mean + missing_rate * offset
        return cls(
            summary.name, missing_count, summary.median, mean, sqrt(variance) or 1.0
        )

    def standardize(self, value):
        """Convert a number or column to a z-score."""
        return (value - self.mean) / self.scale

    def restore(self, z_score: float) -> float:
        """Convert a z-score back to the feature's original units."""
        return z_score * self.scale + self.mean


@dataclass(frozen=True)
class NumericScaling:
    """Scales each numeric feature into a ``z_`` column. Missing columns are treated as all null."""

    features: tuple[NumericFeature, ...]

    @classmethod
    def fit(
        cls, train_df: DataFrame, names: Sequence[str] = NUMERIC_FEATURES
    ) -> "NumericScaling":
        """Fit on the training data. MLlib's ``Imputer`` would only approximate the medians."""
        if not names:
            return cls(())
        features_df = _conform_features(train_df, names).select(
            *(F.col(n).cast("double") for n in names)
        )
        summaries = summarize(
            features_df.unpivot([], list(names), "name", "value"),
            "value",
            {"median": 0.5},
            ["name"],
            F.count("*").alias("rows"),
            F.count("value").alias("present"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            (F.min("value") == F.max("value")).alias("is_constant"),
        ).collect()
        fitted = {
            summary.name: NumericFeature.from_summary(summary) for summary in summaries
        }
        return cls(tuple(fitted.get(name, NumericFeature(name)) for name in names))

    @property
    def columns(self) -> list[str]:
        """Names of the columns added by ``transform``."""
        return [f"z_{feature.name}" for feature in self.features]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the imputed and standardised feature columns."""
        standardized = {
            column: feature.standardize(
                F.coalesce(feature.name, F.lit(feature.fill_value))
            )
            for column, feature in zip(self.columns, self.features)
        }
        return _conform_features(df, [f.name for f in self.features]).withColumns(
            standardized
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters, one row per feature."""
        return create_local_dataframe(spark, map(astuple, self.features), _SCHEMA)


def _conform_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return conform_to_schema(df, build_schema(**dict.fromkeys(names, DOUBLE)))
