"""Deterministic train/test split and cross-validation folds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens.functions.prices import log_price
from flatlens.operators.cleaning import filter_priced

SEED = 42
TEST_SHARE = 0.2
FOLD_COUNT = 5


def split_priced_listings(
    cleaned_df: DataFrame,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    fold_count: int = FOLD_COUNT,
) -> DataFrame:
    """Return priced listings with ``log_price``, ``split`` and, for training rows, ``fold``.

    Split and fold depend only on a seeded hash of the listing id, so duplicates never leak across
    the split and assignments stay stable when rows are added or the table is repartitioned.
    """
    if not 0 <= test_share < 1:
        raise ValueError(f"test_share must be at least 0 and below 1, not {test_share}")
    if fold_count < 2:
        raise ValueError(f"fold_count must be at least 2, not {fold_count}")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("listing_id").cast("string")))
    hash_value = F.col("_draw")
    is_test = hash_value < test_share * 2**32
    return (
        filter_priced(cleaned_df)
        .withColumn("_draw", F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"))
        .withColumns(
            {
                "log_price": log_price(F.col("price_per_m2")),
                "split": F.when(is_test, "test").otherwise("train"),
                "fold": F.when(~is_test, hash_value % fold_count).cast("int"),
            }
        )
        .drop("_draw")
    )


def train_rows(df: DataFrame) -> DataFrame:
    """Return the training split."""
    return df.filter(F.col("split") == "train")


def holdout_rows(df: DataFrame) -> DataFrame:
    """Return the test split held out for final evaluation."""
    return df.filter(F.col("split") == "test")
