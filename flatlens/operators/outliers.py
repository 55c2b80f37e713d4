"""Statistical outlier detection for unit prices. Thresholds are computed once, over all prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens.operators.quantiles import exact_quantiles
from flatlens.operators.statistics import iqr_fences, has_variation


def with_iqr_outlier_side(cleaned: DataFrame) -> DataFrame:
    """Add the IQR fences and ``side``, which is low or high for outliers and null otherwise."""
    quartiles = exact_quantiles(cleaned, "price_per_m2", {"q1": 0.25, "q3": 0.75})
    limits = quartiles.select(*iqr_fences()).first() or (None, None)
    lower, upper = (F.lit(limit).cast("double") for limit in limits)
    price = F.col("price_per_m2")
    side = F.when(price < lower, "low").when(price > upper, "high")
    return cleaned.withColumns(
        {"side": side, "lower_limit": lower, "upper_limit": upper}
    )


def with_z_score(cleaned: DataFrame) -> DataFrame:
    """Add ``z_score`` using the sample standard deviation; null if prices have no variance."""
    price = F.col("price_per_m2")
    std_expr = F.when(has_variation(price), F.stddev_samp(price))
    mean, std_dev = (
        F.lit(x).cast("double") for x in cleaned.agg(F.avg(price), std_expr).first()
    )
    return cleaned.withColumn("z_score", F.try_divide(price - mean, std_dev))
