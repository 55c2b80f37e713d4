"""The standard projection of a document table used as input by all operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Cast ``text`` to a string, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select non-null ``doc_id`` and ``text`` plus ``extra_columns``, dropping rows without an ID."""
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    return docs_with_id.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty(), *extra_columns
    )
