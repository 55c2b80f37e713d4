"""Synthetic documents for testing the corpus operators."""

import random
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flatlens.sources.tables import create_local_dataframe

_SYLLABLES = (
    "an",
    "be",
    "ch",
    "do",
    "er",
    "fi",
    "go",
    "in",
    "la",
    "mo",
    "ne",
    "or",
    "st",
    "ré",
)
_WORDS = [
    "".join(parts) for size in (2, 3) for parts in product(_SYLLABLES, repeat=size)
]

# Names that the operators use for their own columns.
CONFLICTING_COLUMN_NAMES = (
    "count fingerprint component_id node bucket score predicted label quality start end size "
    "spans excerpt removed_chars item_id piece length ids offset sequence_id rank row _salt"
).split()


def words(word_count: int, seed: int) -> list[str]:
    """Return a seeded random sample of synthetic words."""
    return random.Random(seed).choices(_WORDS, k=word_count)


def generate_prose(word_count: int, seed: int) -> str:
    """Generate synthetic text with punctuation and line breaks."""
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return (
        "".join(
            word + rng.choice(separators) for word in words(word_count, seed)
        ).rstrip(",. \n")
        + "."
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "  two\x0bWORDS\n\n",
    "no\xa0 break\u3000 wide\u2003\n\x85 next \x1c separator \x00 null",
    "İstanbul ÉTÉ Straße e\u0301 \u0301 🏡🏡 漢字かな it's 'quoted' <|endoftext|> 12345 #*$%&|<>",
    "same line\nsame line\r\n \nsame line\n \n",
    "again " * 300,
    "x" * 20_000,
    generate_prose(70_000, seed=-1),
)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame from rows and a DDL schema string."""
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema))


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus extra columns to test name collisions."""
    conflicting_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("kept"))
    return table(spark, rows, "doc_id long, text string").withColumns(
        conflicting_columns
    )


def with_edge_case_rows(
    texts: Sequence[str | None] = (),
) -> list[tuple[int | None, str | None]]:
    """Enumerate ``texts`` and the edge cases, then add a duplicate of row 0 and a null-ID row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, "a text that belongs to no document")]


def normalize_document_rows(rows: Iterable[Sequence]) -> list[tuple[int, str]]:
    """Drop rows with a null ID and replace null text with an empty string, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]
