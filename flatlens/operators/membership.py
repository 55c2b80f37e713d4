"""Semi-joins and anti-joins that use Bloom filters to avoid shuffling non-matching wide rows."""

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FILTER_WORDS = 1 << 21
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4

# Above this false positive rate, the filter costs more than it saves.
_MAX_PASS_RATE = 0.9

# Up to this many keys are inlined in an IN predicate, which is pushed down to Parquet's indexes.
MAX_IN_LIST_KEYS = 256


def build_bloom_filter(
    keys: DataFrame, max_words: int = MAX_FILTER_WORDS
) -> Callable[[Column], Column]:
    """Build a blocked Bloom filter on the single-column ``keys`` and return its membership test.

    The filter is built eagerly and uses at most ``max_words`` words, which must be a power of two.
    The default 16 MB gives a false positive rate under 1% for up to eight million keys, and higher
    beyond that, so an exact check must follow. A saturated filter is replaced by a literal true,
    which lets Spark optimise away the probes and any scan for non-matching rows.
    """
    key_field = keys.schema[0]
    word_index, mask = _get_word_index_and_mask(F.col(key_field.name), max_words)
    occupied = (
        keys.groupBy(word_index.alias("slot"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    # Estimate key cardinality from the fraction of empty words, then shrink the filter to fit.
    cardinality = -max_words * math.log1p(-occupied.num_rows / (max_words + 1))
    num_words = min(1 << int(cardinality / _KEYS_PER_WORD).bit_length(), max_words)
    words = np.zeros(num_words, np.int64)
    np.bitwise_or.at(
        words, occupied["slot"].to_numpy() % num_words, occupied["bits"].to_numpy()
    )
    fill_ratios = np.bitwise_count(words.view(np.uint64)) / 64
    if np.mean(fill_ratios**_BITS_PER_KEY) > _MAX_PASS_RATE:
        return lambda value: F.lit(True)
    bitmap_table = pa.table({"words": pa.ListArray.from_arrays([0, num_words], words)})
    bitmap = keys.sparkSession.createDataFrame(bitmap_table).scalar()

    def probe(value: Column) -> Column:
        word_index, mask = _get_word_index_and_mask(
            value.cast(key_field.dataType), num_words
        )
        return F.bitwise_not(F.get(bitmap, word_index)).bitwiseAND(mask) == 0

    return probe


def might_contain(keys: DataFrame, column: str) -> Column:
    """Test ``column`` against a Bloom filter of ``keys``; see ``build_bloom_filter``."""
    return build_bloom_filter(keys)(F.col(column))


def bloom_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join to the materialised, single-column ``keys``, pre-filtering rows at the scan."""
    (key,) = keys.columns
    key_values = [value for (value,) in keys.take(MAX_IN_LIST_KEYS + 1)]
    if len(key_values) <= MAX_IN_LIST_KEYS:
        return df.filter(F.col(key).isin(key_values))
    return (
        df.filter(might_contain(keys, key))
        .join(keys, key, "left_semi")
        .select(*df.columns)
    )


def bloom_anti_join(
    df: DataFrame, keys: DataFrame, max_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Anti-join to the materialised, single-column ``keys``, shuffling only candidate matches."""
    (key,) = keys.columns
    might_match = build_bloom_filter(keys, max_words)(F.col(key))
    return df.filter(~might_match).unionByName(
        df.filter(might_match).join(keys, key, "left_anti")
    )


def _get_word_index_and_mask(value: Column, num_words: int) -> tuple[Column, Column]:
    """Hash a value to its Bloom filter word index and its bit mask within that word."""
    digest = F.xxhash64(value)
    shifts = (
        F.shiftright(digest, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), shift) for shift in shifts
    )
    word_index = F.shiftrightunsigned(digest, 6 * _BITS_PER_KEY) % num_words
    return word_index.cast("int"), reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
