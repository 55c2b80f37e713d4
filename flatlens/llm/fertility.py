"""Quality filters based on tokenizer fertility, measured with a public vocabulary.

Prose produces long, varied tokens. Markup, all-caps text and encoding errors produce short or
byte-fallback tokens, and spam repeats the same few. Typical values vary by language, so acceptance
bands are IQR fences computed per language, or per script when the language is unknown.
"""

from dataclasses import dataclass
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlens.llm.documents import select_texts
from flatlens.llm.tokenizing import Vocabulary, encoder
from flatlens.llm.words import Parts, count_char_classes, value_counts
from flatlens.operators.batches import kept_between_tasks, map_slices, safe_divide, sums
from flatlens.operators.joins import hot_key_join
from flatlens.operators.quantiles import exact_quantiles
from flatlens.sources.storage import materialize

SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Bengali",
    "Tamil",
    "Thai",
    "Hangul",
    "Han",
    "Hiragana",
    "Katakana",
)
_CHAR_CLASS_PATTERNS = (
    r"[#*$%&|<>]",
    *(rf"\p{{{script}}}" for script in SCRIPTS),
    r"\p{L}",
)

REPEAT_WINDOW = 5

# Entropy is normalized by its maximum for the text's token count, with that count capped here.
ENTROPY_TOKENS = 64

_MEASURES_SCHEMA = (
    "doc_id long, lang string, script string, n_words long, word_chars long, n_symbols long, "
    "n_dup_lines long, n_repeat_words long, n_tokens long, tokens_per_word double, "
    "chars_per_token double, byte_fallback_share double, token_entropy double, "
    "relative_entropy double"
)


class BandLimits(NamedTuple):
    """Fallback bounds for groups with too few texts, and the minimum margin of a learned band.

    A bound of ``None`` leaves that side unbounded, including in learned bands.
    """

    low: float | None
    high: float | None
    least_margin: float


LIMITS = {
    "byte_fallback_share": BandLimits(None, 0.9, 0.05),
    "chars_per_token": BandLimits(0.3, 12.0, 0.1),
    "relative_entropy": BandLimits(0.4, None, 0.2),
    "tokens_per_word": BandLimits(1.0, inf, 0.1),
}


@dataclass(frozen=True)
class FertilityRules:
    """Thresholds for the base rules and settings for learning acceptance bands.

    A band extends ``fence`` interquartile ranges beyond the quartiles of a group with at least
    ``min_peers`` texts. Metrics are noisier for texts shorter than ``steady_tokens``, so their
    margin is scaled by ``sqrt(steady_tokens / n_tokens)``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    fence: float = 3.0
    min_peers: int = 20
    steady_tokens: int = 600


def measure_fertility(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute word counts and token metrics for each row. All are 0 for a text without words.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words in 5-grams that occur more than once.
    ``token_entropy`` is in bits. ``lang`` is passed through if present in ``docs``, and ``script``
    is the script with the most letters in the text.
    """

    def compute_metrics(batch: pa.RecordBatch) -> dict:
        texts = batch["text"]
        words = Parts.words(texts)
        class_counts = count_char_classes(texts, _CHAR_CLASS_PATTERNS)
        script_counts = class_counts[:, 1:-1]
        script_indices = np.where(
            script_counts.any(axis=1), script_counts.argmax(axis=1), len(SCRIPTS)
        )
        word_chars = words.total(pc.utf8_length(words.distinct))

        tokens = encoder(vocabulary).encode(texts)
        n_tokens = np.diff(tokens.offsets)
        row_indices, counts = value_counts(tokens.ids, tokens.offsets)
        entropy_terms = counts * np.log2(n_tokens[row_indices] / counts)
        entropy = safe_divide(
            np.bincount(row_indices, entropy_terms, len(texts)), n_tokens
        )
        n_byte_tokens = sums(_byte_tokens(vocabulary)[tokens.ids], tokens.offsets)
        return {
            "doc_id": batch["doc_id"],
            "lang": batch["lang"],
            "script": pa.array([*SCRIPTS, "Other"]).take(script_indices),
            "n_words": words.counts(),
            "word_chars": word_chars,
            "n_symbols": class_counts[:, 0],
            "n_dup_lines": Parts.lines(texts).repeats(),
            "n_repeat_words": words.in_repeated_runs(REPEAT_WINDOW),
            "n_tokens": n_tokens,
            "tokens_per_word": safe_divide(n_tokens, words.counts()),
            "chars_per_token": safe_divide(word_chars, n_tokens),
            "byte_fallback_share": safe_divide(n_byte_tokens, n_tokens),
            "token_entropy": entropy,
            "relative_entropy": entropy / np.log2(np.clip(n_tokens, 2, ENTROPY_TOKENS)),
        }

    lang = (
        (F.col("lang") if "lang" in docs.columns else F.lit(None))
        .cast("string")
        .alias("lang")
    )
    return map_slices(select_texts(docs, lang), compute_metrics, _MEASURES_SCHEMA)


def learn_bands(metrics: DataFrame, min_group_size: int) -> DataFrame:
    """Compute each metric's exact ``quartiles``, to three decimals, per ``band`` with enough texts.

    Each text contributes to both its language band and its script band.
    """
    bands = F.explode(
        F.array_compact(F.array(_band_name("lang"), _band_name("script")))
    )
    rounded = metrics.select(
        bands.alias("band"), *(F.round(m, 3).alias(m) for m in LIMITS)
    )
    unpivoted = rounded.unpivot("band", list(LIMITS), "measure", "value")
    quartiles = exact_quantiles(
        unpivoted, "value", {"q1": 0.25, "q3": 0.75}, ["band", "measure"]
    )
    quartiles_by_metric = F.map_from_entries(
        F.collect_list(F.struct("measure", F.struct("q1", "q3")))
    )
    eligible = quartiles.filter(F.col("value_count") >= min_group_size)
    return eligible.groupBy("band").agg(quartiles_by_metric.alias("quartiles"))


def apply_fertility_rules(
    docs: DataFrame, vocabulary: Vocabulary, rules: FertilityRules = FertilityRules()
) -> DataFrame:
    """Return each row's metrics with ``base_failed``, ``band``, ``rejected_for`` and ``kept``.

    A text fails the base rules if it is too short (including empty) or too repetitive. Bands are
    learned from the remaining rows, including duplicates. Each text is checked against its language
    band, falling back to its script band and then to ``LIMITS``, in which case ``band`` is null.
    """
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    metrics = materialize(measure_fertility(docs, vocabulary))
    bands = materialize(learn_bands(metrics.filter(~base_failed), rules.min_peers))

    joined = metrics
    for group_col in ("lang", "script"):
        band_lookup = bands.select(
            "band", F.struct("band", "quartiles").alias(f"by_{group_col}")
        )
        keyed = joined.withColumn("band", _band_name(group_col))
        joined = hot_key_join(keyed, band_lookup, ["band"], spread_by="doc_id")
    band = F.coalesce("by_lang", "by_script")
    reason = F.when(base_failed, "base_rules")
    for metric in LIMITS:
        quartiles = F.try_element_at(band.quartiles, F.lit(metric))
        reason = reason.when(_is_outside_band(metric, quartiles, rules), metric)
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return joined.select(
        *base_cols,
        base_failed.alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("rejected_for"),
        band.band.alias("band"),
        *metrics.drop(*base_cols).columns,
    )


def _band_name(group_col: str) -> Column:
    return F.concat(F.lit(f"{group_col}:"), F.nullif(F.col(group_col), F.lit("")))


def _is_outside_band(metric: str, quartiles: Column, rules: FertilityRules) -> Column:
    limits, value = LIMITS[metric], F.col(metric)
    noise_factor = F.sqrt(rules.steady_tokens / F.greatest("n_tokens", F.lit(1)))
    margin = F.greatest(
        rules.fence * (quartiles.q3 - quartiles.q1), F.lit(limits.least_margin)
    )
    margin *= F.greatest(noise_factor, F.lit(1.0))
    is_outlier = F.lit(False)
    if limits.low is not None:
        is_outlier |= value < F.coalesce(quartiles.q1 - margin, F.lit(limits.low))
    if limits.high is not None:
        is_outlier |= value > F.coalesce(quartiles.q3 + margin, F.lit(limits.high))
    return is_outlier


@kept_between_tasks
def _byte_tokens(vocabulary: Vocabulary) -> np.ndarray:
    return encoder(vocabulary).byte_tokens()
