"""Classify document quality with an additive model over surface statistics of the full text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.llm.additive_model import AdditiveModel, BoostingParams
from flatlens.llm.documents import select_texts, text_or_empty
from flatlens.llm.words import Parts, count_char_classes
from flatlens.operators.batches import map_slices, map_slices_to_double, safe_divide
from flatlens.operators.membership import bloom_semi_join
from flatlens.sources.storage import materialize, scratch_scope

MAX_TRAINING_ROWS = 100_000
DEFAULT_THRESHOLD = 0.3

# Character classes whose share of the text is a feature. Each character counts toward its first match.
_CHARACTER_SHARES = {
    "upper_share": r"\p{Lu}",
    "other_letter_share": r"[\p{L}\p{M}]",
    "digit_share": r"\p{N}",
    "space_share": r"\s",
    "stop_share": r"[.,;:]",
    "emphasis_share": r"[!?]",
    "symbol_share": r"[\p{P}\p{S}]",
}

FEATURES = (
    *_CHARACTER_SHARES,
    "unprintable_share",
    "n_words",
    "word_length",
    "short_word_share",
    "letterless_word_share",
    "repeated_word_share",
    "repeated_run_share",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, selected by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``FEATURES`` per row. Features use only the text and are 0 if it is empty."""

    def extract_batch(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], **_compute_features(batch["text"])}

    schema = ", ".join(["doc_id long", *(f"{name} double" for name in FEATURES)])
    return map_slices(select_texts(docs), extract_batch, schema)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Train a model to predict ``labels.quality``, excluding the holdout set.

    Features are extracted and collected to the driver for at most ``max_rows`` labelled documents,
    sampled by smallest id hash. Labels other than 0 and 1 are ignored, multiple labels for a
    document are averaged, and documents are deduplicated by ``doc_id``.
    """
    texts = select_texts(docs)
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    training_labels = labels.filter(F.col("quality").isin(0, 1) & ~is_held_out())
    targets = training_labels.groupBy(doc_id).agg(F.avg("quality").alias("label"))
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53
    with scratch_scope():
        labelled = materialize(
            targets.join(texts.select("doc_id").distinct(), "doc_id")
        )
        # Prefilter to avoid ranking every row. Far more rows than needed fall below this cutoff.
        candidates = labelled.filter(sample_key * labelled.count() < 2 * max_rows + 100)
        sampled_labels = materialize(
            candidates.orderBy(sample_key, "doc_id").limit(max_rows)
        )
        features = extract_text_features(
            bloom_semi_join(texts, sampled_labels.select("doc_id"))
        )
        deduplicated = features.groupBy("doc_id").agg(
            *(F.min(name).alias(name) for name in FEATURES)
        )
        sample = deduplicated.join(sampled_labels, "doc_id").toArrow().sort_by("doc_id")
    return AdditiveModel.fit(_inputs(sample), sample["label"].to_numpy(), params)


def quality_score(spark: SparkSession, model: AdditiveModel) -> Column:
    """Return the predicted probability that a row's ``text`` is high quality, without a shuffle."""

    def score_batch(texts: pa.Array) -> np.ndarray:
        return model.probabilities(_inputs(_compute_features(texts)))

    return map_slices_to_double(spark, text_or_empty(), score_batch)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Fit a model and return ``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row.

    ``predicted`` is 1 when the score is at least ``threshold``. Empty texts and duplicate rows are
    scored like any other row. If there are no valid training labels, every score is 0.5.
    """
    score = quality_score(
        docs.sparkSession, fit_quality_model(docs, labels, max_training_rows)
    )
    scores = select_texts(docs).select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Keep the rows for which ``classify_quality`` predicts 1, preserving all columns.

    Rows are scored and filtered during the scan, with no shuffle however many are rejected.
    """
    score = quality_score(
        docs.sparkSession, fit_quality_model(docs, labels, max_training_rows)
    )
    return docs.filter(F.col("doc_id").isNotNull()).filter(score >= threshold)


def _compute_features(texts: pa.Array) -> dict[str, np.ndarray]:
    class_counts = count_char_classes(texts, tuple(_CHARACTER_SHARES.values())).T
    words = Parts.words(texts)
    lines = Parts.lines(texts)
    n_words, n_lines = words.counts(), lines.counts()
    word_lengths = pc.utf8_length(words.distinct)
    has_no_letters = pc.invert(pc.match_substring_regex(words.distinct, r"\pL"))
    has_terminal_punct = pc.match_substring_regex(
        lines.distinct, r"""[.?!。]["')]?\s*$"""
    )
    return {
        **dict(zip(FEATURES, safe_divide(class_counts, class_counts.sum(axis=0)))),
        "n_words": n_words.astype(float),
        "word_length": safe_divide(words.total(word_lengths), n_words),
        "short_word_share": safe_divide(
            words.total(pc.less_equal(word_lengths, 3)), n_words
        ),
        "letterless_word_share": safe_divide(words.total(has_no_letters), n_words),
        "repeated_word_share": safe_divide(words.repeats(), n_words),
        "repeated_run_share": safe_divide(words.in_repeated_runs(5), n_words),
        "words_per_line": safe_divide(n_words, n_lines),
        "repeated_line_share": safe_divide(lines.repeats(), n_lines),
        "finished_line_share": safe_divide(lines.total(has_terminal_punct), n_lines),
    }


def _inputs(features: pa.Table | dict[str, np.ndarray]) -> np.ndarray:
    return np.array([np.asarray(features[name]) for name in FEATURES]).T
