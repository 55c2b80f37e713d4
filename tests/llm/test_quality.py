"""Tests for the tokenizer fertility rules and the quality classifier."""

import math
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from flatlens.llm import queries
from flatlens.llm.additive_model import AdditiveModel, BoostingParams
from flatlens.llm.fertility import apply_fertility_rules, measure_fertility
from flatlens.llm.quality import classify_quality, drop_low_quality
from flatlens.llm.tokenizing import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    normalize_document_rows,
    generate_prose,
    table,
    with_edge_case_rows,
    words,
)
from tests.support import (
    assert_same_rows,
    get_final_plan,
    get_sample_dir,
    collect_sorted_tuples,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.PIECE_VOCABULARY)


def generate_low_quality_text(seed: int) -> str:
    """Generate synthetic text with a high proportion of symbols."""
    return " ".join(f"{word.upper()}$%" for word in words(300, seed))


def test_word_statistics_match_reference_sql(spark, vocabulary):
    boundary_texts = [" ".join(words(n, 1)) + " a b c d e a b c d e" for n in (39, 40)]
    docs_df = make_documents_df(
        spark,
        enumerate(
            [*EDGE_CASE_TEXTS, *boundary_texts, "a b c d e", "a b c d e", "a " * 6]
        ),
    )
    connection = duckdb.connect()
    connection.register("documents", docs_df.select("doc_id", "text").toArrow())
    expected = connection.sql(queries.reference_sql("word_statistics"))
    actual_df = apply_fertility_rules(docs_df, vocabulary)
    assert_same_rows(
        collect_sorted_tuples(actual_df, *expected.columns), expected.fetchall()
    )


def test_token_metrics_match_reference_tokenizer(spark, vocabulary):
    tokenizer = SentencePieceProcessor(model_proto=vocabulary.content)
    rows = with_edge_case_rows()
    expected = []
    for doc_id, text in normalize_document_rows(rows):
        doc_words = [word.decode() for word in text.encode().split()]
        ids = tokenizer.encode(" ".join(doc_words))
        size = max(len(ids), 1)
        entropy = sum(n / size * math.log2(size / n) for n in Counter(ids).values())
        metrics = (
            sum(map(len, doc_words)) / size,
            sum(map(tokenizer.is_byte, ids)) / size,
            float(entropy),
        )
        expected.append((doc_id, len(ids), *metrics))
    columns = (
        "doc_id",
        "n_tokens",
        "chars_per_token",
        "byte_fallback_share",
        "token_entropy",
    )
    metrics_df = measure_fertility(make_documents_df(spark, rows), vocabulary)
    assert_same_rows(collect_sorted_tuples(metrics_df, *columns), expected)


def test_byte_level_vocabulary_counts_partial_characters_as_byte_fallback(spark):
    docs_df = make_documents_df(spark, [(1, "plain words"), (2, "🏡")])
    metrics_df = measure_fertility(docs_df, Vocabulary.load(queries.PACKING_VOCABULARY))
    assert collect_sorted_tuples(metrics_df, "doc_id", "byte_fallback_share") == [
        (1, 0.0),
        (2, 1.0),
    ]


def test_fertility_band_is_selected_by_language_or_script(spark, vocabulary):
    to_greek = str.maketrans("abcdefghilmnorsté", "αβψδεφγηιλμνορστέ")
    latin_rows = [(n, generate_prose(300, n), "xx") for n in range(30)]
    greek_rows = [
        (100 + n, generate_prose(300, n).translate(to_greek), "yy") for n in range(30)
    ]
    # Synthetic cases: mislabelled, unlabelled, low quality, corrupted, repetitive and rare language.
    cases = [
        (201, generate_prose(300, 41).translate(to_greek), "xx"),
        (202, generate_prose(300, 42).translate(to_greek), None),
        (203, generate_low_quality_text(43), "xx"),
        (204, generate_prose(300, 44).replace("a", "\U00010300"), "xx"),
        (205, " ".join("o" * n for n in range(100, 160)), "xx"),
        (
            206,
            "Это обычный текст на русском языке, в котором больше десяти разных слов.",
            "zz",
        ),
    ]
    docs_df = table(
        spark,
        [*latin_rows, *greek_rows, *cases],
        "doc_id long, text string, lang string",
    )
    actual = collect_sorted_tuples(
        apply_fertility_rules(docs_df, vocabulary),
        "doc_id",
        "band",
        "kept",
        "rejected_for",
    )
    assert all(is_kept for _, _, is_kept, _ in actual[:60])
    assert [row[1:3] for row in actual[60:]] == [
        ("lang:xx", False),
        ("script:Greek", True),
        *[("lang:xx", False)] * 3,
        (None, True),
    ]
    assert [row[3] for row in actual[62:64]] == [
        "chars_per_token",
        "byte_fallback_share",
    ]


def test_empty_input_returns_empty_results(spark, vocabulary):
    assert apply_fertility_rules(make_documents_df(spark, []), vocabulary).isEmpty()
    assert classify_quality(
        make_documents_df(spark, []), table(spark, [(1, 1)], LABELS_SCHEMA)
    ).isEmpty()


def test_learning_feature_interaction_requires_pairwise_term():
    x_train, x_test = np.random.default_rng(0).uniform(-1, 1, (2, 3000, 4))

    def compute_labels(features):
        return (features[:, 1] * features[:, 3] > 0) & (features[:, 0] > -0.8)

    def compute_accuracy(model):
        return ((model.probabilities(x_test) > 0.5) == compute_labels(x_test)).mean()

    pairwise_model = AdditiveModel.fit(
        x_train, compute_labels(x_train).astype(float), BoostingParams(pairs=1)
    )
    main_effects_model = AdditiveModel.fit(
        x_train, compute_labels(x_train).astype(float), BoostingParams(pairs=0)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        compute_accuracy(pairwise_model) > 0.93
        and compute_accuracy(main_effects_model) < 0.65
    )


def test_held_out_recall_exceeds_threshold_for_each_class(spark):
    scores_df = queries.quality_classifier(spark, get_sample_dir("sf0.01"))
    labelled_df = scores_df.join(
        queries.read_corpus_table(spark, get_sample_dir("sf0.01"), "labels"), "doc_id"
    )
    held_out_pdf = labelled_df.where("held_out").toPandas()
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.85


def test_scores_ignore_held_out_labels_and_cover_edge_case_rows(spark):
    rows = with_edge_case_rows(
        [
            generate_low_quality_text(n) if n % 3 == 0 else generate_prose(100 + n, n)
            for n in range(90)
        ]
    )
    held_out_ids = {n for n in range(200) if zlib.crc32(str(n).encode()) % 5 == 0}
    invalid_labels = [(1, None), (None, 1), (2, 7), (5000, 0)]
    true_labels = [(n, int(n % 3 > 0)) for n in range(90)]
    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out_ids else label)
        for doc_id, label in true_labels
    ]
    baseline, perturbed = (
        collect_sorted_tuples(
            classify_quality(
                make_documents_df(spark, rows),
                table(spark, labels, LABELS_SCHEMA),
                0.3,
                60,
            )
        )
        for labels in (true_labels, flipped_labels + invalid_labels)
    )
    assert baseline == perturbed and len(baseline) == len(rows) - 1
    assert all(
        (doc_id in held_out_ids) == is_held_out and 0 <= score <= 1
        for doc_id, is_held_out, score, _ in baseline
    )
    assert {
        (doc_id, predicted) for doc_id, _, _, predicted in baseline if doc_id < 90
    } == set(true_labels)


def test_rejected_rows_are_dropped_in_one_scan_without_a_shuffle(spark):
    texts = [
        generate_low_quality_text(n) if n % 3 == 0 else generate_prose(100 + n, n)
        for n in range(60)
    ]
    docs_df = make_documents_df(spark, with_edge_case_rows(texts))
    labels_df = table(spark, [(n, int(n % 3 > 0)) for n in range(60)], LABELS_SCHEMA)
    filtered_df = drop_low_quality(docs_df, labels_df)
    predictions_df = classify_quality(docs_df, labels_df)
    assert collect_sorted_tuples(filtered_df, "doc_id") == collect_sorted_tuples(
        predictions_df.where("predicted = 1"), "doc_id"
    )
    assert collect_sorted_tuples(filtered_df.where("doc_id < 60"), "doc_id") == [
        (n,) for n in range(60) if n % 3
    ]
    plan = get_final_plan(filtered_df)
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and plan.count("Python") == 1
        and "Exchange" not in plan
    )


def test_classifier_accepts_all_documents_when_labels_are_empty(spark):
    predictions_df = classify_quality(
        make_documents_df(spark, [(1, "text"), (2, None)]),
        table(spark, [], LABELS_SCHEMA),
    )
    assert collect_sorted_tuples(predictions_df, "score", "predicted") == [(0.5, 1)] * 2
