"""Tests that every job handles documents and pages containing only null or empty text."""

from functools import partial

import pytest

from flatlens.llm import queries
from flatlens.parallel import run_concurrently
from tests.llm.corpus import table
from tests.support import collect_sorted_tuples

TEXTS = {1: None, 2: ""}

# Expected values for a subset of each job's output columns.
EXPECTED = {
    queries.warc_round_trip: {"payload_bytes": [0, 0], "refers_to": [None, 1]},
    queries.fertility_rules: {"n_words": [0, 0], "kept": [False, False]},
    queries.quality_classifier: {"score": [0.5, 0.5]},
    queries.token_counts: {"n_tokens": [0, 0]},
    queries.orc_token_store: {"start": [0, 1], "n_tokens": [1, 1]},
    queries.best_fit_packing: {"sequence_id": [0, 0], "offset": [0, 1]},
    queries.simhash_dedup: {"fingerprint": ["0" * 16] * 2, "component_id": [1, 1]},
    queries.benchmark_decontamination: {"contaminated": [False, False]},
    queries.substring_dedup: {"text": [None, ""], "removed_chars": [0, 0]},
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("blank")
    rows = [(doc_id, text, None) for doc_id, text in TEXTS.items()]
    tables = {
        "documents": table(spark, rows, "doc_id long, text string, lang string"),
        "pages": table(spark, rows, "page_id long, html string, url string"),
        "labels": table(spark, [(1, 0), (2, 1)], "doc_id long, quality int"),
        "benchmark": table(
            spark, [(None, "one"), (2, "made up")], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{input_dir}/{name}.parquet")
    runs = [partial(job, spark, str(input_dir)) for job in EXPECTED]
    return dict(zip(EXPECTED, run_concurrently(spark, runs)))


@pytest.mark.parametrize("job", EXPECTED)
def test_handles_null_and_empty_text(results, job):
    actual, expected = results[job], EXPECTED[job]
    assert collect_sorted_tuples(actual, actual.columns[0], *expected) == list(
        zip(TEXTS, *expected.values())
    )
