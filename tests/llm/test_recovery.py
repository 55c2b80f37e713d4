"""Tests that retrying a task after a mid-task worker crash does not affect the output."""

import os

import pytest
from pyspark import TaskContext

from flatlens.llm import queries, warc
from flatlens.llm.packing import tokenize_into_pieces, pack_pieces
from flatlens.llm.tokenizing import Vocabulary
from tests.llm.corpus import generate_prose, table
from tests.support import collect_sorted_tuples


@pytest.fixture
def docs(spark):
    rows = [(n, generate_prose(20 + n % 150, n % 150)) for n in range(200)]
    return table(spark, rows, "doc_id long, text string").coalesce(2)


@pytest.fixture
def unreliable_docs(docs, tmp_path):
    """Wrap `docs` so the worker crashes after emitting its rows on each task's first attempt."""
    crash_marker = tmp_path / "died"

    def crash_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            crash_marker.touch()
            os._exit(1)

    yield docs.mapInArrow(crash_on_first_attempt, docs.schema)
    assert crash_marker.exists()


def test_pages_are_archived_exactly_once_after_task_retry(
    spark, unreliable_docs, tmp_path
):
    pages_df = unreliable_docs.selectExpr(
        "doc_id AS page_id", "NULL AS url", "text AS html"
    )
    warc.write_archives(pages_df, f"{tmp_path}/out")
    actual = collect_sorted_tuples(
        warc.read_archives(spark, f"{tmp_path}/out"), "page_id", "refers_to"
    )
    assert actual == [(n, n - 150 if n >= 150 else None) for n in range(200)]


def test_packing_is_deterministic_across_task_retries(docs, unreliable_docs):
    vocabulary = Vocabulary.load(queries.PACKING_VOCABULARY)
    baseline, retried = (
        collect_sorted_tuples(
            pack_pieces(tokenize_into_pieces(df, vocabulary, 2, 256), 256)
        )
        for df in (docs, unreliable_docs)
    )
    assert retried == baseline
