import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flatlens.llm.benchmark_index import HammingIndex, SimHashPrefixSums
from flatlens.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_contamination,
)
from flatlens.llm.words import FoldedWords
from tests.llm.corpus import (
    make_documents_df,
    normalize_document_rows,
    generate_prose,
    table,
    with_edge_case_rows,
)
from tests.support import collect_sorted_tuples

BENCHMARK_SCHEMA = "item_id long, text string"


def test_tokenization_ignores_case_punctuation_and_whitespace():
    tokens = FoldedWords.of(
        pa.array(["L'ÉTÉ,  ΟΔΟΣ 漢字!", "", "«l été»\nοδος漢 字", "été l"])
    )
    first, empty, second, reordered = (
        tokens.hashes[tokens.of_text(i)].tolist() for i in range(4)
    )
    assert (
        first == second
        and len(set(first)) == 5
        and empty == []
        and reordered == first[1::-1]
    )
    assert list(zip(tokens.begins, tokens.ends))[:3] == [(0, 1), (2, 5), (8, 12)]


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    noise = np.packbits(rng.random((3000, 64)) < (radius + 0.5) / 64).view(np.uint64)
    queries = rng.choice(fingerprints, 3000) ^ noise
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert 1000 < len(expected[0]) < 2500
    assert np.array_equal(HammingIndex(fingerprints, radius).search(queries), expected)


@pytest.mark.parametrize("length", [1, 8, 255, 700])
def test_window_fingerprints_match_bitwise_majority_vote(length):
    hashes = np.random.default_rng(1).integers(0, 2**64, 2000, np.uint64) | np.uint64(
        0xFF
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    majority_bits = [
        2 * bits[start : start + length].sum(axis=0) > length
        for start in range(2, 2001 - length, 7)
    ]
    actual = SimHashPrefixSums(hashes, length).fingerprints(range(2, 2000, 7), length)
    assert np.array_equal(actual, np.packbits(majority_bits).view(np.uint64))


def shingles(text: str, width: int) -> set:
    tokens = re.findall(r"[^\W_]+", text.lower())
    return set(zip(*(tokens[offset:] for offset in range(width))))


@pytest.fixture(scope="module")
def items():
    """Return synthetic benchmark items of varying length, twenty of which share a long template."""
    variable_length = [
        generate_prose(word_count, 500 + word_count)
        for word_count in (4, *range(5, 70), 150, 400)
    ]
    templated = [
        f"{generate_prose(40, 7)} {generate_prose(8, 1000 + i)}" for i in range(20)
    ]
    return [*variable_length, *templated]


@pytest.fixture(scope="module")
def rows(items):
    contaminated_texts = [
        f"{generate_prose(i, i)} {item} {generate_prose(i % 3, i)}"
        for i, item in enumerate(items[:70])
    ]
    edited_words = re.sub(r"\w+", "changed", items[60], count=1).split()
    edited_words.insert(30, "inserted")
    variants = [
        items[20].upper().replace(" ", "!!  "),
        " ".join(edited_words),
        generate_prose(16_370, 9) + f" {items[40]} {items[41]} {items[40]}",
        items[50][: len(items[50]) // 2],
        items[50][len(items[50]) // 2 :],
        f"{generate_prose(40, 7)} {generate_prose(8, 2000)}",
    ]
    return with_edge_case_rows(
        [
            *contaminated_texts,
            *variants,
            *(generate_prose(200, 3000 + i) for i in range(30)),
        ]
    )


@pytest.fixture(scope="module")
def expected(items, rows):
    """Find matches by brute force, using the IDF-weighted containment of each item's shingles."""
    item_shingles = [shingles(item, min(5, len(item.split()))) for item in items]
    shingle_counts = Counter(shingle for item in item_shingles for shingle in item)

    def sum_idf(shingle_set):
        return sum(
            math.log1p(len(items) / shingle_counts[shingle]) for shingle in shingle_set
        )

    matches = []
    for doc_id, text in normalize_document_rows(rows):
        doc_shingles = shingles(text, 4) | shingles(text, 5)
        scores = (
            (item_id, sum_idf(item & doc_shingles) / sum_idf(item))
            for item_id, item in enumerate(item_shingles)
        )
        matches += [
            (doc_id, item_id, round(score, 6))
            for item_id, score in scores
            if score >= 0.8
        ]
    return sorted(matches)


@pytest.fixture(scope="module")
def benchmark_table(spark, items):
    edge_case_rows = [(0, items[0]), (900, None), (901, ""), (902, " ?! ")]
    return table(spark, [*enumerate(items), *edge_case_rows], BENCHMARK_SCHEMA)


@pytest.mark.parametrize(
    "block_words", [1 << 16, 1500], ids=["one block", "several blocks"]
)
def test_find_contamination_matches_brute_force(
    spark, rows, items, benchmark_table, expected, block_words
):
    docs = make_documents_df(spark, rows)
    actual = collect_sorted_tuples(
        find_contamination(docs, benchmark_table, block_words=block_words)
    )
    assert [
        (doc_id, item_id, round(score, 6)) for doc_id, item_id, _, _, score in actual
    ] == expected
    assert {doc_id for doc_id, *_ in actual} == set(range(73))
    assert all(
        rows[doc_id][1][start:end] + "." == items[doc_id]
        for doc_id, _, start, end, _ in actual
        if doc_id < 70
    )


def test_contaminated_documents_are_reported_and_dropped(
    spark, rows, benchmark_table, expected
):
    docs = make_documents_df(spark, rows)
    contaminated_ids = {doc_id for doc_id, *_ in expected}
    clean_docs = drop_contaminated(docs, benchmark_table)
    assert clean_docs.columns == docs.columns
    assert collect_sorted_tuples(clean_docs, "doc_id") == [
        (doc_id,)
        for doc_id, _ in normalize_document_rows(rows)
        if doc_id not in contaminated_ids
    ]

    matches = table(spark, expected, "doc_id long, item_id long, similarity double")
    report = collect_sorted_tuples(contamination_report(docs, matches))
    assert report[:2] == [(0, True, 1, 1.0)] * 2
    assert report[73:75] == [(72, True, 2, 1.0), (73, False, 0, 0.0)]


def test_empty_tables_produce_no_matches(spark, benchmark_table):
    assert find_contamination(make_documents_df(spark, []), benchmark_table).isEmpty()
    clean_docs = drop_contaminated(
        make_documents_df(spark, [(1, None)]), table(spark, [], BENCHMARK_SCHEMA)
    )
    assert clean_docs.count() == 1
