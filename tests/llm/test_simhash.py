import random
import re
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flatlens.llm import golay
from flatlens.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    simhash_groups,
    find_spanning_edges,
)
from tests.llm.corpus import (
    make_documents_df,
    normalize_document_rows,
    table,
    with_edge_case_rows,
    words,
)
from tests.support import get_final_plan, collect_sorted_tuples


def reference_fingerprint(text: str) -> int:
    tokens = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [
        " ".join(tokens[n : n + 4]) for n in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_distance(fingerprints: dict, max_distance: int) -> list:
    items = list(fingerprints.items())
    return [
        (a, b)
        for a, x in items
        for b, y in items
        if a < b and (x ^ y).bit_count() <= max_distance
    ]


def test_fingerprint_matches_reference_for_short_long_and_edge_case_texts():
    edge_cases = ["", " \t\n", "A\vb\fC\rd  e ", "a\x1cb\x00c\x85d\xa0É f"]
    for text in [
        *edge_cases,
        *(" ".join(words(n, n)) for n in range(1, 7)),
        "a B " * 40_000,
    ]:
        assert fingerprint(text.encode(), 4) % 2**64 == reference_fingerprint(text)


def test_fingerprint_avoids_per_shingle_python_loop():
    text = " ".join(words(5000, 1)).encode()
    events = []
    previous_tracer = sys.gettrace()

    def record_event(frame, event, arg):
        events.append(event)
        return record_event

    sys.settrace(record_event)
    try:
        fingerprint(text, 4)
    finally:
        sys.settrace(previous_tracer)
    assert len(events) < 500


def test_golay_decoding_evaluates_input_once_and_skips_nulls(spark):
    word_col = F.when(F.col("id") > 0, F.bit_count("id") - 1)
    decoded_df = golay.explode_codeword_indices(spark.range(2), word_col, "index")
    assert get_final_plan(decoded_df).count("bit_count") == 1
    assert collect_sorted_tuples(decoded_df) == [(1, 0)]


def test_words_within_two_bits_share_a_golay_index(spark):
    rng = random.Random(1)
    flip_masks = {1 << a | 1 << b for a in range(23) for b in range(23)}
    base_words = [0, 0b1, 0b11, 0b111, *(rng.getrandbits(23) for _ in range(20))]
    words_df = table(
        spark,
        {(word ^ mask,) for word in base_words for mask in (0, *flip_masks)},
        "word long",
    )
    grouped = golay.explode_codeword_indices(words_df, F.col("word"), "index").groupBy(
        "word"
    )
    indices_by_word = {
        word: set(indices)
        for word, indices in grouped.agg(F.collect_list("index")).collect()
    }
    assert {len(indices) for indices in indices_by_word.values()} == {1, 6}
    assert all(
        indices_by_word[word] & indices_by_word[word ^ mask]
        for word in base_words
        for mask in flip_masks
    )


@pytest.mark.parametrize(
    "distance, bucket_size", [(4, 1024), (5, 24)], ids=["roomy", "crowded"]
)
def test_spanning_edges_produce_same_components_as_brute_force(
    spark, distance, bucket_size
):
    rng, values = random.Random(2), set()

    def flip_random_bits(value, positions, count):
        return value ^ sum(1 << bit for bit in rng.sample(positions, count))

    for _ in range(150):
        centre = rng.getrandbits(64)
        values |= {
            centre,
            flip_random_bits(
                centre, range(64), rng.randint(distance - 1, distance + 1)
            ),
        }
    values |= {flip_random_bits(centre, range(64), 4) for _ in range(200)}
    values |= {flip_random_bits(0, range(0, 64, 3), 9) for _ in range(150)}
    fingerprints = dict(enumerate(values))
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    nodes_df = table(spark, signed_rows, "node long, fingerprint long")
    actual = reference_connected_components(
        fingerprints, find_spanning_edges(nodes_df, distance, bucket_size).collect()
    )
    assert actual == reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


@pytest.fixture(scope="module")
def rows():
    """Return a near-duplicate chain with dissimilar endpoints, many duplicates and unrelated texts."""
    chain = [" ".join(words(900, 3)[3 * step : 3 * step + 700]) for step in range(40)]
    unrelated = (" ".join(words(n, n)) for n in range(2, 30))
    return with_edge_case_rows(
        [*chain, *["Hot  copy", "hOT\ncopy"] * 20, "Été", "été", *unrelated]
    )


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in normalize_document_rows(rows)
    }
    roots = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 4
        for doc_id, root in roots.items()
    )
    return sorted(
        (doc_id, fingerprints[doc_id], roots[doc_id])
        for doc_id, _ in normalize_document_rows(rows)
    )


def test_simhash_groups_match_brute_force(spark, rows, expected):
    actual = collect_sorted_tuples(simhash_groups(make_documents_df(spark, rows)))
    assert [(doc_id, value % 2**64, root) for doc_id, value, root in actual] == expected


def test_deduplication_keeps_one_row_per_group(spark, rows, expected):
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "node") == sorted(
        {(root, "kept") for *_, root in expected}
    )


def test_handles_empty_input_and_rejects_unsupported_max_distance(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="max_distance"):
        find_spanning_edges(table(spark, [], "node long, fingerprint long"), 6, 10)
