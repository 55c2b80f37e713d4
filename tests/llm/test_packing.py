from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flatlens.llm import queries
from flatlens.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    decompress_ids,
    pack_pieces,
)
from flatlens.llm.packing_plan import (
    best_fit_decreasing,
    plan_packing,
    round_up_lengths,
)
from flatlens.llm.tokenizing import Vocabulary
from tests.llm.corpus import (
    make_documents_df,
    normalize_document_rows,
    generate_prose,
    table,
    with_edge_case_rows,
)
from tests.support import collect_sorted_tuples

PIECES_SCHEMA = "doc_id long, piece int, length long"


def count_sequences(runs) -> int:
    return sum(run.count for run in runs)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 48), st.sampled_from([1, 2, 3, 40, 10**10])),
    st.integers(1, 20),
    st.integers(0, 24),
)
def test_plan_assigns_each_piece_once_within_capacity(
    histogram, num_groups, small_length
):
    packed_counts = Counter()
    for run in plan_packing(histogram, 48, num_groups, small_length):
        assert run.count > 0 and 0 < sum(run.lengths) <= 48
        for length in run.lengths:
            packed_counts[length] += run.count
    assert packed_counts == histogram


def test_groups_have_equal_cardinality_and_round_up():
    groups = round_up_lengths({9: 1, 8: 4, 6: 2, 5: 2}, groups=3)
    assert {size: list(queue) for size, queue in groups.items()} == {
        9: [(9, 1), (8, 2)],
        8: [(8, 2), (6, 1)],
        6: [(6, 1), (5, 2)],
    }


def test_plan_outperforms_best_fit_on_adversarial_input():
    histogram = {510: 6000, 270: 6000, 260: 6000, 230: 12_000}
    assert count_sequences(best_fit_decreasing([], histogram, 1000)) == 11_000
    assert (
        count_sequences(plan_packing(histogram, 1000, groups=5, small_length=100))
        == 9000
    )


def test_packing_is_near_optimal_for_varied_lengths():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 50_000).astype(int) % 1024 + 1
    runs = plan_packing(Counter(lengths.tolist()), 1024, groups=256, small_length=256)
    assert count_sequences(runs) < 1.005 * lengths.sum() / 1024


def test_sequences_contain_all_document_token_ids(spark):
    capacity = 128
    vocabulary = Vocabulary.load(queries.PACKING_VOCABULARY)
    boundary_texts = [
        "a" + " a" * count for count in (capacity - 2, capacity - 1, 2 * capacity - 2)
    ]
    rows = with_edge_case_rows(
        [*boundary_texts, *(generate_prose(3 + n, n) for n in range(80)), *["hot"] * 50]
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(make_documents_df(spark, rows), vocabulary, 2, capacity),
        capacity,
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    expected = []
    for doc_id, text in normalize_document_rows(rows):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            expected.append((doc_id, piece, start, ids[start:end].tobytes()))

    actual, sequence_lengths = [], defaultdict(int)
    for row in packed_df.sort("sequence_id", "offset").collect():
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        ids = sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
        actual.append((row.doc_id, row.piece, row.start, bytes(ids)))
    assert sorted(actual) == sorted(expected)
    assert (
        max(sequence_lengths.values()) <= capacity
        and len(sequence_lengths) <= sum(sequence_lengths.values()) / capacity + 2
    )


def test_extra_columns_pass_through_despite_internal_name_collisions(spark):
    schema = f"{PIECES_SCHEMA}, rank string, size string, row string, offset string"
    pieces_df = table(spark, [(1, 0, 3, *"abcd"), (None, None, 5, *"efgh")], schema)
    packed_rows = collect_sorted_tuples(pack_pieces(pieces_df, 8))
    assert packed_rows == [(1, 0, 3, *"abc", 0, 5), (None, None, 5, *"efg", 0, 0)]


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(table(spark, [], PIECES_SCHEMA), 8).isEmpty()
    with pytest.raises(ValueError, match="3 pieces have no length from 1 to 8"):
        pack_pieces(
            table(spark, [(1, 0, length) for length in (0, 8, 9, None)], PIECES_SCHEMA),
            8,
        )


def test_compressed_ids_are_smaller_and_round_trip(spark):
    docs_df = make_documents_df(
        spark, with_edge_case_rows([generate_prose(900, seed) for seed in range(5)])
    )
    vocabulary = Vocabulary.load(queries.PACKING_VOCABULARY)
    uncompressed_df, compressed_df = (
        tokenize_into_pieces(docs_df, vocabulary, 2, 1024, compressed=c)
        for c in (False, True)
    )
    sizes = [
        sum(len(row.ids) for row in pieces_df.collect())
        for pieces_df in (uncompressed_df, compressed_df)
    ]
    assert sizes[1] < 0.6 * sizes[0]
    assert collect_sorted_tuples(
        decompress_ids(pack_pieces(compressed_df, 1024)), *uncompressed_df.columns
    ) == collect_sorted_tuples(uncompressed_df)
