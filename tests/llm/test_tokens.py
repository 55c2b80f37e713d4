"""Tests for token encoding, counting and storage."""

import math
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer, pre_tokenizers

from flatlens.llm import queries, token_store
from flatlens.llm.token_counts import WORD_START, ScoredTrie, UnigramModel, count_tokens
from flatlens.llm.tokenizing import JsonEncoder, Vocabulary
from flatlens.llm.word_memo import WordCache
from flatlens.llm.words import Parts
from tests.llm.corpus import (
    make_documents_df,
    normalize_document_rows,
    generate_prose,
    with_edge_case_rows,
)
from tests.support import collect_sorted_tuples

TRICKY_TEXTS = st.lists(
    st.text(" \n\r\t\xa0\u2003\x85\x1c'sdaéà\u0301Σ1.,!×漢", max_size=14)
)


def to_token_id_lists(tokens):
    return [ids.tolist() for ids in np.split(tokens.ids, tokens.offsets[1:])[:-1]]


@pytest.mark.parametrize("name", [queries.STORE_VOCABULARY, queries.PACKING_VOCABULARY])
def test_per_word_encoding_matches_full_text_encoding(name):
    content = Vocabulary.load(name).content
    tokenizer = Tokenizer.from_buffer(content)
    word_encoder = JsonEncoder(content)

    @settings(max_examples=300, deadline=None, database=None)
    @given(TRICKY_TEXTS)
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            to_token_id_lists(word_encoder.encode(pa.array(["skipped", *texts])[1:]))
            == expected
        )

    assert_encodings_match()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_buffer(
        Vocabulary.load(queries.PACKING_VOCABULARY).content
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokens = JsonEncoder(tokenizer.to_str().encode()).encode(pa.array(["one\ntwo"]))
    assert to_token_id_lists(tokens) == [tokenizer.encode("one\ntwo").ids]


def test_word_cache_resets_when_full():
    cache_misses = []
    cache = WordCache(
        lambda words: [cache_misses.append(word) or [len(word)] for word in words], 2
    )
    long_word = "x" * 24
    for text in (
        "a bb a",
        "bb ccc",
        "a ccc",
        long_word,
        f"{long_word}y {long_word}",
        "d e f",
        "d",
    ):
        actual = cache.apply(Parts.words(pa.array([text])))
        assert to_token_id_lists(actual) == [list(map(len, text.split()))]
    assert cache_misses == [
        "a",
        "bb",
        "ccc",
        "a",
        long_word,
        f"{long_word}y",
        "d",
        "e",
        "f",
        "d",
    ]


def viterbi_token_count(model: UnigramModel, word: str) -> int:
    """Return the number of tokens in a word's Viterbi segmentation."""
    best_paths = [(0.0, 0)]
    for end, character in enumerate(word, 1):
        num_bytes = len(character.encode())
        candidates = [
            (
                best_paths[-1][0] + num_bytes * model.byte_score,
                best_paths[-1][1] - num_bytes,
            )
        ]
        for start in range(max(end - 16, 0), end):
            score = model.scores.get(word[start:end], -math.inf)
            candidates.append((best_paths[start][0] + score, best_paths[start][1] - 1))
        best_paths.append(max(candidates))
    return -best_paths[-1][1]


def test_trie_scores_each_prefix_once():
    model = UnigramModel(
        {"a": -1.0, "b": -1.0, "c": -1.0, "ab": -2.0, "abc": -5.0, "bcc": -1.5}
    )
    words = ["ab", "abc", "abcc", "abé", "ab"]
    trie = ScoredTrie(model)
    single_node_trie = ScoredTrie(model, max_nodes=1)
    assert (
        list(map(trie.insert, words))
        == list(map(single_node_trie.insert, words))
        == [1, 2, 2, 3, 1]
    )
    assert (trie.size, single_node_trie.size) == (5, 1)


def test_token_counts_match_per_word_viterbi(spark):
    vocabulary = Vocabulary.load(queries.PIECE_VOCABULARY)
    rows = with_edge_case_rows([generate_prose(300, 1)])
    model, expected = UnigramModel.of(vocabulary), []
    for doc_id, text in normalize_document_rows(rows):
        words = [word.decode() for word in text.encode().split()]
        token_counts = {
            word: viterbi_token_count(model, WORD_START + word) for word in set(words)
        }
        expected.append((doc_id, len(words), sum(map(token_counts.get, words))))
    assert collect_sorted_tuples(
        count_tokens(make_documents_df(spark, rows), vocabulary)
    ) == sorted(expected)
    assert count_tokens(make_documents_df(spark, []), vocabulary).isEmpty()


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.STORE_VOCABULARY)


def test_stored_ids_match_reference_tokenizer(spark, vocabulary, tmp_path, configured):
    rows = with_edge_case_rows([generate_prose(50, seed) for seed in range(20)])[::-1]
    path = f"{tmp_path}/ids"
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        token_store.write_tokens(
            make_documents_df(spark, rows), path, vocabulary, end_id=1
        )
        stored_df = token_store.read_tokens(spark, path)
        manifest = collect_sorted_tuples(token_store.token_manifest(stored_df))

    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    doc_ids, texts = zip(*sorted(normalize_document_rows(rows)))
    expected_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    sizes = list(map(len, expected_ids))
    checksums = [zlib.crc32(np.array(token_ids, "<u4")) for token_ids in expected_ids]
    assert manifest == list(
        zip(doc_ids, accumulate(sizes, initial=0), sizes, checksums)
    )
    files = sorted((tmp_path / "ids").glob("*.orc"))
    assert (
        len(files) > 1
        and pa.concat_tables(map(orc.read_table, files))["ids"].to_pylist()
        == expected_ids
    )


def test_orc_stripes_are_read_in_parallel_and_pruned_by_index(
    spark, vocabulary, tmp_path, configured
):
    docs_df = make_documents_df(
        spark, [(2 * n, generate_prose(12, n)) for n in range(12_000)]
    )
    layout = token_store.OrcLayout(stripe_bytes=1 << 16, bloom_false_positives=1e-6)
    with configured({"spark.sql.shuffle.partitions": "1"}):
        token_store.write_tokens(docs_df, f"{tmp_path}/ids", vocabulary, 1, layout)
    [orc_file] = map(orc.ORCFile, (tmp_path / "ids").glob("*.orc"))
    assert orc_file.nstripes > 1 and orc_file.file_version == "0.12"
    with configured({"spark.sql.files.maxPartitionBytes": "32k"}):
        stored_df = token_store.read_tokens(spark, f"{tmp_path}/ids")
        assert stored_df.selectExpr("spark_partition_id()").distinct().count() > 1

    def count_scanned_and_matched_rows(doc_id):
        lookup_df = token_store.read_tokens(spark, f"{tmp_path}/ids", [doc_id])
        num_matched = len(lookup_df.collect())
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value(), num_matched

    assert count_scanned_and_matched_rows(1000) == (layout.rows_per_index_entry, 1)
    # An odd doc_id falls within a row group's min/max range, so only the Bloom filter can exclude it.
    assert count_scanned_and_matched_rows(1001) == (0, 0)


def test_empty_input_writes_empty_store(spark, vocabulary, tmp_path):
    token_store.write_tokens(
        make_documents_df(spark, []), f"{tmp_path}/ids", vocabulary, 1
    )
    assert token_store.token_manifest(
        token_store.read_tokens(spark, f"{tmp_path}/ids")
    ).isEmpty()
