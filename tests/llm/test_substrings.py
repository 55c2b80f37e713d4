import random
import re
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from flatlens.llm import alignment, substrings
from flatlens.llm.compact_windows import (
    PassageDedupConfig,
    find_similar_spans,
    find_wide_nodes,
)
from flatlens.llm.excerpts import (
    prefix_filter_mask,
    probes_of,
    find_similar_spans_with_repeats,
)
from flatlens.llm.substrings import (
    remove_passages,
    drop_repeated_passages,
    find_repeated_passages,
)
from flatlens.llm.words import FoldedWords, shingle_hashes
from flatlens.operators.batches import sizes_to_offsets, mix64
from tests.llm.corpus import (
    make_documents_df,
    normalize_document_rows,
    generate_prose,
    table,
    with_edge_case_rows,
    words,
)
from tests.support import get_final_plan, collect_sorted_tuples


@pytest.mark.parametrize("distinct", [1, 3, 2**32], ids=["equal", "ties", "distinct"])
def test_each_long_subsequence_maps_to_one_window_with_its_min_hash(distinct):
    hashes = np.random.default_rng(1).integers(0, distinct, 120, np.uint64)
    width = 6
    spans = [(0, 50), (54, 59), (60, 66), (70, 120)]
    nodes = find_wide_nodes(hashes, *np.array(spans).T, width).T
    for left, right in spans:
        for start in range(left, right):
            for end in range(start + width, right + 1):
                [centre] = [
                    c for low, c, high in nodes if low <= start <= c < end <= high
                ]
                assert hashes[centre] == hashes[start:end].min()


def test_verification_splits_spans_at_long_unmatched_gaps():
    source = np.arange(200)
    target = np.concatenate(
        [source[:60], 1000 + np.arange(40), source[100:150], [2000], source[190:]]
    )
    assert list(find_similar_spans(target, source, PassageDedupConfig())) == [
        (0, 59, 1.0),
        (100, 149, 1.0),
    ]
    target = np.where((source >= 50) & (source < 60), source + 1000, source)
    assert list(find_similar_spans(target, source, PassageDedupConfig())) == [
        (0, 199, 190 / 210)
    ]


@pytest.fixture(scope="module")
def rows():
    """Return overlapping synthetic fragments whose first occurrence is usually too short to match."""
    rng = random.Random(3)
    passages = [words(90, 100 + n) for n in range(3)]

    def embed_in_prose(fragment, seed):
        return " ".join(
            [
                generate_prose(seed % 70, seed),
                *fragment,
                generate_prose(seed % 50, -seed - 9000),
            ]
        )

    sizes = [*[45] * 6, *rng.choices([30, 49, 50, 51, 60, 90], k=60)]
    fragments = [
        rng.choice(passages)[rng.randint(0, 90 - size) :][:size] for size in sizes
    ]
    original = words(400, 200)
    edited = [
        f"{word} extra" if n % 90 == 89 else word for n, word in enumerate(original)
    ]
    edited[44::90] = ["changed"] * 4
    texts = [
        embed_in_prose(fragment, 1000 + n)
        for n, fragment in enumerate([original, edited, *fragments])
    ]
    self_repeating_text = " ".join(words(80, 300) * 2)
    return with_edge_case_rows(
        [*texts, texts[0].upper(), self_repeating_text, *["again " * 400] * 2]
    )


def test_finds_all_exact_duplicates_and_only_similar_passages(spark, rows, configured):
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_sorted_tuples(
            find_repeated_passages(make_documents_df(spark, rows))
        )
    texts = dict(normalize_document_rows(rows))
    covered_positions = defaultdict(set)

    def get_shingles(text):
        tokens = re.findall(r"\w+", text.lower())
        return set(zip(*(tokens[n:] for n in range(5))))

    for doc_id, start, end, source_id, similarity in actual:
        passage = texts[doc_id][start:end]
        containment = len(get_shingles(passage) & get_shingles(texts[source_id])) / len(
            get_shingles(passage)
        )
        assert (
            source_id < doc_id
            and len(passage.split()) >= 50
            and containment >= similarity >= 0.8
        )
        covered_positions[doc_id].update(range(start, end))

    first_doc_by_hash, duplicate_count = {}, 0
    for doc_id, text in sorted(texts.items()):
        word_matches = list(re.finditer(r"\w+", text))
        lowercase_words = [match[0].lower() for match in word_matches]
        for n in range(len(word_matches) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(lowercase_words[n : n + 50])), doc_id
                )
                < doc_id
            ):
                assert covered_positions[doc_id].issuperset(
                    range(word_matches[n].start(), word_matches[n + 49].end())
                )
                duplicate_count += 1
    assert duplicate_count > 1000
    # The edited copy has no exact 50-word match with the original.
    assert len(covered_positions[1]) > 0.9 * len(" ".join(words(400, 200)))


def find_repeated_word_positions(target, earlier_docs):
    """Return the word positions to remove by comparing every span with all spans in earlier documents."""

    def get_shingles(tokens):
        return list(zip(*(tokens[n:] for n in range(5))))

    target, positions = get_shingles(target), set()
    for source in map(get_shingles, earlier_docs):
        source_spans = [
            set(source[a:b]) for a, b in combinations(range(len(source) + 1), 2)
        ]
        for first, last in combinations(range(len(target)), 2):
            target_span, endpoints = set(target[first : last + 1]), {
                target[first],
                target[last],
            }
            jaccard_scores = (
                len(target_span & span) / len(target_span | span)
                for span in source_spans
                if endpoints <= span
            )
            if last - first + 5 >= 50 and any(score >= 0.8 for score in jaccard_scores):
                positions.update(range(first, last + 5))
    return positions


def test_removes_near_duplicates_when_earlier_documents_contain_fragments(spark):
    # The passages and their edits are synthetic.
    texts, expected = [], []
    for seed in range(20):
        passage = words(60, 500 + seed)
        group = [
            passage[:40],
            passage[20:],
            passage,
            [*passage[:30], "changed", *passage[31:]],
        ]
        texts += [" ".join(doc_words) for doc_words in group]
        for n, doc_words in enumerate(group):
            repeated_positions = find_repeated_word_positions(doc_words, group[:n])
            expected.append(
                [
                    word
                    for position, word in enumerate(doc_words)
                    if position not in repeated_positions
                ]
            )
    docs_df = make_documents_df(spark, enumerate(texts))
    deduped_rows = (
        remove_passages(docs_df, find_repeated_passages(docs_df))
        .sort("doc_id")
        .collect()
    )
    assert [len(doc_words) for doc_words in expected] == [40, 40, 60, 0] * 20
    assert [row.text.split() for row in deduped_rows] == expected


def test_finds_source_among_many_fragments_without_pairing_all_duplicates(spark):
    # The passages and their edits are synthetic.
    texts, expected = [], set()
    for seed, num_copies in ((600, 1), (601, 1000)):
        passage = words(60, seed)
        parts = passage[:40], passage[20:]
        fragments = [[*part, f"own{n}"] for n in range(300) for part in parts]
        texts += [" ".join(doc_words) for doc_words in [*fragments, passage]]
        for n in range(num_copies):
            texts.append(" ".join([*passage[:30], f"changed{n}", *passage[31:]]))
            expected.add((len(texts) - 1, 0, len(texts[-1])))
    actual = collect_sorted_tuples(
        find_repeated_passages(make_documents_df(spark, enumerate(texts)))
    )
    assert {row[:3] for row in actual} == expected and len(actual) < 50 * len(expected)


def test_prefix_filter_selects_only_candidates_for_rarest_shared_shingle():
    rng = np.random.default_rng(2)
    config = PassageDedupConfig(min_words=14)
    positions = np.arange(40)
    for _ in range(100):
        levels = np.repeat(rng.integers(0, 4, 40), rng.integers(1, 6, 40))[:40]
        next_uncovered = np.maximum(positions, rng.integers(0, 30))
        expected = set()
        for (first, last), level in product(combinations(positions, 2), (1, 2, 3)):
            shared_mask = levels[first : last + 1] >= level
            is_passage = (
                len(shared_mask) >= config.width and shared_mask[0] and shared_mask[-1]
            )
            if (
                is_passage
                and last >= next_uncovered[first]
                and shared_mask.mean() >= 0.8
            ):
                expected.update(n for n in range(first, last + 1) if levels[n] == level)
        assert (
            set(
                np.flatnonzero(
                    prefix_filter_mask(levels, positions, next_uncovered, config)
                )
            )
            == expected
        )


def test_finds_passage_despite_earlier_fragment_in_source():
    passage, filler = np.split(
        np.random.default_rng(3).integers(0, 2**63, 156, np.uint64), [56]
    )
    target = np.concatenate([passage[:26], filler[:5], passage[31:]])
    source = np.concatenate([passage[20:], filler[5:], passage])
    assert list(
        find_similar_spans_with_repeats(target, source, PassageDedupConfig())
    ) == [(0, 55, 51 / 61)]


def reference_matching_spans(target, source, repeats):
    """Return the matching spans for one pair by rescanning the source from each start offset."""
    recurring_positions = {
        n
        for n, shingle in enumerate(source)
        if shingle in target and shingle in source[n + 1 :]
    }
    start_offsets = [
        0,
        *(n + 1 for n in recurring_positions if n + 1 not in recurring_positions),
    ]
    similar_spans = [
        span
        for n in start_offsets
        for span in find_similar_spans(target, source[n:], repeats)
    ]
    exact_match_mask = np.isin(
        *(shingle_hashes(sequence, repeats.width) for sequence in (target, source))
    )
    runs = np.flatnonzero(
        np.diff(exact_match_mask, prepend=False, append=False)
    ).reshape(-1, 2)
    return similar_spans + [
        (start, end + repeats.width - 2, 1.0) for start, end in runs
    ]


def test_batched_alignment_matches_pairwise_reference(monkeypatch):
    monkeypatch.setattr(alignment, "_SHINGLES_AT_ONCE", 300)
    rng = np.random.default_rng(4)
    config = PassageDedupConfig(min_words=12)
    sources, targets = np.triu_indices(5, 1)

    def generate_edited_sequence():
        fragments = [
            np.arange(*np.sort(rng.integers(0, 70, 2)))
            for _ in range(rng.integers(1, 4))
        ]
        sequence = np.concatenate(fragments)
        sequence = np.where(
            rng.random(len(sequence)) < 0.1,
            rng.integers(60, 80, len(sequence)),
            sequence,
        )
        return mix64(sequence[rng.random(len(sequence)) < 0.95].astype(np.uint64))

    for _ in range(60):
        sequences = [generate_edited_sequence() for _ in range(5)]
        offsets = sizes_to_offsets([len(sequence) for sequence in sequences])
        reference_matches = {
            (offsets[target] + first, offsets[target] + last, source, similarity)
            for target, source in zip(targets, sources)
            for first, last, similarity in reference_matching_spans(
                sequences[target], sequences[source], config
            )
        }
        spans = {match[:2] for match in reference_matches}
        maximal_spans = [
            (a, b) for a, b in spans if sum(c <= a and b <= d for c, d in spans) == 1
        ]
        batch_alignment = alignment.Alignment(
            np.concatenate(sequences), offsets, config
        )
        actual = list(zip(*batch_alignment.stretches(targets, sources)))
        assert set(actual) <= reference_matches and [
            match[:2] for match in actual
        ] == sorted(maximal_spans)


def test_excerpt_fully_covered_by_multiple_passages_emits_no_probes():
    text = " ".join(words(200, 700))
    seen_shingles = [{"place": n, "circle": 1, "members": 1000} for n in range(196)]

    def get_probed_groups(*spans):
        row = {
            "doc_id": 1,
            "excerpt_id": 1,
            "start": 0,
            "excerpt": text,
            "seen": seen_shingles,
        }
        row["spans"] = [{"start": start, "end": end} for start, end in spans]
        return probes_of(pa.RecordBatch.from_pylist([row]), PassageDedupConfig(), 0)[
            "circles"
        ].to_pylist()

    assert get_probed_groups((0, 600)) == [[1]]
    assert get_probed_groups((0, 600), (10, 400), (500, len(text))) == []


def test_partial_duplicates_across_tiles_match_pairwise_reference(spark, monkeypatch):
    # The passage and its edits are synthetic.
    rng = random.Random(5)
    passage = words(300, 701)
    texts = []
    for copy_id in range(40):
        edit_positions = rng.sample(range(40, 260), 7)
        texts.append(
            " ".join(
                f"x{copy_id}" if n in edit_positions else w
                for n, w in enumerate(passage)
            )
        )
    folded_docs = [FoldedWords.of(pa.array([text])) for text in texts]
    doc_shingles = [shingle_hashes(doc.hashes, 5) for doc in folded_docs]
    expected = {
        (target, position)
        for source, target in combinations(range(40), 2)
        for first, last, _ in find_similar_spans(
            doc_shingles[target], doc_shingles[source], PassageDedupConfig()
        )
        for position in range(
            folded_docs[target].begins[first], folded_docs[target].ends[last + 4]
        )
    }
    monkeypatch.setattr(substrings, "_TILE_TEXT", 7 * len(texts[0]))
    actual = collect_sorted_tuples(
        find_repeated_passages(make_documents_df(spark, enumerate(texts)))
    )
    assert {
        (row[0], position) for row in actual for position in range(*row[1:3])
    } == expected


def test_blocks_are_filled_across_partitions(spark, configured, monkeypatch):
    monkeypatch.setattr(substrings, "_TILE_TEXT", 1000)
    columns = ["id AS doc_id", "id AS excerpt_id", "9 AS members", "1 AS largest"]
    probes_df = spark.range(200).selectExpr(*columns, "repeat('x', 10) AS excerpt")
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        blocks_df = substrings._assign_blocks(probes_df)
    assert collect_sorted_tuples(blocks_df, "doc_id", "block") == [
        (n, n // 100) for n in range(200)
    ]


def test_tiles_are_shuffled_in_waves_without_data_loss(spark, monkeypatch):
    texts = [" ".join(words(60, 800 + n)) for n in range(8)]
    wave_sizes = []
    original_compare_wave = substrings._compare_wave

    def compare_wave_spy(tiles, offers, **kwargs):
        wave_sizes.append(tiles.count())
        return original_compare_wave(tiles, offers, **kwargs)

    monkeypatch.setattr(substrings, "_compare_wave", compare_wave_spy)
    block_rows = [(n, 100 + n, 0, text, [n]) for n, text in enumerate(texts)]
    member_rows = [(n, n, len(text), n) for n, text in enumerate(texts)]
    blocks_schema = (
        "block long, doc_id long, start long, excerpt string, circles array<long>"
    )
    actual_df = substrings._compare_in_tiles(
        table(spark, block_rows, blocks_schema),
        table(
            spark, member_rows, "source_id long, member_id long, size int, circle long"
        ),
        table(spark, list(enumerate(texts)), "excerpt_id long, excerpt string"),
        PassageDedupConfig(),
        wave_tiles=4,
    )
    assert collect_sorted_tuples(actual_df) == [
        (100 + n, 0, len(text), n, 1.0) for n, text in enumerate(texts)
    ]
    assert len(wave_sizes) == 3 and max(wave_sizes) < sum(wave_sizes) == 8


def test_remove_passages_merges_overlaps_and_strips_trailing_punctuation(spark):
    docs_df = make_documents_df(
        spark, [(1, "🏡 keep one two three.  Rest\nfour"), (2, None), (3, "whole")]
    )
    spans = [(1, 7, 14), (1, 11, 20), (1, 28, 32), (2, 0, 5), (9, 0, 1)]
    cleaned_df = remove_passages(
        docs_df, table(spark, spans, "doc_id long, start long, end long")
    )
    assert collect_sorted_tuples(
        cleaned_df, "doc_id", "text", "removed_chars", "spans"
    ) == [
        (1, "🏡 keep Rest\n", 20, "kept"),
        (2, None, 0, "kept"),
        (3, "whole", 0, "kept"),
    ]


def test_drops_only_documents_with_all_words_removed(spark):
    passage = generate_prose(60, 1)
    docs_df = make_documents_df(
        spark, enumerate([passage, f"“{passage}”", f"Own words. {passage}", "", None])
    )
    deduped_df = drop_repeated_passages(docs_df)
    assert (
        deduped_df.columns == docs_df.columns
        and get_final_plan(deduped_df).count("ArrowEvalPython") == 1
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (0, passage),
        (2, "Own words. "),
        (3, ""),
        (4, None),
    ]


def test_empty_input_returns_empty_result(spark):
    assert drop_repeated_passages(make_documents_df(spark, [])).isEmpty()
