"""Unigram token counting using dynamic programming memoized in a trie.

Under a unigram model (Kudo, "Subword Regularization", 2018), the best segmentation of a prefix does
not depend on the rest of the word. Distinct words are therefore inserted into a trie. Each new node
derives its forward score from its ancestors, and a word's terminal node holds its token count.
Each task builds its own tries, so words are never shuffled.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from flatlens.llm.documents import select_texts
from flatlens.llm.tokenizing import Vocabulary
from flatlens.llm.word_memo import WordCache
from flatlens.llm.words import Parts
from flatlens.operators.batches import kept_between_tasks, map_slices, sums

WORD_START = "▁"

# Log-probability penalty for a fallback byte, relative to the rarest piece.
BYTE_PENALTY = 10.0


class UnigramModel:
    """Log-probabilities of pieces. An out-of-vocabulary character costs one token per byte."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self.scores = dict(scores)
        self.byte_score = min(scores.values(), default=0.0) - BYTE_PENALTY
        self.beginnings = {
            piece[:end] for piece in scores for end in range(1, len(piece))
        }

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "UnigramModel":
        """Build a model from a SentencePiece file.

        BPE files store merge ranks instead of log-probabilities, so their ranks are converted to
        probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_proto=vocabulary.content)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = [
            n
            for n in range(len(processor))
            if not any(check(n) for check in reserved_checks)
        ]
        scores = {processor.id_to_piece(n): processor.get_score(n) for n in ids}
        if not all(score.is_integer() for score in scores.values()):
            return cls(scores)
        ranked = sorted(scores, key=scores.get, reverse=True)
        harmonic_sum = sum(1 / rank for rank in range(1, len(ranked) + 1))
        return cls(
            {
                piece: -math.log(rank * harmonic_sum)
                for rank, piece in enumerate(ranked, 1)
            }
        )


class _Node(NamedTuple):
    """A trie node holding the score and token count of a prefix's best segmentation.

    ``open_pieces`` lists the suffixes of the prefix that can still be extended into a piece, each
    with the score and token count of the text before it.
    """

    score: float
    count: int
    open_pieces: list[tuple[str, float, int]]
    children: dict[str, "_Node"]


class ScoredTrie:
    """A trie of pre-tokens that scores each shared prefix only once.

    To bound memory usage, prefixes beyond ``max_nodes`` are scored but not cached.
    """

    def __init__(self, model: UnigramModel, max_nodes: int = 150_000) -> None:
        self._model, self._max_nodes = model, max_nodes
        self._root = _Node(0.0, 0, [("", 0.0, 0)], {})
        self.size = 0

    def insert(self, pre_token: str) -> int:
        """Add a pre-token and return its best segmentation's token count (the lowest on ties)."""
        node = self._root
        for character in pre_token:
            node = node.children.get(character) or self._grow(node, character)
        return node.count

    def _grow(self, parent: _Node, character: str) -> _Node:
        model = self._model
        n_bytes = len(character.encode())
        best_score = parent.score + n_bytes * model.byte_score
        best_count = parent.count + n_bytes
        open_pieces = []
        for suffix, score, count in parent.open_pieces:
            piece = suffix + character
            if piece in model.beginnings:
                open_pieces.append((piece, score, count))
            total_score = score + model.scores.get(piece, -math.inf)
            if total_score > best_score or (
                total_score == best_score and count + 1 < best_count
            ):
                best_score, best_count = total_score, count + 1
        open_pieces.append(("", best_score, best_count))
        child = _Node(best_score, best_count, open_pieces, {})
        if self.size < self._max_nodes:
            parent.children[character] = child
            self.size += 1
        return child


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_pre_tokens`` and ``n_tokens`` per row for a SentencePiece vocabulary.

    Pre-tokens are words split on ASCII whitespace and prefixed with the word-start marker. Texts
    with no words have a count of 0, and duplicate rows are counted separately.
    """

    def count_batch(batch: pa.RecordBatch) -> dict:
        words = Parts.words(batch["text"])
        counts = _get_count_cache(vocabulary).apply(words)
        n_tokens = sums(counts.ids, counts.offsets)
        return {
            "doc_id": batch["doc_id"],
            "n_pre_tokens": words.counts(),
            "n_tokens": n_tokens,
        }

    return map_slices(
        select_texts(docs), count_batch, "doc_id long, n_pre_tokens long, n_tokens long"
    )


@kept_between_tasks
def _get_count_cache(vocabulary: Vocabulary) -> WordCache:
    """Return the per-process token count cache, which outlives the tries that populate it."""
    model = UnigramModel.of(vocabulary)

    def count_word_tokens(words: list[str]) -> list[tuple[int]]:
        trie = ScoredTrie(model)
        return [(trie.insert(WORD_START + word),) for word in words]

    return WordCache(count_word_tokens)
