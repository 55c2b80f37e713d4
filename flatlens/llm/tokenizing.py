"""Text tokenization with public vocabularies, cached so each distinct word is encoded once."""

import os
from dataclasses import dataclass, field
from functools import cache
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flatlens.llm.word_memo import Tokens, WordCache
from flatlens.llm.words import Parts, to_bytes_and_offsets
from flatlens.operators.batches import kept_between_tasks

_SPACE, _OTHER, _LETTER, _NEVER = range(4)
_CLOSING_MARKS = b"!#$%&*,.:;?"

# Accented Latin, Greek and Cyrillic.
_TWO_BYTE_LETTER_RANGE = range(0xC0, 0x500)

# Non-ASCII whitespace, which tokenizers may merge with a following ASCII space.
_UNICODE_SPACES = (
    *(0x0085, 0x00A0, 0x1680, 0x180E),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)

# Synthetic text used to detect whether a tokenizer produces tokens that span word boundaries.
_PROBE_TEXT = (
    "One of the 12 345 flats,\n\n  isn't it?\r\n\tÉté. \xa0 in the (end)\nof it "
)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with tasks so executors need no local copy."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a ``tokenizers`` ``.json`` or a SentencePiece ``.model`` file.

        ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
        """
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
        return cls(name, Path(folder, name).read_bytes())


class JsonEncoder:
    """An encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    Texts are split at word boundaries, where common pre-tokenizers end a token anyway. If splitting
    changes the tokenizer's output for a probe text, texts are encoded unsplit instead.
    """

    def __init__(self, content: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordCache(self._encode_each)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = (
            _PROBE_TEXT
            + " and ".join(token.content for token in added_tokens)
            + " after"
        )
        split_ids = self._memo.apply(
            _split_at_word_boundaries(pa.array([probe]))
        ).ids.tolist()
        self._split = (
            _split_at_word_boundaries
            if [split_ids] == self._encode_each([probe])
            else _to_unsplit_parts
        )

    def encode(self, texts: pa.Array) -> Tokens:
        """Encode non-null texts as token ids."""
        return self._memo.apply(self._split(texts))

    def byte_tokens(self) -> np.ndarray:
        """Return a boolean mask of the token ids that contain part of a multi-byte character."""
        ids = range(self._tokenizer.get_vocab_size())
        texts = (self._tokenizer.decode([token_id]) for token_id in ids)
        return np.array(["\N{REPLACEMENT CHARACTER}" in text for text in texts])

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


class PieceEncoder:
    """A SentencePiece encoder that treats words as separated by single spaces."""

    def __init__(self, content: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=content)
        self._memo = WordCache(
            lambda words: self._processor.encode(words, num_threads=1)
        )

    def encode(self, texts: pa.Array) -> Tokens:
        """Encode non-null texts as token ids."""
        return self._memo.apply(Parts.words(texts))

    def byte_tokens(self) -> np.ndarray:
        """Return a boolean mask of the token ids that represent out-of-vocabulary characters."""
        processor = self._processor
        return np.array(
            [
                processor.is_byte(n) or processor.is_unknown(n)
                for n in range(len(processor))
            ]
        )


@kept_between_tasks
def encoder(vocabulary: Vocabulary) -> JsonEncoder | PieceEncoder:
    """Return the per-process encoder, whose word cache is reused across tasks of the same step."""
    encoder_cls = PieceEncoder if vocabulary.name.endswith(".model") else JsonEncoder
    return encoder_cls(vocabulary.content)


@cache
def _build_boundary_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the lookup tables for word boundary detection.

    The first maps a byte pair to the class of the character it ends. The second maps a byte to the
    minimum class of the preceding character that allows a split before that byte.
    """
    char_classes = np.full((256, 256), _OTHER, np.uint8)
    min_classes = np.full(256, _NEVER, np.uint8)
    char_classes[:, : 0x20 + 1], char_classes[:, list(ascii_letters.encode())] = (
        _SPACE,
        _LETTER,
    )
    for letter in filter(str.isalpha, map(chr, _TWO_BYTE_LETTER_RANGE)):
        char_classes[tuple(letter.encode())] = _LETTER
    for space in map(chr, _UNICODE_SPACES):
        char_classes[tuple(space.encode()[-2:])] = _SPACE
    min_classes[list(b" \n")], min_classes[list(_CLOSING_MARKS)] = _OTHER, _LETTER
    return char_classes.ravel(), min_classes


def _split_at_word_boundaries(texts: pa.Array) -> Parts:
    """Split texts before each run of spaces or newlines, and between a letter and punctuation."""
    (data, offsets), (char_classes, min_classes) = (
        to_bytes_and_offsets(texts),
        _build_boundary_tables(),
    )
    candidates = np.flatnonzero(data[2:] <= max(_CLOSING_MARKS))
    byte_pairs = data.take(candidates).astype(np.intp) << 8 | data[1:].take(candidates)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates + 2] = char_classes.take(byte_pairs) >= min_classes.take(
        data[2:].take(candidates)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    encoded = words.dictionary_encode()
    return Parts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def _to_unsplit_parts(texts: pa.Array) -> Parts:
    encoded = texts.dictionary_encode()
    return Parts(
        encoded.dictionary, encoded.indices.to_numpy(), np.arange(len(texts) + 1)
    )
