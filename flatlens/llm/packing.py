"""Pack documents into fixed-capacity training sequences with as few splits as possible."""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flatlens.llm.documents import select_texts
from flatlens.llm.packing_plan import PackingPattern, plan_packing
from flatlens.llm.tokenizing import Vocabulary, encoder
from flatlens.operators.batches import (
    compress_array,
    decompress_array,
    map_slices,
    sizes_to_offsets,
    concat_ranges,
)
from flatlens.operators.ranking import with_global_rank
from flatlens.sources.storage import materialize
from flatlens.sources.tables import create_local_dataframe

_SLOTS_SCHEMA = "size long, first_rank long, end_rank long, first_sequence long, place long, each long"
_TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int,
    compressed: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` as little-endian 32-bit integers. Only a document's first piece can be partial.
    An empty text yields one piece with just the EOS id, and duplicate rows yield duplicate pieces.
    Set ``compressed`` to reduce disk usage for storage and shuffles; see ``decompress_ids``.
    """

    def tokenize_and_split(batch: pa.RecordBatch) -> dict:
        tokens = encoder(vocabulary).encode(batch["text"]).ended_by(eos_id)
        doc_lengths = np.diff(tokens.offsets)
        n_pieces = -(-doc_lengths // capacity)
        piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        ends = (
            np.repeat(doc_lengths - (n_pieces - 1) * capacity, n_pieces)
            + piece_indices * capacity
        )
        starts = np.maximum(ends - capacity, 0)
        buffers = [
            None,
            pa.py_buffer(4 * sizes_to_offsets(ends - starts)),
            pa.py_buffer(tokens.ids),
        ]
        ids = pa.Array.from_buffers(pa.large_binary(), len(piece_indices), buffers)
        if compressed:
            ids = [
                compress_array(np.frombuffer(piece_bytes, _TOKEN_ID_DTYPE))
                for piece_bytes in ids.to_pylist()
            ]
        return {
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), n_pieces),
            "piece": piece_indices,
            "start": starts,
            "length": ends - starts,
            "ids": ids,
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(select_texts(docs), tokenize_and_split, schema)


def decompress_ids(pieces: DataFrame) -> DataFrame:
    """Decompress the ``ids`` of pieces created with ``compressed``. Other columns are unchanged."""

    def decompress_batch(batch: pa.RecordBatch) -> dict:
        compressed_pieces = zip(batch["ids"].to_pylist(), batch["length"].to_pylist())
        ids = [
            decompress_array(value, length, _TOKEN_ID_DTYPE).tobytes()
            for value, length in compressed_pieces
        ]
        return dict(zip(batch.schema.names, batch.columns), ids=ids)

    return map_slices(pieces, decompress_batch, pieces.schema.toDDL())


def pack_pieces(
    pieces: DataFrame, capacity: int, groups: int = 256, small_fraction: float = 0.25
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length
    raises ``ValueError``. Extra columns are passed through, and duplicate rows are placed
    separately. Pieces longer than ``small_fraction`` of the capacity are rounded to ``groups`` sizes.

    Only the length histogram is collected to the driver. The resulting plan maps each piece's rank
    by length to a position. Ranks come from a range-partitioned sort, so a frequent length is
    spread over many tasks. Extra columns are excluded from the sort and shuffled only once.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = F.col("length")
    row_id = F.monotonically_increasing_id().alias("serial")
    materialized = materialize(
        pieces.select(row_id, length, F.struct("*").alias("row"))
    )
    histogram = dict(
        materialized.groupBy(F.when(length.between(1, capacity), length))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    sort_keys = materialized.select(length, "row.doc_id", "row.piece", "serial")
    ranked = with_global_rank(sort_keys, sort_keys.columns, "rank", "long")

    patterns = plan_packing(histogram, capacity, groups, int(capacity * small_fraction))
    slots = create_local_dataframe(
        pieces.sparkSession, _slots(patterns), StructType.fromDDL(_SLOTS_SCHEMA)
    )
    index_in_slot = F.col("rank") - F.col("first_rank")
    join_condition = (
        (length == F.col("size"))
        & (index_in_slot >= 0)
        & (F.col("rank") < F.col("end_rank"))
    )
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", index_in_slot, F.col("each")
    )
    offset = F.col("place") + index_in_slot % F.col("each") * length
    # Safe to broadcast: a plan has a few slots per length and group, regardless of the piece count.
    assignments = ranked.join(F.broadcast(slots), join_condition).select(
        "serial", sequence_id.alias("sequence_id"), offset.alias("offset")
    )
    packed_pieces = materialized.join(assignments.hint("shuffle_hash"), "serial")
    return packed_pieces.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _slots(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per pattern and length, mapping a range of piece ranks to sequence positions."""
    slots, first_sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in Counter(pattern.lengths).items():
            slots.append((length, first_sequence, offset, per_sequence, pattern.count))
            offset += length * per_sequence
        first_sequence += pattern.count
    rank = 1
    for length, first_sequence, offset, per_sequence, n_sequences in sorted(slots):
        yield length, rank, rank + per_sequence * n_sequences, first_sequence, offset, per_sequence
        rank += per_sequence * n_sequences
