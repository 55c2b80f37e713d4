"""ORC storage for token ids, sorted by ascending ``doc_id``.

ORC stores the ids and list lengths as run-length encoded integer streams, split into stripes that
tasks can read in parallel. Within a stripe, each row group has an index entry and a Bloom filter on
its document ids, so a lookup decodes only the row groups that may contain the requested documents.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.llm.documents import select_texts
from flatlens.llm.tokenizing import Vocabulary, encoder
from flatlens.operators.batches import map_slices
from flatlens.operators.ranking import with_cumulative_offset
from flatlens.sources.storage import materialize

SCHEMA = "doc_id long, n_tokens long, ids array<int>"


@dataclass(frozen=True)
class OrcLayout:
    """ORC layout settings that control read parallelism and data skipping."""

    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        """Return Spark ORC writer options. Format 0.12 selects run-length encoding version 2."""
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Encode each text, append ``end_id`` and write the token ids to a new directory at ``path``.

    File name order matches ascending ``doc_id`` ranges. An empty text is stored as just ``end_id``,
    and duplicate rows are preserved. Sorting happens before encoding because the texts are smaller
    than their token ids.
    """

    def encode_batch(batch: pa.RecordBatch) -> dict:
        tokens = encoder(vocabulary).encode(batch["text"]).ended_by(end_id)
        ids = pa.ListArray.from_arrays(tokens.offsets, tokens.ids)
        return {"doc_id": batch["doc_id"], "n_tokens": ids.value_lengths(), "ids": ids}

    sorted_texts = (
        select_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    map_slices(sorted_texts, encode_batch, SCHEMA).write.options(
        **layout.options()
    ).orc(path)


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read all tokenized documents, or look up ``doc_ids`` using statistics and Bloom filters."""
    tokenized_docs = spark.read.schema(SCHEMA).orc(path)
    return (
        tokenized_docs
        if doc_ids is None
        else tokenized_docs.filter(F.col("doc_id").isin(list(doc_ids)))
    )


def token_manifest(tokenized_docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` for each tokenized document.

    ``start`` is the document's offset in the concatenated token stream. The checksum is computed
    over its token ids as little-endian 32-bit integers.
    """

    def compute_checksums(batch: pa.RecordBatch) -> dict:
        id_lists = batch["ids"]
        ids = id_lists.values.to_numpy().astype("<i4", copy=False)
        offsets = id_lists.offsets.to_numpy()
        checksums = [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)]
        n_tokens = id_lists.value_lengths()
        return {"doc_id": batch["doc_id"], "n_tokens": n_tokens, "ids_crc32": checksums}

    schema = "doc_id long, n_tokens long, ids_crc32 long"
    with_checksums = materialize(
        map_slices(tokenized_docs.select("doc_id", "ids"), compute_checksums, schema)
    )
    with_offsets = with_cumulative_offset(
        with_checksums, ["doc_id"], "n_tokens", "start"
    )
    return with_offsets.select("doc_id", "start", "n_tokens", "ids_crc32")
