"""SimHash near-duplicate detection, using Golay-code fuzzy hashing to find candidate pairs.

Each fingerprint is split into three segments. If two fingerprints are within Hamming distance 5, at
most one segment differs by more than two bits, so two consecutive segments each share a Golay index.
Fingerprints are bucketed by one segment's index and compared within each bucket. Oversized buckets
are split without losing any matching pair, so the edges are exact and per-task work is bounded at
any scale.
"""

from functools import partial, reduce
from itertools import islice, pairwise, repeat, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from flatlens.llm import golay
from flatlens.llm.documents import select_texts
from flatlens.operators.batches import map_slices
from flatlens.operators.components import find_connected_components
from flatlens.operators.joins import hot_key_join
from flatlens.operators.membership import might_contain, bloom_anti_join
from flatlens.sources.storage import materialize

HASH_SEED = 42
MAX_DISTANCE = 5
DEFAULT_BUCKET_SIZE = 1024

# The (bit offset, width) of each segment.
_SEGMENTS = ((0, 21), (21, 21), (42, 22))

_SHINGLES_AT_ONCE = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a text's signed 64-bit SimHash: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    # Chained iterators avoid running Python code per shingle, and digests avoid an int conversion.
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    digests = starmap(xxh64_digest, zip(shingles, repeat(HASH_SEED)))
    bit_counts = np.zeros(64, np.int64)
    while chunk := b"".join(islice(digests, _SHINGLES_AT_ONCE)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    majority = 2 * bit_counts > len(words) - width + 1
    return int.from_bytes(np.packbits(majority), "big", signed=True)


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each component's id is
    its smallest ``doc_id``. Texts without words share fingerprint 0, which is matched like any
    other. Fingerprints are deduplicated before the search.
    """

    def compute_fingerprints(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        fingerprints = [fingerprint(text, shingle_words) for text in texts]
        return {"doc_id": batch["doc_id"], "fingerprint": fingerprints}

    doc_fingerprints = materialize(
        map_slices(
            select_texts(docs), compute_fingerprints, "doc_id long, fingerprint long"
        )
    )
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    roots = find_connected_components(
        find_spanning_edges(nodes, max_distance, bucket_size)
    )
    components = nodes.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    return hot_key_join(
        doc_fingerprints, components, ["fingerprint"], spread_by="doc_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` in each SimHash group, preserving all columns."""
    groups = materialize(simhash_groups(docs, shingle_words, max_distance))
    is_canonical = F.col("doc_id") == F.col("component_id")
    id_counts = groups.filter(is_canonical).groupBy("doc_id").count()
    duplicate_ids = materialize(id_counts.filter(F.col("count") > 1).select("doc_id"))
    docs = docs.filter(F.col("doc_id").isNotNull())
    unique_docs = bloom_anti_join(
        docs, groups.filter(~is_canonical).select("doc_id").union(duplicate_ids)
    )
    if duplicate_ids.isEmpty():
        return unique_docs
    deduplicated = docs.filter(might_contain(duplicate_ids, "doc_id")).dropDuplicates(
        ["doc_id"]
    )
    return unique_docs.unionByName(
        deduplicated.join(duplicate_ids, "doc_id", "left_semi")
    )


def find_spanning_edges(
    nodes: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges with the same connected components as all fingerprint pairs within ``max_distance``.

    Buckets with more than ``bucket_size`` members are split by the next segment's index, then by
    ``max_distance + 1`` disjoint bit masks; a matching pair agrees on at least one. Buckets that are
    still oversized are compared in tiles. ``bucket_size`` affects load balancing, never the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    segments = F.explode(F.lit(list(range(len(_SEGMENTS)))))
    members = nodes.withColumn("segment", segments).withColumn(
        "bucket", F.col("segment")
    )
    split_steps = (
        partial(_bucket_by_golay_index, ahead=0),
        partial(_bucket_by_golay_index, ahead=1),
        partial(_bucket_by_bit_masks, sets=max_distance + 1),
    )
    bucketed_dfs = []
    for split_buckets in split_steps:
        members = split_buckets(members.drop("count"))
        oversized = materialize(
            members.groupBy("bucket").count().filter(F.col("count") > bucket_size)
        )
        if oversized.isEmpty():
            bucketed_dfs.append(members)
            break
        with_counts = hot_key_join(members, oversized, ["bucket"], spread_by="node")
        bucketed_dfs.append(with_counts.filter(F.col("count").isNull()))
        members = materialize(with_counts.filter(F.col("count").isNotNull()))
    else:
        bucketed_dfs.append(_bucket_by_tile(members, bucket_size))

    member = F.struct("node", "fingerprint").alias("member")
    member_dfs = (df.select("bucket", member) for df in bucketed_dfs)
    buckets = reduce(DataFrame.union, member_dfs).groupBy("bucket")
    candidate_buckets = buckets.agg(F.collect_list("member").alias("members")).filter(
        F.size("members") > 1
    )
    build_edges = partial(_build_spanning_forest, max_distance=max_distance)
    return map_slices(
        candidate_buckets.select("members"), build_edges, "node long, neighbour long"
    )


def _bucket_by_golay_index(members: DataFrame, ahead: int) -> DataFrame:
    """Split buckets by the Golay indices of the segment ``ahead`` positions after their own."""
    words = [
        F.shiftrightunsigned("fingerprint", offset).bitwiseAND((1 << width) - 1)
        for offset, width in _SEGMENTS
    ]
    word = F.get(F.array(*words), (F.col("segment") + ahead) % len(_SEGMENTS))
    decoded = golay.explode_codeword_indices(members, word, "index")
    return decoded.withColumn("bucket", F.xxhash64("bucket", "index")).drop("index")


def _bucket_by_bit_masks(members: DataFrame, sets: int) -> DataFrame:
    """Split buckets by each of ``sets`` disjoint bit masks interleaved across the fingerprint."""
    masks = [
        sum(1 << bit for bit in range(first_bit, 63, sets)) for first_bit in range(sets)
    ]
    keys = [
        F.xxhash64("bucket", F.lit(m), F.col("fingerprint").bitwiseAND(m))
        for m in masks
    ]
    return members.withColumn("bucket", F.explode(F.array(*keys)))


def _bucket_by_tile(members: DataFrame, bucket_size: int) -> DataFrame:
    """Hash-partition each bucket into chunks and create one bucket per pair of chunks."""
    n_chunks = F.ceil(F.col("count") / bucket_size)
    chunk_id = F.pmod(F.xxhash64("node"), n_chunks)
    paired = members.withColumn("other", F.explode(F.sequence(F.lit(0), n_chunks - 1)))
    tile_key = F.xxhash64(
        "bucket", F.least(chunk_id, "other"), F.greatest(chunk_id, "other")
    )
    return paired.filter(chunk_id != F.col("other")).withColumn("bucket", tile_key)


def _build_spanning_forest(batch: pa.RecordBatch, max_distance: int) -> dict:
    """Check Hamming distances within each bucket and link each node to the smallest reachable node."""
    members = batch["members"]
    nodes, node_indices = np.unique(
        members.values.field("node").to_numpy(), return_inverse=True
    )
    fingerprints = members.values.field("fingerprint").to_numpy().view(np.uint64)
    parents = np.arange(len(nodes))
    for start, end in pairwise(members.offsets.to_numpy()):
        bucket = fingerprints[start:end]
        is_match = np.bitwise_count(bucket[:, None] ^ bucket) <= max_distance
        left, right = np.divmod(np.flatnonzero(is_match), len(bucket))
        _union_pairs(
            parents,
            node_indices[start + left[left < right]],
            node_indices[start + right[left < right]],
        )
    roots = _find_roots(parents, np.arange(len(nodes)))
    is_non_root = roots != np.arange(len(nodes))
    return {"node": nodes[is_non_root], "neighbour": nodes[roots[is_non_root]]}


def _union_pairs(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of each pair, keeping the smaller root as the parent."""
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, members: np.ndarray) -> np.ndarray:
    while not np.array_equal(roots := parents[members], grandparents := parents[roots]):
        parents[members] = grandparents
    return roots
