"""Find and remove documents that contain items of an evaluation benchmark.

The benchmark is broadcast in blocks of bounded size, so the corpus is scanned in place and only
the matches are shuffled.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens.llm.benchmark_index import (
    BenchmarkIndex,
    BenchmarkItem,
    Match,
    MatchConfig,
)
from flatlens.llm.documents import select_texts
from flatlens.llm.words import FoldedWords, shingle_hashes
from flatlens.operators.batches import map_slices
from flatlens.operators.joins import lookup_join
from flatlens.operators.membership import bloom_anti_join
from flatlens.operators.ranking import with_cumulative_offset
from flatlens.sources.storage import materialize

MAX_BLOCK_WORDS = 1 << 16

_MATCHES_SCHEMA = "doc_id long, item_id long, start long, end long, similarity double"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_words: int = MAX_BLOCK_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``start``, ``end`` and ``similarity`` for each item match.

    ``benchmark`` has ``item_id`` and ``text``. Matching ignores case, punctuation and whitespace,
    and offsets are zero-based code points. Items shorter than a shingle must match in full, items
    without words never match, and duplicates count once. The corpus is scanned once per block of
    ``block_words`` benchmark words.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    block_matches = [spark.createDataFrame([], _MATCHES_SCHEMA).limit(0)]
    for items in _iter_item_blocks(
        _weighted_items(benchmark, config.shingle_words), block_words
    ):
        index = spark.sparkContext.broadcast(BenchmarkIndex(items, config))
        block_matches.append(
            materialize(
                map_slices(texts, partial(_search_batch, index=index), _MATCHES_SCHEMA)
            )
        )
        index.destroy()
    return reduce(DataFrame.union, block_matches)


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag, ``n_items`` and the maximum ``similarity`` per document row."""
    doc_stats = matches.groupBy("doc_id").agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.max("similarity").alias("similarity"),
    )
    report = (
        select_texts(docs).select("doc_id").join(doc_stats, "doc_id", "left").fillna(0)
    )
    contaminated = (F.col("n_items") > 0).alias("contaminated")
    return report.select("doc_id", contaminated, "n_items", "similarity")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item or have a null ``doc_id``, keeping all columns."""
    contaminated_ids = find_contamination(docs, benchmark, config).select("doc_id")
    return bloom_anti_join(docs.filter(F.col("doc_id").isNotNull()), contaminated_ids)


def _search_batch(batch: pa.RecordBatch, index: Broadcast) -> dict:
    matches = index.value.matches(FoldedWords.of(batch["text"]))
    columns = {
        name: [getattr(match, name) for match in matches] for name in Match._fields
    }
    return {
        **columns,
        "doc_id": batch["doc_id"].take(np.array(columns["text"], np.int64)),
    }


def _weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each item's word hashes and its shingles, weighted by inverse document frequency.

    Down-weighting common shingles keeps a task's shared template text from matching as an item.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        words = FoldedWords.of(batch["text"])
        hashes_per_item = [
            words.hashes[words.of_text(row)] for row in range(batch.num_rows)
        ]
        shingles = [
            shingle_hashes(hashes, min(shingle_words, len(hashes) or 1))
            for hashes in hashes_per_item
        ]
        return {
            "entry": batch["entry"],
            "item_id": batch["item_id"],
            "words": [hashes.view(np.int64) for hashes in hashes_per_item],
            "shingles": [np.unique(hashes).view(np.int64) for hashes in shingles],
        }

    distinct_items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    keyed_items = distinct_items.withColumn("entry", F.xxhash64("item_id", "text"))
    schema = "entry long, item_id long, words array<long>, shingles array<long>"
    items = materialize(
        map_slices(keyed_items, tokenize_batch, schema).filter(F.size("words") > 0)
    )

    item_shingles = items.select("entry", F.explode("shingles").alias("shingle"))
    idf_weights = item_shingles.groupBy("shingle").agg(
        F.log1p(items.count() / F.count("*")).alias("weight")
    )
    grouped = lookup_join(
        item_shingles, idf_weights, ["shingle"], spread_by="entry"
    ).groupBy("entry")
    shingles = grouped.agg(
        F.collect_list(F.struct("shingle", "weight")).alias("shingles")
    )
    return (
        items.drop("shingles")
        .join(shingles, "entry")
        .withColumn("size", F.size("words"))
    )


def _iter_item_blocks(
    items: DataFrame, block_words: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield items in blocks of up to ``block_words`` words, exceeded by at most one item."""
    with_offsets = with_cumulative_offset(
        materialize(items), ["entry"], "size", "offset"
    )
    with_blocks = materialize(
        with_offsets.withColumn("block", F.floor(F.col("offset") / block_words))
    )
    last_block = with_blocks.agg(F.max("block")).first()[0]
    for block in range(0 if last_block is None else last_block + 1):
        if rows := with_blocks.filter(F.col("block") == block).collect():
            yield [_build_item(row.item_id, row.words, row.shingles) for row in rows]


def _build_item(
    item_id: int, words: list[int], weighted_shingles: list[tuple[int, float]]
) -> BenchmarkItem:
    hashes, weights = zip(*weighted_shingles)
    shingles = np.array(hashes, np.int64).view(np.uint64)
    order = shingles.argsort()
    word_hashes = np.array(words, np.int64).view(np.uint64)
    return BenchmarkItem(
        item_id, word_hashes, shingles[order], np.array(weights)[order]
    )
