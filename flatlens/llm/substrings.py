"""Exact and near-duplicate passage removal across documents.

Each compact window is matched only to the earliest window with the same min-hash, so a passage in a
million documents costs a million comparisons. Where matches from enough hash functions overlap, the
two excerpts are fetched and compared exactly. The earliest window may contain only part of what the
later ones share. For these unresolved groups, the remaining text is compared with every earlier
candidate source excerpt until it is marked as a duplicate or the candidates are exhausted.
"""

import uuid
from functools import partial, reduce

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flatlens.llm import compact_windows
from flatlens.llm.compact_windows import (
    PASSAGES_SCHEMA,
    WINDOWS_SCHEMA,
    PassageDedupConfig,
)
from flatlens.llm.documents import select_texts
from flatlens.llm.excerpts import (
    PROBES_SCHEMA,
    SHINGLES_SCHEMA,
    summarize_candidate_groups,
    find_tile_passages,
    probes_of,
    shingles_of,
    verify,
)
from flatlens.operators.batches import map_slices
from flatlens.operators.joins import hot_key_join, lookup_join
from flatlens.operators.membership import might_contain
from flatlens.operators.ranking import with_cumulative_offset
from flatlens.operators.recurrence import find_duplicate_key_candidates
from flatlens.parallel import ship_package
from flatlens.sources.storage import (
    materialize,
    materialized,
    release_table,
    replace_table,
    scratch_scope,
    transient_shuffles,
)

_TRAILING_PUNCTUATION = regex.compile(r"[\p{P}\p{S}]*[ \t]*")

# Factor by which the number of compared candidate group members grows with each pass.
_GROWTH_FACTOR = 16

# Approximate text size on each side of a comparison tile (excerpts and their sources).
_TILE_TEXT = 1 << 20

# Minimum tiles per shuffle wave. Above this, a wave holds as much text as all excerpts combined.
_TILES_PER_WAVE = 48

_skew_join = partial(hot_key_join, spread_by="doc_id", how="inner")


def find_repeated_passages(
    docs: DataFrame, repeats: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end``, ``source_id`` and ``similarity`` per repeated passage.

    The source is a document with a smaller id, so first occurrences and repeats within a single
    document are never reported. Case, punctuation and whitespace are ignored. Offsets are 0-based
    code point positions, and passages may overlap. Texts shorter than a passage produce no rows.
    """
    texts = select_texts(docs)
    verify_batch = partial(verify, repeats=repeats)
    with scratch_scope() as keep, transient_shuffles(docs.sparkSession):
        shared = _shared_windows(texts, repeats)
        candidates = materialize(_find_candidate_spans(shared, repeats))
        excerpt_pairs = _with_excerpts(candidates, texts, ("", "source_"))
        verified = materialize(
            map_slices(excerpt_pairs, verify_batch, PASSAGES_SCHEMA).distinct()
        )
        unresolved_spans = materialize(
            _find_unresolved_spans(shared, verified, repeats)
        )
        release_table(shared)
        excerpts, duplicates = _deduplicate_excerpts(unresolved_spans, texts)
        return keep(
            _add_remaining_passages(verified.union(duplicates), excerpts, repeats)
        )


def remove_passages(
    docs: DataFrame, passages: DataFrame, removed_col: str = "removed_chars"
) -> DataFrame:
    """Remove the materialized ``passages`` and their trailing punctuation from ``text``.

    All columns are preserved, and ``removed_col`` holds the number of code points removed from each
    text. Texts without a passage, including nulls, are unchanged and are not shuffled.
    """
    ship_package(docs.sparkSession)
    docs = docs.filter(F.col("doc_id").isNotNull())
    spans_col = f"spans_{uuid.uuid4().hex}"
    cleaned_col = f"rest_{uuid.uuid4().hex}"
    sorted_spans = F.array_sort(F.collect_set(F.array("start", "end"))).alias(spans_col)
    is_candidate = might_contain(passages.select("doc_id"), "doc_id")
    candidates = docs.filter(is_candidate).join(
        passages.groupBy("doc_id").agg(sorted_spans), "doc_id", "left"
    )
    # Nondeterministic so Spark won't copy the UDF into a later filter, adding a Python worker.
    remove_spans_udf = F.arrow_udf(_remove_spans, "string").asNondeterministic()
    cleaned = candidates.withColumn(cleaned_col, remove_spans_udf("text", spans_col))
    n_removed = F.coalesce(F.length("text") - F.length(cleaned_col), F.lit(0)).cast(
        "long"
    )
    updated = cleaned.withColumns(
        {"text": F.col(cleaned_col), removed_col: n_removed}
    ).drop(spans_col, cleaned_col)
    return (
        docs.filter(~is_candidate)
        .withColumn(removed_col, F.lit(0))
        .unionByName(updated)
    )


def drop_repeated_passages(
    docs: DataFrame, repeats: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove repeated passages and drop documents that lose all their words as a result.

    If an ``n_chars`` column exists, it is recomputed for the modified texts.
    """
    removed_col = f"removed_{uuid.uuid4().hex}"
    cleaned = remove_passages(docs, find_repeated_passages(docs, repeats), removed_col)
    is_unchanged = F.col(removed_col) == 0
    if "n_chars" in docs.columns:
        length = F.length("text").try_cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn(
            "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(length)
        )
    return cleaned.filter(is_unchanged | F.col("text").rlike(r"[\p{L}\p{N}]")).drop(
        removed_col
    )


def _shared_windows(texts: DataFrame, repeats: PassageDedupConfig) -> DataFrame:
    """Return windows that share a min-hash across documents, with the earliest as ``source``."""
    extract_windows = partial(compact_windows.windows_of, repeats=repeats)
    return find_duplicate_key_candidates(
        texts,
        extract_windows,
        WINDOWS_SCHEMA,
        "min_hash",
        compact_windows.earliest_windows(),
    )


def _find_candidate_spans(shared: DataFrame, repeats: PassageDedupConfig) -> DataFrame:
    """Return pairs of document and source spans whose passages agree on enough min-hashes.

    A match is an interval of word positions: the starts of the passages contained in both windows
    when their centres are aligned. A sweep line merges these intervals per document pair. Intervals
    from one hash function are disjoint, so only its latest can overlap the current interval.
    """
    centre, source = F.col("centre"), F.col("source")
    voting_windows = shared.filter(F.col("hash_no") < repeats.hashes)
    matches = voting_windows.filter(F.col("doc_id") > source.doc_id).select(
        "doc_id",
        source.doc_id.alias("source_id"),
        "hash_no",
        (centre - F.least("before", source.before + repeats.drift)).alias("low"),
        (centre - F.greatest("after", source.after - repeats.drift)).alias("high"),
        (centre - source.centre).alias("shift"),
        "start",
        (F.col("start") + F.col("size")).alias("end"),
        source.start.alias("source_start"),
        (source.start + source.size).alias("source_end"),
    )
    window_spec = Window.partitionBy("doc_id", "source_id").orderBy("low", "hash_no")
    running_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def compute_vote(hash_no: int) -> Column:
        is_same_hash = F.col("hash_no") == hash_no
        high, shift = (
            F.last(F.when(is_same_hash, F.col(c)), True).over(running_frame)
            for c in ("high", "shift")
        )
        overlaps = (high >= F.col("low")) & (
            F.abs(shift - F.col("shift")) <= repeats.drift
        )
        return F.coalesce(overlaps.cast("int"), F.lit(0))

    intervals = matches.filter(F.col("low") <= F.col("high"))
    votes = intervals.withColumn("votes", sum(map(compute_vote, range(repeats.hashes))))
    is_alignment_break = (
        F.abs(F.col("shift") - F.lag("shift").over(window_spec)) > repeats.min_words
    )
    return _merge_overlapping(
        votes.filter(F.col("votes") >= repeats.min_agreeing),
        ["doc_id", "source_id"],
        window_spec,
        is_alignment_break,
        F.min("source_start").alias("source_start"),
        F.max("source_end").alias("source_end"),
    )


def _find_unresolved_spans(
    shared: DataFrame, verified: DataFrame, repeats: PassageDedupConfig
) -> DataFrame:
    """Return the spans that may still contain a repeated passage or its source.

    A group is unresolved if the verified passages do not fully cover its later windows. All of its
    windows are included, so one shared min-hash or anchor is enough to compare two passages.
    """
    windows = shared.withColumn("end", F.col("start") + F.col("size"))
    later_windows = windows.filter(F.col("doc_id") > F.col("source.doc_id"))
    unresolved_hashes = materialize(
        _filter_uncovered(later_windows, verified).select("min_hash").distinct()
    )
    unresolved_windows = _skew_join(windows, unresolved_hashes, ["min_hash"])
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    return _merge_overlapping(
        unresolved_windows, ["doc_id"], window_spec, F.lit(False)
    ).drop("stretch")


def _deduplicate_excerpts(
    spans: DataFrame, texts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated excerpts for the materialized ``spans``, and the duplicates as passages.

    After the text lookup, only potentially duplicated excerpts are shuffled.
    """
    fetched = _with_excerpts(spans, texts, ("",))
    complete = fetched.filter(F.length("excerpt") == F.col("end") - F.col("start"))
    with materialized(
        complete.withColumn("content", F.xxhash64("excerpt")), compact=True
    ) as hashed:
        hash_stats = hashed.groupBy("content").agg(F.min("doc_id"), F.count("*"))
        hash_stats = hash_stats.toDF("content", "source_id", "uses")
        duplicate_hashes = materialize(hash_stats.filter(F.col("uses") > 1))
        is_candidate = might_contain(duplicate_hashes.select("content"), "content")
        excerpts = hashed.withColumn(
            "excerpt_id", F.xxhash64("doc_id", "start", "content")
        )
        candidates = _skew_join(
            excerpts.filter(is_candidate),
            duplicate_hashes,
            ["content"],
            how="left",
            counted_in="uses",
        )
        is_duplicate = F.coalesce(F.col("doc_id") > F.col("source_id"), F.lit(False))
        similarity = F.lit(1.0).alias("similarity")
        duplicates = candidates.filter(is_duplicate).select(
            "doc_id", "start", "end", "source_id", similarity
        )
        columns = ["excerpt_id", "doc_id", "start", "end", "excerpt"]
        originals = candidates.filter(~is_duplicate).select(columns).distinct()
        deduplicated = excerpts.filter(~is_candidate).select(columns).union(originals)
        return materialize(deduplicated), materialize(duplicates)


def _add_remaining_passages(
    passages: DataFrame, excerpts: DataFrame, repeats: PassageDedupConfig
) -> DataFrame:
    """Extend ``passages`` with the remaining passages shared by the materialized ``excerpts``.

    Each excerpt is compared with growing batches of earlier members of its candidate groups, until
    nothing more can be removed from it. Near duplicates of a common passage therefore need only a
    few comparisons each, while an excerpt with no source is compared with every member.
    """
    (pending, members), n_compared = (
        _build_candidate_groups(excerpts, passages, repeats),
        0,
    )
    total_chars = excerpts.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
    wave_tiles = max(_TILES_PER_WAVE, total_chars // (2 * _TILE_TEXT))
    while True:
        build_probes = partial(probes_of, repeats=repeats, met=n_compared)
        limit = _GROWTH_FACTOR * max(n_compared, 1)
        with materialized(
            map_slices(
                _filter_uncovered(pending, passages), build_probes, PROBES_SCHEMA
            )
        ) as probes:
            if probes.isEmpty():
                return passages.distinct()
            blocks = _assign_blocks(probes)
        member_batch = members.filter(
            (F.col("turn") >= n_compared) & (F.col("turn") < limit)
        )
        new_passages = _compare_in_tiles(
            blocks, member_batch, excerpts, repeats, wave_tiles
        )
        passages = passages.union(new_passages)
        n_compared = limit
        pending_ids = blocks.filter(F.col("members") > n_compared).select("excerpt_id")
        if pending_ids.isEmpty():
            return passages.distinct()
        pending = replace_table(
            pending, pending.join(pending_ids, "excerpt_id", "left_semi")
        )
        release_table(blocks)


def _assign_blocks(probes: DataFrame) -> DataFrame:
    """Return a table of the materialized ``probes`` with a ``block`` id that groups related probes.

    Sources are replicated per block, so blocks are filled across partition boundaries.
    """
    with_sizes = probes.withColumn("bytes", F.octet_length("excerpt"))
    with scratch_scope() as keep:
        with_offsets = with_cumulative_offset(
            with_sizes, ["members", "largest", "doc_id", "excerpt_id"], "bytes", "at"
        )
        block = F.floor(F.col("at") / _TILE_TEXT).alias("block")
        return keep(with_offsets.select(block, *probes.columns))


def _compare_in_tiles(
    blocks: DataFrame,
    members: DataFrame,
    excerpts: DataFrame,
    repeats: PassageDedupConfig,
    wave_tiles: int,
) -> DataFrame:
    """Return a table of passages the materialized ``blocks`` share with their groups' ``members``.

    Excerpts in a block mostly need the same sources, so each source is fetched once per block.
    A block's sources are split into tiles of bounded size, and the block is replicated to each.
    Replicas can be far larger than the texts, so only about ``wave_tiles`` are on disk at a time.
    """
    block_groups = blocks.select(
        "block", "doc_id", F.explode("circles").alias("circle")
    )
    max_doc_ids = block_groups.groupBy("block", "circle").agg(
        F.max("doc_id").alias("doc_id")
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("block").orderBy("source_id", "member_id")
    )
    with scratch_scope() as keep:
        candidate_sources = materialize(
            _skew_join(materialize(max_doc_ids), members, ["circle"])
            .filter(F.col("doc_id") > F.col("source_id"))
            .groupBy("block", "source_id", "member_id", "size")
            .agg(F.collect_list("circle").alias("circles"))
            .withColumn("tile", F.floor((cumulative_size - F.col("size")) / _TILE_TEXT))
        )
        tiles = materialize(candidate_sources.select("block", "tile").distinct())
        n_waves = tiles.count() // wave_tiles + 1
        wave_filters = (
            F.pmod(F.hash("block", "tile"), F.lit(n_waves)) == n for n in range(n_waves)
        )
        compare = partial(
            _compare_wave, blocks=blocks, excerpts=excerpts, repeats=repeats
        )
        results = (
            compare(tiles.filter(in_wave), candidate_sources.filter(in_wave))
            for in_wave in wave_filters
        )
        return keep(
            reduce(
                DataFrame.union, results if n_waves == 1 else map(materialize, results)
            )
        )


def _compare_wave(
    tiles: DataFrame,
    offers: DataFrame,
    blocks: DataFrame,
    excerpts: DataFrame,
    repeats: PassageDedupConfig,
) -> DataFrame:
    """Find repeated passages in one wave of ``tiles``, using the candidate sources in ``offers``."""
    source_excerpts = excerpts.filter(
        might_contain(offers.select("member_id"), "excerpt_id")
    )
    texts = source_excerpts.select(F.col("excerpt_id").alias("member_id"), "excerpt")
    lookup = partial(lookup_join, spread_by="doc_id", how="inner", salts=1)
    sources = lookup(
        offers.withColumnRenamed("source_id", "doc_id"), texts, ["member_id"]
    )
    replicated_blocks = lookup(blocks, tiles, ["block"])
    columns = ["block", "tile", "doc_id", "excerpt", "circles"]
    tile_rows = replicated_blocks.select(*columns, "start").union(
        sources.select(*columns, F.lit(None))
    )
    # Tiles are small but expensive to process, so AQE would coalesce them into too few tasks.
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = tile_rows.repartition(n_partitions, "block", "tile").groupBy(
        "block", "tile"
    )
    return grouped.applyInArrow(
        lambda tile: find_tile_passages(tile, repeats), PASSAGES_SCHEMA
    )


def _build_candidate_groups(
    excerpts: DataFrame, passages: DataFrame, repeats: PassageDedupConfig
) -> tuple[DataFrame, DataFrame]:
    """Return uncovered excerpts with their previously ``seen`` shingles, and all group members.

    ``circle`` identifies the candidate group and ``turn`` is a member's comparison order. It is
    less than the group size: 0 for the earliest member, otherwise derived from its id. The order is
    the same in every group, so all groups of a near-duplicate cluster try the same sources first.
    """
    extract_shingles = partial(shingles_of, repeats=repeats)
    with scratch_scope() as keep:
        summaries = find_duplicate_key_candidates(
            excerpts,
            extract_shingles,
            SHINGLES_SCHEMA,
            "shingle",
            summarize_candidate_groups(repeats),
        )
        seen_shingles = summaries.filter(F.size("seen") > 0).select(
            "excerpt_id", "seen"
        )
        prefiltered = excerpts.filter(
            might_contain(seen_shingles.select("excerpt_id"), "excerpt_id")
        )
        candidates = prefiltered.join(seen_shingles, "excerpt_id")
        members = summaries.select("doc_id", "excerpt_id", "size", F.inline("turns"))
        return (
            keep(_filter_uncovered(candidates, passages).drop("spans")),
            keep(members.toDF("source_id", "member_id", "size", "circle", "turn")),
        )


def _filter_uncovered(df: DataFrame, passages: DataFrame) -> DataFrame:
    """Return rows not contained in any of ``passages``, with their document's sorted ``spans``."""
    start, end = F.col("start"), F.col("end")
    sorted_spans = F.array_sort(F.collect_set(F.struct(start, end))).alias("spans")
    is_covered = F.exists(
        "spans", lambda span: (span.start <= start) & (end <= span.end)
    )
    joined = df.join(passages.groupBy("doc_id").agg(sorted_spans), "doc_id", "left")
    return joined.filter(~F.coalesce(is_covered, F.lit(False)))


def _merge_overlapping(
    spans: DataFrame,
    keys: list[str],
    window_spec: WindowSpec,
    split_condition: Column,
    *more: Column,
) -> DataFrame:
    """Merge overlapping spans with the same ``keys``, except where ``split_condition`` is true."""
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", (F.col("start") > prev_max_end) | split_condition
    )
    numbered = flagged.withColumn("stretch", F.count_if("opens").over(window_spec))
    grouped = numbered.groupBy(*keys, "stretch")
    return grouped.agg(F.min("start").alias("start"), F.max("end").alias("end"), *more)


def _with_excerpts(
    spans: DataFrame, texts: DataFrame, prefixes: tuple[str, ...]
) -> DataFrame:
    """Add the ``excerpt`` from ``start`` to ``end`` to the materialized ``spans``, for each prefix.

    Only texts that may be referenced are shuffled. A frequently referenced source can skew the
    join, in which case AQE splits its partition.
    """
    result = spans
    for prefix in prefixes:
        join_key = f"{prefix or 'doc_'}id"
        start = F.col(f"{prefix}start")
        prefiltered = texts.filter(
            might_contain(spans.select(join_key), "doc_id")
        ).toDF(join_key, "text")
        joined = lookup_join(
            result, prefiltered, [join_key], spread_by="doc_id", how="inner", salts=1
        )
        excerpt = F.col("text").substr(start + 1, F.col(f"{prefix}end") - start)
        result = joined.withColumn(f"{prefix}excerpt", excerpt).drop("text")
    return result


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts = []
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
        segments, offset = [], 0
        for start, end in text_spans or []:
            segments.append((text or "")[offset:start])
            offset = max(offset, _TRAILING_PUNCTUATION.match(text or "", end).end())
        cleaned_texts.append(text and "".join([*segments, text[offset:]]))
    return pa.array(cleaned_texts, pa.string())
