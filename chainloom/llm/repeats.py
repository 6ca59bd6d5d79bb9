"""Exact substring deduplication: remove long repeated byte strings using sharded suffix arrays.

A corpus-wide suffix array would have to be built and traversed across machines. Instead, each
window of ``min_bytes`` is keyed by its anchor (minimizer), the minimum hash of its fixed-length
substrings. Identical windows have the same anchor, so partitioning by anchor gives independent
shards. Adjacent windows usually share an anchor and are shuffled together as one segment.

Only segments whose anchor occurs more than once are fetched, deduplicated and weighted by their
count. Each shard builds its Burrows-Wheeler transform and expands intervals up to ``min_bytes``.
A skewed anchor with too much text for one shard is split recursively using longer, more selective
anchors. In the limit, an anchor covers the entire window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from xxhash import xxh3_64_intdigest

from chainloom.llm import bwt
from chainloom.llm.batches import (
    Batches,
    expand_counts,
    flatten,
    map_batches,
    slice_batches,
    align_batches_to_groups,
)
from chainloom.llm.frames import row_key, store, clean_text_column
from chainloom.llm.words import GOLDEN_RATIO, rolling_hashes
from chainloom.sources.scratch import release

# Target shard size. A shard may exceed it by at most one anchor's text.
SHARD_BYTES = 1 << 18
MAX_ANCHOR_BYTES = 3 << 19
MAX_WINDOW_BYTES = 1 << 16

# Each split of skewed anchors divides the number of anchor positions per window by this factor.
REFINEMENT = 16

_SCAN_BYTES = 1 << 17
_VARIANT_TYPE = "STRUCT<anchor: BIGINT, digest: BIGINT>"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _find_segments(
    data: np.ndarray, bounds: np.ndarray, length: int, choices: int
) -> list[np.ndarray]:
    """Return each segment's start, end and anchor, and whether the anchor may repeat within it.

    A segment is a run of up to ``choices`` consecutive windows with the same anchor. Segments never
    cross ``bounds``.
    """
    hashes = rolling_hashes(data, length - choices + 1) * np.uint64(GOLDEN_RATIO)
    anchors = _sliding_min(hashes, choices)
    is_split = np.r_[True, anchors[1:] != anchors[:-1], True]
    is_split[np.clip(np.r_[bounds, bounds - length + 1], 0, len(anchors))] = True
    splits = np.flatnonzero(is_split)
    in_bounds = (
        splits[:-1] + length <= bounds[np.searchsorted(bounds, splits[:-1], "right")]
    )
    runs, offsets = expand_counts(-(-np.diff(splits) // choices) * in_bounds)
    starts = splits[runs] + offsets * choices
    ends = np.minimum(starts + choices, splits[runs + 1]) + length - 1
    nearby_hashes = sliding_window_view(np.pad(hashes, (0, choices)), 2 * choices - 1)[
        starts
    ]
    may_repeat = np.count_nonzero(nearby_hashes == anchors[starts, None], axis=1) > 1
    return [starts, ends, anchors[starts].view(np.int64), may_repeat]


def _segment_batches(batches: Batches, length: int, choices: int) -> Iterator[list]:
    for batch in slice_batches(batches, "data"):
        data, bounds = flatten(batch["data"])
        segments = []
        for offset in range(0, len(data) - length + 1, _SCAN_BYTES):
            chunk = data[offset : offset + _SCAN_BYTES + length - 1]
            starts, ends, *rest = _find_segments(
                chunk, bounds - offset, length, choices
            )
            segments.append([offset + starts, offset + ends, *rest])
        if segments:
            starts, ends, anchors, may_repeat = map(np.concatenate, zip(*segments))
            view, spans = memoryview(data), zip(starts.tolist(), ends.tolist())
            digests = np.array(
                [xxh3_64_intdigest(view[a:b]) for a, b in spans], np.uint64
            )
            rows = np.searchsorted(bounds, starts, "right") - 1
            location = [batch["key"].take(rows), starts - bounds[rows], ends - starts]
            yield [
                *location,
                anchors,
                digests.view(np.int64),
                batch["copies"].take(rows),
                may_repeat,
            ]


def _extract_segment_bytes(batches: Batches) -> Iterator[list]:
    for batch in slice_batches(batches, "data"):
        requests = batch["wanted"].flatten()
        rows = batch["wanted"].value_parent_indices().to_numpy()
        data, bounds = flatten(batch["data"])
        starts = bounds[rows] + requests.field("start").to_numpy()
        ends, content = starts + requests.field("size").to_numpy(), data.tobytes()
        segments = [
            content[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield [requests.field("variant"), requests.field("copies"), segments]


def _search_shards(batches: Batches, length: int) -> Iterator[list]:
    """Yield the byte ranges covered by repeated windows in each segment."""
    for shard in align_batches_to_groups(
        slice_batches(batches, "data", SHARD_BYTES), ["anchor"]
    ):
        data, bounds = flatten(shard["data"])
        sizes = np.diff(bounds)
        # Apply the segment's weight only at positions where a full window starts.
        weights = np.column_stack(
            [np.minimum(shard["copies"].to_numpy(), 2), np.zeros_like(sizes)]
        )
        run_lengths = np.column_stack([sizes - length + 1, np.full_like(sizes, length)])
        weights = np.repeat(weights.ravel().astype(np.int32), run_lengths.ravel())
        is_repeated = bwt.flag_repeated_starts(
            bwt.concatenate(data, bounds), weights, length
        )
        starts, ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        offsets = bounds + np.arange(len(bounds))
        rows = np.searchsorted(offsets, starts, "right") - 1
        yield [
            shard["key"].take(rows),
            starts - offsets[rows],
            ends - offsets[rows] + length - 1,
        ]


def _find_candidate_segments(texts: DataFrame, length: int, choices: int) -> DataFrame:
    """Return the location and ``variant`` key of segments whose anchor occurs more than once."""
    schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, start INT, size INT,"
        " anchor BIGINT, digest BIGINT, copies BIGINT, recurs BOOLEAN"
    )
    segments = store(
        map_batches(
            texts, partial(_segment_batches, length=length, choices=choices), schema
        )
    )
    anchor_counts = segments.groupBy("anchor").agg(
        expr("sum(copies + int(recurs)) AS n")
    )
    repeated_anchors = store(anchor_counts.filter("n > 1").select("anchor"))
    candidates = store(
        segments.join(
            repeated_anchors.hint("shuffle_hash"), "anchor", "left_semi"
        ).selectExpr(
            "key", "start", "size", "struct(anchor, digest) AS variant", "copies"
        )
    )
    release(segments, repeated_anchors)
    return candidates


def _get_distinct_segments(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Deduplicate the candidate segments and return each as a separate text with its copy count."""
    requests = (
        candidates.groupBy("variant")
        .agg(
            F.sum("copies").alias("copies"),
            expr("min(struct(key, start, size)) AS first"),
        )
        .groupBy("first.key")
        .agg(
            expr(
                "collect_list(struct(variant, copies, first.start, first.size)) AS wanted"
            )
        )
    )
    source_texts = texts.drop("copies").join(
        store(requests).hint("shuffle_hash"), "key"
    )
    schema = f"key {_VARIANT_TYPE}, copies BIGINT, data BINARY"
    return store(
        map_batches(
            source_texts.dropDuplicates(["key"]), _extract_segment_bytes, schema
        )
    )


def _find_repeated_ranges(texts: DataFrame, length: int, choices: int) -> DataFrame:
    """Return possibly overlapping ``start``/``end`` ranges covering each ``key``'s repeated bytes.

    ``texts`` must have ``key``, ``data`` and ``copies`` columns. ``choices`` is the number of
    possible anchor positions in a window.
    """
    candidates = _find_candidate_segments(texts, length, choices)
    variants = _get_distinct_segments(texts, candidates)
    with_anchor = variants.withColumn("anchor", col("key.anchor"))
    anchor_sizes = with_anchor.groupBy("anchor").agg(
        F.sum(F.length("data") + 1).alias("load")
    )
    skewed_anchors = store(
        anchor_sizes.filter(col("load") > MAX_ANCHOR_BYTES).select("anchor")
    )

    has_skew = not skewed_anchors.isEmpty()
    unskewed = (
        with_anchor.join(skewed_anchors, "anchor", "left_anti")
        if has_skew
        else with_anchor
    )
    repeats = map_batches(
        unskewed.repartition("anchor").sortWithinPartitions("anchor"),
        partial(_search_shards, length=length),
        f"key {_VARIANT_TYPE}, start INT, end INT",
    )
    if has_skew:
        skewed = with_anchor.join(skewed_anchors, "anchor", "left_semi").drop("anchor")
        repeats = repeats.union(
            _find_repeated_ranges(skewed, length, max(choices // REFINEMENT, 1))
        )
    occurrences = candidates.join(repeats.toDF("variant", "low", "high"), "variant")
    ranges = store(
        occurrences.selectExpr("key", "start + low AS start", "start + high AS end")
    )
    release(candidates, variants)
    return ranges


def _merge_ranges(ranges: list[dict]) -> list[list[int]]:
    spans = []
    for start, end in sorted((item["start"], item["end"]) for item in ranges):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return spans


def _remove_spans(batches: Batches) -> Iterator[list]:
    for batch in slice_batches(batches, "data"):
        texts, cleaned = batch["data"].to_pylist(), []
        removed = [
            _merge_ranges(ranges or []) for ranges in batch["ranges"].to_pylist()
        ]
        for text, spans in zip(texts, removed):
            bounds = [0, *(offset for span in spans for offset in span), len(text)]
            cleaned.append(
                b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            )
        yield [
            batch["doc_id"],
            list(map(len, texts)),
            [list(map(tuple, s)) for s in removed],
            cleaned,
        ]


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal ``removed`` spans and the ``kept`` bytes per row.

    A byte is removed if it falls in a substring of ``min_bytes`` that also occurs at any other
    position in the input, even an overlapping one. All occurrences are removed, including the
    first. Substrings never cross document boundaries. ``kept`` is binary because a span may end
    inside a UTF-8 character. Null texts are treated as empty, duplicate rows count as repeats, and
    null ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    if not 2 <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be 2 to {MAX_WINDOW_BYTES}")
    texts = docs.select(
        row_key(docs).alias("key"), clean_text_column(docs).cast("binary").alias("data")
    )
    ranges = _find_repeated_ranges(
        texts.withColumn("copies", lit(1)), min_bytes, min_bytes // 2
    )
    by_text = store(
        ranges.groupBy("key").agg(expr("collect_set(struct(start, end)) AS ranges"))
    )
    with_ranges = texts.join(by_text.hint("shuffle_hash"), "key", "left")
    return map_batches(
        with_ranges.select("key.doc_id", "data", "ranges"),
        _remove_spans,
        "doc_id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start: INT, end: INT>>, kept BINARY",
    )
