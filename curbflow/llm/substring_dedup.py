"""Exact substring deduplication with suffix arrays (based on Lee et al., 2022).

A suffix array of the whole corpus does not fit in one task, so the byte windows are first bucketed into families.
Identical windows always fall in the same family, and each family is small enough to sort:

1. Emit the anchor of each run of windows. A window whose anchor is unique in the corpus cannot be a duplicate.
2. Assign each remaining window to the family of the first passage containing its anchor. Adjacent windows usually
   share a family, so they are shuffled as long text segments, which are deduplicated before the shuffle.
3. Split oversized families by progressively longer anchors, up to the whole window.
4. Build a suffix array of each family's segments to group identical windows and find their first occurrence.

Hashes are used only for partitioning. Duplicates are confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.llm import batches
from curbflow.llm.anchors import find_anchor_runs
from curbflow.llm.batches import Columns, flatten_to_bytes, ranges, run_starts
from curbflow.llm.documents import (
    KEY,
    KEY_SCHEMA,
    join_results,
    keyed_texts,
    temp_column_name,
    text_or_empty,
)
from curbflow.llm.expressions import let
from curbflow.llm.suffix_sort import sort_suffixes
from curbflow.llm.tables import Materializer, scratch_tables, store
from curbflow.operators.skew import join_lookup
from curbflow.session import get_shuffle_partitions

WINDOW_BYTES = 100
MAX_FAMILY_BYTES = 2**19

_MIN_FAMILY_BYTES = 2**16
_SEGMENT_WINDOWS = 2**13
_SEGMENT_OVERHEAD_BYTES = 256
_SORT_BATCH_SIZE = 2**15
_SEGMENT_CACHE_SIZE = 2**14
# Anchor lengths as fractions of the window. The first applies to all text; the rest split oversized families.
_ANCHOR_SHARES = (0.32, 0.72, 0.92, 1.0)
_SEGMENT_SCHEMA = f"family long, {KEY_SCHEMA}, start int, content binary"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def find_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    max_family_bytes: int = MAX_FAMILY_BYTES,
) -> DataFrame:
    """Mark each UTF-8 byte covered by a substring of ``window`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Substrings never cross
    documents, may overlap, and are matched against the original input. Adds ``removed``, the sorted maximal marked
    ranges ``[start, end)``, and ``kept``, the remaining bytes. ``max_family_bytes`` limits memory per task and does
    not affect the result.

    Nothing is removed from null, empty or short texts. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    """
    marked = _with_spans(docs, "removed", window, max_family_bytes)
    return marked.withColumn("kept", _bytes_outside(F.col("removed")))


def remove_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove the spans marked by ``find_repeats`` from ``text``, leaving everything else unchanged.

    A character is removed if any of its bytes is marked, so the text remains valid UTF-8. Null text stays null.
    """
    spans_col = temp_column_name("spans")
    marked = _with_spans(docs, spans_col, window, MAX_FAMILY_BYTES)
    deduped = _bytes_outside(F.col(spans_col), whole_characters=True).cast("string")
    return marked.withColumn(
        "text", F.when(F.size(spans_col) > 0, deduped).otherwise(F.col("text"))
    ).drop(spans_col)


def _with_spans(
    docs: DataFrame, output_col: str, window: int, max_family_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("the window must be at least one byte")
    texts = keyed_texts(docs).filter(F.octet_length("text") >= window)
    initial_length, *split_lengths = (
        max(1, round(fraction * window)) for fraction in _ANCHOR_SHARES
    )
    with scratch_tables(docs.sparkSession) as keep:
        candidates = keep(_find_candidate_ranges(texts, window, initial_length, keep))
        doc_ranges = candidates.groupBy(*KEY).agg(
            F.collect_list(F.struct("family", "start", "end")).alias("ranges")
        )
        # Force a sort-merge join: the optimizer may underestimate the compressed texts and broadcast them.
        joined = texts.join(doc_ranges.hint("merge"), KEY)
        segments = batches.map_batches(
            joined, partial(_ranges_to_segments, window=window), _SEGMENT_SCHEMA
        )
        families = _split_oversized_families(
            segments, window, split_lengths, max_family_bytes, keep
        )
        partitioned = families.repartition(
            get_shuffle_partitions(docs.sparkSession), "family"
        )
        first_occurrences = batches.map_partitions(
            partitioned.sortWithinPartitions("family", *KEY, "start"),
            partial(_first_occurrences, window=window),
            f"{KEY_SCHEMA}, start int, end int",
        )
        spans = store(
            _covered_spans(candidates, first_occurrences, window).withColumnRenamed(
                "spans", output_col
            )
        )
    return join_results(docs, spans).withColumn(
        output_col, F.coalesce(output_col, F.array().cast(_SPANS_TYPE))
    )


def _find_candidate_ranges(
    texts: DataFrame, window: int, anchor_length: int, keep: Materializer
) -> DataFrame:
    """Return the ranges ``[start, end)`` of windows whose anchor occurs more than once, each with its family."""
    runs = batches.map_batches(
        texts,
        partial(_list_runs, window=window, anchor_length=anchor_length),
        f"anchor long, {KEY_SCHEMA}, start int, windows int, repeated boolean, echo_of long",
    )
    by_anchor = Window.partitionBy("anchor")
    passage = F.struct("id", (F.col("start") / _SEGMENT_WINDOWS).cast("int"))
    runs = runs.repartition(
        get_shuffle_partitions(texts.sparkSession), "anchor"
    ).withColumns(
        {
            "holders": F.count("*").over(by_anchor),
            "first_passage": F.min(passage).over(by_anchor),
        }
    )
    candidates = keep(
        runs.filter(F.col("repeated") | (F.col("holders") > 1)).select(
            *KEY,
            "start",
            (F.col("start") + F.col("windows")).alias("end"),
            F.when(F.isnull("echo_of"), F.xxhash64("first_passage")).alias("family"),
            F.when(F.col("repeated"), F.coalesce("echo_of", "anchor")).alias("anchor"),
        )
    )
    unsalted = candidates.filter(F.isnotnull("family"))
    salted = candidates.filter(F.isnull("family")).drop("family")
    family_lookup = (
        unsalted.filter(F.isnotnull("anchor")).select("anchor", "family").distinct()
    )
    assigned = (
        unsalted.unionByName(salted.join(family_lookup, "anchor"))
        .drop("anchor")
        .distinct()
    )
    return _merge_overlapping_ranges(assigned, [*KEY, "family"])


def _list_runs(batch: pa.RecordBatch, window: int, anchor_length: int) -> Columns:
    """Return one row per run. Only an anchor's first run in the batch keeps that anchor as its shuffle key.

    Later runs are already known to repeat it, so their keys are salted to prevent skew from frequent anchors.
    """
    runs = find_anchor_runs(*flatten_to_bytes(batch["text"]), window, anchor_length)
    _, first_idx, counts = np.unique(runs.anchor, return_index=True, return_counts=True)
    is_dup = np.ones(len(runs.anchor), bool)
    is_dup[first_idx] = False
    repeated = is_dup | runs.recurs
    repeated[first_idx[counts > 1]] = True
    salted = runs.anchor + np.arange(len(is_dup)) + batch["id"].to_numpy()[runs.text]
    anchors = np.where(
        is_dup, batches.mix64(salted.view(np.uint64)).view(np.int64), runs.anchor
    )
    return (
        anchors,
        *_keys(batch, runs.text),
        runs.start,
        runs.windows,
        repeated,
        pa.array(runs.anchor, mask=~is_dup),
    )


def _merge_overlapping_ranges(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Merge adjacent or overlapping ranges ``[start, end)`` for each key. Ranges must not be nested."""
    by_start = Window.partitionBy(*keys).orderBy("start")
    is_run_start = F.col("start") > F.lag("end", 1, -1).over(by_start)
    numbered = spans.withColumn("opens", is_run_start).withColumn(
        "run", F.count_if("opens").over(by_start)
    )
    return (
        numbered.groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _ranges_to_segments(batch: pa.RecordBatch, window: int) -> Columns:
    family, start, end = (
        field.to_numpy() for field in batch["ranges"].flatten().flatten()
    )
    doc_idx = np.repeat(np.arange(len(batch)), batches.list_lengths(batch["ranges"]))
    data, offsets = flatten_to_bytes(batch["text"])
    range_idx, shifts, content = _extract_segments(
        data, offsets[doc_idx] + start, end - start, window, _SEGMENT_WINDOWS
    )
    return (
        family[range_idx],
        *_keys(batch, doc_idx[range_idx]),
        start[range_idx] + shifts,
        content,
    )


def _split_by_anchor(
    segments: Iterator[pa.RecordBatch], window: int, anchor_length: int
) -> Iterator[Columns]:
    """Split segments by anchor, dropping chunks that this task has recently emitted.

    Each family's segments must be in corpus order, so that a dropped chunk is never a first occurrence.
    """
    seen: set[bytes] = set()
    for batch in segments:
        for row_slice in batches.slice_by_size(
            np.diff(flatten_to_bytes(batch["content"])[1]), _SORT_BATCH_SIZE
        ):
            sub_batch = batch[row_slice]
            data, offsets = flatten_to_bytes(sub_batch["content"])
            runs = find_anchor_runs(data, offsets, window, anchor_length)
            begins = offsets[runs.text] + runs.start
            range_idx, shifts, content = _extract_segments(
                data, begins, runs.windows, window, window - anchor_length + 1
            )
            new_chunks = {
                chunk: i
                for i, chunk in reversed(list(enumerate(content)))
                if chunk not in seen
            }
            if len(seen) > _SEGMENT_CACHE_SIZE:
                seen.clear()
            seen.update(new_chunks)
            new_idx = np.fromiter(new_chunks.values(), np.int64)
            run_idx = range_idx[new_idx]
            parent_idx = runs.text[range_idx[new_idx]]
            start = (
                sub_batch["start"].to_numpy()[parent_idx]
                + runs.start[run_idx]
                + shifts[new_idx]
            )
            yield runs.anchor[run_idx], *_keys(sub_batch, parent_idx), start, list(
                new_chunks
            )


def _extract_segments(
    data: np.ndarray,
    begins: np.ndarray,
    window_counts: np.ndarray,
    window: int,
    max_windows: int,
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Split window ranges into segments. Return each segment's range index, offset within that range, and bytes."""
    segment_counts = -(-window_counts // max_windows)
    range_idx = np.repeat(np.arange(len(segment_counts)), segment_counts)
    shifts = ranges(np.zeros_like(segment_counts), segment_counts) * max_windows
    begins = begins[range_idx] + shifts
    ends = (
        begins + np.minimum(window_counts[range_idx] - shifts, max_windows) + window - 1
    )
    content = data.tobytes()
    return (
        range_idx,
        shifts,
        [content[begin:end] for begin, end in zip(begins.tolist(), ends.tolist())],
    )


def _split_oversized_families(
    segments: DataFrame,
    window: int,
    anchor_lengths: list[int],
    max_family_bytes: int,
    keep: Materializer,
) -> DataFrame:
    """Deduplicate segments and split families that exceed a task's memory limit or share of the workload."""
    total_bytes = F.sum(F.octet_length("content") + _SEGMENT_OVERHEAD_BYTES)
    pending = keep(_deduplicate_segments(segments))
    within_limit = []
    task_bytes = pending.agg(F.zeroifnull(total_bytes)).first()[
        0
    ] // get_shuffle_partitions(segments.sparkSession)
    limit = min(max_family_bytes, max(task_bytes, _MIN_FAMILY_BYTES))
    for anchor_length in anchor_lengths:
        oversized = keep(
            pending.groupBy("family")
            .agg(total_bytes.alias("weight"))
            .filter(F.col("weight") > limit)
        )
        if oversized.isEmpty():
            break
        joined = join_lookup(pending, oversized, ["family"], "left")
        within_limit.append(joined.filter(F.isnull("weight")).drop("weight"))
        split_fn = partial(_split_by_anchor, window=window, anchor_length=anchor_length)
        sorted_segments = joined.filter(F.isnotnull("weight")).sortWithinPartitions(
            "family", *KEY, "start"
        )
        pending = keep(
            _deduplicate_segments(
                batches.map_partitions(sorted_segments, split_fn, _SEGMENT_SCHEMA)
            )
        )
    return reduce(DataFrame.unionByName, within_limit, pending)


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    earliest = segments.groupBy("family", "content").agg(
        F.min(F.struct(*KEY, "start")).alias("first")
    )
    return earliest.select("family", "first.*", "content")


def _first_occurrences(
    segments: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    """Yield the ranges of windows that are first occurrences. Each family's segments must be in corpus order."""
    for batch in batches.rebatch_by_key(segments, "family"):
        bounds = np.append(run_starts(batch["family"].to_numpy()), len(batch))
        for families in batches.slice_by_size(
            np.diff(flatten_to_bytes(batch["content"])[1][bounds]), _SORT_BATCH_SIZE
        ):
            sub_batch = batch[bounds[families.start] : bounds[families.stop]]
            data, offsets = flatten_to_bytes(sub_batch["content"])
            suffixes, begins_group = sort_suffixes(
                data, ranges(offsets[:-1], np.diff(offsets) - window + 1), window
            )
            first_pos = np.sort(
                np.minimum.reduceat(suffixes, np.flatnonzero(begins_group))
            )
            segment_idx = np.repeat(
                np.arange(len(sub_batch)), np.diff(np.searchsorted(first_pos, offsets))
            )
            runs = run_starts(first_pos - np.arange(len(first_pos)), segment_idx)
            start = (
                first_pos[runs]
                + (sub_batch["start"].to_numpy() - offsets[:-1])[segment_idx[runs]]
            )
            yield *_keys(sub_batch, segment_idx[runs]), start, start + np.diff(
                runs, append=len(first_pos)
            )


def _covered_spans(
    candidates: DataFrame, first_occurrences: DataFrame, window: int
) -> DataFrame:
    """Return each document's byte spans covered by candidate windows that are not first occurrences."""

    def to_deltas(rows: DataFrame, sign: int) -> DataFrame:
        endpoints = F.stack(F.lit(2), "start", F.lit(sign), "end", F.lit(-sign))
        return rows.select(*KEY, endpoints.alias("start", "step"))

    deltas = (
        to_deltas(candidates, 1)
        .unionByName(to_deltas(first_occurrences, -1))
        .groupBy(*KEY, "start")
        .agg(F.sum("step").alias("step"))
    )
    by_start = Window.partitionBy(*KEY).orderBy("start")
    intervals = deltas.filter(F.col("step") != 0).withColumns(
        {
            "repeats": F.sum("step").over(by_start) > 0,
            "end": F.lead("start").over(by_start) + (window - 1),
        }
    )
    spans = _merge_overlapping_ranges(intervals.filter("repeats"), KEY)
    return spans.groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _bytes_outside(spans: Column, whole_characters: bool = False) -> Column:
    def concat_gaps(content: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            if whole_characters:
                start = _character_boundary(content, start, 1)
                end = _character_boundary(content, end, -1)
            return F.substring(content, start + 1, end - start)

        gaps = F.zip_with(
            F.array_prepend(spans["end"], 0),
            F.array_append(spans["start"], F.length(content)),
            extract_gap,
        )
        return F.array_join(gaps.cast("array<string>"), "").cast("binary")

    return let(text_or_empty().cast("binary"), concat_gaps)


def _character_boundary(content: Column, position: Column, direction: int) -> Column:
    """Return the nearest position in ``direction`` that is not a UTF-8 continuation byte."""
    nearby = F.sequence(position, position + 3 * direction)
    return F.filter(
        nearby,
        lambda pos: ~F.substring(content, pos + 1, 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        ),
    )[0]


def _keys(batch: pa.RecordBatch, rows: np.ndarray) -> list[pa.Array]:
    return batch.select(KEY).take(rows).columns
