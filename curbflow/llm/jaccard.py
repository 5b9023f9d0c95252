"""An exact Jaccard self-join on word n-grams, as a blocked sparse matrix product.

With ``A`` the incidence matrix of documents by n-grams, ``A @ A.T`` holds all overlaps. A link needs an overlap of
``t / (1 + t) * (size + other size)``, and so of at least ``t * size``. These bounds decide which blocks of the
product are computed at all:

1. Equal sets become one row. A first block of columns is counted over the corpus, and a row that already has too
   many n-grams to itself there is discarded.
2. Columns are ordered from rare to frequent. Linked rows must meet in a column that leaves both enough n-grams
   to reach the bound. The rows of such columns form blocks, and every link lies inside some block.
3. Blocks are cut into stripes of bounded size, and a task multiplies one stripe by another. It returns a spanning
   forest of the links, never all pairs.
4. Each stripe is first multiplied by itself and the block's most typical row. Only rows that this leaves outside
   that row's component meet the other stripes, so a huge group of near copies costs linear work.

N-grams are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.llm import batches
from curbflow.llm.batches import Columns
from curbflow.llm.components import connected_components
from curbflow.llm.documents import (
    KEY,
    KEY_SCHEMA,
    NULL_ID,
    join_results,
    key_columns,
    keyed_texts,
    temp_column_name,
)
from curbflow.llm.shingles import shingle_sets
from curbflow.llm.tables import Materializer, scratch_tables, store
from curbflow.operators.skew import join_lookup
from curbflow.session import get_shuffle_partitions

SHINGLE_WORDS = 5
THRESHOLD = 0.8
STRIPE_ROWS = 128

# The first block of columns is this many times the share of its n-grams that a linked row may have to itself.
_FIRST_BLOCK_MARGIN = 1.7
# A long row takes one more place in a stripe for every so many n-grams.
_GRAMS_PER_ROW_SLOT = 4096
_PANEL_COLUMNS = 4096


@dataclass(frozen=True)
class _JaccardBounds:
    """The threshold in whole numbers. The tests take columns as well as arrays."""

    threshold: Fraction

    def row_can_link(self, overlap, size):
        return overlap * self.threshold.denominator >= size * self.threshold.numerator

    def pair_links(self, overlap, size, other_size):
        return self.row_can_link(overlap, size + other_size - overlap)


def near_duplicate_groups(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    stripe_rows: int = STRIPE_ROWS,
) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Adds ``n_shingles`` and ``component_id``, the smallest id that links lead to. A to Z are lower-cased, and a
    shorter text has its whole word sequence as one shingle. Null, empty and blank texts link with nothing.
    Repeated rows get the same result, and different texts under one id are judged apart. A component whose ids are
    all null has a null id. ``stripe_rows`` bounds a task's memory and has no effect on the result.
    """
    groups = _find_duplicate_groups(docs, words, threshold, stripe_rows)
    component = F.nullif(F.col("root.id"), F.lit(NULL_ID))
    found = join_results(
        docs,
        groups.select(
            *KEY, F.col("size").alias("n_shingles"), component.alias("component_id")
        ),
    )
    return found.withColumn(
        "component_id", F.coalesce("component_id", F.col("doc_id").cast("long"))
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one row of each group of ``near_duplicate_groups``, the one with the smallest id."""
    key = [temp_column_name(name) for name in KEY]
    copy = temp_column_name("copy")
    roots = (
        _find_duplicate_groups(docs, words, threshold, STRIPE_ROWS)
        .filter(F.struct(*KEY) == F.col("root"))
        .select(*KEY)
    )
    keyed = docs.withColumns(dict(zip(key, key_columns())))
    once = keyed.withColumn(
        copy, F.row_number().over(Window.partitionBy(*key).orderBy(*key))
    ).filter(F.col(copy) == 1)
    return once.join(roots.toDF(*key), key, "left_semi").drop(*key, copy)


def _find_duplicate_groups(
    docs: DataFrame, words: int, threshold: float, stripe_rows: int
) -> DataFrame:
    """Each document's key, the ``size`` of its set and the key of its component's ``root``."""
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must lie in (0, 1]"
        )
    bounds = _JaccardBounds(Fraction(threshold).limit_denominator(10**6))
    texts = keyed_texts(docs)
    with scratch_tables(docs.sparkSession) as keep:
        sets = keep(
            _build_incidence_matrix(
                texts, words, column_share=_FIRST_BLOCK_MARGIN * (1 - threshold)
            )
        )
        distinct = keep(_deduplicate_sets(sets, bounds))
        candidates = join_lookup(
            texts, distinct.filter("can_link").select("node.*"), KEY
        ).dropDuplicates(KEY)
        matrix = _build_incidence_matrix(candidates, words).select(
            F.struct(*KEY).alias("node"), "size", "grams"
        )
        matrix = keep(matrix.withColumn("row", F.monotonically_increasing_id()))
        roots = _find_component_roots(
            matrix,
            _assign_blocks(matrix, bounds, stripe_rows, keep),
            bounds,
            stripe_rows,
            keep,
        )
        labels = distinct.join(roots, "node", "left").select(
            "digest", F.coalesce("root", "node").alias("root")
        )
        labelled = (
            sets.select(*KEY, "size", "digest")
            .distinct()
            .join(labels, "digest", "left")
        )
        return store(
            labelled.select(
                *KEY, "size", F.coalesce("root", F.struct(*KEY)).alias("root")
            )
        )


def _build_incidence_matrix(
    texts: DataFrame, words: int, column_share: float = 1.0
) -> DataFrame:
    """Each set's size and digest, and its ``grams`` within a leading share of all columns."""
    last_column = min(int(column_share * 2**64), 2**64 - 1) - 2**63

    def rows(batch: pa.RecordBatch) -> Columns:
        grams, offsets = shingle_sets(batch["text"], words)
        digests = [
            xxhash.xxh3_128_digest(grams[begin:end])
            for begin, end in pairwise(offsets.tolist())
        ]
        wanted = np.flatnonzero(grams <= last_column)
        listed = batches.list_array(grams[wanted], np.searchsorted(wanted, offsets))
        return *batch.select(KEY).columns, np.diff(offsets), digests, listed

    return batches.map_batches(
        texts, rows, f"{KEY_SCHEMA}, size long, digest binary, grams array<long>"
    )


def _deduplicate_sets(sets: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Each non-empty set with its first document, and whether enough of it may occur elsewhere for a link."""
    entries = sets.select(F.xxhash64("digest").alias("holder"), "grams").select(
        "holder", F.explode("grams")
    )
    holders = entries.groupBy("col").agg(
        F.min("holder").alias("holder"), F.max("holder").alias("last_holder")
    )
    unshared = (
        holders.filter(F.col("holder") == F.col("last_holder"))
        .groupBy("holder")
        .count()
    )
    firsts = (
        sets.filter(F.col("size") > 0)
        .groupBy("digest", "size")
        .agg(F.min(F.struct(*KEY)).alias("node"))
    )
    can_link = bounds.row_can_link(F.col("size") - F.zeroifnull("count"), F.col("size"))
    counted = firsts.join(unshared, F.xxhash64("digest") == F.col("holder"), "left")
    return counted.select("digest", "node", can_link.alias("can_link"))


def _assign_blocks(
    matrix: DataFrame, bounds: _JaccardBounds, stripe_rows: int, keep: Materializer
) -> DataFrame:
    """The rows of each block and its number of ``stripes``. A block is named by its most typical row, the ``hub``.

    A row's ``reach`` in a column is the overlap that it can have with a row that it first meets there. Columns with
    the same hub share a block, so a long row is not sent once for each of them.
    """
    entries = matrix.select("row", "size", F.explode("grams").alias("gram"))
    shared = keep(entries.groupBy("gram").count().filter(F.col("count") > 1))
    frequent_first = Window.partitionBy("row").orderBy(F.desc("count"), "gram")
    reach, size = F.col("reach"), F.col("size")
    ranked = entries.join(shared, "gram").withColumn(
        "reach", F.row_number().over(frequent_first).cast("long")
    )
    meetings = keep(ranked.filter(bounds.row_can_link(reach, size)).drop("count"))

    columns = meetings.groupBy("gram").agg(
        F.min(F.struct(size - reach, "row"))["row"].alias("hub"),
        F.min("size").alias("smallest"),
        F.count("*").alias("rows"),
    )
    met = meetings.join(keep(columns.filter(F.col("rows") > 1)), "gram")
    useful = bounds.pair_links(reach, size, F.col("smallest")) | (
        F.col("row") == F.col("hub")
    )
    members = keep(met.filter(useful).select("hub", "row", "size").distinct())
    blocks = members.groupBy("hub").agg(
        _stripe_count(stripe_rows).alias("stripes"), F.count("*").alias("rows")
    )
    return members.join(keep(blocks.filter(F.col("rows") > 1)), "hub").select(
        "hub", "row", "stripes"
    )


def _stripe_count(stripe_rows: int) -> Column:
    return F.ceil(F.sum(1 + F.floor(F.col("size") / _GRAMS_PER_ROW_SLOT)) / stripe_rows)


def _find_component_roots(
    matrix: DataFrame,
    blocks: DataFrame,
    bounds: _JaccardBounds,
    stripe_rows: int,
    keep: Materializer,
) -> DataFrame:
    """The component root of each linked node."""

    def links(tiles: DataFrame) -> DataFrame:
        rows = join_lookup(matrix, keep(tiles), ["row"]).repartition(
            get_shuffle_partitions(matrix.sparkSession), "tile"
        )
        schema = f"node struct<{KEY_SCHEMA}>, root struct<{KEY_SCHEMA}>"
        return batches.map_partitions(
            rows.sortWithinPartitions("tile", "node"),
            partial(_link_within_tiles, bounds=bounds),
            schema,
        )

    roots = connected_components(links(_diagonal_tiles(blocks)), keep)
    large = blocks.filter(F.col("stripes") > 1)
    if large.isEmpty():
        return roots
    labels = matrix.join(roots, "node", "left").select(
        "row", F.coalesce("root", "node").alias("root")
    )
    labelled = large.join(labels, "row").join(labels.toDF("hub", "hub_root"), "hub")
    strays = labelled.filter(F.col("root") != F.col("hub_root")).join(
        matrix.select("row", "size"), "row"
    )
    strays = keep(strays.select("hub", "row", "stripes", "size"))
    if strays.isEmpty():
        return roots
    return connected_components(
        roots.unionByName(links(_cross_block_tiles(large, strays, stripe_rows, keep))),
        keep,
    )


def _diagonal_tiles(blocks: DataFrame) -> DataFrame:
    stripes = F.when(F.col("row") == F.col("hub"), _all_stripes("stripes")).otherwise(
        _hashed_stripe("stripes")
    )
    return _replicate_to_tiles(
        blocks, stripes, F.array(F.lit(0)), left=True, right=True
    )


def _cross_block_tiles(
    blocks: DataFrame, strays: DataFrame, stripe_rows: int, keep: Materializer
) -> DataFrame:
    counts = keep(
        strays.groupBy("hub").agg(_stripe_count(stripe_rows).alias("stray_stripes"))
    )
    left = _replicate_to_tiles(
        strays.join(counts, "hub"),
        _hashed_stripe("stray_stripes"),
        _all_stripes("stripes"),
        left=True,
        right=False,
    )
    right = _replicate_to_tiles(
        blocks.join(counts, "hub"),
        _all_stripes("stray_stripes"),
        _hashed_stripe("stripes"),
        left=False,
        right=True,
    )
    return left.unionByName(right)


def _hashed_stripe(stripes: str) -> Column:
    return F.array(F.pmod(F.xxhash64("row"), stripes))


def _all_stripes(stripes: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(stripes) - 1)


def _replicate_to_tiles(
    rows: DataFrame, down: Column, across: Column, left: bool, right: bool
) -> DataFrame:
    """Send each row to tiles of its block, as part of their left factor, their right factor or both."""
    placed = rows.withColumn("down", F.explode(down)).withColumn(
        "across", F.explode(across)
    )
    tile = F.xxhash64("hub", "down", "across")
    return placed.select(
        tile.alias("tile"),
        "row",
        F.lit(left).alias("left"),
        F.lit(right).alias("right"),
    )


def _link_within_tiles(
    tiles: Iterator[pa.RecordBatch], bounds: _JaccardBounds
) -> Iterator[Columns]:
    """Link each row of a tile to the first row that it is connected with there."""
    for batch in batches.rebatch_by_key(tiles, "tile"):
        sizes = batch["size"].to_numpy()
        grams = batch["grams"].flatten().to_numpy()
        offsets = batches.sizes_to_offsets(sizes)
        in_left, in_right = (
            batch[side].to_numpy(zero_copy_only=False) for side in ("left", "right")
        )
        roots = np.arange(len(batch))
        for begin, end in pairwise(
            [*batches.run_starts(batch["tile"].to_numpy()), len(batch)]
        ):
            own = sizes[begin:end]
            left = np.flatnonzero(in_left[begin:end])
            right = np.flatnonzero(in_right[begin:end])
            these, those = _find_similar_pairs(
                grams[offsets[begin] : offsets[end]], own, left, right, bounds
            )
            roots[begin:end] = begin + _label_components(
                len(own), left[these], right[those]
            )
        linked = np.flatnonzero(roots != np.arange(len(batch)))
        yield batch["node"].take(linked), batch["node"].take(roots[linked])


def _find_similar_pairs(
    grams: np.ndarray,
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    bounds: _JaccardBounds,
) -> tuple[np.ndarray, ...]:
    """Multiply sparse rows: drop the columns with one entry, and add up the overlaps panel by panel."""
    order = np.argsort(grams)
    heights = np.diff(batches.run_starts(grams[order]), append=len(grams))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(heights > 1, heights)
    ]
    heights = heights[heights > 1]
    column_offsets = batches.sizes_to_offsets(heights)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for first in range(0, len(heights), _PANEL_COLUMNS):
        own = heights[first : first + _PANEL_COLUMNS]
        panel = np.zeros((len(sizes), len(own)), np.float32)
        panel[
            rows[column_offsets[first] : column_offsets[first + len(own)]],
            np.repeat(np.arange(len(own)), own),
        ] = 1
        overlaps += (panel[left] @ panel[right].T).astype(np.int64)
    return np.nonzero(
        bounds.pair_links(overlaps, sizes[left, None], sizes[None, right])
    )


def _label_components(count: int, these: np.ndarray, those: np.ndarray) -> np.ndarray:
    labels = np.arange(count)
    while (labels[these] != labels[those]).any():
        np.minimum.at(labels, these, labels[those])
        np.minimum.at(labels, those, labels[these])
        labels = labels[labels]
    return labels
