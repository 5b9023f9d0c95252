"""Cosine nearest-neighbour search with randomly rotated one-bit codes (RaBitQ; Gao and Long, 2024).

Each unit vector's offset from the centroid is randomly rotated and quantized to its sign bits. With three scalars,
those bits give an unbiased estimate of its inner product with any query, and an error bound. The exact cosine
similarity is computed only for candidates whose upper bound could place them in the top k.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.llm import batches
from curbflow.llm.tables import store
from curbflow.session import get_shuffle_partitions

NEIGHBOURS = 5
CONFIDENCE = 2.5
BLOCK_VALUES = 2**19

_QUERY_BITS = 4
_PAIRS_PER_BATCH = 2**17
_RERANK_BATCH_VALUES = 2**19


@dataclass(frozen=True)
class Quantizer:
    centroid: np.ndarray
    seed: int

    @property
    def bits(self) -> int:
        """The code length: one bit per dimension, rounded up to whole 64-bit words."""
        return 64 * math.ceil(len(self.centroid) / 64)

    def rotated_offsets(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors - self.centroid) @ _random_rotation(self.bits, self.seed)[
            : len(self.centroid)
        ]


@dataclass(frozen=True)
class Index:
    """A quantized vector index.

    ``rows`` has ``vec_id``, ``embedding``, the packed ``code`` and its ``scale``, ``shift`` and ``spread``.
    """

    rows: DataFrame
    quantizer: Quantizer


def build_index(vectors: DataFrame, seed: int = 0) -> Index:
    """Build an index from the valid ``vec_id`` and ``embedding`` rows, centred on the mean of their unit vectors.

    A row is dropped if its id or vector is null, if the vector is zero or has a null or non-finite component, or
    if its dimension is not the most common one. Rows are deduplicated by id, keeping the minimum vector.
    """
    rows = store(_filter_valid_vectors(vectors))
    mode_row = (
        rows.groupBy(F.size("embedding").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    dimensions = mode_row["length"] if mode_row else 1
    rows = rows.filter(F.size("embedding") == dimensions)

    def sum_unit_vectors(batch: pa.RecordBatch) -> batches.Columns:
        return (
            np.arange(dimensions),
            _to_unit_vectors(batch["embedding"]).sum(axis=0),
            np.full(dimensions, len(batch)),
        )

    partial_sums = batches.map_batches(
        rows, sum_unit_vectors, "axis int, total double, rows long"
    )
    means = dict(
        partial_sums.groupBy("axis")
        .agg(F.round(F.sum("total") / F.sum("rows"), 6))
        .collect()
    )
    quantizer = Quantizer(
        np.array([means.get(axis, 0.0) for axis in range(dimensions)]), seed
    )
    schema = "code binary, scale float, shift float, spread float"
    encoded = batches.with_computed_columns(
        rows,
        lambda embeddings: _encode(_to_unit_vectors(embeddings), quantizer),
        [F.col("embedding")],
        schema,
    )
    return Index(store(encoded), quantizer)


def search(
    index: Index,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    confidence: float = CONFIDENCE,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each valid query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A query's own id is excluded. The score is the exact cosine similarity in double precision, and ties go to the
    smaller id. The error bound is ``confidence`` standard deviations wide; at 2.5, under 1% of true neighbours fall
    outside it. Both sides are partitioned into blocks of about ``block_values`` components and each task compares
    two blocks, so nothing is broadcast.
    """
    quantizer = index.quantizer
    queries = store(
        _filter_valid_vectors(queries).filter(
            F.size("embedding") == len(quantizer.centroid)
        )
    )
    num_item_blocks, num_query_blocks = (
        max(1, math.ceil(df.count() * len(quantizer.centroid) / block_values))
        for df in (index.rows, queries)
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ):
        df = df.withColumn(block_col, F.pmod(F.hash("vec_id"), F.lit(num_blocks)))
        df = df.withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))),
        )
        tile_keys = "item_block", "query_block"
        return df.repartition(
            get_shuffle_partitions(df.sparkSession), *tile_keys
        ).groupBy(*tile_keys)

    def search_tile(tile_items: pa.Table, tile_queries: pa.Table) -> pa.Table:
        return _search_tile(tile_items, tile_queries, quantizer, k, confidence)

    batches.prepare_workers(queries.sparkSession)
    tiles = group_by_tile(
        index.rows, "item_block", num_item_blocks, "query_block", num_query_blocks
    ).cogroup(
        group_by_tile(
            queries, "query_block", num_query_blocks, "item_block", num_item_blocks
        )
    )
    candidates = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < math.inf)

    is_valid = (
        F.isnotnull("vec_id")
        & F.forall("embedding", is_finite)
        & F.exists("embedding", lambda value: value != 0)
    )
    grouped = vectors.filter(is_valid).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return grouped.agg(F.min("embedding").alias("embedding"))


@lru_cache(maxsize=1)
def _random_rotation(bits: int, seed: int) -> np.ndarray:
    orthogonal, triangular = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(bits, bits))
    )
    return orthogonal * np.sign(np.diag(triangular))


def _to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _encode(unit_vectors: np.ndarray, quantizer: Quantizer) -> batches.Columns:
    """Return the packed sign bits and the scalars used to estimate cosine similarity and its error."""
    offsets = quantizer.rotated_offsets(unit_vectors)
    squared_norms = (offsets * offsets).sum(axis=1)
    scale = squared_norms / np.maximum(
        np.abs(offsets).sum(axis=1), np.finfo(float).tiny
    )
    spread = np.sqrt(
        np.maximum(scale * scale * quantizer.bits - squared_norms, 0)
        / (quantizer.bits - 1)
    )
    codes = batches.binary_array(
        np.packbits(offsets > 0),
        np.arange(len(unit_vectors) + 1) * (quantizer.bits // 8),
    )
    return (
        codes,
        scale,
        (unit_vectors - quantizer.centroid) @ quantizer.centroid,
        spread,
    )


def estimate_cosines(
    codes: np.ndarray,
    scalars: np.ndarray,
    unit_queries: np.ndarray,
    quantizer: Quantizer,
):
    """Return the estimated cosine similarity and the standard deviation of its error for each query-item pair.

    Queries are quantized to a few bits per dimension, so the inner product with a code reduces to popcounts.
    """
    scale, shift, spread = scalars
    offsets = quantizer.rotated_offsets(unit_queries)
    min_offset = offsets.min(axis=1, keepdims=True)
    step = np.maximum(np.ptp(offsets, axis=1, keepdims=True), np.finfo(float).eps) / (
        2**_QUERY_BITS - 1
    )
    levels = np.rint((offsets - min_offset) / step).astype(np.uint8)

    level_sums = np.zeros((len(unit_queries), len(codes)), np.int32)
    for bit in reversed(range(_QUERY_BITS)):
        level_sums *= 2
        bit_plane = np.packbits(levels >> bit & 1, axis=1).view(np.uint64)
        for word in range(codes.shape[1]):
            level_sums += np.bitwise_count(bit_plane[:, word, None] & codes[:, word])
    binary_dot = step * level_sums + min_offset * np.bitwise_count(codes).sum(axis=1)
    signed_dot = 2 * binary_dot - (min_offset + step * levels).sum(
        axis=1, keepdims=True
    )
    estimates = (
        signed_dot * scale + shift + (unit_queries @ quantizer.centroid)[:, None]
    )
    return (
        estimates,
        np.linalg.norm(offsets, axis=1, keepdims=True) * spread
        + np.finfo(np.float32).eps,
    )


def _search_tile(
    items: pa.Table, queries: pa.Table, quantizer: Quantizer, k: int, confidence: float
) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(items) and len(queries):
        item_ids = items["vec_id"].to_numpy()
        query_ids = queries["vec_id"].to_numpy()
        unit_items, unit_queries = (
            _to_unit_vectors(table["embedding"].combine_chunks())
            for table in (items, queries)
        )
        codes = (
            batches.flatten_to_bytes(items["code"].combine_chunks())[0]
            .view(np.uint64)
            .reshape(len(items), -1)
        )
        scalars = np.array(
            [items[name].to_numpy() for name in ("scale", "shift", "spread")]
        )
        for batch in batches.slice_by_size(
            np.full(len(queries), len(items)), _PAIRS_PER_BATCH
        ):
            estimates, std_devs = estimate_cosines(
                codes, scalars, unit_queries[batch], quantizer
            )
            not_self = query_ids[batch, None] != item_ids
            upper_bounds = np.where(
                not_self, estimates + confidence * std_devs, -np.inf
            )
            query_idx, item_idx = np.nonzero(
                not_self
                & (
                    upper_bounds
                    >= _top_k_lower_bound(
                        upper_bounds, unit_queries[batch], unit_items, k
                    )
                )
            )
            scores = _cosines(unit_queries[batch], unit_items, query_idx, item_idx)
            order = np.lexsort((item_ids[item_idx], -scores, query_idx))
            top_k = order[
                np.arange(len(order)) - np.searchsorted(query_idx, query_idx[order]) < k
            ]
            results.append(
                (
                    query_ids[batch][query_idx[top_k]],
                    item_ids[item_idx[top_k]],
                    scores[top_k],
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _top_k_lower_bound(
    upper_bounds: np.ndarray, unit_queries: np.ndarray, unit_items: np.ndarray, k: int
) -> np.ndarray:
    """Return a lower bound on each query's k-th best score, using the exact scores of its top few candidates."""
    num_candidates = min(4 * k, upper_bounds.shape[1] - 1)
    if num_candidates < k:
        return np.full((len(upper_bounds), 1), -np.inf)
    candidates = np.argpartition(upper_bounds, -num_candidates, axis=1)[
        :, -num_candidates:
    ]
    scores = _cosines(
        unit_queries,
        unit_items,
        np.repeat(np.arange(len(upper_bounds)), num_candidates),
        candidates.ravel(),
    )
    return np.sort(scores.reshape(-1, num_candidates), axis=1)[:, -k, None]


def _cosines(
    unit_queries: np.ndarray,
    unit_items: np.ndarray,
    query_idx: np.ndarray,
    item_idx: np.ndarray,
) -> np.ndarray:
    """Compute cosine similarities row by row, so identical vectors get identical scores regardless of position."""
    scores = np.zeros(len(query_idx))
    for batch in batches.slice_by_size(
        np.full(len(query_idx), unit_items.shape[1]), _RERANK_BATCH_VALUES
    ):
        scores[batch] = (
            unit_queries[query_idx[batch]] * unit_items[item_idx[batch]]
        ).sum(axis=1)
    return scores
