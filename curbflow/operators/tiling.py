"""Multidimensional tiling that provides join keys for range joins between points and search ranges.

A tile key is a hash of the tile's coordinates. Keys can collide, so candidate pairs still need an exact filter.
The hash is linear, so a search range can be encoded as its first tile and its shape, then exploded by adding offsets.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_MULTIPLIER = 1_000_003
_KEY_MASK = 2**31 - 1


class Axis(NamedTuple):
    """A row's coordinate, search radius and tile width on one axis. The width must be at least twice the radius."""

    place: Column
    radius: Column | float
    width: Column | float

    def tile(self, side: int = 0) -> Column:
        """Return the tile index of the row (``side=0``), or of its lower (-1) or upper (1) search bound."""
        return F.floor(
            (self.place + side * self.radius if side else self.place) / self.width
        )


def containing_tile_key(axes: Sequence[Axis], layer: Column | int = 0) -> Column:
    """Return the key of the tile that contains a row. Each ``layer`` is an independent tiling."""
    return _hash_tile_key(layer, (axis.tile() for axis in axes))


def encode_tile_cover(axes: Sequence[Axis], layer: Column | int = 0) -> Column:
    """Encode all tiles that intersect a row's search range as a single long for ``explode_tile_cover``."""
    shape_bits = reduce(
        lambda acc, bit: 2 * acc + bit, (axis.tile(1) - axis.tile(-1) for axis in axes)
    )
    return F.shiftleft(shape_bits, 32) + _hash_tile_key(
        layer, (axis.tile(-1) for axis in axes)
    )


def explode_tile_cover(df: DataFrame, cover_col: str, num_axes: int) -> DataFrame:
    """Explode the ``encode_tile_cover`` value in ``cover_col`` into one row per tile, replacing it with the tile key."""
    weights = [_HASH_MULTIPLIER**power for power in reversed(range(num_axes))]
    shapes = product(*([(0,), (0, weight)] for weight in weights))
    offsets = F.lit(
        [[sum(steps) & _KEY_MASK for steps in product(*shape)] for shape in shapes]
    )
    exploded = df.withColumn(
        "tile_offset", F.explode(offsets[F.shiftright(cover_col, 32).cast("int")])
    )
    tile_key = (
        (F.col(cover_col) + F.col("tile_offset")).bitwiseAND(_KEY_MASK).cast("int")
    )
    return exploded.withColumn(cover_col, tile_key).drop("tile_offset")


def _hash_tile_key(layer: Column | int, tile_indices: Iterable[Column]) -> Column:
    seed = F.lit(layer).cast("long")
    return reduce(
        lambda acc, index: (acc * _HASH_MULTIPLIER + index).bitwiseAND(_KEY_MASK),
        tile_indices,
        seed,
    ).cast("int")
