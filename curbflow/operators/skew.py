"""Detect skewed keys and salt them in joins to avoid straggler tasks."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.session import get_shuffle_partitions

# Capping the number of splits bounds the size of every sample and of everything derived from it.
MAX_SPLITS = 16_384
SAMPLE_ROWS_PER_SPLIT = 8
MAX_BROADCAST_BYTES = 32 * 2**20

# Splits are hashed to tasks, so balancing the load takes many per task. Beyond a few, tiny splits are not worth the overhead.
_SPLITS_PER_TASK = 16
_SMALL_SPLIT_COUNT = 128
_SPLIT_THRESHOLD_ROWS = 50_000

_BYTES_PER_FIELD = 16


def collect_sample(rows: DataFrame, column: Column) -> list:
    """Collect a sample of a column's values, about ``SAMPLE_ROWS_PER_SPLIT`` per split.

    As in Spark's own sort, the sample only guides partitioning and never affects results.
    """
    row_count = max(rows.count(), 1)
    splits_by_size = max(row_count // _SPLIT_THRESHOLD_ROWS, _SMALL_SPLIT_COUNT)
    num_splits = min(
        splits_by_size,
        _SPLITS_PER_TASK * get_shuffle_partitions(rows.sparkSession),
        MAX_SPLITS,
    )
    fraction = min(1.0, num_splits * SAMPLE_ROWS_PER_SPLIT / row_count)
    return [
        value for (value,) in rows.select(column).sample(fraction, seed=0).collect()
    ]


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame with a flat schema."""
    string_sizes = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    return rows.agg(
        F.zeroifnull(
            F.sum(sum(string_sizes, F.lit(_BYTES_PER_FIELD * len(rows.columns))))
        )
    ).first()[0]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner or left join potentially skewed rows to a flat lookup table with the same join key types.

    The lookup table is broadcast if its estimated size is small enough. Otherwise each skewed key is salted,
    and its lookup rows are replicated for every salt value.
    """
    if estimate_size_bytes(lookup) <= max_broadcast_bytes:
        return rows.join(F.broadcast(lookup), list(keys), how)

    key_hash = F.xxhash64(*keys)
    splits_per_key = {
        key: count // SAMPLE_ROWS_PER_SPLIT
        for key, count in Counter(collect_sample(rows, key_hash)).items()
    }
    skewed_keys = rows.sparkSession.createDataFrame(
        [
            (key, num_salts)
            for key, num_salts in splits_per_key.items()
            if num_salts > 1
        ],
        "crowded_key long, lanes int",
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_count = df.join(
            F.broadcast(skewed_keys), key_hash == F.col("crowded_key"), "left"
        ).fillna(1, ["lanes"])
        return with_salt_count.select(*df.columns, salt.alias("lane"))

    salted_rows = add_salt(rows, F.pmod(F.hash(*rows.columns), "lanes"))
    replicated_lookup = add_salt(
        lookup, F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    return salted_rows.join(replicated_lookup, [*keys, "lane"], how).drop("lane")
