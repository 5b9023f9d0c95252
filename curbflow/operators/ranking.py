"""Top-N selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their row number in ``rank_no``.

    Spark applies the limit within each task before the shuffle, so no task receives all rows of a large group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= count)
