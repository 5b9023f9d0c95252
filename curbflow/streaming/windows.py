"""Event-time window aggregations on streams, with or without a watermark.

With a watermark, each window is written once and its state is evicted, at the cost of dropping late rows.
Without one, windows stay open and count every row, and their results are updated in an upsert sink.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbflow.functions import geo
from curbflow.functions.clock import format_interval, window_end_ms
from curbflow.operators.ranking import get_top_n_per_group
from curbflow.operators.rides import cleanse
from curbflow.sources.sinks import Sink, UpsertSink
from curbflow.storage import cached
from curbflow.streaming.run import JobRun, run_to_completion

WATERMARK_TIME = "watermark_time"

# To support chained stateful operators, Spark filters late rows using the previous batch's watermark. Whether a row
# is late would then depend on whether batches run back to back, as they do when processing a backlog.
SINGLE_WATERMARK_CONFIG = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}

PULSE_WINDOW = timedelta(seconds=5)
PULSE_WATERMARK_DELAY = timedelta(seconds=20)


def with_watermark(stream: DataFrame, time: str, delay: timedelta) -> DataFrame:
    """Add a watermark that trails the maximum ``time`` by ``delay``, on a copy of that column.

    Spark's watermark starts at the epoch, so a row from a clock that was reset to 1970 would be late even in
    the first batch. The copy clamps such timestamps to just after the epoch.
    """
    clamped_time = F.greatest(time, F.timestamp_millis(F.lit(1)))
    return stream.withColumn(WATERMARK_TIME, clamped_time).withWatermark(
        WATERMARK_TIME, format_interval(delay)
    )


def aggregate_tumbling_windows(
    stream: DataFrame,
    time: str,
    length: timedelta,
    delay: timedelta,
    keys: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate by key and tumbling window for append mode. A window is emitted once the watermark reaches its end."""
    grouped = with_watermark(stream, time, delay).groupBy(
        F.window(WATERMARK_TIME, format_interval(length)),
        *keys,
        window_end_ms(time, length).alias("window_end_ms"),
    )
    return grouped.agg(*aggregates).drop("window")


@dataclass(frozen=True)
class ChainedWindowAggregation:
    """A two-stage aggregation over windows that stay open, which Spark does not natively support on a stream.

    ``total`` aggregates rows into sums grouped by ``keys``, the first of which is the window end. ``summarize``
    computes the result from all the sums of each window.
    """

    total: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    summarize: Callable[[DataFrame], DataFrame]

    def start(self, stream: DataFrame, *, sink: Sink, run: JobRun) -> StreamingQuery:
        """Append each micro-batch's partial sums to a table in the checkpoint.

        Results for changed windows are recomputed and written to the sink, which should replace rows by window.
        """
        totals_table = run.keyed_table("totals", self.keys, "sum")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(self.total(batch_df)) as changes_df:
                totals_table.append(changes_df, batch_id)
                sink(
                    self.summarize(totals_table.matching(changes_df, self.keys[:1])),
                    batch_id,
                )

        return run.start(stream, process_batch, mode="update")

    def result(self, df: DataFrame) -> DataFrame:
        """Return the final result, as a batch backfill for static input or by running a stream to completion."""
        if not df.isStreaming:
            return self.summarize(self.total(df))
        sink = window_sink(df.sparkSession)
        run_to_completion(self.start, df, sink=sink)
        return sink.read()


def window_sink(spark: SparkSession, path: str | None = None) -> UpsertSink:
    """Create an upsert sink that replaces rows by window."""
    return UpsertSink(spark, ["window_end_ms"], path)


def start_keyed_counts(
    events: DataFrame,
    *,
    sink: Sink,
    run: JobRun,
    key: str = "event_key",
    time: str = "ts",
    length: timedelta = PULSE_WINDOW,
    delay: timedelta = PULSE_WATERMARK_DELAY,
) -> StreamingQuery:
    """Count events per key and window, writing each window once an event ``delay`` past its end has been seen."""
    keyed_df = run.with_end(events.filter(F.isnotnull(key)).select(key, time), time)
    counts_df = aggregate_tumbling_windows(
        keyed_df, time, length, delay, [key], F.count("*").alias("event_cnt")
    )
    return run.start(counts_df, sink, settings=SINGLE_WATERMARK_CONFIG)


def start_global_counts(
    events: DataFrame,
    *,
    sink: Sink,
    run: JobRun,
    key: str = "event_key",
    time: str = "ts",
    length: timedelta = PULSE_WINDOW,
) -> StreamingQuery:
    """Maintain each window's event count and exact distinct key count."""

    def count_by_key(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(
            window_end_ms(time, length).alias("window_end_ms"), key
        ).count()

    def aggregate_by_window(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("window_end_ms").agg(
            F.sum("count").alias("event_cnt"), F.count(key).alias("key_cnt")
        )

    return ChainedWindowAggregation(
        count_by_key, ["window_end_ms", key], aggregate_by_window
    ).start(events.select(key, time), sink=sink, run=run)


def start_busy_cells(
    events: DataFrame,
    *,
    sink: Sink,
    run: JobRun,
    length: timedelta = timedelta(minutes=15),
    slide: timedelta = timedelta(minutes=5),
    count: int = 5,
) -> StreamingQuery:
    """Maintain the top pickup cells and top drop-off cells by event count for each sliding window."""
    group_cols = ["window_end_ms", "is_start"]
    cell_events_df = cleanse(events).select(
        "event_time", "is_start", geo.grid_cell(geo.event_location()).alias("cell")
    )

    def count_by_cell(batch_df: DataFrame) -> DataFrame:
        window_end = F.unix_millis(
            F.window("event_time", format_interval(length), format_interval(slide)).end
        )
        windowed_df = batch_df.withColumn("window_end_ms", window_end)
        return windowed_df.groupBy(*group_cols, "cell").agg(
            F.count("*").alias("event_cnt")
        )

    def get_top_cells(counts_df: DataFrame) -> DataFrame:
        ranked_df = get_top_n_per_group(
            counts_df, group_cols, [F.desc("event_cnt"), "cell"], count
        )
        return ranked_df.select(*group_cols, "rank_no", "cell", "event_cnt")

    return ChainedWindowAggregation(
        count_by_cell, [*group_cols, "cell"], get_top_cells
    ).start(cell_events_df, sink=sink, run=run)
