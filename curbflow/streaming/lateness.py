"""Watermark helpers for jobs that need access to late rows, which Spark's stateful operators silently drop."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbflow.functions.clock import NO_DELAY, millis
from curbflow.operators.arrival import delivery_date
from curbflow.sources.sinks import Sink
from curbflow.storage import cached
from curbflow.streaming.run import JobRun, advance_clock


def watermark_ms(max_time_ms: int | None, delay: timedelta = NO_DELAY) -> Column:
    """Return the time up to which a feed is considered complete, or null before its first row.

    The watermark lags by the delay plus one millisecond, so rows tied for the maximum timestamp are not late.
    """
    return F.lit(max_time_ms).cast("long") - millis(delay) - 1


def has_reached(watermark: Column, time_ms: Column) -> Column:
    """Return whether ``time_ms`` is at or before the watermark. The result is never null."""
    return F.coalesce(time_ms <= watermark, F.lit(False))


def start_watermark_report(
    feed: DataFrame,
    *,
    sink: Sink,
    run: JobRun,
    time: str = "event_time",
    delay: timedelta = NO_DELAY,
) -> StreamingQuery:
    """Report each micro-batch's watermark, late row count, and count of out-of-order rows tolerated by ``delay``."""
    report_table = run.table("last_report")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        max_time_ms = report_table.latest().clock_ms
        watermark = watermark_ms(max_time_ms, delay)
        is_late = has_reached(watermark, F.col("time_ms"))
        is_out_of_order = has_reached(watermark_ms(max_time_ms), F.col("time_ms"))
        report = batch.groupBy("delivery_date").agg(
            watermark.alias("watermark_ms"),
            F.count("*").alias("row_cnt"),
            F.count_if(is_late).alias("late_cnt"),
            F.count_if(is_out_of_order & ~is_late).alias("tolerated_cnt"),
            F.max("time_ms").alias("newest_ms"),
        )
        with cached(report):
            sink(report.drop("newest_ms"), batch_id)
            report_table.replace(
                report,
                batch_id,
                clock_ms=advance_clock(report_table, report, "newest_ms"),
            )

    timestamps = feed.select(
        delivery_date().alias("delivery_date"), F.unix_millis(time).alias("time_ms")
    )
    return run.start(timestamps, process_batch, state=report_table)
