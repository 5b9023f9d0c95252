"""Streaming jobs for tip totals and top drivers by tips. They differ in how they handle late fares."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbflow.functions import geo
from curbflow.functions.clock import HOUR, NO_DELAY, ceil_ms
from curbflow.functions.numbers import amount_or_zero
from curbflow.operators import tips
from curbflow.operators.arrival import delivery_date
from curbflow.operators.combine import union_all
from curbflow.operators.rides import union_ride_messages
from curbflow.operators.tips import DRIVER_WINDOW_KEYS
from curbflow.sources.feeds import FARE_EVENTS, FARE_FIELDS
from curbflow.sources.sinks import Sink, with_transform
from curbflow.sources.versioned import KeyedTable
from curbflow.storage import cached
from curbflow.streaming.firsts import track_first_arrivals
from curbflow.streaming.lateness import has_reached, watermark_ms
from curbflow.streaming.run import END_OF_TIME_MS, JobRun, advance_clock
from curbflow.streaming.windows import (
    SINGLE_WATERMARK_CONFIG,
    ChainedWindowAggregation,
    aggregate_tumbling_windows,
)

TIP_FIELDS = ("driver_id", "start_time", "tip")


def start_closed_totals(
    fares: DataFrame,
    *,
    sink: Sink,
    run: JobRun,
    length: timedelta = HOUR,
    delay: timedelta = NO_DELAY,
) -> StreamingQuery:
    """Write each driver's tip total once, when its window closes. Fares for a closed window are dropped."""
    input_df = run.with_end(fares.select(*TIP_FIELDS), "start_time")
    totals_df = aggregate_tumbling_windows(
        input_df, "start_time", length, delay, ["driver_id"], tips.tip_sum()
    )
    return run.start(
        totals_df.select(*DRIVER_WINDOW_KEYS, "tip_sum"),
        sink,
        settings=SINGLE_WATERMARK_CONFIG,
    )


def start_closed_winners(
    fares: DataFrame,
    *,
    sink: Sink,
    run: JobRun,
    length: timedelta = HOUR,
    delay: timedelta = NO_DELAY,
) -> StreamingQuery:
    """Write each window's top driver by tips once, when the window closes.

    All totals for a window are emitted in the same micro-batch, so ranking them needs no additional state.
    """
    return start_closed_totals(
        fares,
        sink=with_transform(tips.winners, sink),
        run=run,
        length=length,
        delay=delay,
    )


def start_accounted_winners(
    fares: DataFrame,
    *,
    sink: Sink,
    record_sink: Sink,
    run: JobRun,
    length: timedelta = HOUR,
) -> StreamingQuery:
    """Write each window's top driver by tips when it closes, plus a metrics record for every micro-batch.

    The record counts the batch's fares, fares dropped because their window had closed, winners written and windows
    still open. Spark's built-in windows cannot report how many rows they drop, so open totals are kept in a table.
    """
    state_table = run.table("open_totals")
    window_end = F.col("window_end_ms")
    fare_cnt = F.col("fare_cnt")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        extra_aggs = F.count("msg_id").alias("fare_cnt"), F.unix_millis(
            F.max("start_time")
        ).alias("newest_ms")
        with cached(tips.tip_totals(batch_df, length, *extra_aggs)) as batch_totals_df:
            was_closed = has_reached(F.lit(state_table.latest().clock_ms), window_end)
            max_event_time_ms = advance_clock(state_table, batch_totals_df, "newest_ms")
            is_closed = has_reached(F.lit(max_event_time_ms), window_end)
            on_time_df = batch_totals_df.filter(~was_closed & (fare_cnt > 0)).select(
                *DRIVER_WINDOW_KEYS, "tip_sum"
            )
            grouped = on_time_df.unionByName(state_table.read(like=on_time_df)).groupBy(
                *DRIVER_WINDOW_KEYS
            )
            with cached(grouped.agg(F.sum("tip_sum").alias("tip_sum"))) as totals_df:
                winners_df = tips.winners(totals_df.filter(is_closed))
                open_totals_df = totals_df.filter(~is_closed)
                sink(winners_df, batch_id)
                metric_inputs = [
                    batch_totals_df.select(
                        fare_cnt, F.when(was_closed, fare_cnt).alias("dropped")
                    ),
                    winners_df.select("tip_sum"),
                    open_totals_df.select(window_end).distinct(),
                ]
                metrics_df = union_all(metric_inputs).agg(
                    F.lit(batch_id + 1).alias("batch_no"),
                    F.lit(max_event_time_ms == END_OF_TIME_MS).alias("is_end"),
                    F.zeroifnull(F.sum(fare_cnt)).alias("row_cnt"),
                    F.zeroifnull(F.sum("dropped")).alias("dropped_cnt"),
                    F.count("tip_sum").alias("published_cnt"),
                    F.zeroifnull(F.sum("tip_sum")).alias("published_tip_sum"),
                    F.count(window_end).alias("open_hour_cnt"),
                )
                record_sink(metrics_df, batch_id)
                state_table.replace(
                    open_totals_df, batch_id, clock_ms=max_event_time_ms
                )

    return run.start(
        run.with_end(fares.select("msg_id", *TIP_FIELDS), "start_time"),
        process_batch,
        state=state_table,
    )


def start_on_time_totals(
    fares: DataFrame,
    *,
    sink: Sink,
    late_sink: Sink,
    run: JobRun,
    length: timedelta = HOUR,
) -> StreamingQuery:
    """Sum the tips of fares newer than the watermark, and route late fares unchanged to ``late_sink``.

    Lateness depends on the fare's own event time, even if its window is still open. A total is written once the
    watermark reaches the last millisecond of its window, and is labeled with that timestamp.
    """
    state_table = run.table("open_totals")
    event_time_ms = F.unix_millis("start_time")
    tip_cols = (
        (tips.fare_window_end(length) - 1).alias("window_last_ms"),
        "driver_id",
        amount_or_zero("tip").alias("tip_sum"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            current_watermark = watermark_ms(state_table.latest().clock_ms)
            is_late = has_reached(current_watermark, event_time_ms)
            late_sink(
                batch_df.filter(is_late).withColumn("watermark_ms", current_watermark),
                batch_id,
            )

            on_time_df = batch_df.filter(~is_late).select(
                *tip_cols, event_time_ms.alias("newest_ms")
            )
            grouped = on_time_df.unionByName(state_table.read(like=on_time_df)).groupBy(
                "window_last_ms", "driver_id"
            )
            totals_df = grouped.agg(
                F.sum("tip_sum").alias("tip_sum"), F.max("newest_ms").alias("newest_ms")
            )
            with cached(totals_df):
                max_event_time_ms = advance_clock(state_table, totals_df, "newest_ms")
                is_closed = has_reached(
                    watermark_ms(max_event_time_ms), F.col("window_last_ms")
                )
                sink(totals_df.filter(is_closed).drop("newest_ms"), batch_id)
                open_totals_df = totals_df.filter(
                    ~is_closed & (F.col("newest_ms") < END_OF_TIME_MS)
                )
                state_table.replace(
                    open_totals_df, batch_id, clock_ms=max_event_time_ms
                )

    return run.start(
        run.with_end(fares.select("msg_id", *FARE_FIELDS), "start_time"),
        process_batch,
        state=state_table,
    )


def start_running_totals(
    fares: DataFrame, *, path: str, run: JobRun, length: timedelta = HOUR
) -> StreamingQuery:
    """Maintain a table of tip totals and delivery stats per driver and window, accepting arbitrarily late fares.

    The table is the job's only state, and each micro-batch writes only the totals it has fares for.
    """
    table = KeyedTable(run.spark, path, DRIVER_WINDOW_KEYS)
    sum_aggs = [F.sum(name).alias(name) for name in ("tip_sum", "fare_cnt")]

    def merge_totals(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        # A delivery that spans several micro-batches is counted only in the first.
        return (
            stored_df.unionByName(changes_df)
            .repartition(*DRIVER_WINDOW_KEYS)
            .groupBy(*DRIVER_WINDOW_KEYS, "last_delivery")
            .agg(*sum_aggs, F.max("delivery_cnt").alias("delivery_cnt"))
            .groupBy(*DRIVER_WINDOW_KEYS)
            .agg(
                *sum_aggs,
                F.sum("delivery_cnt").cast("int").alias("delivery_cnt"),
                F.max("last_delivery").alias("last_delivery"),
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.groupBy(
            tips.fare_window_end(length),
            "driver_id",
            delivery_date().alias("last_delivery"),
        )
        changes_df = grouped.agg(
            tips.tip_sum(),
            F.count("*").alias("fare_cnt"),
            F.lit(1).alias("delivery_cnt"),
        )
        with cached(changes_df):
            table.append(
                merge_totals(
                    table.matching(changes_df, DRIVER_WINDOW_KEYS, like=changes_df),
                    changes_df,
                ),
                batch_id,
            )

    return run.start(
        fares.select("arrived_at", *TIP_FIELDS), process_batch, state=table
    )


def start_revised_winners(
    fares: DataFrame, *, sink: Sink, run: JobRun, length: timedelta = HOUR
) -> StreamingQuery:
    """Upsert each window's top driver by tips, updating the result when late fares arrive."""
    return _build_top_drivers_job(length).start(
        fares.select(*TIP_FIELDS), sink=sink, run=run
    )


def compute_top_drivers(
    spark: SparkSession, fares_path: str, mode: str, length: timedelta = HOUR
) -> DataFrame:
    """Return each window's top driver by tips over all stored fares. ``mode`` is "batch" or "stream"."""
    readers = {"batch": FARE_EVENTS.read, "stream": FARE_EVENTS.follow}
    if mode not in readers:
        raise ValueError(f"the mode must be batch or stream, not {mode!r}")
    return _build_top_drivers_job(length).result(
        readers[mode](spark, fares_path).select(*TIP_FIELDS)
    )


def _build_top_drivers_job(length: timedelta) -> ChainedWindowAggregation:
    return ChainedWindowAggregation(
        partial(tips.tip_totals, length=length), DRIVER_WINDOW_KEYS, tips.winners
    )


def start_cascade(
    fares: DataFrame,
    *,
    sink: Sink,
    run: JobRun,
    inner: timedelta = HOUR,
    outer: timedelta = timedelta(hours=6),
) -> StreamingQuery:
    """Roll up inner-window driver totals into outer windows, upserting their sum and maximum."""
    if outer < inner or outer % inner:
        raise ValueError(
            f"the outer window ({outer}) must be a multiple of the inner one ({inner})"
        )

    def aggregate_tips(batch_df: DataFrame) -> DataFrame:
        return tips.tip_totals(batch_df, inner).withColumn(
            "outer_end_ms", ceil_ms(F.col("window_end_ms"), outer)
        )

    aggregation = ChainedWindowAggregation(
        aggregate_tips,
        ["outer_end_ms", *DRIVER_WINDOW_KEYS],
        partial(tips.best_driver_hours, length=outer),
    )
    return aggregation.start(fares.select(*TIP_FIELDS), sink=sink, run=run)


def start_city_top_drivers(
    events: DataFrame,
    fares: DataFrame,
    *,
    sink: Sink,
    run: JobRun,
    length: timedelta = HOUR,
    count: int = 3,
) -> StreamingQuery:
    """Upsert each window's top drivers by tips on city rides, using each ride's first START and first fare."""
    messages_df = union_ride_messages(
        events, fares, start=[geo.is_ride_within().alias("in_city")], fare=TIP_FIELDS
    )
    rides_df = track_first_arrivals(messages_df, "ride_id", run)
    city_fares_df = rides_df.filter(
        F.col("start.in_city") & F.isnotnull("fare")
    ).select("fare.*")

    def aggregate_tips(batch_df: DataFrame) -> DataFrame:
        totals_df = tips.tip_totals(batch_df, length, F.count("*").alias("ride_cnt"))
        return totals_df.select(*DRIVER_WINDOW_KEYS, "ride_cnt", "tip_sum")

    aggregation = ChainedWindowAggregation(
        aggregate_tips, DRIVER_WINDOW_KEYS, partial(tips.top_drivers, count=count)
    )
    return aggregation.start(city_fares_df, sink=sink, run=run)
