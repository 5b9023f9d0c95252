"""Streaming jobs that pair ride START and END events and emit alerts on timeout.

These jobs must handle events behind the watermark, which Spark's joins and timers drop, with one key per ride.
Open rides are therefore stored in a state table in the checkpoint. Each micro-batch runs one aggregation of the new
events with the matching or timed-out rides, and writes only those rides. No ride rows are processed in Python.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbflow.functions.clock import NO_DELAY, millis
from curbflow.operators.combine import union_all, union_with_label
from curbflow.operators.rides import LONG_RIDE_THRESHOLD, union_ride_messages
from curbflow.sources.sinks import Sink
from curbflow.storage import UNCOMPRESSED_CACHE_CONFIG, cached
from curbflow.streaming.lateness import has_reached, watermark_ms
from curbflow.streaming.run import JobRun

# How far out of event-time order ride events normally arrive.
RIDE_WATERMARK_DELAY = timedelta(seconds=60)
RIDE_RETENTION = timedelta(hours=6)

# The only event fields the alerts read besides the arrival columns, so a replay can omit the rest.
ALERT_FIELDS = ("ride_id", "is_start", "event_time")

AlertRule = Callable[[DataFrame, Column], tuple[DataFrame, DataFrame]]


def start_long_ride_alerts(
    events: DataFrame,
    *,
    sink: Sink,
    run: JobRun,
    limit: timedelta = LONG_RIDE_THRESHOLD,
    delay: timedelta = RIDE_WATERMARK_DELAY,
) -> StreamingQuery:
    """Emit one alert per ride longer than ``limit``, triggered by its END event or by an event-time timeout.

    A ride's events are evicted once it is paired or alerted. Only its ID is retained, to suppress later duplicates.
    """

    def alert_rule(rides: DataFrame, watermark: Column) -> tuple[DataFrame, DataFrame]:
        evaluated = rides.filter(F.col("flag")).withColumn(
            "cause", _long_ride_reason(limit, watermark)
        )
        alerts = evaluated.filter(F.isnotnull("cause")).select(
            "ride_id", _deadline_ms(limit).alias("deadline_ms"), "cause"
        )
        return alerts, evaluated.filter(
            F.isnull("cause") & _is_incomplete()
        ).withColumn("timer_ms", _deadline_ms(limit))

    return _start_ride_monitor(
        _build_timed_ride_parts(events, "event_time"),
        alert_rule,
        delay,
        sink,
        run,
        flag_new=True,
    )


def start_expiring_alerts(
    events: DataFrame,
    *,
    sink: Sink,
    run: JobRun,
    limit: timedelta = LONG_RIDE_THRESHOLD,
    delay: timedelta = RIDE_WATERMARK_DELAY,
    retention: timedelta = RIDE_RETENTION,
) -> StreamingQuery:
    """Alert on long rides with bounded state: a ride's state expires ``retention`` after its latest event.

    Events that arrive after expiry create new state, so a very late START can raise a false or duplicate alert.
    """
    if retention < limit:
        raise ValueError(
            f"a retention of {retention} would forget rides before their limit of {limit}"
        )

    def alert_rule(rides: DataFrame, watermark: Column) -> tuple[DataFrame, DataFrame]:
        has_alerted = F.col("flag")
        evaluated = rides.withColumn(
            "cause", F.when(~has_alerted, _long_ride_reason(limit, watermark))
        )
        start_msg_id = F.col("start.msg_id").alias("start_msg_id")
        alerts = evaluated.filter(F.isnotnull("cause")).select(
            start_msg_id, "ride_id", "cause"
        )
        expiry_ms = F.unix_millis(
            F.greatest("start.event_time", "end.event_time")
        ) + millis(retention)
        retained = evaluated.filter(~has_reached(watermark, expiry_ms)).withColumn(
            "flag", has_alerted | F.isnotnull("cause")
        )
        timer_ms = F.least(
            F.when(~has_alerted & F.isnull("end"), _deadline_ms(limit)), expiry_ms
        )
        return alerts, retained.withColumn("timer_ms", timer_ms)

    return _start_ride_monitor(
        _build_timed_ride_parts(events, "event_time"), alert_rule, delay, sink, run
    )


def start_missing_event_notices(
    events: DataFrame, *, sink: Sink, run: JobRun, wait: timedelta = RIDE_RETENTION
) -> StreamingQuery:
    """Write one notice for each ride whose START or END has not arrived within ``wait`` of its first event."""

    def alert_rule(rides: DataFrame, watermark: Column) -> tuple[DataFrame, DataFrame]:
        first_event = F.least("start", "end")
        due_ms = F.unix_millis(first_event.arrived_at) + millis(wait)
        is_late = F.unix_millis(F.greatest("start", "end").arrived_at) > due_ms
        is_missing = F.when(_is_incomplete(), has_reached(watermark, due_ms)).otherwise(
            is_late
        )
        pending = rides.filter(F.col("flag"))
        notices = pending.filter(is_missing).select(
            "ride_id",
            F.when(first_event == F.col("start"), "END")
            .otherwise("START")
            .alias("missing_kind"),
            first_event.msg_id.alias("seen_msg_id"),
            first_event.taxi_id.alias("taxi_id"),
            due_ms.alias("due_ms"),
        )
        return notices, pending.filter(_is_incomplete() & ~is_missing).withColumn(
            "timer_ms", due_ms
        )

    return _start_ride_monitor(
        _build_timed_ride_parts(events, "arrived_at", "taxi_id"),
        alert_rule,
        NO_DELAY,
        sink,
        run,
        flag_new=True,
    )


def _start_ride_monitor(
    parts: DataFrame,
    alert_rule: AlertRule,
    delay: timedelta,
    sink: Sink,
    run: JobRun,
    *,
    flag_new: bool = False,
) -> StreamingQuery:
    """Merge each micro-batch into the open rides and apply ``alert_rule`` to get the alerts and the rides to retain.

    The rule receives the watermark and one row per ride: the first ``start``, the first ``end``, and a rule-defined
    ``flag`` that stays set while the ride is retained. A retained ride is re-evaluated when another event arrives
    for it or the watermark reaches its ``timer_ms``.

    With ``flag_new``, each ride is flagged when it is first seen, so an unflagged ride has already been resolved
    and evicted.
    """
    seen_rides = run.keyed_table("seen_rides", ["ride_id"])
    open_rides = run.keyed_table("open_rides", ["ride_id"])
    ride_id = F.col("ride_id")
    timer_ms = F.col("timer_ms")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch), ExitStack() as caches:
            incoming = batch.filter(ride_id.isNotNull()).drop("time")
            state_template = incoming.withColumn("timer_ms", F.lit(None).cast("long"))
            previous_clock_ms = open_rides.latest().clock_ms
            timers = open_rides.changes(state_template).filter(
                timer_ms > watermark_ms(previous_clock_ms, delay)
            )
            clock_expr = F.greatest(
                F.unix_millis(F.max("time")), F.lit(previous_clock_ms)
            )
            clock_ms, *id_range = (
                union_all([batch, timers])
                .agg(clock_expr, F.min(ride_id), F.max(ride_id))
                .first()
            )

            watermark = watermark_ms(clock_ms, delay)
            in_range, candidates = ride_id.between(*id_range), incoming
            first_seen_cols = ride_id, F.lit(batch_id).cast("long").alias("first_batch")
            if flag_new:
                # A failed attempt at this batch may have already recorded its rides as seen.
                previously_seen = in_range & (F.col("first_batch") < batch_id)
                known = seen_rides.matching(
                    incoming,
                    ["ride_id"],
                    like=incoming.select(*first_seen_cols),
                    within=previously_seen,
                )
                candidates = caches.enter_context(cached(known))
                incoming = union_all([incoming, candidates])

            lookup_rows = union_all([candidates, timers.filter(timer_ms <= watermark)])
            stored = open_rides.matching(
                lookup_rows, ["ride_id"], like=state_template, within=in_range
            )
            merged = caches.enter_context(
                cached(
                    _merge_ride_parts(
                        union_with_label("was_open", {False: incoming, True: stored})
                    )
                )
            )
            if flag_new:
                is_new = F.isnull("first_batch") & ~F.col("was_open")
                seen_rides.append(
                    merged.filter(is_new).select(*first_seen_cols), batch_id
                )
                merged = merged.withColumn("flag", F.col("flag") | is_new)

            alerts, retained = alert_rule(merged, watermark)
            sink(alerts, batch_id)
            removed_keys = merged.filter(F.col("was_open")).select("ride_id")
            open_rides.append(
                retained.select(*state_template.columns),
                batch_id,
                removed=removed_keys,
                clock_ms=clock_ms,
            )

    return run.start(
        run.with_end(parts, "time"),
        process_batch,
        mode="update",
        state=open_rides,
        settings=UNCOMPRESSED_CACHE_CONFIG,
    )


def _merge_ride_parts(parts: DataFrame) -> DataFrame:
    min_exprs = (
        F.min(name).alias(name)
        for name in ("start", "end", "first_batch")
        if name in parts.columns
    )
    return parts.groupBy("ride_id").agg(
        *min_exprs, *(F.bool_or(name).alias(name) for name in ("flag", "was_open"))
    )


def _build_timed_ride_parts(
    events: DataFrame, time_col: str, field: str = "event_time"
) -> DataFrame:
    parts = union_ride_messages(events, start=[field], end=[field])
    return parts.withColumns(
        {"time": F.coalesce("start", "end")[time_col], "flag": F.lit(False)}
    )


def _is_incomplete() -> Column:
    return F.isnull("start") | F.isnull("end")


def _deadline_ms(limit: timedelta) -> Column:
    return F.unix_millis("start.event_time") + millis(limit)


def _long_ride_reason(limit: timedelta, watermark: Column) -> Column:
    """Return the alert cause ("end" or "timer"), or null if the ride is not known to exceed ``limit``."""
    timed_out = F.isnull("end") & has_reached(watermark, _deadline_ms(limit))
    return F.when(F.unix_millis("end.event_time") > _deadline_ms(limit), "end").when(
        timed_out, "timer"
    )
