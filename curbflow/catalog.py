"""Registry of streaming jobs and built-in queries, keyed by CLI name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from curbflow import plans
from curbflow.functions import printing
from curbflow.models.online import start_online_travel_times
from curbflow.sources.feeds import (
    CONTROL_WORDS,
    FARE_EVENTS,
    FARE_LINES,
    KEYED_EVENTS,
    RIDE_EVENTS,
    RIDE_LINES,
    WORD_EVENTS,
    Feed,
)
from curbflow.sources.sinks import LineFormatter, Sink, SnapshotSink, UpsertSink
from curbflow.streaming import (
    alerts,
    archive,
    cleansing,
    co_process,
    counts,
    custom,
    depot,
    firsts,
    history,
    keyed_process,
    lateness,
    ledger,
    matching,
    pairing,
    sessions,
    shared_state,
    tips,
    trips,
    windows,
    words,
)
from curbflow.streaming.run import StreamingJob

Query = Callable[[SparkSession, str], DataFrame]
SinkFactory = Callable[[SparkSession, str], Sink]


@dataclass(frozen=True)
class JobSpec:
    """A streaming job and its input feeds. A feed of None denotes plain text files.

    ``table`` is the sink factory for jobs that update their output; jobs without one are append-only.
    ``line`` optionally formats rows of the main output, which are otherwise printed as a list of values.
    """

    start: StreamingJob
    feeds: tuple[Feed | None, ...]
    table: SinkFactory | None = None
    line: LineFormatter | None = None


def _upsert_sink_factory(key: str) -> SinkFactory:
    return lambda spark, path: UpsertSink(spark, [key], path)


_RIDES = (RIDE_EVENTS,)
_FARES = (FARE_EVENTS,)
_PULSES = (KEYED_EVENTS,)
_WORDS = (WORD_EVENTS,)

JOBS = {
    "cleanse": JobSpec(cleansing.start_cleansing, _RIDES, line=printing.ride_line),
    "enrich": JobSpec(
        cleansing.start_enrichment, _RIDES, line=printing.enriched_ride_line
    ),
    "drop-resends": JobSpec(firsts.start_resend_filter, _RIDES),
    "archive": JobSpec(archive.start_archive, _RIDES),
    "pair": JobSpec(
        pairing.start_pairing, _RIDES + _FARES, line=printing.completed_pair_line
    ),
    "match-bounded": JobSpec(matching.start_bounded_matching, _RIDES + _FARES),
    "trip-table": JobSpec(trips.start_trip_table, _RIDES + _FARES),
    "hourly-winners": JobSpec(
        tips.start_closed_winners, _FARES, line=printing.winner_line
    ),
    "accounted-winners": JobSpec(
        tips.start_accounted_winners, _FARES, line=printing.winner_line
    ),
    "hourly-totals": JobSpec(tips.start_closed_totals, _FARES),
    "on-time-totals": JobSpec(tips.start_on_time_totals, _FARES),
    "running-totals": JobSpec(tips.start_running_totals, _FARES),
    "revised-winners": JobSpec(tips.start_revised_winners, _FARES, windows.window_sink),
    "best-driver-hours": JobSpec(tips.start_cascade, _FARES, windows.window_sink),
    "city-top-drivers": JobSpec(
        tips.start_city_top_drivers, _RIDES + _FARES, windows.window_sink
    ),
    "tips-so-far": JobSpec(shared_state.start_driver_tips_so_far, _RIDES + _FARES),
    "unpaid-rides": JobSpec(co_process.start_unpaid_rides, _RIDES + _FARES),
    "tip-ledger": JobSpec(ledger.start_tip_ledger, _FARES),
    "tip-spreads": JobSpec(custom.start_tip_spreads, _FARES),
    "cash-streaks": JobSpec(
        custom.start_cash_streaks, _FARES, _upsert_sink_factory("driver_id")
    ),
    "long-ride-alerts": JobSpec(
        alerts.start_long_ride_alerts, _RIDES, line=printing.ride_id_line
    ),
    "expiring-alerts": JobSpec(alerts.start_expiring_alerts, _RIDES),
    "missing-events": JobSpec(alerts.start_missing_event_notices, _RIDES),
    "silent-taxis": JobSpec(keyed_process.start_silent_taxis, _RIDES),
    "driver-counts": JobSpec(
        counts.start_driver_counts, _RIDES, _upsert_sink_factory("driver_id")
    ),
    "driver-count-log": JobSpec(
        counts.start_count_log, _RIDES, line=printing.driver_count_line
    ),
    "driver-history": JobSpec(history.start_driver_history, _RIDES),
    "active-driver-counts": JobSpec(sessions.start_active_counts, _RIDES, SnapshotSink),
    "shifts": JobSpec(sessions.start_shifts, _FARES),
    "cell-counts": JobSpec(
        counts.start_cell_counts, _RIDES, _upsert_sink_factory("start_cell")
    ),
    "drivers-per-cell": JobSpec(
        counts.start_drivers_per_cell, _RIDES, _upsert_sink_factory("start_cell")
    ),
    "busy-cells": JobSpec(windows.start_busy_cells, _RIDES, windows.window_sink),
    "travel-times": JobSpec(start_online_travel_times, _RIDES),
    "ride-watermarks": JobSpec(lateness.start_watermark_report, _RIDES),
    "first-pulses": JobSpec(firsts.start_first_events, _PULSES),
    "pulse-bursts": JobSpec(sessions.start_bursts, _PULSES),
    "timed-out-bursts": JobSpec(sessions.start_timed_out_bursts, _PULSES),
    "pulses-per-key": JobSpec(windows.start_keyed_counts, _PULSES),
    "pulses-overall": JobSpec(
        windows.start_global_counts, _PULSES, windows.window_sink
    ),
    "block-list": JobSpec(words.start_block_list, _WORDS),
    "control-filter": JobSpec(words.start_control_filter, (WORD_EVENTS, CONTROL_WORDS)),
    "side-output": JobSpec(words.start_side_output, _WORDS),
    "joined-texts": JobSpec(
        words.start_joined_texts, _WORDS, _upsert_sink_factory("taxi_id")
    ),
    "frequent-words": JobSpec(words.start_frequent_words, _WORDS, SnapshotSink),
    "number-lines": JobSpec(depot.start_line_intake, (None,)),
    "trace-lines": JobSpec(depot.start_line_tracing, (None, None)),
    "load-rides": JobSpec(depot.start_ride_load, (RIDE_LINES,)),
    "load-fares": JobSpec(depot.start_fare_load, (FARE_LINES,)),
    "depot-trips": JobSpec(depot.start_depot_trips, (RIDE_LINES, FARE_LINES)),
}


def discover_queries() -> dict[str, Query]:
    """Return the public functions in ``curbflow.plans`` with the signature ``(spark, data_dir)``, keyed by name."""
    modules = (
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(plans.__path__, "curbflow.plans.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
