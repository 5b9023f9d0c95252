"""Stateless jobs that filter and enrich ride events without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from curbflow.functions.geo import CITY_BOUNDS, Box
from curbflow.operators.rides import cleanse, with_cells
from curbflow.sources.feeds import RIDE_FIELDS
from curbflow.sources.sinks import Sink
from curbflow.streaming.run import JobRun


def start_cleansing(
    events: DataFrame, *, sink: Sink, run: JobRun, box: Box = CITY_BOUNDS
) -> StreamingQuery:
    """Write the events whose ride both starts and ends inside the bounding box."""
    return run.start(cleanse(events, box).select("msg_id", *RIDE_FIELDS), sink)


def start_enrichment(events: DataFrame, *, sink: Sink, run: JobRun) -> StreamingQuery:
    """Write the events within the city bounds, enriched with their pickup and drop-off grid cells."""
    return run.start(with_cells(cleanse(events).select("msg_id", *RIDE_FIELDS)), sink)
