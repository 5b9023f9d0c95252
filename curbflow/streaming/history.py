"""Driver history per taxi (SCD Type 2), updated incrementally as late and corrected START events arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbflow.operators.arrival import ARRIVAL_ORDER, get_last_per_key
from curbflow.operators.combine import anti_join
from curbflow.operators.fleet import build_driver_periods
from curbflow.operators.rides import starts
from curbflow.operators.skew import join_lookup
from curbflow.sources.versioned import TOMBSTONE_COL, VERSION_COL, KeyedTable
from curbflow.storage import temporary_tables
from curbflow.streaming.run import JobRun

_RIDE_COLS = ["taxi_id", "event_time", "driver_id"]


def start_driver_history(
    events: DataFrame, *, path: str, run: JobRun
) -> StreamingQuery:
    """Maintain a table of driver assignment periods per taxi, based on each ride's latest START by arrival order.

    Each micro-batch rebuilds a taxi's periods starting from the last one that begins before its earliest change.
    Earlier rides and periods are filtered out on read, so they are never shuffled.
    """
    rides = run.keyed_table("rides", ["ride_id", "taxi_id", "event_time"])
    history = KeyedTable(run.spark, path, ["valid_from", "taxi_id", "first_ride_id"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Each step reads the earlier ones several times, so caching them would make the query plans grow exponentially.
        with temporary_tables(batch.sparkSession) as materialize:
            replaced = materialize(rides.matching(batch, ["ride_id"], like=batch))
            latest_rides = materialize(
                get_last_per_key(batch.unionByName(replaced), ["ride_id"], _RIDE_COLS)
            )
            affected_rides, stale_periods = latest_rides, None
            if history.latest().parts:
                changed_taxis = materialize(
                    _get_min_time_per_taxi(
                        latest_rides.unionByName(replaced), "event_time"
                    )
                )
                stale_periods = materialize(
                    _get_affected_periods(
                        history, materialize(_with_period_start(history, changed_taxis))
                    )
                )
                cutoffs = materialize(
                    _get_min_time_per_taxi(
                        changed_taxis.union(
                            stale_periods.select("taxi_id", "valid_from")
                        ),
                        "since",
                    )
                )
                unchanged = anti_join(
                    _get_rides_since(rides, cutoffs, like=batch), replaced, ["ride_id"]
                )
                affected_rides = materialize(unchanged).unionByName(latest_rides)
            history.append(
                build_driver_periods(affected_rides), batch_id, removed=stale_periods
            )
            rides.append(latest_rides, batch_id, removed=replaced)

    return run.start(
        starts(events).select("ride_id", *ARRIVAL_ORDER, *_RIDE_COLS),
        process_batch,
        state=rides,
    )


def _with_period_start(history: KeyedTable, changed_taxis: DataFrame) -> DataFrame:
    """For each changed taxi with history, add the ``period_start`` of the period containing its earliest change, if any.

    Live periods never overlap, so only the latest version among the periods covering that time can still be live.
    """
    period_versions = join_lookup(
        history.changes().filter(~F.col(TOMBSTONE_COL)), changed_taxis, ["taxi_id"]
    ).filter(_is_affected_period())
    period_start = F.max_by(
        "valid_from", F.when(F.col("valid_from") < F.col("since"), F.col(VERSION_COL))
    )
    return period_versions.groupBy("taxi_id", "since").agg(
        period_start.alias("period_start")
    )


def _get_affected_periods(history: KeyedTable, changed_taxis: DataFrame) -> DataFrame:
    """Return the periods that are open-ended or end at or after their taxi's earliest change."""
    is_recent = F.isnull("period_start") | (
        F.col("valid_from") >= F.col("period_start")
    )
    recent_changes = (
        join_lookup(history.changes(), changed_taxis, ["taxi_id"])
        .filter(is_recent)
        .drop("period_start")
    )
    return history.resolve(recent_changes).filter(_is_affected_period()).drop("since")


def _is_affected_period() -> Column:
    return F.isnull("valid_to") | (F.col("valid_to") >= F.col("since"))


def _get_rides_since(
    rides: KeyedTable, cutoffs: DataFrame, like: DataFrame
) -> DataFrame:
    min_cutoff = F.timestamp_micros(
        F.lit(cutoffs.agg(F.unix_micros(F.min("since"))).first()[0]).cast("long")
    )
    changes = join_lookup(
        rides.changes(like).filter(F.col("event_time") >= min_cutoff),
        cutoffs,
        ["taxi_id"],
    )
    return rides.resolve(
        changes.filter(F.col("event_time") >= F.col("since")).drop("since")
    )


def _get_min_time_per_taxi(df: DataFrame, time_col: str) -> DataFrame:
    return df.groupBy("taxi_id").agg(F.min(time_col).alias("since"))
