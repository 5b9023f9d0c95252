"""Join rides to their fares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.operators.arrival import ARRIVAL_ORDER
from curbflow.operators.ordered import GREATEST, LATEST, TOTAL, order_within_keys
from curbflow.operators.rides import starts
from curbflow.operators.skew import join_lookup
from curbflow.session import get_shuffle_partitions
from curbflow.storage import materialize

BLOCK_KEYS = ("ride_id", "ride_lane", "fare_lane")

_PAIRING_ORDER = ("arrived_at", "is_fare", "msg_id")
_ROWS_PER_SALT_BUCKET = 500


def build_pairing_queue(events: DataFrame, fares: DataFrame) -> DataFrame:
    """Union START events and fares into one queue, nesting their columns in a ``ride`` or a ``fare`` struct."""
    return to_queue_rows(starts(events), "ride").unionByName(
        to_queue_rows(fares, "fare"), allowMissingColumns=True
    )


def to_queue_rows(df: DataFrame, side: str) -> DataFrame:
    """Convert rows to the pairing queue schema, with the payload in a struct named ``side``."""
    payload = F.struct(*df.drop("ride_id", "arrived_at", "is_start").columns)
    return df.select(
        "ride_id",
        *ARRIVAL_ORDER,
        F.lit(side == "fare").alias("is_fare"),
        payload.alias(side),
    )


def resolve_pairs(queue: DataFrame) -> DataFrame:
    """Flag the queue rows that complete a pair (``completes``) and those that are still pending (``waits``).

    Each ride has at most one pending row. A row from the other side consumes it; one from the same side replaces it.
    So pairing resets wherever consecutive rows share a side, and from there every second row completes a pair.
    """
    numbered = order_within_keys(queue, ["ride_id"], _PAIRING_ORDER).running(
        place=TOTAL(F.lit(1)),
        last_place=TOTAL.overall(F.lit(1)),
        previous=LATEST.before(F.struct("is_fare", "ride", "fare")),
    )
    is_reset = F.isnull("previous") | (F.col("previous.is_fare") == F.col("is_fare"))
    df = numbered.running(fresh_place=GREATEST(F.when(is_reset, F.col("place")))).rows
    completes_pair = (F.col("place") - F.col("fresh_place")) % 2 == 1
    return df.select(
        "ride_id",
        *_PAIRING_ORDER,
        *(
            F.coalesce(side, F.when(completes_pair, F.col("previous")[side])).alias(
                side
            )
            for side in ("ride", "fare")
        ),
        completes_pair.alias("completes"),
        (~completes_pair & (F.col("place") == F.col("last_place"))).alias("waits"),
    )


def get_completed_pairs(resolved: DataFrame) -> DataFrame:
    """Return one flattened row per pair. Fare columns that collide with ride columns get the prefix ``fare_``."""
    ride_cols, fare_cols = (
        resolved.select(f"{side}.*").drop("msg_id").columns for side in ("ride", "fare")
    )
    return resolved.filter(F.col("completes")).select(
        F.col("ride.msg_id").alias("ride_msg_id"),
        F.col("fare.msg_id").alias("fare_msg_id"),
        "ride_id",
        *(F.col("ride")[name].alias(name) for name in ride_cols),
        *(
            F.col("fare")[name].alias(f"fare_{name}" if name in ride_cols else name)
            for name in fare_cols
        ),
    )


def get_pending_rows(resolved: DataFrame) -> DataFrame:
    """Return the queue rows that are still waiting for a match."""
    return resolved.filter(F.col("waits")).drop("completes", "waits")


def pair_once(events: DataFrame, fares: DataFrame) -> DataFrame:
    """Pair stored STARTs and fares exactly as the streaming job does, so each message is in at most one pair."""
    return get_completed_pairs(resolve_pairs(build_pairing_queue(events, fares)))


def match_all(events: DataFrame, fares: DataFrame) -> DataFrame:
    """Join every START to every fare of the same ride, with the ride's number of matches as ``match_cnt``."""
    queue = build_pairing_queue(events, fares)
    salted = salt_skewed_rides(queue, materialize(find_skewed_rides(queue)))
    salted_starts = salted.filter(~F.col("is_fare")).select(
        *BLOCK_KEYS,
        "crowd_matches",
        F.col("msg_id").alias("ride_msg_id"),
        *(f"ride.{name}" for name in ("event_time", "passenger_cnt", "driver_id")),
    )
    salted_fares = salted.filter(F.col("is_fare")).select(
        *BLOCK_KEYS,
        F.col("msg_id").alias("fare_msg_id"),
        "fare.payment_type",
        "fare.tip",
        "fare.total_fare",
    )
    matches = salted_starts.join(salted_fares, list(BLOCK_KEYS))
    match_cnt = F.coalesce(
        "crowd_matches", F.count("*").over(Window.partitionBy(*BLOCK_KEYS))
    )
    detail_cols = matches.drop(
        "ride_msg_id", "fare_msg_id", "ride_lane", "fare_lane", "crowd_matches"
    ).columns
    return matches.select(
        "ride_msg_id", "fare_msg_id", *detail_cols, match_cnt.alias("match_cnt")
    )


def find_skewed_rides(queue: DataFrame) -> DataFrame:
    """Return the rides with more STARTs or fares than fit in one salt bucket, with their counts.

    The counts are exact, because a ride too small to detect by sampling can still produce billions of matches.
    """
    counts = queue.groupBy("ride_id").agg(
        F.count_if(~F.col("is_fare")).alias("start_cnt"),
        F.count_if("is_fare").alias("fare_cnt"),
    )
    return counts.filter(F.greatest("start_cnt", "fare_cnt") > _ROWS_PER_SALT_BUCKET)


def salt_skewed_rides(queue: DataFrame, skewed_rides: DataFrame) -> DataFrame:
    """Salt a queue so that joining its STARTs to its fares on ``BLOCK_KEYS`` produces each match exactly once.

    A ride without skew is one block. Each ride in ``skewed_rides`` is spread over a grid of START buckets by fare
    buckets, with each row replicated ``copies`` times; ``crowd_matches`` is its total number of matches.
    """
    max_buckets = get_shuffle_partitions(queue.sparkSession)

    def count_buckets(count_col: str) -> Column:
        return F.least(
            F.greatest(F.ceil(F.col(count_col) / _ROWS_PER_SALT_BUCKET), F.lit(1)),
            F.lit(max_buckets),
        )

    def choose_by_side(start_value: Column, fare_value: Column) -> Column:
        return F.when(F.col("is_fare"), fare_value).otherwise(start_value)

    salt = F.pmod(
        F.xxhash64("msg_id"),
        choose_by_side(count_buckets("start_cnt"), count_buckets("fare_cnt")),
    )
    return (
        join_lookup(queue, skewed_rides, ["ride_id"], "left")
        .withColumn(
            "copies",
            choose_by_side(count_buckets("fare_cnt"), count_buckets("start_cnt")),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        .select(
            *queue.columns,
            "copies",
            choose_by_side(salt, F.col("copy")).alias("ride_lane"),
            choose_by_side(F.col("copy"), salt).alias("fare_lane"),
            (F.col("start_cnt") * F.col("fare_cnt")).alias("crowd_matches"),
        )
    )
