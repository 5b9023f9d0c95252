"""An append-only ledger of the tips owed to drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbflow.functions.clock import date_of
from curbflow.functions.numbers import amount_or_zero
from curbflow.operators.arrival import message
from curbflow.sources.sinks import Sink
from curbflow.storage import cached
from curbflow.streaming.run import JobRun

_ACCOUNT_KEYS = ["driver_id", "service_date"]


def start_tip_ledger(fares: DataFrame, *, sink: Sink, run: JobRun) -> StreamingQuery:
    """Post each delivery's net tip change per driver and day, reversing claims superseded by corrections.

    A ride's claim is the driver, service date and tip from its latest fare by arrival. Each micro-batch is one
    delivery, dated by its latest fare. The checkpoint stores each ride's claim and each account's balance.
    """
    claims_table = run.keyed_table("claims", ["ride_id"], "greatest")
    balances_table = run.keyed_table("balances", _ACCOUNT_KEYS)
    claim = F.struct(
        "driver_id",
        date_of("start_time").alias("service_date"),
        (amount_or_zero("tip") + 0.0).alias("tip"),
    )
    zero_balance = {"claims": F.lit(0).cast("long"), "tip_balance": F.lit(0.0)}

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            batch.groupBy("ride_id").agg(F.max("fare").alias("fare"))
        ) as latest_fares:
            delivery_date = (
                latest_fares.agg(date_of(F.max("fare.arrived_at")))
                .scalar()
                .alias("delivery_date")
            )
            stored_fares = claims_table.matching(
                latest_fares, ["ride_id"], like=latest_fares
            )
            with cached(_compute_postings(latest_fares, stored_fares)) as postings:
                template = postings.select(*_ACCOUNT_KEYS).withColumns(zero_balance)
                with cached(
                    _with_balances(
                        postings,
                        balances_table.matching(postings, _ACCOUNT_KEYS, like=template),
                    )
                ) as entries:
                    if not balances_table.holds(batch_id):
                        sink(
                            entries.select(
                                delivery_date, *postings.columns, "tip_balance"
                            ),
                            batch_id,
                        )
                        balances_table.append(
                            entries.select(*template.columns), batch_id
                        )
            claims_table.append(latest_fares, batch_id)

    return run.start(
        fares.select("ride_id", message(claim.alias("claim")).alias("fare")),
        process_batch,
        state=claims_table,
    )


def _compute_postings(latest_fares: DataFrame, stored_fares: DataFrame) -> DataFrame:
    joined = latest_fares.join(
        stored_fares.withColumnRenamed("fare", "earlier"), "ride_id", "left"
    )
    new_claim = F.greatest("fare", "earlier")["claim"]
    old_claim = F.col("earlier.claim")
    entries = joined.filter(~new_claim.eqNullSafe(old_claim)).select(
        F.stack(F.lit(2), new_claim, F.lit(1), old_claim, F.lit(-1))
    )
    entries = (
        entries.toDF("claim", "sign")
        .filter(F.isnotnull("claim"))
        .select("claim.*", "sign")
    )
    return entries.groupBy(*_ACCOUNT_KEYS).agg(
        F.count_if(F.col("sign") > 0).alias("booked_cnt"),
        F.count_if(F.col("sign") < 0).alias("reversed_cnt"),
        F.sum(F.col("sign") * F.col("tip")).alias("tip_change"),
    )


def _with_balances(postings: DataFrame, opening_balances: DataFrame) -> DataFrame:
    """Add updated claim counts and balances. Accounts with no claims are reset to zero to clear rounding error."""
    claim_cnt = F.zeroifnull("claims") + F.col("booked_cnt") - F.col("reversed_cnt")
    balance = F.when(
        claim_cnt > 0, F.zeroifnull("tip_balance") + F.col("tip_change")
    ).otherwise(0.0)
    return postings.join(opening_balances, _ACCOUNT_KEYS, "left").withColumns(
        {"claims": claim_cnt, "tip_balance": balance}
    )
