"""Revenue aggregations by day, driver and pickup location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbflow.operators import revenue
from curbflow.plans import sql_parts as sql
from curbflow.sources.feeds import FARE_EVENTS, RIDE_EVENTS


def daily_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum settled fares, tips and tolls by day and payment type, with subtotals and a grand total."""
    return revenue.build_revenue_rollup(FARE_EVENTS.table(spark, data_dir))


DAILY_REVENUE_ROLLUP_SQL = f"""
SELECT coalesce(day, 'ALL') AS fare_day, coalesce(kind, 'ALL') AS payment_kind, count(*) AS fare_cnt,
       sum({sql.finite_or_zero("tip")}) AS tip_sum, sum({sql.finite_or_zero("tolls")}) AS tolls_sum,
       sum({sql.finite_or_zero("total_fare")}) AS fare_sum
FROM (SELECT *, {sql.day("start_time")}::VARCHAR AS day,
             CASE WHEN regexp_full_match(payment_type, ' *[Cc][Aa][Ss][Hh] *') THEN 'CASH'
                  WHEN regexp_full_match(payment_type, ' *[Cc][Aa][Rr][Dd] *') THEN 'CARD' ELSE 'OTHER' END AS kind
      FROM {sql.LAST_FARES})
GROUP BY CUBE (day, kind) HAVING fare_cnt > 0"""


def long_ride_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count long or unfinished rides and sum their fares, for each driver with at least one."""
    return revenue.long_ride_revenue(
        RIDE_EVENTS.table(spark, data_dir), FARE_EVENTS.table(spark, data_dir)
    )


LONG_RIDE_REVENUE_SQL = f"""
SELECT t.driver_id, count(*) AS ride_cnt, count(*) FILTER (duration_ms > 7200000) AS long_cnt,
       count(*) FILTER (end_ms IS NULL) AS unfinished_cnt,
       sum({sql.finite_or_zero("total_fare")}) FILTER (duration_ms > 7200000 OR end_ms IS NULL) AS flagged_fare_sum,
       sum({sql.finite_or_zero("total_fare")}) AS fare_sum
FROM {sql.TRIPS} t LEFT JOIN {sql.FIRST_FARES} f USING (ride_id)
GROUP BY t.driver_id HAVING long_cnt + unfinished_cnt > 0"""


def tips_by_start_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean tip and tips as a share of revenue for each pickup cell."""
    return revenue.aggregate_tips_by_pickup(
        RIDE_EVENTS.table(spark, data_dir), FARE_EVENTS.table(spark, data_dir)
    )


TIPS_BY_START_CELL_SQL = f"""
SELECT start_cell, count(*) AS ride_cnt, avg(tip::DOUBLE) AS mean_tip,
       sum(tip::DOUBLE) / sum(total_fare::DOUBLE) AS tip_share
FROM {sql.CITY_TRIPS} JOIN {sql.FIRST_FARES} USING (ride_id)
WHERE isfinite(tip) AND tip >= 0 AND isfinite(total_fare) AND total_fare > 0 GROUP BY ALL"""
