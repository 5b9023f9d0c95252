"""Fitted models and their predictions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from curbflow.models.demand import forecast_pickups
from curbflow.models.online import start_online_travel_times
from curbflow.models.stands import place_stands
from curbflow.models.tariff import score_fares
from curbflow.models.travel_time import predict_long_ride_risk, predict_minutes
from curbflow.plans import sql_parts as sql
from curbflow.sources.feeds import FARE_EVENTS, RIDE_EVENTS
from curbflow.sources.sinks import FolderSink
from curbflow.streaming.replay import replay

# Rides that start at or after this time are held out of training.
CUTOFF = datetime(2025, 5, 10, tzinfo=timezone.utc)


def travel_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each city ride's duration as of its START event and return it with the actual duration."""
    return predict_minutes(RIDE_EVENTS.table(spark, data_dir), CUTOFF)


def long_ride_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each city ride's risk of exceeding two hours, as of its START event."""
    return predict_long_ride_risk(RIDE_EVENTS.table(spark, data_dir), CUTOFF)


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two days of hourly pickups per zone from the preceding five days."""
    return forecast_pickups(RIDE_EVENTS.table(spark, data_dir), CUTOFF)


def taxi_stand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickups into 20 taxi stand locations and assign each ride to the nearest one."""
    return place_stands(RIDE_EVENTS.table(spark, data_dir))


def tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score fares against the fitted tariff model and flag those more than 50% above the prediction."""
    return score_fares(
        RIDE_EVENTS.table(spark, data_dir), FARE_EVENTS.table(spark, data_dir)
    )


def travel_time_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict city ride durations with an online model trained on rides completed in earlier deliveries."""
    sink = FolderSink(spark)
    replay(start_online_travel_times, RIDE_EVENTS.table(spark, data_dir), sink=sink)
    return sink.read()


TRAVEL_TIME_ONLINE_SQL = f"""
WITH rides AS (
    SELECT ride_id, duration_ms, {sql.km()} AS distance_km, {sql.day("arrived_at")} AS scored_on,
           {sql.day("greatest(arrived_at, end_arrived_at)")} AS learned_on,
           (floor(-degrees(atan2(end_lat::DOUBLE - start_lat::DOUBLE, (end_lon::DOUBLE - start_lon::DOUBLE)
                * cos(radians(start_lat::DOUBLE)))) / 45)::INTEGER + 8) % 8 AS sector
    FROM {sql.CITY_TRIPS}),
lines AS (
    SELECT asked.sector, asked.scored_on, count(*) AS examples, count(DISTINCT distance_km) AS distances,
           regr_slope(duration_ms / 60000, distance_km) AS slope,
           regr_intercept(duration_ms / 60000, distance_km) AS base
    FROM (SELECT DISTINCT sector, scored_on FROM rides) asked
    JOIN rides ON rides.sector = asked.sector AND learned_on < asked.scored_on AND duration_ms BETWEEN 60000 AND 7200000
    GROUP BY ALL)
SELECT ride_id, sector, distance_km, coalesce(examples, 0) AS example_cnt,
       CASE WHEN examples >= 10 AND distances > 1 THEN base + slope * distance_km END AS predicted_minutes
FROM rides LEFT JOIN lines USING (sector, scored_on)"""
