"""Check that models outperform simple baselines on held-out rides, with no data leakage."""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.models.demand import forecast_pickups
from curbflow.models.tariff import fit_least_squares
from curbflow.models.travel_time import predict_long_ride_risk, predict_minutes
from curbflow.plans import models
from curbflow.plans import sql_parts as sql
from curbflow.sources.feeds import RIDE_EVENTS
from tests.comparing import assert_same_rows, run_sql
from tests.rows import cell_point, end, start, make_feed_df


@pytest.fixture(scope="module")
def week(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def quiet_week(data_root) -> str:
    return str(data_root / "sf0.01")


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def within_cluster_sum_of_squares(pickups: pd.DataFrame, cluster_labels) -> float:
    points = pickups[["x_km", "y_km"]]
    return (
        ((points - points.groupby(cluster_labels).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )


def test_travel_time_model_outperforms_linear_distance_baseline(spark, week):
    distances = run_sql(
        f"SELECT ride_id, {sql.km()} AS km FROM {sql.TIMED_CITY_TRIPS}", week
    ).to_pandas()
    rides = to_pandas(models.travel_time_model(spark, week)).merge(
        distances, how="outer", validate="1:1"
    )
    assert rides.notna().all(axis=None) and (rides.predicted_minutes > 0).all()

    training = rides[~rides.held_out]
    held_out = rides[rides.held_out]
    baseline = np.polyval(
        np.polyfit(training.km, training.actual_minutes, 1), held_out.km
    )
    mae = (held_out.predicted_minutes - held_out.actual_minutes).abs().mean()
    assert mae <= 0.9 * (baseline - held_out.actual_minutes).abs().mean()


def test_long_ride_risk_meets_auc_threshold_and_is_calibrated(spark, week):
    rides = to_pandas(models.long_ride_risk_model(spark, week))
    assert rides.risk.between(0, 1).all()
    held_out = rides[rides.held_out & rides.is_long.notna()]
    is_long = held_out.is_long.astype(bool)
    mann_whitney_u = (
        held_out.risk.rank()[is_long].sum() - is_long.sum() * (is_long.sum() + 1) / 2
    )
    assert mann_whitney_u / (is_long.sum() * (~is_long).sum()) >= 0.6
    assert 0.5 <= held_out.risk.mean() / is_long.mean() <= 2


@pytest.mark.parametrize("data", ["week", "quiet_week"])
def test_forecast_outperforms_zone_mean_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts_sql = f"""
        SELECT ({sql.grid_x("start_")}::INTEGER // 50 + 5 * ({sql.grid_y("start_")}::INTEGER // 50)) AS zone_id,
               {sql.window_end("event_time")} AS window_end_ms, count(*) AS pickups
        FROM {sql.FIRST_STARTS} WHERE {sql.in_bounding_box("start_")} GROUP BY ALL"""
    actuals = run_sql(counts_sql, data_dir).to_pandas()
    hours_ahead = actuals.window_end_ms / 3_600_000 - models.CUTOFF.timestamp() / 3600
    zone_means = (
        actuals[hours_ahead.between(-119, 0)].groupby("zone_id").pickups.sum() / 120
    )

    forecast = (
        to_pandas(models.hourly_demand_forecast(spark, data_dir))
        .merge(actuals, how="left", validate="1:1")
        .fillna(0)
    )
    assert forecast.groupby("zone_id").size().to_dict() == dict.fromkeys(
        zone_means.index, 48
    )
    assert (forecast.actual_cnt == forecast.pickups).all() and (
        forecast.forecast_cnt >= 0
    ).all()
    mse = ((forecast.forecast_cnt - forecast.actual_cnt) ** 2).mean()
    assert (
        mse
        <= 0.8 * ((forecast.zone_id.map(zone_means) - forecast.actual_cnt) ** 2).mean()
    )


@pytest.mark.parametrize("data", ["week", "awkward_dir"])
def test_clustering_assigns_nearest_stand_converges_and_outperforms_grid(
    spark, request, data
):
    pickups = to_pandas(
        models.taxi_stand_clusters(spark, request.getfixturevalue(data))
    )
    stands = pickups[["stand_no", "stand_x_km", "stand_y_km"]].drop_duplicates()
    assert stands.stand_no.is_unique and stands.stand_no.between(1, 20).all()

    cost = (pickups.x_km - pickups.stand_x_km) ** 2 + (
        pickups.y_km - pickups.stand_y_km
    ) ** 2
    for _, x, y in stands.itertuples(index=False):
        assert (cost <= (pickups.x_km - x) ** 2 + (pickups.y_km - y) ** 2 + 1e-12).all()
    assert within_cluster_sum_of_squares(pickups, pickups.stand_no) >= 0.95 * cost.sum()
    assert cost.sum() <= 0.6 * within_cluster_sum_of_squares(
        pickups, [pickups.x_km // 7.5, pickups.y_km // 11.25]
    )


@pytest.mark.parametrize("data", ["week", "awkward_dir"])
def test_tariff_fit_matches_ordinary_least_squares(spark, request, data):
    data_dir = request.getfixturevalue(data)
    valid_rides_sql = f"""
        SELECT ride_id, total_fare::DOUBLE - tip::DOUBLE - tolls::DOUBLE AS metered, 1 AS flagfall,
               duration_ms / 60000 AS minutes, {sql.km()} AS km
        FROM {sql.TIMED_CITY_TRIPS} JOIN {sql.FIRST_FARES} USING (ride_id) WHERE isfinite(metered) AND total_fare > 0"""
    rides = run_sql(valid_rides_sql, data_dir).to_pandas()
    design_matrix = rides[["flagfall", "minutes", "km"]].to_numpy()
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, rides.metered)[0]
    expected = zip(
        rides.ride_id, rides.metered, fitted.tolist(), rides.metered > 1.5 * fitted
    )
    assert_same_rows(models.tariff_fit(spark, data_dir), expected)


def test_least_squares_handles_constant_and_collinear_features(spark):
    x = F.col("id") / 7
    df = spark.range(50).withColumns(
        {"x": x, "triple": 3 * x, "flat": F.lit(0.1), "y": 2 * x + 1}
    )
    assert_same_rows(
        df.select(fit_least_squares(df, ["x", "triple", "flat"], "y")), df.select("y")
    )


@pytest.mark.parametrize(
    ("predict", "rides"),
    [(predict_minutes, sql.TIMED_CITY_TRIPS), (predict_long_ride_risk, sql.CITY_TRIPS)],
    ids=["time", "risk"],
)
@pytest.mark.parametrize("year", [1900, 2100], ids=["untrained", "trained"])
def test_predictions_cover_all_edge_case_rides(
    spark, awkward_dir, predict, rides, year
):
    predicted = to_pandas(
        predict(
            RIDE_EVENTS.table(spark, awkward_dir),
            datetime(year, 1, 1, tzinfo=timezone.utc),
        )
    )
    assert sorted(predicted.ride_id) == sorted(
        run_sql(f"SELECT ride_id FROM {rides}", awkward_dir)[0].to_pylist()
    )
    assert predicted.iloc[:, -1].between(0, 120, inclusive="right").all()


def test_post_cutoff_data_does_not_leak_into_predictions(spark):
    cutoff = datetime(2020, 1, 1, 12, tzinfo=timezone.utc)
    start_minutes = {n: -400 + 10 * n for n in range(80)}
    starts = [
        start(n, minute, dropoff=cell_point(n, 3 * n), passenger_cnt=n % 6)
        for n, minute in start_minutes.items()
    ]

    def make_events(held_out_minutes: int, *extra_events: dict) -> DataFrame:
        ends = [
            end(n, minute + (5 + 4 * n if minute < 0 else held_out_minutes))
            for n, minute in start_minutes.items()
        ]
        return make_feed_df(spark, RIDE_EVENTS, [*starts, *ends, *extra_events])

    assert_same_rows(
        *(
            predict_minutes(make_events(m), cutoff).drop("actual_minutes")
            for m in (5, 100)
        ),
        tolerance=1e-6,
    )
    assert_same_rows(
        *(
            predict_long_ride_risk(make_events(m), cutoff).drop("is_long")
            for m in (5, 500)
        ),
        tolerance=1e-6,
    )
    assert_same_rows(
        *(
            forecast_pickups(df, cutoff).drop("actual_cnt")
            for df in (make_events(5), make_events(5, start(99)))
        )
    )
