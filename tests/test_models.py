"""Tests for the response, recommendation, traffic forecast and client segmentation models."""

import hashlib
import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearcast import batch
from nearcast.functions.times import DAY
from nearcast.models import habits, recommendations, response, traffic
from nearcast.queries import definitions as sql
from nearcast.queries.export import EXPORTED_AT, ExportDataset
from nearcast.sources.base import Batch
from nearcast.sources.tables import ParquetTable
from tests.helpers import make_df, collect_sorted

LAST_WEEK = EXPORTED_AT - 7 * DAY


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, samples):
    return f"{samples}/{request.param}"


def test_saved_response_model_reproduces_scores_without_labels(
    spark, awkward_dir, tmp_path
):
    feedback_df = ExportDataset(spark, awkward_dir).feedback()
    model_path = str(tmp_path / "model")
    expected_scores = dict(
        collect_sorted(
            response.backtest(feedback_df, LAST_WEEK, model_path), "id", "probability"
        )
    )
    unlabeled_df = feedback_df.where(f"trigger_datetime_created >= {LAST_WEEK}").drop(
        "feedback"
    )
    candidates_table, rescored_table = (
        ParquetTable(str(tmp_path / name)) for name in ("candidates", "rescored")
    )
    candidates_table.write(unlabeled_df, Batch.fresh())
    batch.score_notifications(spark, candidates_table, model_path, rescored_table)
    assert dict(
        collect_sorted(rescored_table.read(spark), "id", "probability")
    ) == pytest.approx(expected_scores)


def test_probabilities_stay_above_zero_without_positive_labels(
    spark, awkward_dir, tmp_path
):
    no_response_df = (
        ExportDataset(spark, awkward_dir)
        .feedback()
        .withColumn("feedback", F.lit(None).cast("string"))
    )
    table = ParquetTable(str(tmp_path / "feedback"))
    model_path = str(tmp_path / "model")
    table.write(no_response_df, Batch.fresh())
    batch.train_response_model(spark, table, model_path)
    probabilities = collect_sorted(
        response.ResponseModel.load(spark, model_path).score(no_response_df),
        "probability",
    )
    assert all(0 < probability < 0.01 for (probability,) in probabilities)


def test_recommends_remaining_restaurants_when_client_subscribes_to_most(spark):
    restaurants = [f"r{i:02d}" for i in range(30)]
    subscriptions = [("all", name) for name in restaurants] + [
        ("most", name) for name in restaurants if name not in ("r11", "r29")
    ]
    result_df = recommendations.recommend(
        make_df(spark, subscriptions, "client_id string, restaurant_id string")
    )
    assert collect_sorted(result_df) == [("most", 1, "r11"), ("most", 2, "r29")]


def test_traffic_forecast_does_not_leak_future_data(spark, awkward_dir):
    dataset = ExportDataset(spark, awkward_dir)

    def predict(fixes_df):
        forecast_df = traffic.forecast_traffic(
            fixes_df, dataset.campaigns(), date(2024, 5, 17)
        )
        return [row[-1] for row in collect_sorted(forecast_df)]

    history_only_predictions = predict(
        dataset.fixes().where("ping_time < '2024-05-17'")
    )
    assert any(history_only_predictions)
    assert predict(dataset.fixes()) == pytest.approx(history_only_predictions)


def test_identical_profiles_share_segment_with_fewer_profiles_than_segments(spark):
    fixes = [
        (client, hour * 3600 * 10**6)
        for client, hour in [("a", 8), ("b", 8), ("c", 20)]
    ]
    profiles_df = habits.build_hourly_profiles(
        make_df(spark, fixes, "client_id string, ping_time timestamp"), min_fixes=1
    )
    segments_df = habits.describe_segments(habits.segment_clients(profiles_df))
    assert collect_sorted(
        segments_df, "clients", "mean_profile[8]", "mean_profile[20]"
    ) == [(1, 0, 1), (2, 1, 0)]
