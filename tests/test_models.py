"""Evaluate the models on holdout orders against naive baselines."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tests.helpers import assert_matches_sql, run_sql, collect_tuples
from tillstream import models
from tillstream.models import facts_sql
from tillstream.models.cancellation import predict_cancellations
from tillstream.models.delivery_time import predict_delivery_hours
from tillstream.models.forecast import forecast_daily_orders
from tillstream.models.holdout import fit_and_predict
from tillstream.models.segments import segment_customers
from tillstream.reports.archive import Archive
from tillstream.session import create_small_df


def area_under_roc(labels, scores) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


@pytest.mark.parametrize(
    ("model", "predicted", "facts"),
    [
        (models.cancellation_risk, "risk", facts_sql.HOLDOUT_CANCELLATIONS),
        (
            models.delivery_time_predictions,
            "predicted_hours",
            facts_sql.HOLDOUT_DELIVERY_HOURS,
        ),
        (models.daily_orders_forecast, "forecast_orders", facts_sql.JUNE_ORDERS),
        (models.customer_segments, "segment", facts_sql.CUSTOMER_FEATURES),
    ],
    ids=["cancellation", "delivery", "forecast", "segments"],
)
def test_output_matches_reference_sql_and_has_valid_predictions(
    spark, archive, model, predicted, facts
):
    df = model(spark, archive)
    assert_matches_sql(df.drop(predicted), archive, facts)
    assert all(0 <= value < float("inf") for (value,) in collect_tuples(df, predicted))


def test_cancellation_risk_is_calibrated_and_beats_regional_baseline_auc(
    spark, sample_archive
):
    archive = Archive(spark, sample_archive)
    evaluation = predict_cancellations(archive.orders(), archive.events())
    scored = evaluation.rows.toPandas()
    baseline = run_sql(sample_archive, facts_sql.RISK_BY_REGION).to_pandas()
    auc = area_under_roc(scored.canceled, scored.risk)
    assert auc >= area_under_roc(baseline.canceled, baseline.risk) + 0.01
    assert evaluation.quality["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert scored.risk.mean() == pytest.approx(scored.canceled.mean(), abs=0.03)
    assert scored.risk.between(0, 1).all()


@pytest.mark.parametrize("family", ["binomial", "gaussian"])
def test_learns_rare_region_effect_with_high_cardinality(spark, family):
    constants = ["'Y' AS notifications", "0 AS hour", "0 AS weekday"]
    common_df = spark.range(1200 * 40).selectExpr(
        "string(id div 40) AS store_region", "id % 4 = 0 AS outcome", *constants
    )
    rare_df = spark.range(30).selectExpr(
        "'rare' AS store_region", "true AS outcome", *constants
    )
    test_df = create_small_df(
        spark, [("7",), ("rare",), ("unseen",)], "store_region string"
    ).selectExpr("*", *constants)
    scored_df = fit_and_predict(
        common_df.union(rare_df), col("outcome").cast("double"), family, test_df
    )
    predictions = dict(collect_tuples(scored_df, "store_region", "prediction"))
    assert predictions.pop("rare") > 0.6
    assert predictions == pytest.approx({"7": 0.25, "unseen": 0.25}, abs=0.02)


def test_delivery_time_model_beats_training_median_baseline(spark, sample_archive):
    scored = models.delivery_time_predictions(spark, sample_archive).toPandas()
    ((median,),) = collect_tuples(
        run_sql(sample_archive, facts_sql.MEDIAN_TRAINING_HOURS)
    )
    mae = (scored.actual_hours - scored.predicted_hours).abs().mean()
    assert mae <= 0.9 * (scored.actual_hours - median).abs().mean()


def test_forecast_beats_regional_mean_baseline(spark, sample_archive):
    scored = models.daily_orders_forecast(spark, sample_archive).toPandas()
    baseline = scored.store_region.map(
        dict(
            collect_tuples(
                run_sql(sample_archive, facts_sql.MEAN_DAILY_TRAINING_ORDERS)
            )
        )
    )
    assert (scored.actual_orders - scored.forecast_orders).abs().mean() < (
        scored.actual_orders - baseline
    ).abs().mean()


def test_five_segments_explain_over_half_of_the_variance(spark, sample_archive):
    customers = models.customer_segments(spark, sample_archive).toPandas()
    features = customers[["recency_days", "cancel_share"]].assign(
        size=np.log(customers.order_count)
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(customers.segment).transform("mean")
    assert set(customers.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.5 * (scaled**2).to_numpy().sum()


@pytest.mark.parametrize(
    "habits",
    [
        [(1, 2, 3, 0.0), (2, 2, 3, 0.0)],
        [(1, 2, 3, 0.0), (2, 2, 3, 0.0), (3, 2, 9, 0.0)],
    ],
)
def test_identical_features_get_same_segment_with_few_customers(spark, habits):
    df = create_small_df(
        spark,
        habits,
        "customer_id bigint, order_count bigint, recency_days int, cancel_share double",
    )
    segments = dict(
        collect_tuples(segment_customers(df).rows, "customer_id", "segment")
    )
    assert segments[1] == segments[2] != segments.get(3)


@pytest.mark.parametrize("predict", [predict_cancellations, predict_delivery_hours])
def test_holdout_events_do_not_leak_into_predictions(spark, sample_archive, predict):
    archive = Archive(spark, sample_archive)
    resent = (
        archive.orders()
        .where("order_id % 2 = 0")
        .withColumn("order_timestamp", expr("TIMESTAMP '2026-06-15'"))
    )
    orders = archive.orders().union(resent)
    training_events = archive.events().join(
        orders.where("order_timestamp >= '2026-06-01'"), "order_id", "left_anti"
    )
    predictions = (
        collect_tuples(predict(orders, events).rows)
        for events in (archive.events(), training_events)
    )
    with_holdout, without_holdout = (
        sorted(row[-1] for row in rows) for rows in predictions
    )
    assert np.allclose(with_holdout, without_holdout)


def test_holdout_orders_do_not_leak_into_forecast(spark, sample_archive):
    orders = Archive(spark, sample_archive).orders()
    inputs = (orders, orders.where("order_timestamp < '2026-06-01'"))
    with_holdout, without_holdout = (
        sorted(collect_tuples(forecast_daily_orders(df).rows, "forecast_orders"))
        for df in inputs
    )
    assert np.allclose(with_holdout, without_holdout)
