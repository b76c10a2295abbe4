"""Delivery time prediction, in hours, for newly placed orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expm1, greatest, lit, log1p

from tillstream.models.holdout import (
    FIRST_SCORED_DAY,
    Evaluation,
    fit_and_predict,
    split_orders,
)
from tillstream.plans.status import with_delivery_hours
from tillstream.reports.archive import Archive
from tillstream.session import materialize


def predict_delivery_hours(
    orders: DataFrame, events: DataFrame, first_scored_day: date = FIRST_SCORED_DAY
) -> Evaluation:
    """Fit a linear regression on the training orders' log hours and add `predicted_hours` to each holdout order.

    The log scale makes effects multiplicative and limits the influence of outliers, so predictions are near the median.
    """
    training, holdout = (
        with_delivery_hours(split, events)
        for split in split_orders(orders, first_scored_day)
    )
    scored = fit_and_predict(training, log1p("delivery_hours"), "gaussian", holdout)
    predicted = greatest(expm1("prediction"), lit(0.0))
    actual = col("delivery_hours").alias("actual_hours")
    predictions = materialize(
        scored.select(
            "order_id", "order_timestamp", actual, predicted.alias("predicted_hours")
        )
    )
    error = col("predicted_hours") - col("actual_hours")
    metrics = predictions.agg(
        avg(F.abs(error)).alias("mean_absolute_error"), avg(error).alias("mean_error")
    )
    return Evaluation(predictions, metrics.first().asDict())


def delivery_time_predictions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return archived orders from June onward with their predicted and actual delivery hours."""
    archive = Archive(spark, archive_dir)
    return predict_delivery_hours(archive.orders(), archive.events()).reported(
        "Delivery time"
    )
