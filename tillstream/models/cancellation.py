"""Cancellation risk prediction for newly placed orders."""

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from tillstream.models.holdout import (
    FIRST_SCORED_DAY,
    Evaluation,
    fit_and_predict,
    split_orders,
)
from tillstream.plans.status import CANCELED, with_status_flags
from tillstream.reports.archive import Archive
from tillstream.session import materialize


def predict_cancellations(
    orders: DataFrame, events: DataFrame, first_scored_day: date = FIRST_SCORED_DAY
) -> Evaluation:
    """Fit a logistic regression on the training orders and predict a `risk` for each holdout order."""
    training, holdout = (
        with_status_flags(split, events, CANCELED)
        for split in split_orders(orders, first_scored_day)
    )
    label = col("canceled").cast("double")
    scored = fit_and_predict(training, label, "binomial", holdout)
    predictions = materialize(
        scored.selectExpr(
            "order_id", "order_timestamp", "canceled", "prediction AS risk"
        )
    )

    labelled = predictions.withColumn("label", label)
    metrics = (
        labelled.agg(
            avg("risk").alias("mean_risk"), avg("label").alias("share_canceled")
        )
        .first()
        .asDict()
    )
    if metrics["share_canceled"]:
        metrics["area_under_roc"] = BinaryClassificationEvaluator(
            rawPredictionCol="risk"
        ).evaluate(labelled)
    return Evaluation(predictions, metrics)


def cancellation_risk(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return archived orders from June onward with their predicted risk and actual cancellation outcome."""
    archive = Archive(spark, archive_dir)
    return predict_cancellations(archive.orders(), archive.events()).reported(
        "Cancellation risk"
    )
