"""Shared model utilities: a time-based holdout split, regression on order features, and the evaluation result type."""

import logging
import math
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    exp,
    expr,
    hour,
    lit,
    weekday,
)

from tillstream.operators.skew import salted_join
from tillstream.session import materialize, create_small_df

log = logging.getLogger(__name__)

FIRST_SCORED_DAY = date(2026, 6, 1)

# The features available when an order is placed, all treated as categorical.
FEATURES = ["store_region", "notifications", "hour", "weekday"]

# L2 regularization strength, expressed as a pseudo-count of orders. It matters only for rare categories.
_PRIOR_ORDERS = 3.0


@dataclass(frozen=True)
class Evaluation:
    """A model's predictions (`rows`) and its evaluation metrics by name (`quality`)."""

    rows: DataFrame
    quality: dict[str, float | None]

    def reported(self, model_name: str) -> DataFrame:
        """Log the metrics under `model_name` and return the predictions."""
        log.info("%s: %s", model_name, self.quality)
        return self.rows


def split_orders(
    orders: DataFrame, first_scored_day: date
) -> tuple[DataFrame, DataFrame]:
    """Split orders into training and holdout sets, both with `FEATURES`.

    An earlier order that was resent in the holdout period is excluded from training to prevent leakage,
    since its events also belong to a holdout order.
    """
    timestamp = col("order_timestamp")
    featurized = orders.withColumns(
        {"hour": hour(timestamp), "weekday": weekday(timestamp)}
    )
    holdout = featurized.filter(timestamp >= lit(first_scored_day))
    training = featurized.filter(timestamp < lit(first_scored_day))
    return (
        salted_join(training, holdout.select("order_id"), ["order_id"], "left_anti"),
        holdout,
    )


def fit_and_predict(
    training: DataFrame, label: Column, family: str, holdout: DataFrame
) -> DataFrame:
    """Fit a `binomial` or `gaussian` regression of `label` on `FEATURES`, and add its `prediction` to `holdout`.

    Each category seen in training gets its own coefficient, and unseen categories are treated as average.
    Orders with identical features are aggregated into one weighted row, so they are scanned once and the size
    of the table used for fitting does not depend on their number. With no training data, the prediction is 0.
    """
    grouped = training.groupBy(*FEATURES).agg(
        avg(label).alias("label"), count(label).alias("weight")
    )
    grouped = materialize(_with_categories(grouped.filter("weight > 0")))
    num_groups, num_orders, min_label, max_label = grouped.agg(
        count("*"), F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return holdout.withColumn("prediction", lit(min_label or 0.0))

    encoder = CountVectorizer(
        inputCol="categories",
        outputCol="features",
        vocabSize=num_groups * len(FEATURES),
    )
    params = {"weightCol": "weight", "standardization": False, "tol": 1e-5}
    penalty = _PRIOR_ORDERS / num_orders
    if family == "gaussian":
        # Spark divides this estimator's penalty by the labels' standard deviation.
        label_sum, sum_squares = grouped.selectExpr(
            "sum(weight * label)", "sum(weight * label * label)"
        ).first()
        label_stddev = math.sqrt(
            max(sum_squares / num_orders - (label_sum / num_orders) ** 2, 0)
        )
        estimator = LinearRegression(regParam=penalty * label_stddev, **params)
        prediction = col("margin")
    else:
        estimator = LogisticRegression(regParam=penalty, **params)
        prediction = 1 / (1 + exp(-col("margin")))
        outcomes = (
            "stack(2, 1D, weight * label, 0D, weight * (1 - label)) AS (label, weight)"
        )
        grouped = grouped.selectExpr("categories", outcomes)
    encoder_model, model = Pipeline(stages=[encoder, estimator]).fit(grouped).stages
    coefficients = zip(encoder_model.vocabulary, model.coefficients.toArray().tolist())
    return _with_margin(holdout, model.intercept, coefficients).withColumn(
        "prediction", prediction
    )


def _with_margin(
    df: DataFrame, intercept: float, coefficients: Iterable[tuple[str, float]]
) -> DataFrame:
    """Add `margin`, the intercept plus the coefficients of each row's categories, using joins.

    A fitted model would be serialized to the tasks along with its session, and Spark cannot serialize a session
    that has observed a query.
    """
    coefficients_df = create_small_df(
        df.sparkSession, coefficients, "category string, effect double"
    )
    df = _with_categories(df).withColumn("margin", lit(intercept))
    for index in range(len(FEATURES)):
        joined = df.withColumn("category", col("categories")[index]).join(
            coefficients_df, "category", "left"
        )
        df = joined.withColumn("margin", expr("margin + coalesce(effect, 0)")).drop(
            "category", "effect"
        )
    return df


def _with_categories(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "categories", array(*(concat_ws("=", lit(name), name) for name in FEATURES))
    )
