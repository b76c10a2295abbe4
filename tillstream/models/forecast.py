"""Daily order forecasts by region for the coming weeks."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    explode,
    expm1,
    greatest,
    lag,
    lit,
    log1p,
    median,
    sequence,
    weekday,
)

from tillstream.models.holdout import FIRST_SCORED_DAY, Evaluation
from tillstream.operators.series import fill_missing_dates
from tillstream.plans.orders import daily_order_counts
from tillstream.reports.archive import Archive
from tillstream.session import materialize

FIRST_TRAINING_DAY = date(2026, 1, 1)
HORIZON_DAYS = 28


def forecast_daily_orders(
    orders: DataFrame,
    first_training_day: date = FIRST_TRAINING_DAY,
    first_forecast_day: date = FIRST_SCORED_DAY,
    horizon_days: int = HORIZON_DAYS,
) -> Evaluation:
    """Forecast total orders from trend and weekly seasonality, then allocate them to regions by historical share.

    The forecast is top-down because most regions are too small and noisy to model individually.
    """
    day = col("order_date")
    last_training_day = first_forecast_day - timedelta(days=1)
    counts = materialize(daily_order_counts(orders.filter("store_region IS NOT NULL")))
    history = counts.filter(day.between(first_training_day, last_training_day))
    daily_totals = fill_missing_dates(
        history.drop("store_region"),
        [],
        "order_date",
        _date_range(first_training_day, last_training_day),
    )
    training_weeks = (first_forecast_day - first_training_day).days // 7
    weekday_trends = _fit_weekday_trends(
        daily_totals, first_forecast_day, lag_weeks=max(training_weeks // 2, 1)
    )

    total_orders = history.agg(F.sum("total_daily_orders")).scalar()
    horizon = _date_range(
        first_forecast_day, last_training_day + timedelta(days=horizon_days)
    )
    total_forecast = expm1(
        col("level") + col("growth") * datediff(day, lit(first_forecast_day))
    )
    forecasts = materialize(
        history.groupBy("store_region")
        .agg(F.sum("total_daily_orders").alias("orders"))
        .select(
            "store_region",
            (col("orders") / total_orders).alias("share"),
            explode(horizon).alias("order_date"),
        )
        .join(weekday_trends, weekday(day) == col("weekday"))
        .join(counts, ["store_region", "order_date"], "left")
        .select(
            "store_region",
            "order_date",
            coalesce("total_daily_orders", lit(0)).alias("actual_orders"),
            (col("share") * greatest(total_forecast, lit(0.0))).alias(
                "forecast_orders"
            ),
        )
    )
    mae = avg(F.abs(col("forecast_orders") - col("actual_orders"))).alias(
        "mean_absolute_error"
    )
    return Evaluation(forecasts, forecasts.agg(mae).first().asDict())


def daily_orders_forecast(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return forecast and actual orders for the first four weeks of June, trained on the preceding months."""
    return forecast_daily_orders(Archive(spark, archive_dir).orders()).reported(
        "Daily orders forecast"
    )


def _date_range(start: date, end: date) -> Column:
    return sequence(lit(start), lit(end))


def _fit_weekday_trends(
    daily_totals: DataFrame, origin: date, lag_weeks: int
) -> DataFrame:
    """Estimate the log `level` at `origin` for each `weekday`, and a daily log `growth` common to all weekdays.

    Both are medians, which makes them robust to outliers such as promotion days.
    """
    series = daily_totals.select(
        weekday("order_date").alias("weekday"),
        datediff("order_date", lit(origin)).alias("offset"),
        log1p("total_daily_orders").alias("size"),
    )
    lagged = lag("size", lag_weeks).over(
        Window.partitionBy("weekday").orderBy("offset")
    )
    slopes = series.select(((col("size") - lagged) / (7 * lag_weeks)).alias("slope"))
    growth = coalesce(slopes.agg(median("slope")).scalar(), lit(0.0))
    level = median(col("size") - col("growth") * col("offset"))
    return (
        series.withColumn("growth", growth)
        .groupBy("weekday", "growth")
        .agg(level.alias("level"))
    )
