"""Customer segmentation by order frequency, recency and cancellation rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    lit,
    log,
    stddev_pop,
    to_date,
)

from tillstream.models.holdout import Evaluation
from tillstream.plans.status import CANCELED, with_status_flags
from tillstream.reports.archive import Archive
from tillstream.session import materialize

SEGMENTS = 5

# K-means finds only a local optimum, so it is run with this many seeds and the best result is kept.
_KMEANS_RESTARTS = 3


def build_customer_features(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each customer's `order_count`, `cancel_share` and `recency_days` as of the latest order overall."""
    customer_stats = materialize(
        with_status_flags(orders, events, CANCELED)
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            to_date(F.max("order_timestamp")).alias("last_order"),
            avg(col("canceled").cast("double")).alias("cancel_share"),
        )
    )
    recency = datediff(
        customer_stats.agg(F.max("last_order")).scalar(), "last_order"
    ).alias("recency_days")
    return customer_stats.select("customer_id", "order_count", recency, "cancel_share")


def segment_customers(
    customer_features: DataFrame, num_segments: int = SEGMENTS
) -> Evaluation:
    """Assign each customer a zero-based `segment` using k-means on standardized features.

    Customers with identical features are aggregated into one weighted point for training.
    """
    features = [log("order_count"), col("recency_days"), col("cancel_share")]
    num_customers, means, stddevs = customer_features.agg(
        count("*"), array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    scaled = [
        (feature - mean) / stddev
        for feature, mean, stddev in zip(features, means, stddevs)
        if stddev
    ]
    if not scaled:
        return Evaluation(
            customer_features.withColumn("segment", lit(0)),
            {"unexplained_variance": 0.0},
        )

    standardized = customer_features.withColumn("point", array(*scaled))
    points = materialize(standardized.groupBy("point").count()).withColumn(
        "features", array_to_vector("point")
    )
    kmeans = KMeans(
        k=num_segments, weightCol="count", predictionCol="segment", tol=1e-2
    )
    candidates = (kmeans.setSeed(seed).fit(points) for seed in range(_KMEANS_RESTARTS))
    model = min(candidates, key=lambda candidate: candidate.summary.trainingCost)

    segmented = model.transform(
        standardized.withColumn("features", array_to_vector("point"))
    ).drop("point", "features")
    return Evaluation(
        segmented,
        {
            "unexplained_variance": model.summary.trainingCost
            / (num_customers * len(scaled))
        },
    )


def customer_segments(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the features and segment of every customer with valid orders in the archive."""
    archive = Archive(spark, archive_dir)
    return segment_customers(
        build_customer_features(archive.orders(), archive.events())
    ).reported("Customer segments")
