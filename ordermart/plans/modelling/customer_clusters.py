"""Cluster customers by order frequency, total spend and average discount."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.concurrency import run_concurrently
from ordermart.functions.measures import mean_discount, order_count, total_sales
from ordermart.model import CUSTOMER
from ordermart.plans.star import Star
from ordermart.sources.scratch import Scratch
from ordermart.sources.tables import Source
from ordermart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CLUSTERS = "customer_clusters"
CENTRES = "customer_cluster_centres"
CLUSTER_COUNT = 4

# Customer features. Log transforms stop a few very large accounts from dominating the clustering.
_FEATURE_EXPRS = {
    "log_orders": "ln(order_count)",
    "log_sales": "log1p(greatest(double(total_sales), 0))",
    "discount": "avg_discount",
}
# A standard deviation below this is rounding error, so the feature is treated as constant.
_EPSILON = 1e-12
# K-means can converge to a poor local optimum, so fit this many models and keep the lowest cost.
_NUM_RESTARTS = 4


def customer_value_clusters(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Segment customers with orders into four k-means clusters for account management.

    Writes the assignments to ``customer_clusters``, and each cluster's size and centroid to
    ``customer_cluster_centres``.
    """
    star = Star(spark, source)
    measures = order_count(), total_sales(), mean_discount().alias("avg_discount")
    customer_totals = star.totals_per_key(CUSTOMER.link, *measures)
    with Scratch(spark) as scratch, Warehouse(spark, target).update() as draft:
        matched_customers = customer_totals.join(
            star.tables[CUSTOMER.table], CUSTOMER.key, "left_semi"
        )
        draft.write(CLUSTERS, _assign_clusters(scratch.keep(matched_customers)))
        centroid_exprs = (
            F.expr(f"avg({expr}) AS {name}") for name, expr in _FEATURE_EXPRS.items()
        )
        cluster_summary = (
            draft[CLUSTERS]
            .groupBy("cluster_id")
            .agg(F.count("*").alias("customers"), *centroid_exprs)
        )
        draft.write(CENTRES, cluster_summary)
    for cluster in draft[CENTRES].collect():
        log.info("cluster %s", cluster.asDict())
    return draft[CLUSTERS]


def _assign_clusters(customers: DataFrame) -> DataFrame:
    if customers.isEmpty():
        return customers.withColumn("cluster_id", F.lit(0))
    features_df = customers.withColumn("features", _standardised_features(customers))

    def fit(seed: int) -> KMeansModel:
        params = {"k": CLUSTER_COUNT, "maxIter": 100, "tol": 0.005, "initSteps": 3}
        return KMeans(predictionCol="cluster_id", seed=seed, **params).fit(features_df)

    models = run_concurrently(
        features_df.sparkSession, *(partial(fit, seed) for seed in range(_NUM_RESTARTS))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def _standardised_features(customers: DataFrame) -> Column:
    """Return the features scaled to zero mean and unit variance. Constant features become 0."""
    features = [F.expr(expr) for expr in _FEATURE_EXPRS.values()]
    stats = customers.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    )
    scaled = (
        (feature - mean) / stddev if stddev > _EPSILON else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats.first(), strict=True)
    )
    return array_to_vector(F.array(*scaled))
