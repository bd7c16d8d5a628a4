"""Restaurant segmentation by order volume, price level and rating."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.aggregates import safe_divide
from orderstar.sources.scratch import materialize
from orderstar.star.model import Star

# A standard deviation up to this value is floating-point noise, so the feature counts as constant.
MIN_SPREAD = 1e-9


def restaurant_segments(
    star: Star, num_segments: int = 5, min_orders: int = 5, seed: int = 0
) -> DataFrame:
    """Return order count, mean price, mean rating and 0-based k-means `segment` per restaurant id.

    Uses only orders with a positive price and a rating, and restaurants with at least `min_orders`
    of them. Order count is log-transformed, and all three features are standardised to weight them
    equally.
    """
    orders = star.facts.filter(
        "restaurant_id IS NOT NULL AND price_inr > 0 AND rating IS NOT NULL"
    )
    profiles = orders.groupBy("restaurant_id").agg(
        F.count("*").alias("total_orders"),
        safe_divide(F.sum("price_inr"), F.count("*")).alias("avg_price"),
        safe_divide(F.sum("rating"), F.count("*")).alias("avg_rating"),
    )
    profiles = materialize(profiles.filter(F.col("total_orders") >= min_orders))

    features = (F.col("avg_price"), F.col("avg_rating"), F.ln("total_orders"))
    feature_stats = profiles.agg(
        *(F.array(F.avg(x), F.stddev_pop(x)) for x in features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, feature_stats)
        if stddev and stddev > MIN_SPREAD
    ]
    if not scaled_features:
        return profiles.withColumn("segment", F.lit(0))

    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.02, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
