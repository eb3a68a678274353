"""K-means clustering of zones by hourly demand profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    lit,
    transform,
    when,
)

from tallyhouse.operators.aggregates import count_by
from tallyhouse.operators.topk import validate_k
from tallyhouse.session import durable

HOURS = range(24)
# Run k-means to convergence. Restart with a new seed if it hits the iteration limit or leaves a cluster empty.
MAX_ITERATIONS, MAX_STARTS = 10_000, 20


def build_zone_profiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return (zone_id, n_trips, peak_hour, profile) for known zones. `profile` holds each hour's share of trips."""
    valid_trips = trips.filter(col("pickup_ts").isNotNull())
    hourly_counts = count_by(
        valid_trips,
        col("pickup_zone").alias("zone_id"),
        F.hour("pickup_ts").alias("hour"),
    )
    counts_array = array(
        *[F.sum(when(col("hour") == hour, col("n")).otherwise(0)) for hour in HOURS]
    )
    matched = hourly_counts.join(zones, "zone_id", "left_semi")
    zone_counts = matched.groupBy("zone_id").agg(
        F.sum("n").alias("n_trips"), counts_array.alias("counts")
    )
    return zone_counts.select(
        "zone_id",
        "n_trips",
        (array_position("counts", array_max("counts")) - 1)
        .cast("int")
        .alias("peak_hour"),
        transform("counts", lambda n: n / col("n_trips")).alias("profile"),
    )


def taxi_zone_clusters(trips: DataFrame, zones: DataFrame, k: int = 4) -> DataFrame:
    """Return (zone_id, n_trips, peak_hour, cluster) with k non-empty clusters, capped at the distinct profile count."""
    k = validate_k(k)
    profiles = durable(build_zone_profiles(trips, zones).orderBy("zone_id"))
    k = min(k, profiles.select("profile").distinct().count())
    if k <= 1:
        return profiles.drop("profile").withColumn("cluster", lit(0))
    features = profiles.withColumn("profile", array_to_vector(col("profile")))
    k_means = KMeans(
        featuresCol="profile",
        predictionCol="cluster",
        k=k,
        initSteps=k,
        maxIter=MAX_ITERATIONS,
        tol=1e-12,
    )
    for seed in range(MAX_STARTS):
        model = k_means.setSeed(seed).fit(features)
        if model.summary.numIter < MAX_ITERATIONS and all(model.summary.clusterSizes):
            return model.transform(features).drop("profile")
    raise RuntimeError(
        f"k-means found no stable grouping into {k} clusters in {MAX_STARTS} starts"
    )
