"""K-means clustering of source IPs by behaviour, e.g. staff, automation, brute force, spraying."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_distinct, lit, log1p

from sshsift.functions.times import HOUR, time_bucket
from sshsift.operators.rollup import status_counts
from sshsift.sources.scratch import materialize

MEASURES = ("failures", "successes", "user_count", "host_count", "active_hours")
_POINTS_PER_TASK = 200_000


def build_source_profiles(events: DataFrame) -> DataFrame:
    """Aggregate the five `MEASURES` for each source IP."""
    return events.groupBy("source_ip").agg(
        *status_counts(),
        count_distinct("username").alias("user_count"),
        count_distinct("hostname").alias("host_count"),
        count_distinct(time_bucket(HOUR)).alias("active_hours"),
    )


def cluster_sources(
    events: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Return each source IP's profile and `cluster_id`, clustering on log-transformed measures.

    Most IPs share their profile with many others, so the model is fitted on distinct profiles
    weighted by frequency. Partitioning and sorting them by value makes the seeded initialization,
    and therefore the clusters, deterministic across runs.
    """
    profiles = materialize(build_source_profiles(events), "source-profiles")
    distinct_profiles = profiles.groupBy(*MEASURES).agg(count("*").alias("weight"))
    point_count = distinct_profiles.count()
    if point_count < 2:
        return profiles.withColumn("cluster_id", lit(0))

    features = array_to_vector(array(*(log1p(name) for name in MEASURES)))
    training_data = (
        distinct_profiles.repartition(
            math.ceil(point_count / _POINTS_PER_TASK), *MEASURES
        )
        .sortWithinPartitions(*MEASURES)
        .withColumn("features", features)
    )
    # Spark fails if initialization finds fewer than k centroids, so allow one step per centroid.
    k = min(num_clusters, point_count)
    k_means = KMeans(
        k=k,
        initSteps=k,
        seed=seed,
        maxIter=100,
        weightCol="weight",
        predictionCol="cluster_id",
    )
    return (
        k_means.fit(training_data)
        .transform(profiles.withColumn("features", features))
        .drop("features")
    )
