"""Spark session setup for the command-line entry points."""

from pyspark.sql import SparkSession

# These settings do not affect results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Log rows compress very well, so even a small shuffle partition is expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A fleet produces many small log files, so pack more of them into each task.
    "spark.sql.files.openCostInBytes": "512k",
    # Aggregations after a window function can reuse its sort order instead of a hash table.
    "spark.sql.execution.replaceHashWithSortAgg": "true",
    # Iterative jobs and streaming micro-batches reuse the same generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Unlike the default INT96, this type has the statistics needed for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with the recommended settings; spark-submit sets master and resources."""
    return SparkSession.builder.appName("sshsift").config(map=SESSION_SETTINGS)


def configure_for_cluster_size(spark: SparkSession) -> SparkSession:
    """Apply the settings that depend on the number of cores."""
    # Cap file listing tasks: Spark starts one per directory (up to 10,000), and a fleet has many.
    parallelism = 4 * spark.sparkContext.defaultParallelism
    spark.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    )
    return spark


def get_session() -> SparkSession:
    """Return the active session unchanged, or create one with the recommended settings."""
    return SparkSession.getActiveSession() or configure_for_cluster_size(
        session_builder().getOrCreate()
    )
