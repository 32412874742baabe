"""Parquet tables with declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sshsift.schemas import POSITION_COLUMNS, TABLE_SCHEMAS
from sshsift.sources.filesystem import read_exact_paths, overwrite_output


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_exact_paths(
        spark, table_path(data_dir, name), schema=TABLE_SCHEMAS[name]
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `log_lines` table, repartitioning if needed to parallelize parsing."""
    return repartition_if_underpartitioned(
        read_table(spark, data_dir, "log_lines"), *POSITION_COLUMNS
    )


def read_host_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the authentication and administration log lines."""
    return read_lines(spark, data_dir).unionByName(
        read_table(spark, data_dir, "admin_lines")
    )


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `log_files` table, repartitioning if needed to parallelize parsing."""
    return repartition_if_underpartitioned(
        read_table(spark, data_dir, "log_files"), "source_file"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the stored table."""
    overwrite_output(df, path)
    return read_exact_paths(df.sparkSession, path, schema=df.schema)


def repartition_if_underpartitioned(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition `df` by `unique_key` if it has too few partitions to use over half the cores.

    Parsing a line is much more expensive than shuffling it.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    has_enough_partitions = 2 * df.rdd.getNumPartitions() > num_cores
    return df if has_enough_partitions else df.repartition(num_cores, *unique_key)
