"""Stream Parquet directories, for live feeds and for backtests over historical data."""

import math

from pyspark.sql import DataFrame, SparkSession

from sshsift.schemas import TABLE_SCHEMAS
from sshsift.sources.filesystem import to_literal_glob, read_exact_paths
from sshsift.sources.scratch import scratch_folder
from sshsift.sources.tables import read_table, table_path

_ROWS_PER_FILE = 50_000


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in `input_dir`, using the given table's schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(to_literal_glob(spark, input_dir))


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, batches: int = 3
) -> DataFrame:
    """Replay a stored table unchanged as a stream of roughly `batches` micro-batches."""
    df = read_table(spark, data_dir, table_name)
    input_dir = table_path(data_dir, table_name)
    file_count = len(df.inputFiles())
    if file_count < 2 * batches:
        # Micro-batches consist of whole files, so rewrite the table into more files.
        input_dir = scratch_folder(spark, f"{table_name}-feed")
        rows_per_file = min(math.ceil(df.count() / batches), _ROWS_PER_FILE)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(input_dir)
        file_count = len(
            read_exact_paths(spark, input_dir, schema=df.schema).inputFiles()
        )
    files_per_batch = math.ceil(file_count / batches) if file_count > batches + 1 else 1
    return read_parquet_stream(spark, input_dir, table_name, files_per_batch)
