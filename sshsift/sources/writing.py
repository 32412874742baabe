"""Write a large number of logs, one file per log.

On a mounted file system, Spark's writer creates a directory per file and, without Hadoop's native
library, spawns a `chmod` process for both. That overhead far exceeds the cost of writing a log, so
tasks write those files directly. Other file systems use Spark's writer.
"""

import os
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit

from sshsift.sources.filesystem import NO_CHECKSUM_OPTIONS, resolve_hadoop_path


def write_logs(chunks: DataFrame, output_dir: str, line_sep: bytes = b"\n") -> None:
    """Write one file per log from (log, text or bytes) rows, appending `line_sep` to each row.

    `log` must be a plain name not yet used in `output_dir`. Its rows must be contiguous within one
    partition, in an order that is deterministic across task retries. The output is either a file
    named `log=<log>` or the only file in a directory of that name.
    """
    file_system, hadoop_path = resolve_hadoop_path(chunks.sparkSession, output_dir)
    chunks = chunks.toDF("log", "piece")
    if hadoop_path.toUri().getScheme() == "file":
        file_system.mkdirs(hadoop_path)
        terminated_chunk = concat(
            coalesce(col("piece").cast("binary"), lit(b"")), lit(line_sep)
        )
        _write_mounted(
            chunks.select("log", terminated_chunk.alias("piece")),
            hadoop_path.toUri().getPath(),
        )
        return
    writer = chunks.select("log", col("piece").cast("string")).write.mode("append")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.options(lineSep=line_sep.decode("latin-1"), encoding="ISO-8859-1")
    writer.options(**NO_CHECKSUM_OPTIONS).partitionBy("log").text(
        hadoop_path.toString()
    )


def _write_mounted(chunks: DataFrame, output_dir: str) -> None:
    # Nested functions are serialized with the task, so executors don't need this package installed.
    def iter_log_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["log"])
            run_ends = runs.run_ends.to_pylist()
            contents = batch["piece"].to_numpy(zero_copy_only=False)
            for log_name, start, end in zip(
                runs.values.to_pylist(), [0, *run_ends], run_ends
            ):
                yield log_name, b"".join(contents[start:end])

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for log_name, log_chunks in groupby(iter_log_chunks(batches), itemgetter(0)):
            # Task attempts write identical bytes. Omit O_TRUNC so none truncates another's output.
            descriptor = os.open(
                f"{output_dir}/log={log_name}", os.O_WRONLY | os.O_CREAT, 0o644
            )
            with open(descriptor, "wb") as file:
                file.writelines(content for _, content in log_chunks)
        yield from ()

    chunks.mapInArrow(write_partition, "log string").collect()
