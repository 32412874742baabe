"""Read log files as a table of numbered lines: (source_file, line_number, raw).

Text is decoded as UTF-8, with invalid bytes replaced by U+FFFD. Lines end in LF, CRLF or a lone CR.
"""

from codecs import BOM_UTF8
from collections.abc import Callable, Collection, Mapping
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    split,
    substr,
    substring,
    try_element_at,
    when,
)

from sshsift.operators.joins import skew_join
from sshsift.schemas import POSITION_COLUMNS
from sshsift.sources import spool
from sshsift.sources.files import FileScan, many_small_files, scan_files
from sshsift.sources.scratch import materialize

_SPLIT_KEYS = ("file_uri", "split_start")
# Files larger than this are worth splitting across tasks.
_LARGE_FILE_BYTES = 4 << 20


def read_log_lines(
    spark: SparkSession,
    path: str,
    per_line: Callable[[DataFrame], DataFrame] = lambda df: df,
    keep: Column | None = None,
) -> DataFrame:
    """Read lines from a file, directory tree or glob. `source_file` is relative to the directory.

    `per_line` may add or modify columns in the same pass, but must preserve all rows and their
    order. Its output is filtered by the `keep` predicate.

    Small logs are read whole, which yields line numbers directly and is much cheaper than
    initializing a line reader per file.

    Large and compressed files are read in splits. Scan IDs are consecutive within a split, so a
    running total over each file's splits converts them to line numbers without sending a whole file
    through one task. The scan is materialized first, because a rescan could be split differently.
    """
    scan, with_log_names, is_segment = _scan_logs(spark, path)
    max_split_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    is_large = col("file_size") > min(_LARGE_FILE_BYTES, max_split_bytes)
    needs_splits = is_large | scan.is_compressed() | is_segment
    keep = lit(True) if keep is None else keep

    def with_source_file(files: DataFrame) -> DataFrame:
        return with_log_names(files.withColumn("source_file", scan.name_of_file()))

    with many_small_files(spark):
        small_files = with_source_file(scan.rows.filter(~needs_splits))
        lines = _explode_lines(
            small_files.select("source_file", _strip_bom("content").alias("file_bytes"))
        )
        split_files = (
            scan.rows.filter(needs_splits).select(scan.name_of_file()).collect()
        )
        if not split_files:
            return materialize(per_line(lines).filter(keep), "scanned-lines")
        split_lines = replace(scan, file_format="text").rows_of(
            [name for (name,) in split_files]
        )
        lines = lines.unionByName(_with_scan_ids(split_lines), allowMissingColumns=True)
        is_numbered = col("file_uri").isNull()
        # Splits can't be filtered yet: dropping a line would change the numbering of later ones.
        scanned_lines = materialize(
            per_line(lines).filter(keep | ~is_numbered), "scanned-lines"
        )
    numbered_lines = _number_splits(
        scanned_lines.filter(~is_numbered), with_source_file
    ).filter(keep)
    return (
        scanned_lines.filter(is_numbered).unionByName(numbered_lines).drop(*_SPLIT_KEYS)
    )


class WholeLogFiles:
    """Reads the same files as `read_log_lines`, with one row per file (up to 2 GB each).

    Contents are keyed by `file_name`, the path relative to the input directory.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._scan, self._with_log_names, _ = _scan_logs(spark, path)

    def measured(self, metrics: Mapping[str, Column]) -> DataFrame:
        """Return each file's `file_name`, `source_file` and `metrics` computed from `file_bytes`.

        File contents are never shuffled.
        """
        columns = [
            "file_name",
            *(metric.alias(name) for name, metric in metrics.items()),
        ]
        with many_small_files(self._spark):
            files = materialize(
                self._named(self._scan.rows).select(*columns), "measured-logs"
            )
        # Spark returns no row for an empty file, so add those back.
        if files.count() < len(self._scan.names):
            names = pa.table({"file_name": pa.array(self._scan.names, pa.string())})
            empty_files = self._spark.createDataFrame(names).join(
                files, "file_name", "left_anti"
            )
            files = files.union(
                empty_files.withColumn("file_bytes", lit(b"")).select(*columns)
            )
        log_files = self._with_log_names(
            files.withColumn("source_file", col("file_name"))
        )
        return log_files.drop("segment")

    def contents(self, file_names: Collection[str]) -> DataFrame:
        """Read only the given files as (file_name, file_bytes). Empty files are omitted."""
        return self._named(self._scan.rows_of(file_names))

    def _named(self, df: DataFrame) -> DataFrame:
        return df.select(self._scan.name_of_file(), "content").toDF(
            "file_name", "file_bytes"
        )


def split_uploads(
    uploads: DataFrame, large_bytes: int = _LARGE_FILE_BYTES
) -> DataFrame:
    """Split the file contents in the `file_bytes` column into numbered lines.

    Lines from large files are repartitioned so that no single task has to parse them all.
    """
    is_large = octet_length("file_bytes") > large_bytes
    large_file_lines = _explode_lines(uploads.filter(is_large)).repartition(
        *POSITION_COLUMNS
    )
    return _explode_lines(uploads.filter(~is_large)).unionByName(large_file_lines)


def _explode_lines(uploads: DataFrame) -> DataFrame:
    text = make_valid_utf8(col("file_bytes").cast("string"))
    normalized = F.replace(
        F.replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n")
    )
    line_arrays = uploads.select("source_file", split(normalized, "\n").alias("pieces"))
    # A trailing newline does not start a new line.
    line_count = size("pieces") - (try_element_at("pieces", lit(-1)) == "").cast("int")
    return line_arrays.select(
        "source_file",
        posexplode(F.slice("pieces", 1, line_count)).alias("index", "raw"),
    ).select("source_file", (col("index").cast("long") + 1).alias("line_number"), "raw")


def _strip_bom(column: str) -> Column:
    """Strip a leading byte order mark from a binary column, as Spark's line reader does."""
    has_bom = substring(column, 1, len(BOM_UTF8)) == lit(BOM_UTF8)
    return when(has_bom, substr(column, lit(len(BOM_UTF8) + 1))).otherwise(col(column))


def _with_scan_ids(text_df: DataFrame) -> DataFrame:
    """Assign each line a provisional `line_number` that still needs a per-split offset."""
    return text_df.select(
        *_SPLIT_KEYS,
        monotonically_increasing_id().alias("line_number"),
        make_valid_utf8("value").alias("raw"),
    )


def _number_splits(
    df: DataFrame, with_source_file: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    splits = with_source_file(
        df.groupBy(*_SPLIT_KEYS).agg(
            F.max("line_number").alias("last_id"), count("*").alias("lines")
        )
    )
    file_window = Window.partitionBy("source_file").orderBy("segment", "split_start")
    offset = F.sum("lines").over(file_window) - col("last_id")
    offsets = materialize(
        splits.select(*_SPLIT_KEYS, "source_file", offset.alias("shift")), "line-shifts"
    )
    return (
        skew_join(df.drop("source_file"), offsets, _SPLIT_KEYS)
        .withColumn("line_number", col("line_number") + col("shift"))
        .drop("shift")
    )


def _scan_logs(
    spark: SparkSession, path: str
) -> tuple[FileScan, Callable[[DataFrame], DataFrame], Column]:
    """Scan the log files at `path`, which may be a spool.

    Returns the scan, a transform that maps file paths to each log's `source_file` and `segment`,
    and a predicate for whether a file is part of a multi-segment log.
    """
    if spool.is_spool(spark, path):
        scan = scan_files(spark, f"{path}/{spool.LOGS}", "binaryFile")
        is_segment = spool.is_multi_segment_log(scan.name_of_file(), scan.names)
        return scan, lambda files: spool.with_spooled_names(files, path), is_segment
    scan = scan_files(spark, path, "binaryFile")
    return scan, lambda files: files.withColumn("segment", lit(0)), lit(False)
