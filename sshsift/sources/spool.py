"""Export logs stored in tables to a new directory of plain text files, on any file system.

Files are written to `<spool_dir>/logs/log=<label>.<segment>`. The label is the hex-encoded
`source_file`, so readers can recover log names without a shuffle. Names too long to encode are
labelled by their SHA-256 digest and listed in a manifest next to the files. Raw names from the data
therefore never appear in a path, however long or unusual they are. Long logs are split into
segments written by separate tasks, which `sources.log_files` reads back as one log. Lines are
streamed to their file, so a segment is never held in memory.
"""

import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    regexp_extract,
    row_number,
    sha2,
    substr,
    substring,
    unhex,
    when,
    xxhash64,
)

from sshsift.functions.times import floor_div
from sshsift.sources.filesystem import exists, names_in, read_exact_paths
from sshsift.sources.writing import write_logs

SEGMENT_LINES = 500_000
LOGS = "logs"
_MANIFEST = "spool-manifest.parquet"
# A name of this many bytes still fits the 255-byte file name limit once hex-encoded.
_MAX_ENCODED_NAME_BYTES = 100
# Distinguishes encoded names from hex digests, which never start with this prefix.
_ENCODED_NAME_PREFIX = "x"
_LOG_PREFIX_PATTERN = r"^log=(\w+)\."
_FILE_NAME_PATTERN = rf"{_LOG_PREFIX_PATTERN}(\d+)(?:/|\z)"
# Labels share common prefixes, so sorting by their hash first is faster.
_FILE_ORDER = ("log_hash", "log")
_LINE_ORDER = ("line_number", "raw")
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def spool_lines(
    lines: DataFrame, spool_dir: str, segment_lines: int = SEGMENT_LINES
) -> None:
    """Write numbered lines as UTF-8 text files that round-trip to the same lines."""
    segments = _sort_for_write(lines, floor_div(col("line_number"), segment_lines))
    # Readers strip one leading BOM, so a first line that already starts with one needs a second.
    is_first = (
        row_number().over(Window.partitionBy(*_FILE_ORDER).orderBy(*_LINE_ORDER)) == 1
    )
    extra_bom = when(
        is_first & col("raw").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    _write_spool(
        segments.select("log", concat_ws("", extra_bom, "raw")), lines, spool_dir
    )


def spool_whole_logs(lines: DataFrame, spool_dir: str) -> None:
    """Write each log as a single file containing exactly its lines, each terminated by LF."""
    _write_spool(_sort_for_write(lines, lit(0)).select("log", "raw"), lines, spool_dir)


def spool_uploads(uploads: DataFrame, spool_dir: str) -> None:
    """Write each upload with non-empty `file_bytes` as a single file ending in LF."""
    content = col("file_bytes")
    size = octet_length("file_bytes")
    ends_with_newline = substring(content, -1, 1) == lit(b"\n")
    text = substr(content, lit(1), size - ends_with_newline.cast("int")).cast("string")
    text_df = uploads.filter(size > 0).withColumns({"line_number": lit(1), "raw": text})
    _write_spool(
        _sort_for_write(text_df, lit(0)).select("log", "raw"), uploads, spool_dir
    )


def is_spool(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory containing a spool and nothing else."""
    return exists(spark, f"{path}/{_MANIFEST}") and {*names_in(spark, path)} == {
        LOGS,
        _MANIFEST,
    }


def with_spooled_names(files: DataFrame, spool_dir: str) -> DataFrame:
    """Map `source_file` from a path under `<spool_dir>/logs` to its log name, and add `segment`."""
    manifest = read_exact_paths(
        files.sparkSession, f"{spool_dir}/{_MANIFEST}", schema="own_name string"
    )
    label, segment = (
        regexp_extract("source_file", _FILE_NAME_PATTERN, group) for group in (1, 2)
    )
    decoded_name = when(
        label.startswith(_ENCODED_NAME_PREFIX),
        unhex(substr(label, lit(2))).cast("string"),
    )
    return (
        files.withColumn("segment", segment.try_cast("long"))
        .join(manifest, label == sha2("own_name", 256), "left")
        .withColumn("source_file", coalesce("own_name", decoded_name, "source_file"))
        .drop("own_name")
    )


def is_multi_segment_log(path: Column, all_paths: Iterable[str]) -> Column:
    """Return whether a file's log has several segments, given all paths in `<spool_dir>/logs`."""
    matches = filter(None, map(re.compile(_LOG_PREFIX_PATTERN).match, all_paths))
    segment_counts = Counter(match[1] for match in matches)
    labels = [label for label, count in segment_counts.items() if count > 1]
    return (
        regexp_extract(path, _LOG_PREFIX_PATTERN, 1).isin(labels)
        if labels
        else lit(False)
    )


def _sort_for_write(lines: DataFrame, segment: Column) -> DataFrame:
    partitioned_df = lines.withColumn(
        "log", _log_partition_column(segment)
    ).repartition("log")
    hashed_df = partitioned_df.withColumn("log_hash", xxhash64("log"))
    return hashed_df.sortWithinPartitions(*_FILE_ORDER, *_LINE_ORDER)


def _log_partition_column(segment: Column) -> Column:
    encoded_name = concat(lit(_ENCODED_NAME_PREFIX), F.hex("source_file"))
    label = when(_has_long_name(), sha2("source_file", 256)).otherwise(encoded_name)
    return concat_ws(".", label, segment).alias("log")


def _has_long_name() -> Column:
    return octet_length("source_file") > _MAX_ENCODED_NAME_BYTES


def _write_spool(text_df: DataFrame, source_df: DataFrame, spool_dir: str) -> None:
    if exists(text_df.sparkSession, f"{spool_dir}/{LOGS}"):
        raise FileExistsError(f"{spool_dir} holds logs already")
    write_logs(text_df, f"{spool_dir}/{LOGS}")
    manifest = (
        source_df.filter(_has_long_name())
        .select(col("source_file").alias("own_name"))
        .distinct()
    )
    manifest.write.parquet(f"{spool_dir}/{_MANIFEST}")
