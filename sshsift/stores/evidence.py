"""Full copies of the log files cited by cases, preserved so they survive log rotation."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    decode,
    lit,
    octet_length,
    raise_error,
    regexp_count,
    regexp_extract,
    sha2,
    substr,
    substring,
    when,
)

from sshsift.sources.commits import CommitLog
from sshsift.sources.files import many_small_files
from sshsift.sources.filesystem import read_exact_paths, to_absolute_path
from sshsift.sources.log_files import WholeLogFiles
from sshsift.sources.scratch import materialize, scratch_scope
from sshsift.sources.writing import write_logs

_MANIFEST_SCHEMA = """
    source_file string, total_lines bigint, size_bytes bigint, sha256 string, cases bigint,
    preserved boolean, copy_path string
"""
_VERSION_KEY = ["source_file", "sha256"]


class EvidenceStore:
    """Byte-for-byte copies of log files, with a per-run manifest of all scanned files.

    The store is append-only. A file that has changed since it was preserved gets another copy.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = to_absolute_path(spark, path)
        self._manifests = CommitLog(spark, f"{path}/manifests", _MANIFEST_SCHEMA)

    def preserve(self, logs_path: str, citations: DataFrame) -> DataFrame:
        """Copy the logs cited by the (alert_key, source_file) rows and return the new manifest.

        Each file is read once, or twice if it needs copying. If a file is unreadable or changes
        between reads, the run fails with an error naming it before any manifest is written.
        """
        logs = WholeLogFiles(self._spark, logs_path)
        line_count = regexp_count(
            decode("file_bytes", "ISO-8859-1"), lit(r"\r\n?|\n|[^\r\n]\z")
        )
        file_stats = {
            "total_lines": line_count.cast("long"),
            "size_bytes": octet_length("file_bytes").cast("long"),
            "sha256": sha2("file_bytes", 256),
        }
        case_counts = citations.groupBy("source_file").agg(
            count_distinct("alert_key").alias("cases")
        )
        existing_copies = (
            self._manifests.read()
            .select(*_VERSION_KEY, "copy_path")
            .dropna()
            .distinct()
        )
        commit_id = self._manifests.next_commit_id()
        with scratch_scope(self._spark), many_small_files(self._spark):
            entries = (
                logs.measured(file_stats)
                .join(case_counts, "source_file", "left")
                .join(existing_copies, _VERSION_KEY, "left")
                .withColumn("preserved", col("cases").isNotNull())
                .fillna({"cases": 0})
            )
            entries = materialize(entries, "manifest-entries")
            # Safe to collect: the driver already holds these file names to plan the directory scan.
            files_to_copy = (
                entries.filter("preserved AND copy_path IS NULL")
                .select("file_name")
                .collect()
            )
            cited_logs = materialize(
                logs.contents([name for (name,) in files_to_copy]), "cited-logs"
            )
            copy_error = raise_error(
                concat(lit("no true copy could be made of "), "source_file")
            )
            copy_path = coalesce(
                "copy_path", "new_path", when(col("preserved"), copy_error)
            )
            manifest = (
                entries.withColumn("log", sha2("file_name", 256))
                .join(self._copy(cited_logs), ["log", "sha256"], "left")
                .withColumn("copy_path", copy_path)
            )
            self._manifests.commit(
                manifest.select(*self._manifests.schema.names), commit_id
            )
        return self._manifests.read([commit_id]).drop("commit_id")

    def _copy(self, logs: DataFrame) -> DataFrame:
        """Write each log to a file, then read the files back and return (log, sha256, new_path)."""
        output_dir = f"{self._path}/files/{uuid.uuid4().hex}"
        logs = logs.withColumn("log", sha2("file_name", 256))
        last_byte = substring("file_bytes", -1, 1)
        body = substr("file_bytes", lit(1), octet_length("file_bytes") - 1)
        separators = [sep for (sep,) in logs.select(last_byte).distinct().collect()]
        # The writer appends a separator to every row, so use each file's last byte as its separator.
        for sep in filter(None, separators or [b"\n"]):
            write_logs(
                logs.filter(last_byte == lit(sep)).select("log", body), output_dir, sep
            )
        copied_files = read_exact_paths(
            self._spark, output_dir, form="binaryFile", recursiveFileLookup=True
        )
        return copied_files.select(
            regexp_extract("path", r"log=(\w+)(?:/part-[^/]*)?\z", 1).alias("log"),
            sha2("content", 256).alias("sha256"),
            col("path").alias("new_path"),
        )
