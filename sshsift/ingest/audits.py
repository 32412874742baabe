"""Audits for log content that can mislead detection: IP variants, forged IPs and duplicate lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    lit,
    regexp_extract_all,
    size,
    struct,
    when,
)

from sshsift.functions.log_syntax import WORD
from sshsift.ingest.logins import extract_login_attempts
from sshsift.ingest.records import parse_syslog_records
from sshsift.operators.networks import with_canonical_address
from sshsift.operators.projection import compute_once
from sshsift.schemas import POSITION_COLUMNS

_CLIENT_PHRASE = rf" from ({WORD}) port \d++"


def count_address_variants(lines: DataFrame) -> DataFrame:
    """Count login attempts per raw address string, and add its canonical form and IP version."""
    variant_counts = (
        extract_login_attempts(lines)
        .groupBy("address_text")
        .agg(count("*").alias("attempts"))
    )
    is_ipv6 = col("source_ip").contains(":")
    return with_canonical_address(variant_counts, "address_text").select(
        "address_text",
        "source_ip",
        when(is_ipv6, 6).when(~is_ipv6, 4).alias("ip_version"),
        "attempts",
    )


def find_forged_addresses(lines: DataFrame) -> DataFrame:
    """Find login lines that contain more than one client address, a sign of log injection.

    The parser uses the first ` from <address> port <n>`, but sshd writes the last. A client can
    inject the first through its username to have its failures attributed to any address.
    """
    attempts = extract_login_attempts(lines.filter(col("raw").contains(" port ")))
    client_addresses = regexp_extract_all("raw", lit(_CLIENT_PHRASE), 1)
    return (
        compute_once(attempts, {"clients": client_addresses})
        .filter(size("clients") > 1)
        .select(
            *POSITION_COLUMNS,
            "hostname",
            col("address_text").alias("claimed_address"),
            element_at("clients", -1).alias("last_address"),
            size("clients").alias("phrases"),
        )
    )


def find_replayed_records(lines: DataFrame) -> DataFrame:
    """Find sshd records duplicated across files, with their copy count and first occurrence."""
    counts_per_file = lines.groupBy("raw", "source_file").agg(
        count("*").alias("copies"), F.min("line_number").alias("line_number")
    )
    duplicates = (
        counts_per_file.groupBy("raw")
        .agg(
            count("*").alias("file_count"),
            F.sum("copies").alias("copies"),
            F.min(struct(*POSITION_COLUMNS)).alias("first"),
        )
        .filter(col("raw").contains("sshd") & (col("file_count") > 1))
    )
    return parse_syslog_records(duplicates).select(
        "raw",
        "file_count",
        "copies",
        col("first.source_file").alias("first_file"),
        col("first.line_number").alias("first_line"),
    )
