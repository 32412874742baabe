"""Jobs for alert enrichment, triage and incident response."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sshsift.detection.matching import find_hits
from sshsift.operators.networks import with_network
from sshsift.sources.scratch import materialize, new_folder, scratch_scope
from sshsift.sources.tables import read_table, read_tables, write_table
from sshsift.triage import containment, context, listings, response


def alert_source_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the network zone (internal, VPN, cloud, scanner, etc.) of each alert's source IP."""
    events, ranges = read_tables(spark, data_dir, "auth_events", "network_ranges")
    hits = materialize(find_hits(events).select("alert_key", "source_ip"), "hits")
    enriched_hits = with_network(hits, ranges)
    return enriched_hits.select("alert_key", "source_ip", "cidr", "net_zone", "country")


def alert_asset_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritize alerts by the criticality and exposure of the affected hosts."""
    return context.prioritize_alerts_by_asset(
        *read_tables(spark, data_dir, "auth_events", "host_assets")
    )


def targeted_account_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify targeted privileged, shared, dormant and service accounts as of each alert."""
    events, history = read_tables(spark, data_dir, "auth_events", "account_history")
    return context.targeted_accounts(events, history)


def privileged_success_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count critical alerts per threshold to backtest a stricter rule for privileged accounts."""
    events, history = read_tables(spark, data_dir, "auth_events", "account_history")
    return context.count_success_alerts_by_threshold(events, history)


def alert_identity_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each critical alert with password reset, lockout and MFA events."""
    return context.identity_context(
        *read_tables(spark, data_dir, "auth_events", "identity_events")
    )


def successes_after_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether targeted accounts logged in within a day after a brute-force or spray alert."""
    return context.find_post_alert_logins(read_table(spark, data_dir, "auth_events"))


def reputation_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all logins for source IPs that were listed in a reputation feed at event time."""
    events, indicators = read_tables(
        spark, data_dir, "auth_events", "threat_indicators"
    )
    return listings.find_threat_listed_sources(events, indicators)


def approved_test_suppression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report how excluding approved tests affects alerts; write the excluded events for audit."""
    events, tickets = read_tables(spark, data_dir, "auth_events", "approved_tests")
    path = f"{output or new_folder(spark, 'approved-tests')}/covered_events"
    covered_events = write_table(listings.covered_events(events, tickets), path)
    return listings.evaluate_suppressions(events, covered_events).select(
        "alert_key", col("event_count").alias("count_before"), "count_after", "outcome"
    )


def alert_triage_queue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the triage queue with a provisional classification for each alert."""
    queue = response.build_triage_queue(
        *read_tables(spark, data_dir, "auth_events", "approved_tests")
    )
    return write_table(queue, f"{output or new_folder(spark, 'triage')}/queue")


def block_candidates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a block list that exempts the fleet's own IPs and only rate-limits shared IPs."""
    candidates = response.build_block_list(
        *read_tables(spark, data_dir, "auth_events", "network_ranges")
    )
    return write_table(
        candidates, f"{output or new_folder(spark, 'triage')}/block_list"
    )


def containment_plan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the accounts, keys, hosts and sources to contain after confirmed account takeovers.

    Overwrites any existing plan in `<output>/plan`. Defaults to a new `case[1]` directory.
    """
    tables = read_tables(
        spark, data_dir, "auth_events", "login_reviews", "network_ranges"
    )
    output = output or f"{new_folder(spark, 'containment')}/case[1]"
    with scratch_scope(spark):
        return write_table(containment.plan_containment(*tables), f"{output}/plan")
