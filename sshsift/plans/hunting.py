"""Threat hunting jobs for activity that the three detection rules miss."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from sshsift.hunting import backtest, baselines, guessing, logins, wordlists
from sshsift.schemas import POSITION_COLUMNS
from sshsift.sources.tables import read_table, read_tables


def distributed_brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts attacked by many source IPs that each stay below the brute-force threshold."""
    return guessing.find_distributed_attacks(
        read_table(spark, data_dir, "auth_events")
    ).select(
        "username",
        "source_count",
        "host_count",
        "event_count",
        "first_seen",
        "last_seen",
    )


def subnet_brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attackers who rotate IPs within a subnet to stay below the per-IP threshold."""
    return guessing.find_subnet_attacks(read_table(spark, data_dir, "auth_events"))


def low_and_slow_guessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source IPs that guess passwords for days without triggering the brute-force rule."""
    return guessing.find_slow_attacks(read_table(spark, data_dir, "auth_events"))


def attack_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all brute-force episodes per source IP; the detection rule reports only the peak."""
    return guessing.find_brute_force_episodes(
        read_table(spark, data_dir, "auth_events")
    )


def host_class_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect brute force per host: stricter on internet-facing hosts, looser on jump hosts."""
    events, hosts = read_tables(spark, data_dir, "auth_events", "host_assets")
    return guessing.find_brute_force_per_host(events, hosts)


def account_enumeration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source IPs that probe many nonexistent accounts, and the valid accounts they target."""
    return guessing.find_account_enumerators(read_table(spark, data_dir, "auth_events"))


def success_from_other_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins from one source IP shortly after repeated failures from others."""
    return logins.find_successes_after_other_source_failures(
        read_table(spark, data_dir, "auth_events")
    )


def new_source_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each established account's first logins from previously unseen source IPs."""
    events = read_table(spark, data_dir, "auth_events")
    return logins.find_first_logins_from_new_sources(events).drop(*POSITION_COLUMNS)


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive logins to an account from locations too far apart for the elapsed time."""
    events, ranges = read_tables(spark, data_dir, "auth_events", "network_ranges")
    return logins.find_impossible_travel(events, ranges)


def detection_gap_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each login analytic on reviewed takeovers, reporting true and false positives."""
    table_names = "auth_events", "host_assets", "network_ranges", "login_reviews"
    events, hosts, ranges, reviews = read_tables(spark, data_dir, *table_names)
    flagged_logins = backtest.flagged_logins(events, hosts, ranges)
    return backtest.compare_with_reviews(flagged_logins, events, reviews)


def host_failure_spikes(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 12, 15, tzinfo=UTC),
) -> DataFrame:
    """Find hourly failure spikes from the cutoff onward, relative to each host's previous week."""
    return baselines.find_failure_spikes(
        read_table(spark, data_dir, "auth_events"), cutoff
    )


def admin_subnet_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline account counts per admin subnet to tune the password spray rule."""
    events, ranges = read_tables(spark, data_dir, "auth_events", "network_ranges")
    return baselines.admin_subnet_activity(events, ranges)


def stale_credential_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find automated logins that fail at regular intervals, a common cause of false positives."""
    return baselines.find_periodic_failures(read_table(spark, data_dir, "auth_events"))


def similar_wordlist_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of source IPs that try nearly the same usernames, a sign of shared tooling."""
    return wordlists.find_similar_sources(read_table(spark, data_dir, "auth_events"))


def botnet_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group attacking source IPs into campaigns by the usernames they try."""
    return wordlists.find_campaigns(read_table(spark, data_dir, "auth_events"))
