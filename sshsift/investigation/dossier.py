"""Build a case file for each critical alert, with fleet context, related alerts and a timeline."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from sshsift.detection.catalog import PASSWORD_SPRAY, SUCCESS_AFTER_FAILURES, is_rule
from sshsift.detection.matching import ALERT_KEY_COLUMNS, find_matches
from sshsift.functions.events import is_success
from sshsift.investigation.host_logs import parse_host_logs
from sshsift.investigation.timeline import build_case_timelines
from sshsift.operators.joins import skew_join
from sshsift.operators.networks import with_network
from sshsift.operators.ordered import with_row_number
from sshsift.schemas import EVENT_ORDER, IDENTITY_COLUMNS
from sshsift.settings import DEFAULT_SETTINGS, DetectionSettings
from sshsift.sources.scratch import materialize
from sshsift.sources.tables import write_table
from sshsift.triage.context import ACCOUNT_FIELDS, with_account_state
from sshsift.triage.listings import covered_events, with_active_listings

# Maps each count column in the case summary to the timeline entry kinds it includes.
_COUNTED_KINDS = {
    "failures": ["failure"],
    "sessions": ["session_opened"],
    "privileged_commands": ["sudo", "su"],
    "new_accounts": ["new_user"],
    "account_changes": ["account_change", "new_group"],
    "new_keys": ["new_key"],
    "new_jobs_and_services": ["cron_change", "new_service"],
}
# Case-level columns denormalized onto each timeline entry in the result.
_CASE_FIELDS = (
    *IDENTITY_COLUMNS,
    "login_time",
    "timeline_end",
    "close_logged",
    "net_zone",
    *ACCOUNT_FIELDS,
    "criticality",
    "source_listed",
    "approved_test",
    "related_alerts",
)
# The related-alerts join salts cases that share a source or target into batches of about this size.
_CASES_PER_BATCH = 64


@dataclass(frozen=True)
class FleetRecords:
    host_assets: DataFrame
    account_history: DataFrame
    network_ranges: DataFrame
    threat_indicators: DataFrame
    approved_tests: DataFrame


def write_dossiers(
    auth_lines: DataFrame,
    admin_lines: DataFrame,
    fleet: FleetRecords,
    output_path: str,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    assumed_year: int | None = None,
    after_session: int = 0,
) -> DataFrame:
    """Write the case files and return one row per case and timeline entry.

    A case file consists of the rows for one `alert_key` in three tables under `output_path`:
    `cases` (the enriched alert), `timeline` (numbered entries) and `related` (related alerts).
    See `timeline.build_case_timelines` for timeline contents and the effect of `after_session`.
    """
    logs = parse_host_logs(auth_lines, admin_lines, assumed_year)
    matches = materialize(find_matches(logs.logins, settings), "matches")
    critical_matches = matches.filter(is_rule(SUCCESS_AFTER_FAILURES))
    timelines = build_case_timelines(logs.activity, critical_matches, after_session)
    entries = materialize(timelines.entries, "timeline-entries")
    numbered_entries = with_row_number(
        entries, ["alert_key"], EVENT_ORDER, "entry_number"
    )
    timeline = write_table(numbered_entries, f"{output_path}/timeline")
    related = write_table(_related_alerts(matches), f"{output_path}/related")

    kind = col("kind")
    entry_counts = entries.groupBy("alert_key").agg(
        *(
            count_if(kind.isin(kinds)).alias(name)
            for name, kinds in _COUNTED_KINDS.items()
        ),
        count("*").alias("timeline_entries"),
    )
    related_counts = related.groupBy("alert_key").agg(
        count("*").alias("related_alerts")
    )
    logins = critical_matches.filter(is_success()).select(
        "alert_key", *IDENTITY_COLUMNS, *EVENT_ORDER
    )
    cases = (
        _with_fleet_context(materialize(logins, "suspect-logins"), fleet)
        .join(
            timelines.spans.select("alert_key", "timeline_end", "close_logged"),
            "alert_key",
        )
        .join(entry_counts, "alert_key")
        .join(related_counts, "alert_key", "left")
        .fillna({"related_alerts": 0})
    )
    cases = write_table(cases, f"{output_path}/cases").select(
        "alert_key", *_CASE_FIELDS
    )
    return skew_join(timeline.drop("entry_number"), cases, ["alert_key"])


def _with_fleet_context(logins: DataFrame, fleet: FleetRecords) -> DataFrame:
    """Enrich each login with host, account and source context as of the login time."""
    hosts_by_ip = fleet.host_assets.groupBy(col("host_ip").alias("source_ip"))
    source_hosts = hosts_by_ip.agg(F.min("hostname").alias("source_host"))
    tickets = covered_events(logins, fleet.approved_tests).select(
        "alert_key", "ticket_id"
    )
    listings = with_active_listings(
        logins.select("alert_key", "source_ip", "event_time"), fleet.threat_indicators
    ).select("alert_key", "active_listings")
    networks = with_network(
        logins.select("alert_key", "source_ip"), fleet.network_ranges
    )

    enriched = with_account_state(logins, fleet.account_history, "event_time")
    enriched = skew_join(enriched, fleet.host_assets, ["hostname"], "left")
    return (
        skew_join(enriched, source_hosts, ["source_ip"], "left")
        .join(networks.drop("source_ip"), "alert_key")
        .join(listings, "alert_key", "left")
        .join(tickets, "alert_key", "left")
        .select(
            "alert_key",
            *IDENTITY_COLUMNS,
            col("event_time").alias("login_time"),
            "host_role",
            "criticality",
            "internet_facing",
            "in_directory",
            *ACCOUNT_FIELDS,
            "net_zone",
            "country",
            "source_host",
            coalesce("active_listings", lit(0)).alias("reputation_listings"),
            coalesce(col("active_listings") > 0, lit(False)).alias("source_listed"),
            col("ticket_id").alias("test_ticket_id"),
            isnotnull("ticket_id").alias("approved_test"),
        )
    )


def _related_alerts(matches: DataFrame) -> DataFrame:
    """Return (alert_key, related_alert) for each case's other alerts with the same source or target.

    An alert shares a case's target if it involves only that account and includes that host.
    """
    is_single_account = (F.min("username") == F.max("username")) & ~is_rule(
        PASSWORD_SPRAY
    )
    alerts = matches.groupBy(*ALERT_KEY_COLUMNS).agg(
        when(is_single_account, F.min("username")).alias("username")
    )
    hosts = matches.select("alert_key", "hostname").distinct()
    target_key = when(isnotnull("username"), array("hostname", "username"))
    join_key = explode(array_compact(array(array("source_ip"), target_key))).alias(
        "link"
    )
    alert_links = (
        alerts.join(hosts, "alert_key")
        .select("alert_key", "rule_id", join_key)
        .distinct()
    )
    alert_links = materialize(alert_links, "alert-links")

    cases = alert_links.filter(is_rule(SUCCESS_AFTER_FAILURES))
    salt_counts = cases.groupBy("link").agg(
        ceil(count("*") / _CASES_PER_BATCH).alias("lots")
    )
    case_salt = pmod(xxhash64("alert_key"), "lots").alias("lot")
    all_salts = explode(sequence(lit(0), col("lots") - 1)).alias("lot")
    salted_cases = skew_join(cases, salt_counts, ["link"]).select(
        "alert_key", "link", case_salt
    )
    replicated_alerts = skew_join(alert_links, salt_counts, ["link"]).select(
        "alert_key", "link", all_salts
    )
    return (
        skew_join(
            salted_cases,
            replicated_alerts.withColumnRenamed("alert_key", "related_alert"),
            ["link", "lot"],
        )
        .filter("alert_key <> related_alert")
        .select("alert_key", "related_alert")
        .distinct()
    )
