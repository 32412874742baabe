"""Build the analyst triage queue and the firewall block list from alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, count_distinct, lit, when

from sshsift.detection.alerts import triage_order
from sshsift.detection.catalog import rule_severity
from sshsift.functions.events import is_success
from sshsift.functions.times import DAY, micros
from sshsift.operators.as_of import count_within_spans
from sshsift.operators.joins import skew_join
from sshsift.operators.networks import with_network
from sshsift.operators.ordered import with_row_number
from sshsift.settings import DEFAULT_SETTINGS, DetectionSettings
from sshsift.sources.scratch import materialize
from sshsift.triage.context import alert_targets
from sshsift.triage.listings import covered_events, evaluate_suppressions

# Ordered by triage priority, highest first.
CLASSIFICATIONS = ("suspicious", "attempted_intrusion", "benign_positive")
OWN_ZONES = ("internal", "jump", "scanner")
SHARED_ZONES = ("vpn", "nat", "cloud")


def build_triage_queue(
    events: DataFrame,
    approved_tests: DataFrame,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    lookahead: int = DAY,
) -> DataFrame:
    """Assign each alert a provisional classification and a queue position.

    An alert suppressed by approved tests is benign. Otherwise, it is suspicious if its source IP
    logged in successfully during the alert or within `lookahead` after it.
    """
    events = events.drop("raw")
    covered = materialize(covered_events(events, approved_tests), "covered-events")
    alerts = materialize(evaluate_suppressions(events, covered, settings), "alerts")
    successes = events.filter(is_success()).withColumn("instant", micros())
    start = micros("first_seen")
    end = micros("last_seen") + lookahead
    classification = (
        when(col("outcome") == "suppressed", "benign_positive")
        .when(col("later_successes") > 0, "suspicious")
        .otherwise("attempted_intrusion")
    )
    with_counts = count_within_spans(
        alerts, successes, ["source_ip"], start, end, "later_successes"
    )
    classified = materialize(
        with_counts.withColumns(
            {"classification": classification, "severity": rule_severity()}
        ),
        "classified-alerts",
    )
    priority = array_position(lit(list(CLASSIFICATIONS)), col("classification"))
    return with_row_number(
        classified, [], [priority, *triage_order()], "queue_position"
    ).select("alert_key", "classification", "later_successes", "queue_position")


def build_block_list(
    events: DataFrame,
    network_ranges: DataFrame,
    settings: DetectionSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Assign each alerting IP a response: 'review' if ours, 'rate_limit' if shared, else 'block'.

    An IP also counts as shared if accounts not involved in its alerts log in from it.
    """
    targets = materialize(alert_targets(events, "username", settings), "targets")
    sources = targets.groupBy("source_ip").agg(
        count_distinct("alert_key").alias("alerts"),
        F.max("last_seen").alias("last_alert"),
    )
    join_keys = ["source_ip", "username"]
    successes = skew_join(
        events.filter(is_success()), sources, ["source_ip"], "left_semi"
    )
    bystanders = (
        successes.select(*join_keys)
        .distinct()
        .join(targets.select(*join_keys).distinct(), join_keys, "left_anti")
        .groupBy("source_ip")
        .agg(count("*").alias("bystander_accounts"))
    )
    response = recommend_source_response(col("bystander_accounts"))
    return (
        with_network(sources, network_ranges)
        .join(bystanders, "source_ip", "left")
        .fillna({"bystander_accounts": 0})
        .select(
            *sources.columns,
            "net_zone",
            "bystander_accounts",
            response.alias("response")
        )
    )


def recommend_source_response(bystander_count: Column) -> Column:
    """Recommend a response for an IP from its `net_zone` and how many other accounts use it."""
    zone = col("net_zone")
    return (
        when(zone.isin(*OWN_ZONES), "review")
        .when(zone.isin(*SHARED_ZONES) | (bystander_count > 0), "rate_limit")
        .otherwise("block")
    )
