"""Ranking, validation, weekly trends and incident grouping for archived alerts."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    unix_date,
    when,
)

from sshsift.detection.catalog import (
    MAX_EVIDENCE_LINES,
    SEVERITIES,
    per_rule,
    severity_order,
)
from sshsift.functions.times import MINUTE, micros, utc_week_start
from sshsift.operators.graphs import connected_components, build_group_edges
from sshsift.operators.joins import skew_join
from sshsift.operators.ordered import find_hot_groups, with_row_number
from sshsift.settings import SETTING_NAMES
from sshsift.sources.scratch import materialize


def rank_alerts_within_runs(archive: DataFrame) -> DataFrame:
    """Rank each run's alerts by severity, first_seen (nulls last), rule_id and alert_id."""
    alerts = archive.select(
        "alert_id", "run_id", "severity", "first_seen", "rule_id"
    ).distinct()
    order = [
        severity_order(),
        col("first_seen").isNull(),
        "first_seen",
        "rule_id",
        "alert_id",
    ]
    hot_groups = find_hot_groups(archive, ["run_id"])
    return with_row_number(alerts, ["run_id"], order, "alert_rank", hot_groups).select(
        "alert_id", "run_id", "alert_rank", "severity", "first_seen", "rule_id"
    )


def with_validation_problems(archive: DataFrame) -> DataFrame:
    """Deduplicate alerts and add `problems`, the failed checks that make an alert unactionable."""
    event_count = col("event_count")
    duration = micros("last_seen") - micros("first_seen")
    settings = col("run_settings")
    window_micros = (
        per_rule(lambda rule: settings[rule.window_setting]).cast("long") * MINUTE
    )
    actual_lines = array_size("evidence")
    expected_lines = least(event_count, lit(MAX_EVIDENCE_LINES))
    # Each check must be true to pass. A null result counts as a failure.
    checks = {
        "severity": col("severity").isin(*SEVERITIES),
        "hosts": array_size("hostnames") > 0,
        "source": col("source_ip").isNotNull(),
        "users": col("username").isNotNull() | (array_size("unique_users") > 0),
        "times": duration >= 0,
        "count": event_count >= 1,
        "evidence": (actual_lines > 0)
        & (event_count.isNull() | (actual_lines == expected_lines)),
        "settings": reduce(
            operator.and_, (settings[name] >= 1 for name in SETTING_NAMES)
        ),
        "window": coalesce(duration <= window_micros, lit(True)),
    }
    failed_checks = (
        when(~check.eqNullSafe(True), name) for name, check in checks.items()
    )
    return archive.distinct().withColumn(
        "problems", array_compact(array(*failed_checks))
    )


def count_weekly_techniques(archive: DataFrame) -> DataFrame:
    """Count alerts per ATT&CK technique and UTC calendar week, with the week-over-week change."""
    alert_techniques = (
        archive.filter(col("first_seen").isNotNull())
        .select(
            "alert_id",
            "severity",
            "source_ip",
            explode("mitre_techniques").alias("technique"),
            utc_week_start("first_seen").alias("week_start"),
        )
        .filter(col("technique").isNotNull())
        .distinct()
    )
    weekly_counts = alert_techniques.groupBy("technique", "week_start").agg(
        count("*").alias("alerts"),
        count_if(col("severity") == "critical").alias("critical_alerts"),
        count_distinct("source_ip").alias("source_count"),
    )
    week_window = Window.partitionBy("technique").orderBy(unix_date("week_start"))
    prev_week_alerts = coalesce(
        F.sum("alerts").over(week_window.rangeBetween(-7, -7)), lit(0)
    )
    return weekly_counts.withColumn("alert_change", col("alerts") - prev_week_alerts)


def group_alerts_into_incidents(archive: DataFrame) -> DataFrame:
    """Transitively group alerts that share a source IP, or a username on the same host.

    Alerts with the same source IP are first collapsed into one node, so connected components runs
    over source IPs.
    """
    alerts = archive.select("alert_id", "source_ip", "username", "hostnames").distinct()
    source_nodes = archive.groupBy("source_ip").agg(F.min("alert_id").alias("node"))
    alert_nodes = skew_join(alerts, source_nodes, ["source_ip"], "left")
    alert_nodes = materialize(
        alert_nodes.withColumn("node", coalesce("node", "alert_id")), "alerts"
    )
    targets = alert_nodes.select(
        "node", "username", explode("hostnames").alias("hostname")
    ).dropna()
    components = connected_components(
        build_group_edges(targets, ["username", "hostname"], "node")
    )
    members = skew_join(alert_nodes, components, ["node"], "left").select(
        "alert_id", coalesce("component", "node").alias("incident_id")
    )
    sizes = members.groupBy("incident_id").agg(count("*").alias("incident_size"))
    return skew_join(members, sizes, ["incident_id"]).select(
        *members.columns, "incident_size"
    )
