"""Validate archived alerts against the log lines stored as their evidence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    posexplode_outer,
    struct,
    when,
)

from sshsift.detection.catalog import (
    PASSWORD_SPRAY,
    SUCCESS_AFTER_FAILURES,
    alert_key,
    is_rule,
    per_rule,
)
from sshsift.functions.events import is_failure, is_success
from sshsift.functions.times import MINUTE, micros
from sshsift.ingest.logins import PARSED, classify_lines

_VERIFIED_FIELDS = ("source_ip", "hostnames", "unique_users", "first_seen", "last_seen")


def check_evidence(archive: DataFrame, assumed_year: int | None = None) -> DataFrame:
    """Reparse each alert's evidence and rerun its rule and settings on those lines only.

    `unparsed` counts lines that do not parse as logins, and `mismatched` counts logins that
    conflict with the alert's fields. `reproduced` is null if the rule or its settings are unknown.
    `outcome` is the first of these that applies:

    - 'contradicted': any line is unparsed or mismatched.
    - 'supported': the rule fires.
    - 'unsupported': the rule does not fire despite at least `event_count` evidence lines.
    - 'inconclusive': anything else, such as truncated evidence.

    Settings can differ per alert, but all alerts are checked in one pass after a single shuffle.
    """
    threshold = per_rule(lambda rule: col("run_settings")[rule.threshold_setting])
    window_minutes = per_rule(lambda rule: col("run_settings")[rule.window_setting])
    lines = archive.select(
        "alert_id",
        "rule_id",
        "event_count",
        when((threshold >= 1) & (window_minutes >= 1), threshold).alias("threshold"),
        (window_minutes.cast("long") * MINUTE).alias("width"),
        struct(*_VERIFIED_FIELDS).alias("claim"),
        posexplode_outer("evidence").alias("line_number", "raw"),
    )
    is_login = col("disposition") == PARSED
    logins = classify_lines(lines, assumed_year).select(
        *lines.drop("claim", "raw").columns,
        "username",
        "event_time",
        alert_key().alias("subject"),
        when(is_login, col("status")).alias("status"),
        (is_login & _mismatches_alert_field(col("claim"))).alias("is_mismatched"),
    )
    # Deduplicate, since an alert imported twice has duplicate evidence lines.
    timeline = _with_window_counts(logins.repartition("alert_id").distinct())

    is_line = col("is_arrival") & isnotnull("line_number")
    can_fire = when(is_rule(SUCCESS_AFTER_FAILURES), is_success()).otherwise(
        is_failure()
    )
    peak_count = F.max(when(is_line & can_fire, col("level")).otherwise(0))
    evidence_stats = timeline.groupBy("alert_id", "event_count").agg(
        count_if(is_line).alias("evidence_lines"),
        count_if(is_line & isnull("status")).alias("unparsed"),
        count_if(is_line & col("is_mismatched")).alias("mismatched"),
        (peak_count >= F.max("threshold")).alias("reproduced"),
    )
    is_complete = col("evidence_lines") >= col("event_count")
    outcome = (
        when(col("unparsed") + col("mismatched") > 0, "contradicted")
        .when(col("reproduced"), "supported")
        .when(~col("reproduced") & is_complete, "unsupported")
        .otherwise("inconclusive")
    )
    return evidence_stats.withColumn("outcome", outcome).drop("event_count")


def _mismatches_alert_field(alert_fields: Column) -> Column:
    """Return true if the login conflicts with the alert, ignoring null or empty alert fields."""

    def is_not_in(column: str, allowed: Column) -> Column:
        return (array_size(allowed) > 0) & (array_position(allowed, col(column)) == 0)

    return (
        (col("source_ip") != alert_fields.source_ip)
        | is_not_in("hostname", alert_fields.hostnames)
        | is_not_in("username", alert_fields.unique_users)
        | ~col("event_time").between(alert_fields.first_seen, alert_fields.last_seen)
    )


def _with_window_counts(logins: DataFrame) -> DataFrame:
    """Emit an arrival row per line and an expiry row per failure, with a running count in `level`.

    `level` is the number of failures in the sliding window. To count distinct accounts for password
    spraying, a failure also expires when the next failure for the same account arrives.
    """
    subject_keys = ["alert_id", "subject"]
    account_window = Window.partitionBy(*subject_keys, "username", "status")
    next_failure = lead(micros()).over(
        account_window.orderBy("event_time", "line_number")
    )
    expiry = least(
        micros() + col("width") + 1, when(is_rule(PASSWORD_SPRAY), next_failure)
    )
    is_arrival = col("is_arrival")
    instant = when(is_arrival, micros()).otherwise(col("leaving"))
    delta = when(is_failure(), when(is_arrival, 1).otherwise(-1)).otherwise(0)
    timeline_window = Window.partitionBy(*subject_keys).orderBy(
        instant, is_arrival, "line_number"
    )
    return (
        logins.withColumn("leaving", expiry)
        .withColumn("is_arrival", explode(lit([True, False])))
        .filter(is_arrival | is_failure())
        .withColumn("level", F.sum(delta).over(timeline_window))
    )
