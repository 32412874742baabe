"""Jobs that analyze archived alerts and case closures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from sshsift.archive import alerts, evidence, verdicts
from sshsift.plans import LOG_YEAR
from sshsift.sources.scratch import materialize, new_folder
from sshsift.sources.tables import read_table, read_tables, write_table


def ranked_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the archived alerts of each run in triage order."""
    return alerts.rank_alerts_within_runs(read_table(spark, data_dir, "alert_archive"))


def validate_archived_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check archived alerts for missing or inconsistent fields and quarantine invalid rows."""
    validated_alerts = alerts.with_validation_problems(
        read_table(spark, data_dir, "alert_archive")
    )
    validated_alerts = materialize(validated_alerts, "checked-alerts")
    is_valid = size("problems") == 0
    output = output or new_folder(spark, "validated-alerts")
    write_table(validated_alerts.filter(is_valid).drop("problems"), f"{output}/clean")
    write_table(validated_alerts.filter(~is_valid), f"{output}/quarantine")
    return validated_alerts.select("alert_id", is_valid.alias("is_valid"), "problems")


def archived_evidence_check(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Check whether each archived alert's evidence supports it under its run's settings."""
    return evidence.check_evidence(read_table(spark, data_dir, "alert_archive"), year)


def technique_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly alert volume per ATT&CK technique."""
    return alerts.count_weekly_techniques(read_table(spark, data_dir, "alert_archive"))


def related_alert_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group archived alerts into incidents by shared sources and shared targets."""
    return alerts.group_alerts_into_incidents(
        read_table(spark, data_dir, "alert_archive")
    )


def rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision by source network zone and its top false positive cause."""
    tables = read_tables(
        spark, data_dir, "alert_archive", "case_closures", "network_ranges"
    )
    return verdicts.precision_by_zone(*tables)
