"""Analyst verdicts on alerts and the rule precision metrics derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct, try_divide, when

from sshsift.operators.networks import with_network
from sshsift.schemas import TABLE_SCHEMAS

BENIGN = "benign_positive"
CASE_SCHEMA = (
    f"{TABLE_SCHEMAS['case_closures']}, revisions bigint, first_recorded_at timestamp"
)


def get_latest_closures(closures: DataFrame) -> DataFrame:
    """Return each alert's latest closure, with its `revisions` count and `first_recorded_at`."""
    sort_keys = ("recorded_at", "closure_id")
    fields = [name for name in closures.columns if name != "alert_id"]
    record = struct(*sort_keys, *(name for name in fields if name not in sort_keys))
    return (
        closures.distinct()
        .groupBy("alert_id")
        .agg(
            F.max(record).alias("latest"),
            count("*").alias("revisions"),
            F.min("recorded_at").alias("first_recorded_at"),
        )
        .select(
            "alert_id",
            *(f"latest.{name}" for name in fields),
            "revisions",
            "first_recorded_at",
        )
    )


def with_verdicts(alerts: DataFrame, closures: DataFrame) -> DataFrame:
    """Deduplicate alerts and left join their latest classification and false_positive_cause."""
    verdict_cols = ("classification", "false_positive_cause")
    latest = get_latest_closures(
        closures.select("alert_id", "closure_id", "recorded_at", *verdict_cols)
    )
    return alerts.distinct().join(
        latest.select("alert_id", *verdict_cols), "alert_id", "left"
    )


def precision_by_zone(
    archive: DataFrame, closures: DataFrame, network_ranges: DataFrame
) -> DataFrame:
    """Compute precision and the most common false positive cause per rule and network zone."""
    alerts = with_network(
        archive.select("alert_id", "rule_id", "source_ip"), network_ranges
    )
    is_benign = col("classification") == BENIGN
    cause = when(is_benign, col("false_positive_cause")).alias("cause")
    cause_counts = (
        with_verdicts(alerts.select("alert_id", "rule_id", "net_zone"), closures)
        .groupBy("rule_id", "net_zone", cause)
        .agg(
            count("*").alias("alerts"),
            count("classification").alias("decided"),
            count_if(is_benign).alias("benign"),
        )
    )
    cause_sort_key = when(col("cause").isNotNull(), struct(-col("benign"), "cause"))
    return cause_counts.groupBy("rule_id", "net_zone").agg(
        *(F.sum(name).alias(name) for name in ("alerts", "decided", "benign")),
        try_divide(F.sum("decided") - F.sum("benign"), F.sum("decided")).alias(
            "true_share"
        ),
        min_by("cause", cause_sort_key).alias("top_cause"),
    )
