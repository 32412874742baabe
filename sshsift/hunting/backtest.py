"""Backtest the login analytics against account owners' review verdicts."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from sshsift.functions.events import is_success
from sshsift.hunting import logins
from sshsift.investigation.movement import find_reachable_logins
from sshsift.schemas import POSITION_COLUMNS
from sshsift.triage.containment import latest_verdicts

# The critical rule is the baseline for measuring the other analytics' additional detections.
BASELINE = "success_after_failures"
UNION = "any"


def flagged_logins(
    events: DataFrame, host_assets: DataFrame, network_ranges: DataFrame
) -> dict[str, DataFrame]:
    """Return the flagged successful logins, keyed by analytic name."""
    reachable_logins = find_reachable_logins(events, host_assets)
    return {
        BASELINE: reachable_logins.filter(col("hops") == 0),
        "success_from_other_address": logins.find_successes_after_other_source_failures(
            events
        ),
        "new_source_logins": logins.find_first_logins_from_new_sources(events),
        "impossible_travel": logins.find_impossible_travel(events, network_ranges),
        "lateral_movement": reachable_logins.filter(col("hops") > 0),
    }


def compare_with_reviews(
    flagged: dict[str, DataFrame], events: DataFrame, login_reviews: DataFrame
) -> DataFrame:
    """Return metrics for each analytic and their union, even if nothing was flagged or reviewed.

    Each login takes the verdict of its latest review. Only reviews of successful logins are used.
    """
    flag_dfs = (
        df.select(*POSITION_COLUMNS, lit(name).alias("flag"))
        for name, df in flagged.items()
    )
    login_flags = reduce(DataFrame.union, flag_dfs).groupBy(*POSITION_COLUMNS)
    login_flags = login_flags.agg(
        *(bool_or(col("flag") == name).alias(name) for name in flagged)
    )
    successes = events.filter(is_success())
    verdicts = latest_verdicts(login_reviews).join(
        successes, list(POSITION_COLUMNS), "left_semi"
    )
    labeled_logins = login_flags.withColumn(UNION, lit(True)).join(
        verdicts, list(POSITION_COLUMNS), "full"
    )
    is_takeover = col("verdict") == "takeover"
    metrics = [
        struct(
            lit(name).alias("analytic"),
            count_if(name).alias("flagged"),
            count_if(col(name) & is_takeover).alias("caught"),
            count_if(col(name) & (col("verdict") == "owner")).alias("false_alarms"),
            count_if(~col(name) & is_takeover).alias("missed"),
            count_if(col(name) & is_takeover & ~col(BASELINE)).alias("added"),
        )
        for name in [*flagged, UNION]
    ]
    return (
        labeled_logins.fillna(False)
        .agg(array(*metrics).alias("results"))
        .select(inline("results"))
        .withColumn("recall", try_divide("caught", col("caught") + col("missed")))
    )
