"""Anomaly scoring of successful logins against each account's behavioural baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log2,
    pmod,
    when,
)

from sshsift.functions.events import is_success
from sshsift.functions.times import DAY, HOUR, time_bucket
from sshsift.operators.joins import skew_join
from sshsift.operators.networks import with_network
from sshsift.schemas import POSITION_COLUMNS
from sshsift.sources.scratch import materialize
from sshsift.triage.context import with_account_state

HABIT_FEATURES = ("hour", "host", "network", "address", "method")
# Surprise, in bits, for a login to an account that is inactive or missing from the directory.
STATE_SURPRISE = {"dormant": 4.0, "disabled": 8.0}
UNLISTED_SURPRISE = 1.0
_DAILY_VALUE_KEYS = ["habit", "value", "day"]


def score_logins(
    events: DataFrame, network_ranges: DataFrame, account_history: DataFrame
) -> DataFrame:
    """Return each successful login with its per-feature surprise, total `score` and main reason.

    An account's baseline is its logins on earlier UTC dates, so later logins never change a score
    and an intruder's same-day logins cannot make each other look normal. The features are the
    four-hour bucket of the day, host, network range, source IP and authentication method.

    Given n earlier logins with d distinct values, a value seen c times has a surprise of
    log2((n + d) / (c + d)) bits; for an unseen value this is the Witten-Bell estimate. An unseen
    value therefore scores high for an account with consistent behaviour and low for one that
    varies. The estimate then backs off to the fleet: a value new to the account (any value, if it
    has no history) also adds its surprise among the earlier logins of all accounts.
    """
    login_columns = (
        *POSITION_COLUMNS,
        "event_time",
        "username",
        "hostname",
        "source_ip",
        "auth_method",
    )
    successes = events.filter(is_success()).select(*login_columns)
    logins = materialize(
        with_network(successes, network_ranges).select(
            *login_columns,
            "net_zone",
            time_bucket(DAY).alias("day"),
            pmod(time_bucket(4 * HOUR), lit(6)).cast("string").alias("hour"),
            col("hostname").alias("host"),
            coalesce("cidr", "source_ip").alias("network"),
            col("source_ip").alias("address"),
            col("auth_method").alias("method"),
        ),
        "logins",
    )
    feature_values = logins.unpivot(
        [*POSITION_COLUMNS, "username", "day"], list(HABIT_FEATURES), "habit", "value"
    )
    surprise_columns = [f"{feature}_surprise" for feature in HABIT_FEATURES]
    surprise_scores = (
        skew_join(
            feature_values,
            _surprise_with_backoff(feature_values),
            ["username", *_DAILY_VALUE_KEYS],
        )
        .groupBy(*POSITION_COLUMNS)
        .agg(
            F.max("earlier_logins").alias("earlier_logins"),
            *(
                F.max(when(col("habit") == feature, col("surprise"))).alias(name)
                for feature, name in zip(HABIT_FEATURES, surprise_columns)
            ),
        )
    )
    state = col("account_state")
    state_surprise = coalesce(
        *(when(state == name, bits) for name, bits in STATE_SURPRISE.items()),
        when(col("in_directory"), 0.0).otherwise(UNLISTED_SURPRISE),
    )
    components = {
        **dict(zip(HABIT_FEATURES, map(col, surprise_columns))),
        "account_state": state_surprise,
    }
    max_surprise = greatest(*components.values())
    main_reason = coalesce(
        *(when(bits == max_surprise, name) for name, bits in components.items())
    )
    return (
        with_account_state(
            logins.select(*login_columns, "net_zone"), account_history, "event_time"
        )
        .join(surprise_scores, list(POSITION_COLUMNS))
        .select(
            *login_columns,
            "net_zone",
            "in_directory",
            "account_state",
            "privileged",
            "earlier_logins",
            *surprise_columns,
            sum(components.values()).alias("score"),
            when(max_surprise > 0, main_reason).alias("main_reason"),
        )
    )


def _surprise_with_backoff(feature_values: DataFrame) -> DataFrame:
    account_scores = _daily_surprise(feature_values, ["username", "habit"])
    fleet_scores = _daily_surprise(feature_values, ["habit"])
    fleet_scores = fleet_scores.select(
        *_DAILY_VALUE_KEYS, col("surprise").alias("fleet")
    )
    surprise = col("surprise") + when(col("seen") == 0, col("fleet")).otherwise(0.0)
    return skew_join(account_scores, fleet_scores, _DAILY_VALUE_KEYS).withColumn(
        "surprise", surprise
    )


def _daily_surprise(feature_values: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute each value's surprise on each day it occurs. Windows run over daily aggregates."""

    def sum_prior_days(name: str, partition_keys: list[str]) -> Column:
        return F.sum(name).over(
            Window.partitionBy(*partition_keys).orderBy("day")
        ) - col(name)

    per_value = (
        feature_values.groupBy(*group_keys, "value", "day")
        .agg(count("*").alias("logins"))
        .withColumn("seen", sum_prior_days("logins", [*group_keys, "value"]))
    )
    per_value = materialize(per_value, "habits")
    per_feature = (
        per_value.groupBy(*group_keys, "day")
        .agg(
            F.sum("logins").alias("logins"),
            count_if(col("seen") == 0).alias("new_values"),
        )
        .select(
            *group_keys,
            "day",
            sum_prior_days("logins", group_keys).alias("earlier_logins"),
            sum_prior_days("new_values", group_keys).alias("known_values"),
        )
    )
    seen_count = col("seen")
    known_values = col("known_values")
    earlier_logins = col("earlier_logins")
    surprise = when(
        earlier_logins > 0,
        log2((earlier_logins + known_values) / (seen_count + known_values)),
    ).otherwise(0.0)
    return skew_join(per_value, per_feature, [*group_keys, "day"]).select(
        *group_keys,
        "value",
        "day",
        "seen",
        "earlier_logins",
        surprise.alias("surprise"),
    )
