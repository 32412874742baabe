"""Plan containment actions for confirmed takeovers and measure their impact on other accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from sshsift.functions.events import is_success, key_fingerprint
from sshsift.operators.joins import skew_join
from sshsift.operators.networks import with_network
from sshsift.schemas import IDENTITY_COLUMNS, POSITION_COLUMNS
from sshsift.sources.scratch import materialize
from sshsift.triage.response import recommend_source_response

_TARGET_KEY = ["kind", "target"]
_ACTIONS_BY_KIND = {
    "username": "reset_account",
    "hostname": "isolate_host",
    "key": "replace_key",
}


def latest_verdicts(login_reviews: DataFrame) -> DataFrame:
    """Return the latest `verdict` for each reviewed log position. The verdict may be undecided."""
    latest = max_by("verdict", struct("reviewed_at", "review_id"))
    return login_reviews.groupBy(*POSITION_COLUMNS).agg(latest.alias("verdict"))


def plan_containment(
    events: DataFrame, login_reviews: DataFrame, network_ranges: DataFrame
) -> DataFrame:
    """Return one row per action and target, with its takeover count and first takeover time.

    A takeover requires resetting the account, replacing every SSH key the account ever used,
    isolating the host and restricting the source IP. `bystanders` counts the uncompromised
    accounts that log in on that host, with that key or from that IP. A source IP with bystanders
    is rate-limited rather than blocked.
    """
    successes = events.filter(is_success()).withColumn("key", key_fingerprint())
    confirmed = latest_verdicts(login_reviews).filter(col("verdict") == "takeover")
    takeovers = (
        successes.join(confirmed, [*POSITION_COLUMNS], "left_semi")
        .groupBy(*IDENTITY_COLUMNS)
        .agg(count("*").alias("takeovers"), F.min("event_time").alias("first_takeover"))
    )
    takeovers = materialize(takeovers, "takeovers")
    usage = successes.select(
        "username", _explode_targets("hostname", "source_ip", "key")
    )
    usage = materialize(usage.dropna().distinct(), "account-uses")

    direct_targets = takeovers.select(
        "takeovers", "first_takeover", _explode_targets(*IDENTITY_COLUMNS)
    )
    ssh_keys = skew_join(
        usage.filter("kind = 'key'"),
        _aggregate_takeovers(takeovers, "username"),
        ["username"],
    )
    targets = _aggregate_takeovers(
        direct_targets.unionByName(ssh_keys.drop("username")), *_TARGET_KEY
    )
    targets = materialize(targets, "called-for")
    bystander_usage = skew_join(
        usage, takeovers.select("username").distinct(), ["username"], "left_anti"
    )
    bystanders = bystander_usage.groupBy(*_TARGET_KEY).agg(
        count("*").alias("bystanders")
    )
    sources = targets.filter("kind = 'source_ip'").select(
        *_TARGET_KEY, col("target").alias("source_ip")
    )

    source_action = concat(recommend_source_response(col("bystanders")), lit("_source"))
    fixed_actions = (
        when(col("kind") == kind, action) for kind, action in _ACTIONS_BY_KIND.items()
    )
    return (
        targets.join(bystanders, _TARGET_KEY, "left")
        .join(with_network(sources, network_ranges), _TARGET_KEY, "left")
        .fillna({"bystanders": 0})
        .withColumn("action", coalesce(*fixed_actions, source_action))
        .select("action", "target", "takeovers", "first_takeover", "bystanders")
    )


def _explode_targets(*columns: str) -> Column:
    """Unpivot columns into (kind, target) rows holding each column's name and value."""
    pairs = (
        struct(lit(name).alias("kind"), col(name).alias("target")) for name in columns
    )
    return inline(array(*pairs))


def _aggregate_takeovers(takeovers: DataFrame, *keys: str) -> DataFrame:
    return takeovers.groupBy(*keys).agg(
        F.sum("takeovers").alias("takeovers"),
        F.min("first_takeover").alias("first_takeover"),
    )
