"""Threat hunting queries for successful logins from suspicious sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    count,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    timestamp_micros,
    when,
)

from sshsift.detection.lookback import (
    TIMELINE_ORDER,
    build_failure_timeline,
    filter_keys_with_both_outcomes,
)
from sshsift.functions.events import is_failure, is_success
from sshsift.functions.times import HOUR, MINUTE, SECOND, WEEK, micros
from sshsift.operators.as_of import as_of
from sshsift.operators.joins import skew_join
from sshsift.operators.networks import longest_prefix_match
from sshsift.operators.ordered import (
    HotGroups,
    find_hot_groups,
    previous_non_null,
    running_min,
    running_sum,
    with_running,
)
from sshsift.schemas import EVENT_ORDER, IDENTITY_COLUMNS, POSITION_COLUMNS
from sshsift.sources.scratch import materialize

EARTH_RADIUS_KM = 6371.0
_ACCOUNT = ("hostname", "username")


def find_successes_after_other_source_failures(
    events: DataFrame, min_failures: int = 3, lookback: int = 10 * MINUTE
) -> DataFrame:
    """Find successful logins that follow failures on the same host and account from other IPs.

    Avoids joining successes to failures by computing running totals over each account's timeline,
    then subtracting the failures from the successful login's own IP.
    """
    hot_groups = find_hot_groups(events, _ACCOUNT)
    timeline = build_failure_timeline(
        filter_keys_with_both_outcomes(events, _ACCOUNT, min_failures),
        IDENTITY_COLUMNS,
        lookback,
    )
    step = col("step")
    own_failures = col("own_failures")
    timeline = with_running(
        timeline,
        IDENTITY_COLUMNS,
        TIMELINE_ORDER,
        {"own_failures": running_sum(step)},
        hot_groups,
    )
    # Count an IP from its first failure in the lookback window until its last failure expires.
    source_count_delta = when(own_failures == when(step > 0, 1).otherwise(0), step)
    running_totals = {
        "failures": running_sum(step),
        "sources": running_sum(source_count_delta),
        "place": running_sum(lit(1)),
    }
    timeline = with_running(
        timeline, _ACCOUNT, TIMELINE_ORDER, running_totals, hot_groups
    )
    other_failures = col("failures") - own_failures
    return (
        _with_next_other_source_expiry(timeline.filter(step <= 0), hot_groups)
        .filter((step == 0) & (other_failures >= min_failures))
        .select(
            *POSITION_COLUMNS,
            timestamp_micros("instant").alias("event_time"),
            *_ACCOUNT,
            "source_ip",
            other_failures.alias("other_failures"),
            (col("sources") - (own_failures > 0).cast("long")).alias("other_sources"),
            timestamp_micros(col("foreign_expiry") - lookback - 1).alias(
                "first_failure"
            ),
        )
    )


def find_first_logins_from_new_sources(
    events: DataFrame, min_history: int = WEEK
) -> DataFrame:
    """Find each account's first successful login from each new source IP.

    Only reports logins at least `min_history` after the account's earliest successful login.
    """
    keys = ["username", "source_ip"]
    position_fields = [f"first.{name}" for name in POSITION_COLUMNS]
    first_logins = materialize(
        events.filter(is_success())
        .groupBy(*keys)
        .agg(F.min(struct(*EVENT_ORDER, "hostname")).alias("first"))
        .select(
            *keys,
            col("first.event_time").alias("first_login"),
            "first.hostname",
            *position_fields,
        ),
        "first-logins",
    )
    login_micros = micros("first_login")
    with_history = as_of(
        first_logins.withColumn("instant", login_micros - 1),
        first_logins.select("username", "first_login", login_micros.alias("instant")),
        ["username"],
        {
            "known_sources": running_sum(login_micros.isNotNull()),
            "known_since": running_min(login_micros),
        },
    )
    new_source_logins = with_history.filter(
        login_micros - col("known_since") >= min_history
    ).drop("instant", "known_since")
    prior_failures = (
        skew_join(
            events.filter(is_failure()), first_logins.select(*keys, "first_login"), keys
        )
        .filter(micros() < login_micros)
        .groupBy(*keys)
        .agg(count("*").alias("prior_failures"))
    )
    return new_source_logins.join(prior_failures, keys, "left").fillna(
        {"prior_failures": 0}
    )


def find_impossible_travel(
    events: DataFrame,
    network_ranges: DataFrame,
    min_distance_km: float = 500,
    max_speed_kmh: float = 1000,
) -> DataFrame:
    """Find successful logins too far from the account's previous geolocated one for the elapsed time."""
    successes = events.filter(is_success()).select(
        *EVENT_ORDER, "username", "source_ip"
    )
    location_columns = ("source_ip", "latitude", "longitude")
    locations = (
        longest_prefix_match(successes, network_ranges)
        .select(*location_columns)
        .dropna()
    )
    current_login = struct("event_time", *location_columns)
    login_pairs = with_running(
        skew_join(successes, materialize(locations, "places"), ["source_ip"]),
        ["username"],
        EVENT_ORDER,
        {"origin": previous_non_null(current_login)},
        find_hot_groups(successes, ["username"]),
    ).withColumn("distance_km", _great_circle_km(col("origin"), current_login))
    gap_micros = micros() - micros("origin.event_time")
    max_plausible_km = greatest(lit(min_distance_km), gap_micros / HOUR * max_speed_kmh)
    return login_pairs.filter(
        col("origin").isNotNull() & (col("distance_km") > max_plausible_km)
    ).select(
        *POSITION_COLUMNS,
        "username",
        "event_time",
        "source_ip",
        col("origin.source_ip").alias("previous_ip"),
        "distance_km",
        (gap_micros / SECOND).alias("gap_seconds"),
    )


def _with_next_other_source_expiry(
    timeline: DataFrame, hot_groups: HotGroups
) -> DataFrame:
    """Add `foreign_expiry`, the time of the account's next failure expiry from a different IP.

    That expiry belongs to the oldest failure from another IP still in the lookback window. It is
    the next expiry or, if that one has the row's own IP, the first expiry where the IP changes.
    """
    reverse_order = [-col("place")]
    is_expiry = col("step") < 0
    expiry = when(is_expiry, struct("source_ip", "instant"))
    timeline = with_running(
        timeline,
        _ACCOUNT,
        reverse_order,
        {"next": previous_non_null(expiry)},
        hot_groups,
    )
    other_source_expiry = when(
        col("next.source_ip") != col("source_ip"), col("next.instant")
    )
    next_change_agg = {
        "next_change": previous_non_null(when(is_expiry, other_source_expiry))
    }
    timeline = with_running(
        timeline, _ACCOUNT, reverse_order, next_change_agg, hot_groups
    )
    return timeline.withColumn(
        "foreign_expiry", coalesce(other_source_expiry, "next_change")
    )


def _great_circle_km(start: Column, end: Column) -> Column:
    def haversine(coordinate: str) -> Column:
        return sin(radians(end[coordinate] - start[coordinate]) / 2) ** 2

    longitude_scale = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    central_haversine = haversine("latitude") + longitude_scale * haversine("longitude")
    return (
        2
        * EARTH_RADIUS_KM
        * asin(sqrt(least(greatest(central_haversine, lit(0.0)), lit(1.0))))
    )
