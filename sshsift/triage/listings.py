"""Match events against time-bounded CIDR listings: approved test tickets and threat feeds.

A listing is valid over the half-open interval [start, end); with a null end it never expires.
Events are never joined to individual listings. Instead, an as-of lookup per CIDR matches an event
if and only if it precedes the maximum end time of the listings that have already started.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from sshsift.detection.matching import find_hits
from sshsift.functions.times import DAY, FOREVER, floor_div, micros, time_bucket
from sshsift.operators.as_of import as_of, count_covering_spans
from sshsift.operators.joins import shuffled_join, skew_join
from sshsift.operators.networks import join_containing_ranges
from sshsift.operators.ordered import running_max
from sshsift.operators.rollup import status_counts, time_span_aggregates
from sshsift.schemas import POSITION_COLUMNS
from sshsift.settings import DEFAULT_SETTINGS, DetectionSettings
from sshsift.sources.scratch import materialize


def covered_events(events: DataFrame, approved_tests: DataFrame) -> DataFrame:
    """Return the distinct events covered by an approved test, each with one matching `ticket_id`."""
    tickets = approved_tests.filter(col("ticket_state") == "approved").select(
        "cidr",
        col("hostname").alias("target"),
        micros("starts_at").alias("instant"),
        struct(_end("ends_at").alias("end"), "ticket_id").alias("ticket"),
    )
    # Match each event against both host-specific tickets and wildcard (null hostname) tickets.
    targets = explode(array("hostname", lit(None)))
    probes = _join_events_to_listed_ranges(events, tickets).withColumn(
        "target", targets
    )
    return (
        as_of(
            probes, tickets, ["cidr", "target"], {"longest": running_max(col("ticket"))}
        )
        .filter(col("instant") < col("longest.end"))
        .groupBy(*events.columns)
        .agg(F.min("longest.ticket_id").alias("ticket_id"))
    )


def evaluate_suppressions(
    events: DataFrame,
    covered: DataFrame,
    settings: DetectionSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each hit with its `count_after` and `outcome` once covered events are excluded.

    The outcome is 'suppressed', 'changed' or 'kept'. Every rule evaluates source IPs
    independently, so detection is rerun only for IPs with covered events.
    """
    hits = find_hits(events, settings)
    tester_ips = covered.select("source_ip", lit(True).alias("is_tester")).distinct()
    tester_events = skew_join(
        events.drop("raw"), tester_ips, ["source_ip"], "left_semi"
    )
    uncovered = materialize(
        tester_events.join(covered, list(POSITION_COLUMNS), "left_anti"),
        "uncovered-events",
    )
    stats = struct("first_seen", "last_seen", "event_count")
    rerun_hits = find_hits(uncovered, settings).select(
        "alert_key", stats.alias("rerun")
    )

    stats_after = when(col("is_tester"), col("rerun")).otherwise(stats)
    outcome = when(stats_after == stats, "kept").when(stats_after != stats, "changed")
    return (
        skew_join(hits, tester_ips, ["source_ip"], "left")
        .join(rerun_hits, "alert_key", "left")
        .select(
            *hits.columns,
            stats_after["event_count"].alias("count_after"),
            outcome.otherwise("suppressed").alias("outcome"),
        )
    )


def find_threat_listed_sources(
    events: DataFrame, threat_indicators: DataFrame
) -> DataFrame:
    """Aggregate events and indicators for each IP that was active while listed in a threat feed."""
    listings = threat_indicators.distinct().withColumn("end", _end("expires_at"))
    event_cols = (*POSITION_COLUMNS, "source_ip", "status", "event_time")
    # Materialize because `as_of` scans its input several times and would recompute upstream joins.
    candidates = materialize(
        _join_events_to_listed_ranges(events.select(*event_cols), listings),
        "events-in-ranges",
    )
    starts = listings.select("cidr", "end", micros("listed_at").alias("instant"))
    with_ends = as_of(
        candidates, starts, ["cidr"], {"latest_end": running_max(col("end"))}
    )
    matched_events = materialize(
        with_ends.filter(col("instant") < col("latest_end")), "listed-events"
    )

    activity = (
        matched_events.select(*event_cols)
        .distinct()
        .groupBy("source_ip")
        .agg(*status_counts(), *time_span_aggregates())
        .withColumnsRenamed({"first_seen": "first_match", "last_seen": "last_match"})
    )
    candidate_listings = materialize(
        _listings_on_active_days(matched_events, listings), "possible-listings"
    )
    # A listing matches if the IP's last event before expiry is at or after `listed_at`.
    with_last_event = as_of(
        candidate_listings.withColumn("instant", col("end") - 1),
        matched_events.select("source_ip", "cidr", "instant", "event_time"),
        ["source_ip", "cidr"],
        {"last_event": running_max(col("event_time"))},
    )
    indicators = (
        with_last_event.filter(col("last_event") >= col("listed_at"))
        .groupBy("source_ip")
        .agg(
            count("*").alias("indicators"),
            sort_array(collect_set("feed")).alias("feeds"),
            F.max("confidence").alias("max_confidence"),
        )
    )
    return activity.join(indicators.hint("merge"), "source_ip")


def with_active_listings(events: DataFrame, threat_indicators: DataFrame) -> DataFrame:
    """Return events from CIDR ranges that were ever listed, with an `active_listings` count."""
    listings = threat_indicators.distinct()
    range_counts = count_covering_spans(
        _join_events_to_listed_ranges(events, listings),
        listings.filter(micros("listed_at") < _end("expires_at")),
        ["cidr"],
        start=micros("listed_at"),
        end=_end("expires_at") - 1,
        counts={"active_listings": lit(True)},
    )
    return range_counts.groupBy(*events.columns).agg(
        F.sum("active_listings").alias("active_listings")
    )


def _listings_on_active_days(
    matched_events: DataFrame, listings: DataFrame
) -> DataFrame:
    """Join each IP to the listings for its CIDR ranges that were valid on a day it was active."""
    activity = matched_events.select(
        "source_ip", "cidr", time_bucket(DAY).alias("day")
    ).distinct()
    is_valid = col("day").between(
        time_bucket(DAY, "listed_at"), floor_div(col("end") - 1, DAY)
    )
    listing_days = shuffled_join(
        listings, activity.select("cidr", "day").distinct(), ["cidr"]
    )
    daily_matches = shuffled_join(
        activity, listing_days.filter(is_valid), ["cidr", "day"]
    )
    return daily_matches.drop("day").distinct()


def _end(time: str) -> Column:
    return coalesce(micros(time), lit(FOREVER))


def _join_events_to_listed_ranges(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Return one row per event and distinct listed `cidr` containing its IP, adding `instant`."""
    ranges = join_containing_ranges(
        events, listings.select("cidr").distinct(), shuffled_join
    )
    ranges = materialize(ranges.select("source_ip", "cidr"), "listed-ranges")
    return skew_join(events, ranges, ["source_ip"]).withColumn("instant", micros())
