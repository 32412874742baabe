"""Compare the estimates from sketch-based jobs with exact results."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from sshsift.health import collection, volumes
from sshsift.plans import health
from tests.builders import (
    at,
    make_events_df,
    failure,
    collect_records,
    success,
    make_table_df,
    values,
)


@pytest.fixture(scope="module")
def crowd() -> list[dict]:
    """Generate login failures with date gaps and far more usernames than a sketch can track."""
    rng = random.Random(7)
    events = []
    for _ in range(60_000):
        minute = 1440 * rng.choice([0, 0, 0, 1, 6, 7, 20])
        delay = timedelta(microseconds=int(rng.paretovariate(1) * 1e6) - 3_000_000)
        user_suffix = (
            int(rng.paretovariate(0.8)) if rng.random() < 0.4 else rng.random()
        )
        event = failure(
            minute,
            username=f"n{user_suffix}",
            source_ip=f"::{rng.randint(1, 30_000):x}",
        )
        events.append(
            {**event, "received_at": rng.choice([at(minute) + delay] * 9 + [None])}
        )
    return [*events, failure(1440 * 40), success(1440 * 50, received_at=at(1440 * 50))]


def assert_is_quantile(estimate, population: list, quantile: float) -> None:
    ranks = [
        rank for rank, value in enumerate(sorted(population), 1) if value == estimate
    ]
    size = len(population)
    assert any(abs(rank - quantile * size) <= size / 500 + 1 for rank in ranks)


def test_distinct_counts_are_within_three_percent(spark, crowd):
    def expect_distinct_count(field, end_date, days):
        window_events = (
            e
            for e in failed_events
            if 0 <= (end_date - e["event_time"].date()).days < days
        )
        return pytest.approx(len({event[field] for event in window_events}), rel=0.03)

    failed_events = [event for event in crowd if event["status"] == "failure"]
    sketches = volumes.build_daily_sketches(make_events_df(spark, crowd))
    rows = collect_records(volumes.estimate_daily_and_weekly_distinct(sketches))
    daily_counts = Counter(event["event_time"].date() for event in failed_events)
    assert {row["event_date"]: row["failures"] for row in rows} == daily_counts
    for row in rows:
        assert row["day_sources"] == expect_distinct_count(
            "source_ip", row["event_date"], 1
        )
        assert row["day_usernames"] == expect_distinct_count(
            "username", row["event_date"], 1
        )
        assert row["week_sources"] == expect_distinct_count(
            "source_ip", row["event_date"], 7
        )

    start_date = at(1440).date()
    end_date = at(1440 * 20).date()
    (overall,) = collect_records(
        volumes.estimate_distinct_between(sketches, start_date, end_date)
    )
    assert overall["sources"] == expect_distinct_count("source_ip", end_date, 20)


def test_finds_all_frequent_usernames_with_counts_within_tolerance(spark, crowd):
    exact_counts = Counter(
        event["username"] for event in crowd if event["status"] == "failure"
    )
    total = exact_counts.total()
    result = values(
        volumes.most_guessed_names(make_events_df(spark, crowd).repartition(3))
    )
    assert {name for name, _, _ in result} >= {
        n for n, c in exact_counts.items() if c >= 0.005 * total
    }
    for name, estimate, reported_total in result:
        assert exact_counts[name] >= 0.004 * total
        assert abs(estimate - exact_counts[name]) <= 0.0005 * total
        assert reported_total == total


def test_delay_quantiles_are_within_rank_error_bound(spark, crowd):
    delays = defaultdict(list)
    for event in crowd:
        if arrival := event.get("received_at"):
            delays[arrival.date()].append(
                (arrival - event["event_time"]) // timedelta.resolution
            )
    rows = values(
        collection.daily_delay_quantiles(make_events_df(spark, crowd).repartition(5))
    )
    assert {row[0]: row[1] for row in rows} == {
        day: len(day_delays) for day, day_delays in delays.items()
    }
    for day, _, *estimates in rows:
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True):
            assert_is_quantile(estimate, delays[day], quantile)


def test_peak_quantiles_are_within_rank_error_bound(spark):
    rng = random.Random(8)
    peaks, events = {"vpn": [], "unknown": []}, []
    for source_index in range(1500):
        zone, prefix = rng.choice([("vpn", "2001:db8:"), ("unknown", "2001:db9:")])
        peaks[zone].append(min(int(rng.paretovariate(1)), 60))
        minutes = [100, *rng.choices([0, 2, 5], k=peaks[zone][-1])]
        events += [
            failure(minute, source_ip=f"{prefix}:{source_index + 1:x}")
            for minute in minutes
        ]
    ranges = make_table_df(
        spark, "network_ranges", [{"cidr": "2001:db8::/32", "net_zone": "vpn"}]
    )
    rows = values(volumes.peak_sizes_by_zone(make_events_df(spark, events), ranges))
    assert [row[0] for row in rows] == sorted(peaks)
    for zone, source_count, alerting_count, *estimates in rows:
        assert (source_count, alerting_count) == (
            len(peaks[zone]),
            sum(peak >= 5 for peak in peaks[zone]),
        )
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_is_quantile(estimate, peaks[zone], quantile)


def test_returns_no_frequent_usernames_without_failures(spark):
    assert volumes.most_guessed_names(make_events_df(spark, [success(0)])).isEmpty()


def test_stored_sketches_reproduce_estimates_without_events(
    spark, awkward_tables, tmp_path
):
    estimates = health.approx_distinct_sources(spark, awkward_tables, str(tmp_path))
    stored_sketches = spark.read.parquet(f"{tmp_path}/daily_sketches")
    assert values(
        volumes.estimate_daily_and_weekly_distinct(stored_sketches)
    ) == values(estimates)
