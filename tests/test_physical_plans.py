"""Tests for physical plan properties that affect scalability."""

import re
from collections import Counter
from unittest.mock import patch

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from sshsift import parse_events
from sshsift.detection import alerts
from sshsift.detection.alerts import build_alerts
from sshsift.detection.lookback import filter_near_suspect_successes
from sshsift.detection.matching import find_hits
from sshsift.functions.times import MINUTE
from sshsift.investigation import movement
from sshsift.operators.joins import lookup_join, skew_join
from sshsift.operators.windows import Trailing, peak_windows_in_slices
from sshsift.plans import archive, detection, health, reports
from sshsift.schemas import IDENTITY_COLUMNS
from sshsift.sources.tables import read_table
from sshsift.stores import ingested
from sshsift.streaming import alerts as live_alerts
from sshsift.triage import listings
from tests.builders import (
    at,
    make_events_df,
    failures,
    session_settings,
    success,
    make_table_df,
    values,
)


def plan(df: DataFrame, capsys, mode: str = "simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def test_parsing_evaluates_regex_once_without_shuffle_or_python_udfs(
    spark, awkward_tables, capsys
):
    events_df = parse_events(read_table(spark, awkward_tables, "log_lines"))
    plan_text = plan(
        events_df.filter("status = 'failure' AND source_ip LIKE '10.%'"), capsys
    )
    assert plan_text.count("(?<hostname>") == 1
    assert not re.search("Exchange|Python|Arrow", plan_text)


def test_all_rules_share_one_scan_and_one_shuffle(spark, awkward_tables, capsys):
    plan_text = plan(
        build_alerts(read_table(spark, awkward_tables, "auth_events")), capsys
    )
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (1, 1)
    assert not re.search("Join|Cartesian|Python|Arrow", plan_text)


def test_raw_lines_for_hot_ips_are_scanned_once_and_limited_before_shuffle(
    spark, splitting, awkward_tables, capsys
):
    with patch.object(
        alerts, "materialize", wraps=alerts.materialize
    ) as materialize_spy:
        plan_text = plan(
            build_alerts(read_table(spark, awkward_tables, "auth_events")), capsys
        )
    (matches_plan,) = (
        plan(call.args[0], capsys, "formatted")
        for call in materialize_spy.call_args_list
    )
    assert matches_plan.count("raw:string") == 1
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan_text)
    assert "_chunk" not in plan_text


def test_hot_key_peak_windows_use_one_scan_and_no_join(spark, awkward_tables, capsys):
    events_df = read_table(spark, awkward_tables, "auth_events")
    plan_text = plan(
        peak_windows_in_slices(events_df, ["source_ip"], {Trailing(MINUTE): 1}), capsys
    )
    assert (
        plan_text.count("FileScan"),
        plan_text.count("Exchange"),
        plan_text.count("Join"),
    ) == (1, 3, 0)


def test_prefilter_keeps_only_events_near_suspect_success_in_long_attack(spark):
    benign_logins = [success(minute, username="lee") for minute in range(0, 3000, 7)]
    benign_failures = failures(*range(0, 3000, 30), username="lee")
    events_df = make_events_df(
        spark,
        [*failures(*range(3000)), success(2005), *benign_logins, *benign_failures],
    )
    filtered_df = filter_near_suspect_successes(
        events_df, IDENTITY_COLUMNS, 10 * MINUTE, failures=3
    )
    expected_minutes = sorted([*range(1990, 2010), 2005])
    assert values(filtered_df, "username", "event_time") == [
        ("kim", at(minute)) for minute in expected_minutes
    ]


def test_archived_evidence_check_uses_one_scan_and_one_shuffle(
    spark, awkward_tables, capsys
):
    plan_text = plan(archive.archived_evidence_check(spark, awkward_tables), capsys)
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (1, 1)
    assert not re.search("Join|Cartesian|Python|Arrow", plan_text)


def test_lookup_join_balances_partitions_without_aqe_or_auto_broadcast(spark):
    df = spark.range(9000, numPartitions=10).selectExpr(
        "if(id % 3 = 0, -1, id % 900) key", "id"
    )
    lookup_df = df.groupBy("key").agg(
        count("*").alias("uses"), F.min("id").alias("least")
    )
    unoptimized_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, unoptimized_conf):
        joined_df = lookup_join(df, lookup_df, ["key"], "uses")
        actual = values(joined_df.select("id", "least", spark_partition_id()))
    assert [row[:2] for row in actual] == [
        (n, n % 900 if n % 3 else 0) for n in range(9000)
    ]
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 1200


def test_scans_use_column_pruning_and_predicate_pushdown(spark, awkward_tables, capsys):
    hits_plan = plan(
        find_hits(read_table(spark, awkward_tables, "auth_events")), capsys, "formatted"
    )
    assert "raw:string" not in hits_plan
    counts_plan = plan(
        detection.trailing_count(spark, awkward_tables), capsys, "formatted"
    )
    assert "EqualTo(status,failure)" in counts_plan
    assert "username:string" not in counts_plan


def test_skew_join_splits_hot_key_between_two_aggregations(spark, capsys):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 999) key", "id"
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_conf):
        joined_df = skew_join(df, df.groupBy("key").count(), ["key"])
        totals_df = joined_df.groupBy("key").agg(F.sum(col("id") / col("count")))
        totals_df.collect()
    assert "SortMergeJoin(skew=true)" in plan(totals_df, capsys)


def test_peak_windows_use_one_scan_one_shuffle_and_no_join(
    spark, awkward_tables, capsys
):
    plan_text = plan(detection.peak_window(spark, awkward_tables), capsys)
    assert (
        plan_text.count("FileScan"),
        plan_text.count("Exchange"),
        plan_text.count("Join"),
    ) == (1, 1, 0)


def test_auth_activity_is_preaggregated_before_rollup(spark, awkward_tables, capsys):
    _, expand_input_plan = plan(
        health.auth_activity_rollup(spark, awkward_tables), capsys
    ).split("Expand")
    assert (
        expand_input_plan.count("Exchange") == expand_input_plan.count("FileScan") == 1
    )


def test_incremental_ingest_does_not_reread_ingested_file_contents(
    spark, awkward_tables, tmp_path, capsys
):
    uploads_df = read_table(spark, awkward_tables, "log_files")
    with patch.object(
        ingested, "materialize", wraps=ingested.materialize
    ) as materialize_spy:
        for _ in range(2):
            ingested.IngestedEventStore(spark, str(tmp_path)).take(uploads_df)
    plans = [
        plan(call.args[0], capsys, "formatted")
        for call in materialize_spy.call_args_list
    ]
    assert (
        "file_bytes" not in plans[0] and "GreaterThanOrEqual(collected_at" in plans[1]
    )
    assert "PushedFilters: [IsNull(collected_at)" in plans[-1]


def test_lateral_movement_hop_joins_only_logins_shortly_after_frontier(run_job):
    hosts = [{"hostname": "node-1", "host_ip": "10.9.0.1"}]
    daily_logins = [
        success(1440 * day + 5, source_ip="10.9.0.1", hostname="db")
        for day in range(20)
    ]
    events = [*failures(0, 0, 0), success(0), *daily_logins]
    with patch.object(
        movement, "rows_with_match", wraps=movement.rows_with_match
    ) as join_spy:
        run_job("lateral_movement", auth_events=events, host_assets=hosts)
    assert [call.args[0].count() for call in join_spy.call_args_list] == [1, 1]


def test_source_ip_joins_only_indicators_listed_on_its_active_days(run_job):
    events = [success(1440 * day, source_ip=f"10.0.0.{day}") for day in range(20)]
    daily_indicators = [
        {"indicator_id": day, "cidr": "10.0.0.0/8", "feed": "a"}
        | {"listed_at": at(1440 * day), "expires_at": at(1440 * day + 60)}
        for day in range(20)
    ]
    with patch.object(listings, "as_of", wraps=listings.as_of) as as_of_spy:
        run_job(
            "reputation_matches", auth_events=events, threat_indicators=daily_indicators
        )
    assert [call.args[0].count() for call in as_of_spy.call_args_list] == [20, 20]


def test_streaming_success_after_failures_prefilters_benign_logins(run_job):
    input_counts = []

    def outline_alerts_spy(events_df, *args):
        input_counts.append(events_df.count())
        return alerts.outline_alerts(events_df, *args)

    benign_logins = [success(minute, username="lee") for minute in range(300)]
    events = [
        success(3),
        *benign_logins,
        *failures(*range(300), username="root"),
        *failures(0, 1, 2),
    ]
    with patch.object(live_alerts, "outline_alerts", outline_alerts_spy):
        actual = run_job("stream_success_after_failures", auth_events=events)
    assert actual == [("node-1", "10.0.0.7", "kim", at(0), at(3), 4)]
    assert max(input_counts) == 4


def test_reputation_lookup_does_not_broadcast_threat_indicators(spark, capsys):
    indicator = {
        "indicator_id": 1,
        "cidr": "10.0.0.0/8",
        "feed": "a",
        "listed_at": at(0),
    }
    indicators_df = make_table_df(spark, "threat_indicators", [indicator])
    with patch.object(
        listings, "materialize", wraps=listings.materialize
    ) as materialize_spy:
        result_df = listings.find_threat_listed_sources(
            make_events_df(spark, failures(1, 2)), indicators_df
        )
    step_dfs = [*(call.args[0] for call in materialize_spy.call_args_list), result_df]
    # Allow one broadcast of the prefix lengths, and one of the listed IPs if Spark estimates them as small.
    assert sum(plan(df, capsys).count("BroadcastExchange") for df in step_dfs) <= 2
    assert values(result_df, "source_ip", "failures", "indicators") == [
        ("10.0.0.7", 2, 1)
    ]


def test_alert_summary_rereads_ranked_alerts_without_join_or_shuffle(
    spark, awkward_tables, capsys
):
    summary_df = reports.logs_to_alert_summary(spark, awkward_tables)
    plan_text = plan(summary_df, capsys)
    assert plan_text.count("FileScan") == 1
    assert not re.search("Join|Exchange", plan_text)
    ranks = values(summary_df, "alert_rank")
    assert ranks and ranks == [(rank + 1,) for rank in range(len(ranks))]
