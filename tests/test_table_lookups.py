"""Tests that per-batch reads of an upsert table do not grow with the table's size or age."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from sshsift.detection.catalog import BRUTE_FORCE
from sshsift.sources import commits, filesystem
from sshsift.sources.commits import UpsertTable
from sshsift.streaming.alerts import LiveAlerts
from tests.builders import (
    SMALL_DATA_CONF,
    make_events_df,
    failures,
    session_settings,
    values,
)

SCHEMA = "key string, value bigint"


@pytest.fixture(autouse=True)
def few_rows(spark):
    with session_settings(spark, SMALL_DATA_CONF):
        yield


def make_unclustered_df(ids_df: DataFrame) -> DataFrame:
    """Hash IDs into keys whose ranges overlap across files, preventing min/max data skipping."""
    return ids_df.selectExpr("md5(string(id)) AS key", "id AS value")


def rows_scanned(df: DataFrame) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_small_key_lookup_skips_unrelated_files(spark, tmp_path):
    store = UpsertTable(
        spark, str(tmp_path), ["key"], SCHEMA, order=["key"], indexed="key"
    )
    store.upsert(make_unclustered_df(spark.range(40_000, numPartitions=8)), 0)
    lookup_keys_df = make_unclustered_df(spark.range(100)).select("key")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = store.current(lookup_keys_df)
        assert rows_scanned(result_df) <= 5000
    assert values(result_df, "value") == [(n,) for n in range(100)]
    assert sum(file.stat().st_size for file in tmp_path.rglob("part-*")) < 3 << 20


@pytest.mark.parametrize("most_probes", [2, 1000])
def test_probe_and_join_lookups_return_same_rows(spark, tmp_path, most_probes):
    store = UpsertTable(spark, str(tmp_path), ["key"], SCHEMA, indexed="key")
    initial_df = spark.range(5, numPartitions=1).selectExpr(
        "string(id) AS key", "id AS value"
    )
    store.upsert(initial_df, 0)
    updates_df = initial_df.filter("value = 1").selectExpr("key", "value + 10 AS value")
    store.upsert(updates_df, 1, removed=initial_df.filter("value = 2"))
    lookup_keys_df = spark.sql(
        "SELECT explode(array('0', '0', '1', '2', '9', NULL)) AS key"
    )
    with patch.object(commits, "_MOST_PROBES", most_probes):
        assert values(store.current(lookup_keys_df)) == [("0", 0), ("1", 11)]
        assert values(store.current(lookup_keys_df.limit(0))) == []


def test_commit_resolves_previous_snapshot_without_listing_old_commits(spark, tmp_path):
    store = UpsertTable(spark, str(tmp_path), ["key"], SCHEMA, rewrite_every=2)

    def upsert_row(commit_id: int) -> None:
        store.upsert(
            make_unclustered_df(spark.range(commit_id, commit_id + 1, numPartitions=1)),
            commit_id,
        )

    def read_values_before(commit_id: int) -> list[int]:
        return [
            value for (value,) in values(store.before(commit_id).current(), "value")
        ]

    upsert_row(0)
    with patch.object(filesystem, "names_in", side_effect=AssertionError("listed")):
        for commit_id in (1, 2, 3):
            upsert_row(commit_id)
        assert (read_values_before(2), read_values_before(4)) == ([0, 1], [0, 1, 2, 3])
    upsert_row(5)
    assert (read_values_before(0), read_values_before(5), read_values_before(6)) == (
        [],
        [0, 1, 2, 3],
        [0, 1, 2, 3, 5],
    )


def test_batch_looks_up_only_source_ips_that_trigger_alerts(spark, tmp_path):
    job = LiveAlerts(spark, str(tmp_path), rules=[BRUTE_FORCE])
    job.merge(
        make_events_df(
            spark, [*failures(*[0] * 5), *failures(*[0] * 5, source_ip="10.0.0.8")]
        ),
        0,
    )
    new_events = [
        *failures(1),
        *failures(500, source_ip="10.0.0.8"),
        *failures(1, source_ip="10.0.0.9"),
    ]
    original_current = UpsertTable.current
    with patch.object(
        UpsertTable, "current", autospec=True, side_effect=original_current
    ) as mock_current:
        job.merge(make_events_df(spark, new_events), 1)
    assert values(mock_current.call_args.args[1]) == [("10.0.0.7",)]
    assert values(job.alerts(), "source_ip", "event_count") == [
        ("10.0.0.7", 6),
        ("10.0.0.8", 5),
    ]
