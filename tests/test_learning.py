"""Tests for the ML models, using held-out accuracy and injected patterns."""

import math
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import expr

from sshsift.ingest.logins import classify_lines, skipped_lines
from sshsift.learning import behaviour, habits, templates, triage_model
from sshsift.plans import learning
from sshsift.schemas import POSITION_COLUMNS
from sshsift.sources.tables import read_table, read_tables
from tests.builders import (
    at,
    make_events_df,
    failure,
    make_lines_df,
    collect_records,
    success,
    make_table_df,
    values,
)


def area_under_roc(positives: list[float], negatives: list[float]) -> float:
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))


def test_triage_model_meets_holdout_auc_and_scores_identically_after_reload(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    scored = collect_records(
        learning.alert_triage_model(spark, data_dir, str(tmp_path))
    )
    positives, negatives = (
        [row["score"] for row in scored if row["label"] == label] for label in (1, 0)
    )
    assert area_under_roc(positives, negatives) >= 0.8

    unlabelled_df = triage_model.with_features(
        *read_tables(spark, data_dir, "alert_archive", "network_ranges")
    )
    rescored_df = triage_model.score(
        unlabelled_df, PipelineModel.load(f"{tmp_path}/model")
    )
    reloaded_scores = dict(values(rescored_df, "alert_id", "score"))
    assert all(reloaded_scores[row["alert_id"]] == row["score"] for row in scored)


def test_triage_model_scores_incomplete_alerts_deterministically(spark, awkward_tables):
    first, second = (
        values(learning.alert_triage_model(spark, awkward_tables)) for _ in range(2)
    )
    recent_df = read_table(spark, awkward_tables, "alert_archive").filter(
        "generated_at > '2025-11-05'"
    )
    assert [(alert_id,) for alert_id, _, _ in first] == values(
        recent_df.select("alert_id").distinct()
    )
    assert all(0 <= score <= 1 for _, _, score in first)
    assert [row[2] for row in first] == pytest.approx(
        [row[2] for row in second], abs=1e-6
    )


@pytest.mark.parametrize(("label", "expected"), [(None, 0.5), (0, 0), (1, 1)])
def test_triage_model_handles_unlabelled_or_single_class_training_data(
    spark, tmp_path, label, expected
):
    train_df = spark.createDataFrame(
        [(["a"], label)] * 3, "traits array<string>, label int"
    )
    scored_df = triage_model.score(
        train_df, triage_model.train(train_df, str(tmp_path))
    )
    assert scored_df.first()["score"] == pytest.approx(expected, abs=0.01)


def test_clusters_are_compact_and_independent_of_partitioning(spark, data_root):
    events_df = read_table(spark, str(data_root / "sf0.01"), "auth_events")
    rows = values(behaviour.cluster_sources(events_df))
    assert rows == values(behaviour.cluster_sources(events_df.repartition(5)))

    points = np.log1p([row[1:6] for row in rows])
    labels = np.array([row[6] for row in rows])
    assert set(labels) == set(range(6))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert ((points - centroids[labels]) ** 2).sum() <= 0.3 * points.var(
        axis=0
    ).sum() * len(points)


def test_clustering_handles_few_or_no_addresses(spark):
    busy_source_events = [
        failure(0),
        failure(59, username="Kim"),
        success(60, hostname="node-2"),
        failure(0),
    ]
    same_profile_events = [failure(0, source_ip="::1"), failure(0, source_ip="::2")]
    rows = values(
        behaviour.cluster_sources(
            make_events_df(spark, busy_source_events + same_profile_events)
        )
    )
    assert [row[1:6] for row in rows] == [
        (3, 1, 2, 2, 2),
        (1, 0, 1, 1, 1),
        (1, 0, 1, 1, 1),
    ]
    assert rows[0][6] != rows[1][6] == rows[2][6]
    assert behaviour.cluster_sources(make_events_df(spark, [])).isEmpty()


def test_login_scores_detect_injected_takeovers(spark):
    rng = random.Random(9)
    events = []
    for user in range(30):
        normal_fields = {"username": f"u{user}", "source_ip": f"10.{user % 3}.0.{user}"}
        for day in range(20):
            host = f"node-{user + (rng.random() < 0.2)}"
            events.append(
                success(
                    1440 * day + rng.uniform(0, 400), hostname=host, **normal_fields
                )
            )
        takeover_fields = {
            "source_ip": "192.0.2.5",
            "hostname": "db",
            "source_file": "takeover",
        }
        events.append(
            success(1440 * rng.randint(10, 19), username=f"u{user}", **takeover_fields)
        )
    ranges_df = make_table_df(
        spark, "network_ranges", [{"cidr": "10.0.0.0/8", "net_zone": "internal"}]
    )
    scores_df = habits.score_logins(
        make_events_df(spark, events),
        ranges_df,
        make_table_df(spark, "account_history"),
    )
    scored = values(scores_df, "source_file", "score")
    assert len(scored) == len(events)
    takeover_scores, normal_scores = (
        [s for file, s in scored if file == f] for f in ("takeover", "auth.log")
    )
    assert area_under_roc(takeover_scores, normal_scores) >= 0.98


def test_login_scores_use_prior_days_and_account_history(spark, either_way):
    events = (
        [success(0)] * 7
        + [success(1440, hostname="db")] * 2
        + [failure(9), success(2880)]
    )
    account_dormant = {
        "change_id": 1,
        "username": "kim",
        "valid_from": at(2880),
        "account_state": "dormant",
    }
    account_created = {"change_id": 0, "username": "kim", "valid_from": at(0)}
    scores_df = habits.score_logins(
        make_events_df(spark, events),
        make_table_df(spark, "network_ranges"),
        make_table_df(spark, "account_history", [account_created, account_dormant]),
    )
    assert values(scores_df, "earlier_logins", "score", "main_reason") == [
        *[(0, 0, None)] * 7,
        *[(7, 3 + 3, "host")] * 2,
        (9, pytest.approx(4 + math.log2(11 / 9)), "account_state"),
    ]


def test_first_login_is_scored_against_fleet_baseline(spark):
    second_day_events = [
        success(1440),
        success(1440, username="listed"),
        success(1440, username="stranger", source_ip="192.0.2.5"),
        success(1440, username="unlisted"),
    ]
    known_accounts = [
        {"username": name, "valid_from": at(0)}
        for name in ("kim", "listed", "stranger")
    ]
    scores_df = habits.score_logins(
        make_events_df(spark, [*[success(0)] * 15, *second_day_events]),
        make_table_df(spark, "network_ranges"),
        make_table_df(spark, "account_history", known_accounts),
    )
    assert values(
        scores_df.filter("line_number > 15"), "username", "score", "main_reason"
    ) == [
        ("kim", 0, None),
        ("listed", 0, None),
        ("stranger", 4 + 4, "network"),
        ("unlisted", 1, "account_state"),
    ]


def test_login_scores_rank_reviewed_takeovers_above_owner_logins(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    reviews_by_login = read_table(spark, data_dir, "login_reviews").groupBy(
        *POSITION_COLUMNS
    )
    verdicts_df = reviews_by_login.agg(
        expr("max_by(verdict, (reviewed_at, review_id)) AS verdict")
    )
    reviewed_df = learning.unusual_login_scores(spark, data_dir).join(
        verdicts_df, list(POSITION_COLUMNS)
    )
    scored = values(reviewed_df, "verdict", "score")
    takeover_scores, owner_scores = (
        [s for verdict, s in scored if verdict == v] for v in ("takeover", "owner")
    )
    assert area_under_roc(takeover_scores, owner_scores) >= 0.8


def test_template_mining_recovers_formats_of_synthetic_lines(spark):
    names = ["ana", "ben", "cyd", "dee", "eli", "svc42"]
    raw_lines = ["# rotated", "# rotated", "  ", "", failure(0)["raw"]]
    for number, name in enumerate(names):
        header = f"Dec  {number + 1} 01:00:00 node-{number}"
        raw_lines += [
            f"{header} sshd[{number}]: Invalid user {name} from 10.0.0.{number} port 4{number}",
            f"{header} sshd: session opened for user {name}",
            f"{header} sshd:  session closed for\tuser {name}",
            f"{header} sudo: {name} : PWD=/home/{name} ; COMMAND=/bin/ls {' -l' * number}",
        ]
    templates_df = templates.mine_templates(
        skipped_lines(classify_lines(make_lines_df(spark, raw_lines)))
    )
    assert values(templates_df, "program", "template", "lines") == [
        ("", "", 1),
        ("", "# rotated", 2),
        ("sshd", "Invalid user <*> from <*> port <*>", 6),
        ("sshd", "session closed for user <*>", 6),
        ("sshd", "session opened for user <*>", 6),
        ("sudo", "<*> : PWD=<*> ; COMMAND=<*>", 6),
    ]


def test_top_templates_cover_nearly_all_skipped_lines(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    template_rows = collect_records(
        learning.skipped_line_templates(spark, data_dir), "lines"
    )
    skipped_df = skipped_lines(
        classify_lines(read_table(spark, data_dir, "log_lines"), 2025)
    )
    assert sum(row["lines"] for row in template_rows) == skipped_df.count()
    assert sum(row["share"] for row in template_rows[-25:]) >= 0.95
