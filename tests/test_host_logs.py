"""Test that single-pass log parsing matches running the login and activity parsers separately."""

from unittest.mock import patch

from sshsift import parse_events
from sshsift.investigation import host_logs
from sshsift.investigation.host_activity import parse_activity_records
from sshsift.investigation.host_logs import parse_host_logs
from sshsift.plans import LOG_YEAR
from sshsift.sources.tables import read_tables
from tests.builders import make_lines_df, record, make_session_message, values

# Synthetic login message.
LOGIN = "Accepted password for kim from 10.0.0.7 port 22"


def assert_matches_separate_parsing(auth_lines, admin_lines):
    logs = parse_host_logs(auth_lines, admin_lines, LOG_YEAR)
    assert values(logs.logins.drop("pid")) == values(parse_events(auth_lines, LOG_YEAR))
    all_lines = auth_lines.unionByName(admin_lines)
    assert values(logs.activity) == values(parse_activity_records(all_lines, LOG_YEAR))
    return logs


def test_single_pass_matches_separate_parsers_on_sample_logs(spark, data_root):
    tables = read_tables(spark, str(data_root / "sf0.01"), "log_lines", "admin_lines")
    assert_matches_separate_parsing(*tables)


def test_parses_logins_only_from_sshd_lines_in_auth_logs(spark):
    raw_lines = [
        record(0, f"sshd[7]: {LOGIN}"),
        record(1, f"sshd:\t {LOGIN}") + "\r\n",
        record(2, f"sshd-session[7]: {LOGIN}"),
        record(3, f"usermod[7]: {LOGIN}"),
        record(4, f"sshd[7]: {LOGIN}0000"),
        record(5, "usermod:  "),
        record(6, "usermod: "),
        record(7, make_session_message("closed")),
        f"Feb 30 09:00:00 node-1 {make_session_message('opened')}",
        "",
    ]
    logs = assert_matches_separate_parsing(
        make_lines_df(spark, raw_lines), make_lines_df(spark, raw_lines[:1])
    )
    assert values(logs.logins, "line_number", "pid") == [(1, "7"), (2, None)]
    assert values(logs.activity, "line_number", "username") == [
        (4, None),
        (6, None),
        (8, "kim"),
    ]


def test_auth_lines_are_scanned_and_matched_once(spark, awkward_tables, capsys):
    with patch.object(
        host_logs, "materialize", wraps=host_logs.materialize
    ) as materialize_spy:
        logs = parse_host_logs(
            *read_tables(spark, awkward_tables, "log_lines", "admin_lines")
        )
    materialize_spy.call_args.args[0].explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan"),
        plan.count("(?<hostname>"),
        plan.count("Exchange"),
    ) == (1, 1, 0)
    downstream_files = logs.logins.inputFiles() + logs.activity.inputFiles()
    assert not any("log_lines" in file for file in downstream_files)
