"""Tests for log line parsing. The malformed lines are synthetic."""

import ipaddress
import random
from datetime import UTC, datetime

from sshsift import classify_lines, parse_events
from sshsift.ingest.logins import LineCounts, write_events
from sshsift.ingest.records import infer_syslog_years
from sshsift.operators.networks import with_canonical_address
from sshsift.plans.ingest import line_dispositions
from tests.builders import make_lines_df, collect_records, values


def line(
    time="2024-03-07T06:15:00Z",
    tag="sshd[71]:",
    user="kim",
    address="10.0.0.7",
    port="22",
):
    return f"{time} node-1 {tag} Failed password for {user} from {address} port {port} ssh2"


def column(df, name):
    return [row[name] for row in collect_records(df, "line_number")]


def test_parses_all_login_fields(spark):
    raw_lines = [
        line(user="invalid user Guest", port="00022x") + "\r\n",
        "Mar  7 06:15:09 Node-2 sshd: Accepted publickey for kim from 2001:DB8:0:0:0:0:0:B port 9",
    ]
    fields = (
        "hostname",
        "username",
        "source_ip",
        "source_port",
        "status",
        "auth_method",
        "raw",
    )
    assert values(parse_events(make_lines_df(spark, raw_lines), 2024), *fields) == [
        ("Node-2", "kim", "2001:db8::b", 9, "success", "publickey", raw_lines[1]),
        (
            "node-1",
            "Guest",
            "10.0.0.7",
            22,
            "failure",
            "password",
            raw_lines[0].rstrip(),
        ),
    ]


def test_assigns_first_matching_disposition_to_each_line(spark):
    cases = {
        "": "blank",
        "  ": "not_sshd",
        "# comment": "not_sshd",
        " " + line(): "not_sshd",
        "<38>" + line(): "not_sshd",
        line(tag="sshd-session[9]:"): "not_sshd",
        line(tag="sshd[]:"): "not_sshd",
        line(time="2024-03-07T06:15:00+0200"): "not_sshd",
        line(time="2024-03-07 06:15:00"): "not_sshd",
        line().replace("password", "publickey"): "unsupported_message",
        line().replace("Failed", "failed"): "unsupported_message",
        line(user=""): "unsupported_message",
        line(user="invalid user"): "unsupported_message",
        line(user="a\N{NO-BREAK SPACE}b"): "unsupported_message",
        line(address="10.0.0.999", port="0"): "bad_address",
        line(address="gateway.example"): "bad_address",
        line(time="Feb 29 01:00:00", port="0"): "bad_timestamp",
        line(port="0"): "bad_port",
        line(port="65536"): "bad_port",
        line(port="9" * 40): "bad_port",
        line(port="0" * 40 + "65535"): "parsed",
        line(user="u" * 200_000): "parsed",
        line(tag="\N{EM SPACE}sshd:\x1f\t") + "\N{LINE SEPARATOR}": "parsed",
    }
    classified_df = classify_lines(make_lines_df(spark, cases), 2023)
    assert column(classified_df, "disposition") == list(cases.values())


def test_uses_first_source_address_in_message(spark):
    events_df = parse_events(
        make_lines_df(spark, [line(user="x from 10.9.9.9 port 1")])
    )
    assert values(events_df, "username", "source_ip") == [("x", "10.9.9.9")]


def test_iso_timestamp_parsing_matches_stdlib(spark):
    rng = random.Random(3)
    choices = (
        ["0000", "0002", "1582", "1969", "2023", "2024", "9998"],
        ["-00", "-02", "-03", "-10", "-13"],
        ["-00", "-10", "-29", "-31"],
        ["T00", "T02", "T23", "T24"],
        [":00", ":59", ":59", ":60"],
        [":00", ":59", ":59", ":60"],
        ["", ".5", ".000001", ".9999999999999"],
        ["", "Z", "+02:00", "-03:30", "-00:00", "+23:59", "+24:00"],
    )
    timestamps = ["".join(map(rng.choice, choices)) for _ in range(3000)]

    def parse_with_stdlib(text):
        try:
            time = datetime.fromisoformat(text)
        except ValueError:
            return None, None
        time = time.replace(tzinfo=time.tzinfo or UTC)
        return time, time.utcoffset().total_seconds() / 60

    parsed = collect_records(
        classify_lines(make_lines_df(spark, map(line, timestamps))), "line_number"
    )
    actual = [(row["event_time"], row["utc_offset_minutes"]) for row in parsed]
    assert actual == list(map(parse_with_stdlib, timestamps))


def test_syslog_timestamps_use_assumed_year_or_default_to_current_year(spark):
    lines_df = make_lines_df(spark, [line("Jun  4 01:14:35"), line("Feb 29 00:00:00")])
    assert column(parse_events(lines_df, 2024), "event_time") == [
        datetime(2024, 6, 4, 1, 14, 35, tzinfo=UTC),
        datetime(2024, 2, 29, tzinfo=UTC),
    ]
    assert (
        column(parse_events(lines_df), "event_time")[0].year == datetime.now(UTC).year
    )
    assert parse_events(lines_df, 10_000).isEmpty()


def test_late_arriving_december_line_is_assigned_previous_year(spark, either_way):
    days = [
        "Dec 31",
        "Jan  1",
        "Dec 31",
        "Jan  2",
        "Jul  1",
        "Jan  3",
        "Jun  1",
        "Dec 1",
        "Feb 30",
    ]
    dated_df = infer_syslog_years(
        make_lines_df(spark, (line(f"{day} 00:00:00") for day in days)), 2025
    )
    assert column(dated_df, "inferred_year") == [2025, 2026, 2025] + [2026] * 5 + [2027]
    assert column(dated_df, "event_time")[-1] is None


def test_address_canonicalization_matches_stdlib(spark):
    rng = random.Random(5)

    def generate_ipv4():
        octets = ["0", "1", "25", "199", "255"] * 5 + ["256", "01", "", "x"]
        return ".".join(rng.choices(octets, k=rng.choice([4, 4, 4, 4, 3, 5])))

    def generate_ipv6():
        choices = ["0", "0", "0000", "1", "0aB", "ffff", "A00"] * 8 + ["", "g", "00000"]
        groups = rng.choices(choices, k=rng.choice([8, 8, 8, 8, 7, 6, 3, 1, 0, 9]))
        if rng.random() < 0.2:
            groups[-2:] = [generate_ipv4()]
        split_index = rng.randint(0, len(groups))
        compressed = (
            ":".join(groups[:split_index]) + "::" + ":".join(groups[split_index:])
        )
        text = rng.choice(
            [":".join(groups), compressed, compressed, "::FFFF:" + generate_ipv4()]
        )
        return text + rng.choice(
            [""] * 20 + ["%Eth0", "%a:b", "%", "%a%b", "%a/b", "/64", ":"]
        )

    def canonicalize_with_stdlib(text):
        try:
            address = ipaddress.ip_address(text)
        except ValueError:
            return None
        if address.version == 6 and address.ipv4_mapped:
            return f"::ffff:{address.ipv4_mapped}" + "".join(text.partition("%")[1:])
        return str(address)

    inputs = (
        {generate_ipv6() for _ in range(20_000)}
        | {generate_ipv4() for _ in range(500)}
        | {"[::1]", "1.2.3.4%a"}
    )
    input_df = spark.createDataFrame([(text,) for text in inputs], "written string")
    actual = dict(with_canonical_address(input_df, "written").collect())
    assert {
        text: actual[text]
        for text in inputs
        if actual[text] != canonicalize_with_stdlib(text)
    } == {}


def test_write_events_overwrites_table_and_returns_line_counts(spark, tmp_path):
    write_events(make_lines_df(spark, [line()] * 3), str(tmp_path))
    raw_lines = [
        "# comment",
        line(tag="sudo:"),
        line(address="1.2.3.999"),
        line(port="70000"),
        "",
    ]
    events_df, counts = write_events(make_lines_df(spark, raw_lines), str(tmp_path))
    assert events_df.isEmpty()
    assert counts == LineCounts(total_lines=5, parsed_events=0, skipped_lines=4)


def test_quarantine_contains_exactly_the_skipped_lines(spark, awkward_tables, tmp_path):
    dispositions_df = line_dispositions(spark, awkward_tables, str(tmp_path))
    lines_df = spark.read.parquet(f"{awkward_tables}/log_lines.parquet")
    skipped_df = lines_df.join(dispositions_df, ["source_file", "line_number"]).filter(
        "disposition NOT IN ('parsed', 'blank')"
    )
    assert values(spark.read.parquet(str(tmp_path / "quarantine"))) == values(
        skipped_df
    )
