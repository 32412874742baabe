"""Builders for small test inputs. All hosts, accounts, addresses and log lines are synthetic."""

from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sshsift.operators.ordered import SPLIT_GROUP_ROWS
from sshsift.schemas import TABLE_SCHEMAS

START = datetime(2025, 12, 10, 9, tzinfo=UTC)
MICROSECOND_IN_MINUTES = 1 / 60e6
# Spark config that splits every skewed group into many chunks, however few rows it has.
EAGER_SPLIT_CONF = {
    SPLIT_GROUP_ROWS: "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# On tiny inputs, code generation takes longer than running the query.
SMALL_DATA_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.codegen.wholeStage": "false",
}


def at(minutes: float) -> datetime:
    """Return the timestamp `minutes` after START. MICROSECOND_IN_MINUTES is one microsecond."""
    return START + timedelta(minutes=minutes)


def login(minutes: float, status: str, **overrides) -> dict:
    event = {
        "source_file": "auth.log",
        "event_time": at(minutes),
        "utc_offset_minutes": 0,
        "hostname": "node-1",
        "username": "kim",
        "source_ip": "10.0.0.7",
        "source_port": 40100,
        "status": status,
        "auth_method": "password",
        **overrides,
    }
    verb = "Failed" if status == "failure" else "Accepted"
    prefix = f"{event['event_time'].isoformat()} {event['hostname']} sshd[71]: {verb}"
    details = "{auth_method} for {username} from {source_ip} port {source_port}".format(
        **event
    )
    return {"raw": f"{prefix} {details}", **event}


def failure(minutes: float, **overrides) -> dict:
    return login(minutes, "failure", **overrides)


def failures(*minutes: float, **overrides) -> list[dict]:
    return [failure(offset, **overrides) for offset in minutes]


def success(minutes: float, **overrides) -> dict:
    return login(minutes, "success", **overrides)


def with_line_numbers(events: Iterable[dict]) -> list[dict]:
    return [
        {"line_number": number, **event} for number, event in enumerate(events, start=1)
    ]


def record(minutes: float, message: str, host: str = "node-1") -> str:
    return f"{at(minutes).isoformat()} {host} {message}"


def make_session_message(action: str, user: str = "kim", pid: int = 71) -> str:
    return f"sshd[{pid}]: pam_unix(sshd:session): session {action} for user {user}"


def make_log_rows(*lines: str, name: str = "auth.log") -> list[dict]:
    return with_line_numbers({"source_file": name, "raw": line} for line in lines)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every fleet table to a new directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir()
    tables["auth_events"] = with_line_numbers(tables.get("auth_events", ()))
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_arrow_table(name: str, records: Iterable[dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    return pa.Table.from_pylist(list(records), schema)


def make_table_df(
    spark: SparkSession, name: str, records: Iterable[dict] = ()
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, records))


def make_events_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return make_table_df(spark, "auth_events", with_line_numbers(events))


def make_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return make_table_df(spark, "log_lines", make_log_rows(*lines))


def collect_records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps, sorted by `sort_cols`."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_cols]
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    records = collect_records(df.select(*columns) if columns else df)
    rows = (tuple(row.values()) for row in records)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
