"""Helpers for comparing a job's output with its reference SQL query."""

import math
from datetime import UTC, datetime

import duckdb
import pyarrow as pa

from sshsift.plans import sql
from sshsift.schemas import TABLE_SCHEMAS


def expected_result(job: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(sql.load_statement(job)).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order and allowing a tolerance for floats."""
    assert actual.column_names == expected.column_names
    float_cols = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]

    def normalize_rows(table: pa.Table) -> list[tuple[str, list]]:
        rows = []
        for row in table.to_pylist():
            floats = [row.pop(name) for name in float_cols]
            rows.append(
                (
                    repr(
                        {name: _normalize_value(value) for name, value in row.items()}
                    ),
                    floats,
                )
            )
        return sorted(rows, key=lambda row: row[0])

    actual_rows = normalize_rows(actual)
    expected_rows = normalize_rows(expected)
    actual_keys = [key for key, _ in actual_rows]
    expected_keys = [key for key, _ in expected_rows]
    assert actual_keys == expected_keys, (
        f"{len(actual_rows)} rows for {len(expected_rows)};"
        f" unexpected {sorted(set(actual_keys) - set(expected_keys))[:2]},"
        f" missing {sorted(set(expected_keys) - set(actual_keys))[:2]}"
    )
    for (key, actual_floats), (_, expected_floats) in zip(actual_rows, expected_rows):
        for a, b in zip(actual_floats, expected_floats):
            assert a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (
                key,
                a,
                b,
            )


def _normalize_value(value: object) -> object:
    return value.astimezone(UTC).isoformat() if isinstance(value, datetime) else value
