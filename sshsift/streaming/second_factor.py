"""Detect password logins without an MFA approval from the auth and identity event streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sshsift.functions.events import is_success
from sshsift.functions.times import micros, overlaps_spans
from sshsift.operators.as_of import count_covering_spans
from sshsift.operators.joins import filter_nearby_events
from sshsift.operators.spans import find_spans_near_rows
from sshsift.schemas import POSITION_COLUMNS
from sshsift.sources.commits import UpsertTable
from sshsift.sources.scratch import materialize
from sshsift.streaming.history import EventHistory
from sshsift.streaming.job import LiveJob
from sshsift.triage.context import MFA_TOLERANCE

_LOGIN_SCHEMA = """
    source_file string, line_number bigint, event_time timestamp, hostname string,
    username string, source_ip string
"""


class LiveLoginsWithoutMfa(LiveJob):
    """Upserts unmatched password logins on arrival and deletes them once an MFA approval arrives.

    A stream-stream outer join would need a watermark: it would delay each login until the
    watermark passed, never emit the final unmatched logins, and drop late approvals.
    """

    def __init__(self, spark: SparkSession, path: str, tolerance: int = MFA_TOLERANCE):
        keys = ["username", *POSITION_COLUMNS]
        table = UpsertTable(
            spark, f"{path}/unmatched", keys, _LOGIN_SCHEMA, order=["event_time"]
        )
        super().__init__(path, table)
        self._tolerance = tolerance
        self._history = EventHistory(
            spark, f"{path}/history", f"{_LOGIN_SCHEMA}, is_login boolean"
        )

    def plan(self, events: DataFrame, identity_events: DataFrame) -> DataFrame:
        logins = events.filter(
            is_success() & (col("auth_method") == "password")
        ).select(*self.result.schema.names, lit(True).alias("is_login"))
        approvals = identity_events.filter(
            (col("event_kind") == "mfa_approved") & col("username").isNotNull()
        ).select("event_time", "username", lit(False).alias("is_login"))
        return logins.unionByName(approvals, allowMissingColumns=True)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        spans = find_spans_near_rows(batch, self._tolerance)
        self._history.add(batch, batch_id, spans)
        history = self._history.read(spans)
        batch_events = history.filter(col("batch_id") == batch_id)
        is_login = col("is_login")
        login_cols = self.result.schema.names
        new_logins = batch_events.filter(is_login).select(
            *login_cols, lit(True).alias("is_new")
        )
        approvals = batch_events.filter(~is_login)
        in_spans = overlaps_spans(col("event_time"), spans)
        unmatched = self.result.before(batch_id).current(
            approvals.select("username"), in_spans
        )
        unmatched = filter_nearby_events(
            unmatched, approvals, ["username"], self._tolerance
        )
        candidates = new_logins.unionByName(unmatched.withColumn("is_new", lit(False)))
        with_counts = count_covering_spans(
            materialize(candidates, "logins-to-judge").withColumn("instant", micros()),
            history.filter(~is_login),
            ["username"],
            start=micros() - self._tolerance,
            end=micros() + self._tolerance,
            counts={"approvals": lit(True)},
        )
        is_new = col("is_new")
        is_approved = col("approvals") > 0
        changes = materialize(with_counts.filter(is_new != is_approved), "mfa-verdicts")
        self.result.upsert(
            changes.filter(is_new).select(*login_cols),
            batch_id,
            removed=changes.filter(is_approved),
        )

    def logins(self) -> DataFrame:
        return self.result.current()
