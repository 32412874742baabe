"""The latest closure per alert, built from duplicate, overlapping or out-of-order deliveries."""

from pyspark.sql import DataFrame, SparkSession

from sshsift.archive.verdicts import CASE_SCHEMA, get_latest_closures
from sshsift.operators.joins import skew_join
from sshsift.schemas import TABLE_SCHEMAS
from sshsift.sources.commits import CommitLog, UpsertTable
from sshsift.sources.scratch import materialize, scratch_scope


class CaseStore:
    """Deduplicated closure history, and the current case for each alert derived from it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._history = CommitLog(
            spark, f"{path}/closures", TABLE_SCHEMAS["case_closures"]
        )
        self._cases = UpsertTable(spark, f"{path}/cases", ["alert_id"], CASE_SCHEMA)

    def merge(self, closures: DataFrame) -> None:
        """Append new closure records and upsert the cases of the affected alerts."""
        new_closures = closures.distinct().join(
            self._history.read(), "closure_id", "left_anti"
        )
        with scratch_scope(self._spark):
            new_closures = materialize(new_closures, "new-closures")
            if not new_closures.isEmpty():
                self._history.commit(new_closures, self._history.next_commit_id())
        self._catch_up()

    def cases(self) -> DataFrame:
        return self._cases.current()

    def _catch_up(self) -> None:
        """Apply pending history commits to the cases, including any left by an interrupted run."""
        first_pending_id = self._cases.next_commit_id()
        pending_ids = [
            commit_id
            for commit_id in self._history.commit_ids()
            if commit_id >= first_pending_id
        ]
        if pending_ids:
            affected_alert_ids = (
                self._history.read(pending_ids).select("alert_id").distinct()
            )
            closures = skew_join(
                self._history.read(), affected_alert_ids, ["alert_id"], "left_semi"
            )
            self._cases.upsert(
                get_latest_closures(closures.drop("commit_id")), max(pending_ids)
            )
