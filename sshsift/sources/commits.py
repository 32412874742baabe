"""Parquet tables updated through numbered, atomic commits.

Each commit is a `commit_id=<n>` directory that becomes visible once Spark writes its success
marker. A job that fails midway leaves the table unchanged, and commits are idempotent. Assumes a
single writer.
"""

import re
from collections.abc import Iterator, Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from sshsift.operators.joins import skew_join
from sshsift.sources import filesystem
from sshsift.sources.tables import empty_table

_COMMIT_FOLDER = re.compile(r"commit_id=(\d+)")
# Maximum number of values to look up via Bloom filters; larger lookups fall back to a join.
_MOST_PROBES = 1000


class CommitLog:
    """An append-only table. If a schema is given, it can be read before its first commit."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = filesystem.to_absolute_path(spark, path).rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def commit_ids(self) -> list[int]:
        return sorted(self._newest_commits())

    def next_commit_id(self) -> int:
        return next(self._newest_commits(), 0) + 1

    def has_commit(self, commit_id: int) -> bool:
        marker_path = f"{self.folder(commit_id)}/{filesystem.SUCCESS_MARKER}"
        return filesystem.exists(self.spark, marker_path)

    def folder(self, commit_id: int) -> str:
        return f"{self.path}/commit_id={commit_id}"

    def commit(
        self, df: DataFrame, commit_id: int, partition_by: Sequence[str] = (), **options
    ) -> None:
        """Write `df` as the given commit. Does nothing if that commit already exists."""
        if not self.has_commit(commit_id):
            writer = df.write.options(**filesystem.SUCCESS_MARKER_OPTIONS, **options)
            writer.partitionBy(*partition_by).mode("overwrite").parquet(
                self.folder(commit_id)
            )

    def read(self, commit_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given commits (all by default), including a `commit_id` column."""
        commit_ids = self.commit_ids() if commit_ids is None else commit_ids
        if commit_ids:
            return filesystem.read_exact_paths(
                self.spark,
                *map(self.folder, commit_ids),
                schema=self.schema,
                basePath=self.path,
            )
        if self.schema is None:
            raise FileNotFoundError(f"{self.path} has no commits")
        return empty_table(self.spark, self.schema).withColumn("commit_id", lit(0))

    def _newest_commits(self) -> Iterator[int]:
        """Iterate over completed commit IDs, newest first, checking success markers lazily."""
        matches = map(
            _COMMIT_FOLDER.fullmatch, filesystem.names_in(self.spark, self.path)
        )
        candidate_ids = sorted(
            (int(match[1]) for match in matches if match), reverse=True
        )
        return filter(self.has_commit, candidate_ids)


class UpsertTable(CommitLog):
    """A merge-on-read table with one current row per key. Commits store only changed rows.

    Every `rewrite_every`-th commit is a full snapshot, so readers can ignore earlier commits.
    Files are sorted by `order` to enable data skipping on those columns. The `indexed` key column
    gets Bloom filters, so point lookups avoid a full scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        rewrite_every: int = 50,
        order: Sequence[str] = (),
        indexed: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.rewrite_every = rewrite_every
        self._order = order
        self._indexed = indexed
        self._end: int | None = None

    def before(self, commit_id: int) -> "UpsertTable":
        """Return a view of the table as of just before `commit_id`.

        If commit IDs have no gaps, old commits are never listed.
        """
        table = copy(self)
        table._end = commit_id
        return table

    def upsert(
        self, df: DataFrame, commit_id: int, removed: DataFrame | None = None
    ) -> None:
        """Upsert `df` and delete the keys in `removed`. A key present in both is upserted."""
        changes = df.withColumn("is_removed", lit(False))
        if removed is not None:
            common_columns = [name for name in df.columns if name in removed.columns]
            tombstones = removed.select(*common_columns, lit(True).alias("is_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        previous_table = self.before(commit_id)
        if commit_id % self.rewrite_every == 0 and previous_table._current_commits():
            versions = previous_table._versions().unionByName(
                changes.withColumn("commit_id", lit(commit_id))
            )
            changes = self._newest(versions).drop("commit_id")
        if self._order:
            changes = changes.sortWithinPartitions(*self._order)
        self.commit(
            changes,
            commit_id,
            **_bloom_filter_options(self._indexed) if self._indexed else {},
        )

    def current(
        self, matching: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the current rows, optionally restricted to the full or partial keys in `matching`.

        `where` is pushed down to the file scan. If it matches one version of a row, it must also
        match all later versions, including the row's tombstone.
        """
        versions = self._versions() if where is None else self._versions().filter(where)
        if matching is not None:
            versions = self._agreeing(versions, matching.dropna().distinct())
        return self._newest(versions).drop("commit_id", "is_removed")

    def _agreeing(self, versions: DataFrame, keys_df: DataFrame) -> DataFrame:
        if keys_df.columns == [self._indexed]:
            lookup_values = [value for (value,) in keys_df.take(_MOST_PROBES + 1)]
            if len(lookup_values) <= _MOST_PROBES:
                return versions.filter(col(self._indexed).isin(lookup_values))
        return skew_join(versions, keys_df, keys_df.columns, "left_semi")

    def _versions(self) -> DataFrame:
        schema = self.schema and StructType(list(self.schema)).add(
            "is_removed", "boolean"
        )
        return CommitLog(self.spark, self.path, schema).read(self._current_commits())

    def _current_commits(self) -> list[int]:
        """Return the commit IDs back to and including the latest full snapshot."""
        if self._end is not None:
            snapshot_id = (self._end - 1) // self.rewrite_every * self.rewrite_every
            if self.has_commit(snapshot_id):
                return list(filter(self.has_commit, range(snapshot_id, self._end)))
        commit_ids = []
        for commit_id in self._newest_commits():
            if self._end is not None and commit_id >= self._end:
                continue
            commit_ids.append(commit_id)
            if commit_id % self.rewrite_every == 0:
                break
        return commit_ids

    def _newest(self, versions: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys).orderBy(
            desc("commit_id"), "is_removed"
        )
        return (
            versions.withColumn("age", row_number().over(newest_first))
            .filter((col("age") == 1) & ~col("is_removed"))
            .drop("age")
        )


def _bloom_filter_options(column: str) -> dict[str, object]:
    """Return Parquet writer options for small row groups with a Bloom filter on `column`.

    A lookup of `_MOST_PROBES` values has a false positive rate of about 1% per row group.
    """
    return {
        "parquet.block.size": 4 << 20,
        "parquet.bloom.filter.adaptive.enabled": True,
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.fpp#{column}": 0.01 / _MOST_PROBES,
    }
