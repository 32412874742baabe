"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

A written table outlives any executor, cuts the lineage of loops, and tells Spark its true size,
so Spark broadcasts it when it is small and shuffles it when it is not.
"""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from sshsift.sources.filesystem import resolve_hadoop_path, read_exact_paths

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temp one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="sshsift-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/sshsift-{app_id}/{label}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new path for intermediate data, deleted when the enclosing `scratch_scope` exits."""
    path = new_folder(spark, label)
    folders = _scoped_folders.get()
    if folders is not None:
        folders.append(path)
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute `rows` once by writing them to a new intermediate table, and return that table."""
    path = scratch_folder(rows.sparkSession, label)
    rows.write.mode("errorifexists").parquet(path)
    return read_exact_paths(rows.sparkSession, path, schema=rows.schema)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created inside the block.

    Write results to permanent storage inside the block: DataFrames built in it are invalid after.
    """
    folders: list[str] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in folders:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
