"""Helpers for working with literal paths on any file system that Spark supports.

Spark treats paths literally on write but as globs on read, so data written to `case[1]` would be
looked up in `case1`. All reads of literal paths therefore go through `read_exact_paths`.
"""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Reader and writer options that disable checksum files on the local file system, where Hadoop
# cannot build the checksum path for a name containing a colon. Other file systems are unaffected.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Marker file for a completed write, and the option that enables it regardless of cluster defaults.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Name prefixes of the entries Spark creates in an output directory, including checksum files.
_OUTPUT_PREFIXES = (
    "part-",
    "_SUCCESS",
    "_temporary",
    ".part-",
    "._SUCCESS",
    ".spark-staging-",
)

_ABSOLUTE_PATH_PATTERN = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*:)?/")
_GLOB_METACHARACTER_PATTERN = re.compile(r"[\\*?\[\]{}]")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and fully qualified Path for `path`."""
    if not path:
        raise FileNotFoundError("the empty path names no file")
    # Without `./`, Hadoop would parse the start of a relative path like `run:1` as a URI scheme.
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(
        path if _ABSOLUTE_PATH_PATTERN.match(path) else f"./{path}"
    )
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Qualify a relative path for Spark's readers and writers. Absolute paths are unchanged."""
    return (
        path
        if _ABSOLUTE_PATH_PATTERN.match(path)
        else resolve_hadoop_path(spark, path)[1].toString()
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if there is no such directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.isDirectory(hadoop_path) else ()
    return [entry.getPath().getName() for entry in entries]


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the directory if it does not exist and return its absolute path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return to_absolute_path(spark, path)


def to_literal_glob(spark: SparkSession, path: str) -> str:
    """Return an escaped glob that matches only `path`, for readers that always expand globs."""
    return _GLOB_METACHARACTER_PATTERN.sub(r"\\\g<0>", to_absolute_path(spark, path))


def read_exact_paths(
    spark: SparkSession,
    *paths: str,
    schema: StructType | str | None = None,
    form: str = "parquet",
    **options,
) -> DataFrame:
    """Read files or directories without glob expansion. Raises if a path is missing."""
    read_options = {"__globPaths__": "false", **options}
    return spark.read.load(
        [to_absolute_path(spark, path) for path in paths], form, schema, **read_options
    )


def require_replaceable(
    spark: SparkSession, path: str, own_names: tuple[str, ...] = _OUTPUT_PREFIXES
) -> None:
    """Raise FileExistsError unless `path` is safe to overwrite.

    It must either not exist or be a directory whose entries all start with a prefix in `own_names`.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.isFile(hadoop_path):
        raise FileExistsError(
            f"{path} is a file, not the output folder of an earlier run"
        )
    for name in names_in(spark, path):
        if not name.startswith(own_names):
            raise FileExistsError(
                f"{path} holds {name}, which is not output of an earlier run"
            )


def overwrite_output(
    df: DataFrame, path: str, form: str = "parquet", **options
) -> None:
    """Write `df` to `path`, replacing previous output and creating any missing parent directories.

    Raises without modifying anything if `path` holds anything other than Spark output.
    """
    require_replaceable(df.sparkSession, path)
    output_path = to_absolute_path(df.sparkSession, path)
    df.write.save(output_path, form, "overwrite", **SUCCESS_MARKER_OPTIONS, **options)
