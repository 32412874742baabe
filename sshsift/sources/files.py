"""Read every file under a path, regardless of its name.

By default, Spark treats `auth[1].log` as a glob, fails on colons, and silently skips names that
start with `_` or `.`. Skipping a security log could let an attack go undetected.
"""

import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import or_
from posixpath import dirname, join
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    regexp_replace,
    replace,
    substr,
    substring_index,
    try_url_decode,
    unhex,
    when,
)

from sshsift.sources.filesystem import (
    NO_CHECKSUM_OPTIONS,
    resolve_hadoop_path,
    read_exact_paths,
)

_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
    **NO_CHECKSUM_OPTIONS,
}
# Glob for the names that Spark may exclude from a file listing.
_HIDDEN_NAMES = "{_*,.*,*._COPYING_}"
# Extensions that Spark decompresses in addition to those of Hadoop's codecs.
_LONG_EXTENSIONS = (".gzip", ".zstd")
_OPEN_COST_CONF = "spark.sql.files.openCostInBytes"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune Spark to list and read many files per task.

    By default, Spark launches one task per listed path and assumes an open cost of 4 MB per file.
    Configs already set on the session take precedence.
    """
    overrides = {
        _OPEN_COST_CONF: "64k",
        _LISTING_PARALLELISM_CONF: str(4 * spark.sparkContext.defaultParallelism),
    }
    unset_keys = [key for key in overrides if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, overrides[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class FileScan:
    """Rows from a set of files, each with its `file_uri`, `split_start` and listed `file_size`."""

    rows: DataFrame
    file_format: str
    # Paths of all files, including empty ones, relative to `folder`.
    names: list[str]
    # Absolute base path with a trailing slash and no scheme.
    folder: str
    # URI scheme and authority to prepend to an absolute path.
    store: str
    # Maps absolute path to URI for the files that Spark excludes from its listing.
    hidden: Mapping[str, str]

    def name_of_file(self) -> Column:
        """Return an expression that maps `file_uri` to its entry in `names`."""
        path = _percent_decode(regexp_replace("file_uri", "^[^/]*:(//[^/]*)?", ""))
        relative_path = substr(path, lit(len(self.folder) + 1))
        return when(path.startswith(self.folder), relative_path).otherwise(path)

    def is_compressed(self) -> Column:
        """Return whether `file_uri` has the extension of a codec available to the session."""
        spark = self.rows.sparkSession
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            hadoop_conf
        )
        codec_classes = factory.getCodecClasses(hadoop_conf)
        codecs = (
            factory.getCodecByClassName(codec_cls.getName())
            for codec_cls in codec_classes
        )
        extensions = [
            *_LONG_EXTENSIONS,
            *(codec.getDefaultExtension() for codec in codecs),
        ]
        uri = lower("file_uri")
        return reduce(
            or_, (uri.endswith(extension.lower()) for extension in extensions)
        )

    def rows_of(self, names: Collection[str]) -> DataFrame:
        """Read the given files directly by path, without opening any others."""
        spark = self.rows.sparkSession
        paths = sorted({join(self.folder, name) for name in names})
        scans = []
        if visible := [self.store + path for path in paths if path not in self.hidden]:
            scans.append(_read_visible(spark, visible, self.file_format))
        if hidden := {path: self.hidden[path] for path in paths if path in self.hidden}:
            scans.append(_read_hidden(spark, hidden, self.file_format))
        return reduce(DataFrame.union, scans) if scans else self.rows.limit(0)


def scan_files(spark: SparkSession, path: str, file_format: str) -> FileScan:
    """Scan a file or directory tree. `path` is treated as a glob only if no such path exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        roots = [hadoop_path]
    else:
        roots = [status.getPath() for status in fs.globStatus(hadoop_path) or ()]
    if not roots:
        raise FileNotFoundError(f"{path} does not exist")

    scans = [_read_visible(spark, [root.toString() for root in roots], file_format)]
    paths = _listed_paths(scans[0])
    search = _HiddenFileSearch(spark, fs, paths)
    if hidden := {
        _uri_to_path(uri): uri for root in roots for uri in search.under(root)
    }:
        scans.append(_read_hidden(spark, hidden, file_format))
        paths |= hidden.keys()

    base_uri = (
        hadoop_path if fs.isDirectory(hadoop_path) else hadoop_path.getParent()
    ).toUri()
    prefix = base_uri.getPath().rstrip("/") + "/"
    fs_uri = f"{base_uri.getScheme()}://{base_uri.getAuthority() or ''}"
    names = sorted(path.removeprefix(prefix) for path in paths)
    return FileScan(
        reduce(DataFrame.union, scans), file_format, names, prefix, fs_uri, hidden
    )


def _read_visible(spark: SparkSession, paths: list[str], file_format: str) -> DataFrame:
    return _read(spark, paths, file_format, col("_metadata.file_path"))


def _read_hidden(
    spark: SparkSession, uris: Mapping[str, str], file_format: str
) -> DataFrame:
    link_name = substring_index("_metadata.file_path", "/", -1)
    original_uri = unhex(substring_index(link_name, ".", 1)).cast("string")
    paths, link_options = _build_viewfs_links(list(uris.values()))
    df = _read(spark, paths, file_format, original_uri, **link_options)
    if len(_listed_paths(df)) != len(uris):
        raise OSError(
            f"not all of these files can be reached: {', '.join(sorted(uris))}"
        )
    return df


def _read(
    spark: SparkSession, paths: list[str], file_format: str, uri: Column, **options
) -> DataFrame:
    with many_small_files(spark):
        df = read_exact_paths(
            spark, *paths, form=file_format, **_READ_OPTIONS, **options
        )
    split_start = col("_metadata.file_block_start")
    file_size = col("_metadata.file_size")
    return df.withColumns(
        {"file_uri": uri, "split_start": split_start, "file_size": file_size}
    )


def _listed_paths(df: DataFrame) -> set[str]:
    """Return the `inputFiles` paths, fetched in bulk to avoid one JVM round trip per file."""
    string_utils = df.sparkSession._jvm.org.apache.hadoop.util.StringUtils
    uris = string_utils.join(" ", df._jdf.inputFiles())
    return {_uri_to_path(uri) for uri in uris.split(" ") if uri}


class _HiddenFileSearch:
    """Finds files missing from a listing without checking each listed file individually.

    The file system returns a directory's file count in one call, so the search only descends into
    directories with more files than were listed, and stops once their missing files are found.
    """

    def __init__(
        self, spark: SparkSession, fs: JavaObject, listed_paths: Collection[str]
    ):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._file_system = fs
        self._files_under: Counter[str] = Counter(listed_paths)
        self._subfolders: defaultdict[str, set[str]] = defaultdict(set)
        for folder, count in Counter(map(dirname, listed_paths)).items():
            self._files_under[folder] += count
            while folder != (parent := dirname(folder)):
                self._files_under[parent] += count
                self._subfolders[parent].add(folder)
                folder = parent

    def under(self, hadoop_path: JavaObject) -> list[str]:
        """Return the URIs of unlisted files at or below `hadoop_path`."""
        path = hadoop_path.toUri().getPath()
        file_count = self._file_system.getContentSummary(hadoop_path).getFileCount()
        missing_count = file_count - self._files_under[path]
        if missing_count <= 0:
            return []
        if not self._file_system.isDirectory(hadoop_path):
            return [hadoop_path.toUri().toString()]
        hidden_uris, visited = [], set()
        for entry in self._likeliest_first(hadoop_path, path):
            if (name := entry.getName()) not in visited:
                visited.add(name)
                hidden_uris += self.under(entry)
            if len(hidden_uris) >= missing_count:
                break
        return hidden_uris

    def _likeliest_first(self, folder: JavaObject, path: str) -> Iterator[JavaObject]:
        for status in self._file_system.listStatus(
            folder, self._hadoop.GlobFilter(_HIDDEN_NAMES)
        ):
            yield status.getPath()
        for subfolder in self._subfolders[path]:
            yield self._hadoop.Path(folder, subfolder)
        for status in self._file_system.listStatus(folder):
            yield status.getPath()


def _build_viewfs_links(uris: list[str]) -> tuple[list[str], dict[str, str]]:
    """Return ViewFs paths and mount table options that link each file under its hex-encoded URI.

    No data is copied. Links keep the file extension, which Spark uses to detect compression.
    """
    mount_table = f"plain-names-{uuid.uuid4().hex}"
    paths, link_options = [], {}
    for uri in uris:
        extension = uri.rpartition(".")[2]
        link_name = (
            f"{uri.encode().hex()}.{extension if extension.isalnum() else 'file'}"
        )
        paths.append(f"viewfs://{mount_table}/{link_name}")
        link_options[f"fs.viewfs.mounttable.{mount_table}.link./{link_name}"] = uri
    return paths, link_options


def _uri_to_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)


def _percent_decode(text: Column) -> Column:
    """Decode %XX escapes. Unlike `url_decode`, this preserves plus signs."""
    return try_url_decode(replace(text, lit("+"), lit("%2B")))
