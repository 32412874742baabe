"""Tests for reading log files as numbered lines. The corrupt bytes are synthetic."""

import gzip
import io
import random

import pytest
from pyspark.sql.functions import col

from sshsift import read_log_lines
from sshsift.sources.filesystem import NO_CHECKSUM_OPTIONS
from sshsift.sources.log_files import split_uploads
from sshsift.sources.spool import spool_lines, spool_uploads
from tests.builders import session_settings, make_table_df, values


def reference_lines(name: str, content: bytes) -> list[tuple]:
    reader = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8", errors="replace")
    return [
        (name, number, line.removesuffix("\n"))
        for number, line in enumerate(reader, start=1)
    ]


def make_random_bytes(seed: int, size: int) -> bytes:
    fragments = [
        b"\n",
        b"\r",
        b"\r\n",
        b"word ",
        b"\x00",
        b"\x0c",
        "é\N{LINE SEPARATOR}😀".encode(),
    ]
    fragments += [
        b"\x80",
        b"\xc2",
        b"\xe0\x9f",
        b"\xed\xa0\x80",
        b"\xf0\x9f\x98",
        b"\xf4\x90",
    ]
    return b"".join(random.Random(seed).choices(fragments, k=size))


@pytest.fixture(params=["mounted", "remote"])
def spool(request, spark, tmp_path):
    """Yield a new spool location under tmp_path, as a local path or a Hadoop ViewFs URI."""
    cluster = f"cluster{abs(hash(tmp_path))}"
    viewfs_conf = {f"fs.viewfs.mounttable.{cluster}.link./data": tmp_path.as_uri()}
    # Disable checksum files on the remote file system to mimic an object store.
    with session_settings(
        spark, viewfs_conf | NO_CHECKSUM_OPTIONS if request.param == "remote" else {}
    ):
        yield f"{tmp_path if request.param == 'mounted' else f'viewfs://{cluster}/data'}/spool"


def test_line_numbers_are_correct_across_input_splits(spark, tmp_path):
    content = make_random_bytes(seed=1, size=20_000)
    (tmp_path / "auth.log").write_bytes(content)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2001"}):
        lines_df = read_log_lines(spark, str(tmp_path / "auth.log"))
    assert values(lines_df) == reference_lines("auth.log", content)


def test_reads_nested_directories_and_gzipped_rotated_logs(spark, tmp_path):
    root = tmp_path / "all logs"
    (root / "web+1 100%").mkdir(parents=True)
    (root / "web+1 100%" / "auth.log").write_text("a\n\nb")
    (root / "auth.log.2.gz").write_bytes(gzip.compress(b"old\n"))
    (root / "empty.log").touch()
    assert values(read_log_lines(spark, str(root))) == [
        ("auth.log.2.gz", 1, "old"),
        *reference_lines("web+1 100%/auth.log", b"a\n\nb"),
    ]


def test_reads_existing_path_literally_and_falls_back_to_glob(spark, tmp_path):
    names = ["auth[1].log", "auth1.log", "auth{a,b}*.log", "_gw.log", ".x.log", "a\\b"]
    for name in names:
        (tmp_path / name).write_text(name)
    for name in names:
        assert values(read_log_lines(spark, str(tmp_path / name))) == [(name, 1, name)]
    assert values(read_log_lines(spark, f"{tmp_path}/*[w1].log"), "raw") == [
        ("_gw.log",),
        ("auth1.log",),
    ]
    with pytest.raises(FileNotFoundError):
        read_log_lines(spark, f"{tmp_path}/*.txt")


def test_reads_all_files_including_hidden_and_special_names(spark, tmp_path, spool):
    names = [
        "auth.log",
        "_gw.log",
        ".x.log",
        "_old/auth.log",
        "a b/%20 ж._COPYING_",
        "_09:00.log",
    ]
    names += ["auth-2025-12-10T09:00.log", "day=1/auth.log"]
    for name in names:
        (tmp_path / "spool" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "spool" / name).write_text(name)
    (tmp_path / "spool" / "_old.gz").write_bytes(gzip.compress(b"_old.gz"))
    assert values(read_log_lines(spark, spool)) == sorted(
        (n, 1, n) for n in [*names, "_old.gz"]
    )


def test_uploads_yield_same_lines_from_binary_column_and_spooled_files(
    spark, tmp_path, spool
):
    names = ["../up", "/abs", "_hidden", ".dot", "a:b*[c]?", "x.gz", "~", "", "a b+c%é"]
    names += ["long/" * 90, "журнал-" * 60]
    contents = {
        name: make_random_bytes(seed, size=seed * 40) for seed, name in enumerate(names)
    }
    rows = [
        {"source_file": name, "file_bytes": content}
        for name, content in contents.items()
    ]
    uploads_df = make_table_df(
        spark, "log_files", [*rows, {"source_file": "unreadable"}]
    )
    expected = sorted(
        line for item in contents.items() for line in reference_lines(*item)
    )

    spool_uploads(uploads_df, spool)
    assert values(read_log_lines(spark, spool)) == expected
    assert values(split_uploads(uploads_df, large_bytes=500)) == expected
    assert [path.name for path in tmp_path.iterdir()] == ["spool"]


def test_log_spooled_in_segments_round_trips(spark, data_root, tmp_path, spool):
    lines_df = spark.read.parquet(f"{data_root}/sf0.001/log_lines.parquet")
    spool_lines(lines_df, spool, segment_lines=40)
    assert len(list((tmp_path / "spool" / "logs").iterdir())) > 20
    assert values(read_log_lines(spark, spool)) == values(lines_df)


def test_small_logs_are_numbered_without_a_join(spark, tmp_path):
    contents = {
        f"node-{seed}.log": make_random_bytes(seed, size=300) for seed in range(20)
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    lines_df = read_log_lines(spark, str(tmp_path))
    assert "Join" not in lines_df._jdf.queryExecution().optimizedPlan().toString()
    assert values(lines_df) == sorted(
        row for item in contents.items() for row in reference_lines(*item)
    )


@pytest.mark.parametrize("limit", ["8", "1000"])
def test_whole_file_reads_apply_only_to_small_files_and_match_split_reads(
    spark, tmp_path, limit
):
    bom = "\N{BYTE ORDER MARK}".encode()
    payloads = [
        b"",
        b"\n",
        b"a\r",
        bom + b"a",
        bom + b"first\r\r\n\nlast",
        make_random_bytes(seed=2, size=30),
    ]
    contents = {
        f"{prefix}{n}.log": payload
        for n, payload in enumerate(payloads)
        for prefix in ("", "_")
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(bom + content)
    limit_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.sources.binaryFile.maxLength",
    )
    with session_settings(spark, dict.fromkeys(limit_keys, limit)):
        lines_df = read_log_lines(spark, str(tmp_path))
    assert values(lines_df) == sorted(
        row for item in contents.items() for row in reference_lines(*item)
    )


def test_filtering_preserves_original_line_numbers(spark, tmp_path):
    (tmp_path / "small.log").write_text("drop\nkeep\ndrop\n")
    (tmp_path / "large.log").write_text(("drop\n" * 49 + "keep\n") * 3)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        lines_df = read_log_lines(spark, str(tmp_path), keep=col("raw") == "keep")
    large_file_rows = [("large.log", number, "keep") for number in (50, 100, 150)]
    assert values(lines_df) == [*large_file_rows, ("small.log", 2, "keep")]


def test_spool_manifest_lists_only_names_exceeding_filename_limit(
    spark, tmp_path, spool
):
    long_name = "é" * 50 + "x"
    names = [*(f"node-{number}/auth.log" for number in range(10)), "é" * 50, long_name]
    rows = [{"source_file": name, "line_number": 1, "raw": name} for name in names]
    spool_lines(make_table_df(spark, "log_lines", rows), spool)
    assert values(spark.read.parquet(f"{tmp_path}/spool/spool-manifest.parquet")) == [
        (long_name,)
    ]
    assert values(read_log_lines(spark, spool)) == sorted(
        (name, 1, name) for name in names
    )
