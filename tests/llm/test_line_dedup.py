import random
from collections import defaultdict
from hashlib import sha256

import duckdb
import pytest

from sshsift.llm.__main__ import main
from sshsift.llm.jobs import read_corpus_table, repeated_line_removal
from sshsift.llm.line_dedup import drop_repeated_lines
from sshsift.llm.statements import REPEATED_LINE_REMOVAL_SQL
from tests.builders import values
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents_df, make_df

BOILERPLATE_LINE = "twenty characters ok"


def run_line_dedup(docs) -> list[tuple]:
    return values(drop_repeated_lines(docs), "doc_id", "text", "n_lines", "n_dropped")


def brute_force(texts: dict[int, str | None]) -> list[tuple]:
    doc_lines = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_ids_by_key = defaultdict(set)

    def normalize_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    def should_keep(line: str, doc_id: int) -> bool:
        key = normalize_line(line)
        return (
            len(key) < 20
            or len(doc_ids_by_key[key]) < 3
            or doc_id == max(doc_ids_by_key[key])
        )

    for doc_id, lines in doc_lines.items():
        for line in lines:
            doc_ids_by_key[normalize_line(line)].add(doc_id)
    deduped = {
        doc_id: [line for line in lines if should_keep(line, doc_id)]
        for doc_id, lines in doc_lines.items()
    }
    return [
        (
            n,
            len(doc_lines[n]),
            len(doc_lines[n]) - len(lines),
            sha256("\n".join(lines).encode()).hexdigest(),
        )
        for n, lines in sorted(deduped.items())
    ]


@pytest.mark.parametrize("table", ["sample", "awkward"])
def test_job_matches_reference_sql_and_brute_force(spark, sample, tmp_path, table):
    data_dir = sample if table == "sample" else str(tmp_path)
    if table == "awkward":
        rng = random.Random(3)
        stems = [
            "É" * 18,
            "é" * 18,
            "😀" * 18,
            "K" * 17,
            "\N{KELVIN SIGN}" * 17,
            "k" * 17,
            "",
        ]
        pads = ["", " ", "\r", "\x0b\t", "\N{NO-BREAK SPACE}"]
        lines = [
            f"{a}{stem}{n}{b}"
            for stem in stems
            for n in (1, 22, 333)
            for a in pads
            for b in pads
        ]
        texts = ["\n".join(rng.choices(lines, k=n % 7)) for n in range(60)]
        make_documents_df(spark, [*texts, None, "\n"]).write.parquet(
            f"{data_dir}/documents.parquet"
        )
    with duckdb.connect() as connection:
        connection.register(
            "documents", read_corpus_table(spark, data_dir, "documents").toArrow()
        )
        expected = connection.sql(REPEATED_LINE_REMOVAL_SQL).to_arrow_table()
    assert any(expected["n_dropped"].to_pylist())
    result = repeated_line_removal(spark, data_dir)
    assert_same_rows(result.toArrow(), expected)
    texts = values(read_corpus_table(spark, data_dir, "documents"), "doc_id", "text")
    assert values(result) == brute_force(dict(texts))


def test_cli_writes_result(spark, tmp_path):
    make_documents_df(spark, [BOILERPLATE_LINE] * 3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["repeated_line_removal", str(tmp_path), f"{tmp_path}/result"])
    result = spark.read.parquet(f"{tmp_path}/result")
    assert values(result, "doc_id", "n_dropped") == [(0, 1), (1, 1), (2, 0)]


def test_dedup_requires_three_documents_and_twenty_characters(spark):
    short_line = BOILERPLATE_LINE[:19]
    rare_line = "only two documents have this"
    texts = [
        f"{BOILERPLATE_LINE}\nown\n{BOILERPLATE_LINE}\n{short_line}\n{rare_line}\n{rare_line}",
        f" {BOILERPLATE_LINE.upper()}\r\n{short_line}\n{rare_line}",
        f"{short_line}\n{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}",
    ]
    assert run_line_dedup(make_documents_df(spark, texts)) == [
        (0, f"own\n{short_line}\n{rare_line}\n{rare_line}", 6, 2),
        (1, f"{short_line}\n{rare_line}", 3, 1),
        (2, texts[2], 3, 0),
    ]


def test_duplicate_doc_ids_count_once_and_null_id_sorts_first(spark):
    rows = [
        (1, BOILERPLATE_LINE),
        (1, BOILERPLATE_LINE),
        (1, f"own\n{BOILERPLATE_LINE}"),
        (2, BOILERPLATE_LINE),
        (3, None),
        (4, ""),
    ]
    assert [row[-1] for row in run_line_dedup(make_df(spark, "documents", rows))] == [
        0
    ] * 6
    assert run_line_dedup(
        make_df(spark, "documents", [*rows, (None, BOILERPLATE_LINE)])
    ) == [
        (None, "", 1, 1),
        (1, "", 1, 1),
        (1, "", 1, 1),
        (1, "own", 2, 1),
        (2, BOILERPLATE_LINE, 1, 0),
        (3, None, 1, 0),
        (4, "", 1, 0),
    ]


def test_deduplicates_document_with_many_lines(spark):
    long_text = "\n".join(f"{BOILERPLATE_LINE}\n{n}" for n in range(100_000))
    first_row, *_ = run_line_dedup(
        make_documents_df(spark, [long_text, BOILERPLATE_LINE, BOILERPLATE_LINE])
    )
    assert first_row == (0, "\n".join(map(str, range(100_000))), 200_000, 100_000)
