"""Compute term frequency and document frequency per language and source."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from sshsift.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_starts,
    slices_within_budget,
)
from sshsift.llm.workers import ship_library

GROUP_COLUMNS = ["lang", "source"]

# Lowercases ASCII letters and preserves non-ASCII bytes. All other bytes are delimiters and map to 0.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0 for byte in range(256)
).lower()
_REST_OF_TERM = re.compile(rb"[A-Za-z\x80-\xff]*+")
_BYTES_AT_ONCE = 4 << 20
# A task merges and flushes its buffered partial counts once they exceed either limit.
_ROWS_HELD, _BYTES_HELD = 1 << 20, 64 << 20
_ROWS_PER_BATCH = 1 << 16


def with_nulls_as_empty(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns`, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return docs.select(
        [make_valid_utf8(coalesce(c, lit(""))).alias(c) for c in columns]
    )


def partial_term_counts(docs: DataFrame) -> DataFrame:
    """Return (lang, source, term, uses, documents), pre-aggregated within tasks but not across them.

    A term is a run of ASCII letters and non-ASCII characters. Only A-Z is lowercased.
    """
    ship_library(docs.sparkSession)
    return with_nulls_as_empty(docs, *GROUP_COLUMNS, "text").mapInArrow(
        _count_partition,
        "lang string, source string, term string, uses long, documents long",
    )


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.Table] = []
    for batch in batches:
        # Sort by group so that each group's documents are counted together.
        order = pc.sort_indices(
            batch, [(name, "ascending") for name in GROUP_COLUMNS]
        ).to_numpy()
        sizes = pc.binary_length(batch["text"]).to_numpy()[order]
        for batch_slice in slices_within_budget(sizes, _BYTES_AT_ONCE):
            count_terms = (
                _count_in_chunks
                if sizes[batch_slice.start] > _BYTES_AT_ONCE
                else _count
            )
            buffered.append(count_terms(batch.take(order[batch_slice])))
            buffered_bytes = sum(counts.get_total_buffer_size() for counts in buffered)
            if sum(map(len, buffered)) > _ROWS_HELD or buffered_bytes > _BYTES_HELD:
                yield from _merge_counts(buffered).to_batches(_ROWS_PER_BATCH)
                buffered = []
    if buffered:
        yield from _merge_counts(buffered).to_batches(_ROWS_PER_BATCH)


def _count_in_chunks(doc: pa.RecordBatch) -> pa.Table:
    """Count terms in one long document by chunk. Each term's document frequency is always 1."""
    group = doc.select(GROUP_COLUMNS)
    chunks = (
        pa.array([chunk]) for chunk in _split_into_chunks(doc["text"][0].as_buffer())
    )
    counts = _merge_counts(
        [_count(group.append_column("text", chunk)) for chunk in chunks]
    )
    return counts.drop_columns("documents").append_column(
        "documents", pa.repeat(1, len(counts))
    )


def _split_into_chunks(text: pa.Buffer) -> Iterator[bytes]:
    """Yield chunks that cover the whole text, splitting only at term boundaries."""
    start = 0
    while start < len(text):
        end = _REST_OF_TERM.match(text, start + _BYTES_AT_ONCE).end()
        yield text[start:end].to_pybytes()
        start = end


def _count(docs: pa.RecordBatch) -> pa.Table:
    """Compute term and document frequencies per group. `docs` must be sorted by group."""
    terms, doc_indices = _tokenize(docs["text"].cast(pa.binary()).to_pylist())
    occurrences = np.sort(terms.indices.to_numpy().astype(np.int64) << 32 | doc_indices)
    codes = [
        docs[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in GROUP_COLUMNS
    ]
    _, first_doc_indices, group_ids = np.unique(codes[0] << 32 | codes[1], True, True)

    posting_starts = run_starts(occurrences)
    posting_terms = occurrences[posting_starts] >> 32
    posting_docs = occurrences[posting_starts] & 0xFFFFFFFF
    term_group_starts = run_starts(posting_terms << 32 | group_ids[posting_docs])
    representative_docs = first_doc_indices[group_ids[posting_docs[term_group_starts]]]
    return pa.table(
        {
            **{name: docs[name].take(representative_docs) for name in GROUP_COLUMNS},
            "term": terms.dictionary.take(posting_terms[term_group_starts]),
            "uses": np.diff(posting_starts[term_group_starts], append=len(occurrences)),
            "documents": np.diff(term_group_starts, append=len(posting_starts)),
        }
    )


def _tokenize(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return every term occurrence, dictionary-encoded, and the index of the text it came from."""
    normalized = np.frombuffer(
        b"\0".join([b"", *texts, b""]).translate(_CASE_FOLD_TABLE), np.uint8
    )
    in_term = normalized != 0
    boundaries = np.flatnonzero(in_term[1:] != in_term[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    offsets = lengths_to_offsets(ends - starts).astype(np.int32)
    term_bytes = normalized[in_term]
    terms = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(term_bytes)
    )
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    return terms.dictionary_encode(), lengths_to_parent_indices(
        np.diff(np.searchsorted(starts, text_starts))
    )


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(counts).group_by(
        [*GROUP_COLUMNS, "term"], use_threads=False
    )
    sums = grouped.aggregate([("uses", "sum"), ("documents", "sum")])
    return sums.rename_columns(counts[0].column_names)
