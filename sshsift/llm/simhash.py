"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from sshsift.llm.frames import document_key, unique_column_name, with_struct_fields
from sshsift.llm.hamming import find_spanning_edges
from sshsift.llm.workers import make_text_udf
from sshsift.operators.graphs import connected_components
from sshsift.operators.joins import lookup_join
from sshsift.sources.scratch import materialize

# Matches the seed of Spark's xxhash64, so that fingerprints can be verified in SQL.
_HASH_SEED = 42
# Small enough that the per-bit counts of a batch fit in 16 bits.
_SHINGLES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Texts match if their fingerprints differ in at most `max_distance` bits.

    `max_leaves` limits the number of fingerprints compared per task; it does not affect results.
    """

    shingle_words: int = 4
    max_distance: int = 4
    max_leaves: int = 30_000

    def fingerprint(self, text: str) -> int:
        """Return the bits set in more than half of the shingles' XXH64 hashes, as a signed long.

        Text is split on ASCII whitespace and only A-Z is lowercased. Every occurrence of a shingle
        counts. A text shorter than one shingle forms a single shingle; one with no words returns 0.
        """
        words = text.encode().lower().split()
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
        bit_counts = np.zeros(64, dtype=np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
        )

    def fingerprints(self, texts: list[str]) -> dict[str, list[int]]:
        return {"fingerprint": list(map(self.fingerprint, texts))}


def near_duplicate_groups(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each input row.

    `component_id` is the minimum doc_id in the connected component, or null if all its ids are null.
    Null, empty and blank texts have fingerprint 0, which is matched like any other. Duplicate rows
    are each returned, other columns are ignored, and empty input gives empty output. The rows of a
    large group are never gathered into a single task.
    """
    return _with_representatives(docs, simhash).select(
        "document.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Deduplicate each of the `near_duplicate_groups` to a single row with the minimum id.

    Ties on id are broken by hash. All columns are preserved, and empty input gives empty output.
    """
    key_col = unique_column_name(docs, "document")
    row_number_col = unique_column_name(docs, "place")
    duplicate_keys = (
        _with_representatives(docs, simhash)
        .filter(col("document") != col("keeper"))
        .select(col("document").alias(key_col))
    )
    dedup_window = Window.partitionBy(key_col).orderBy(
        xxhash64(struct("*").cast("string"))
    )
    return (
        docs.withColumn(key_col, document_key())
        .withColumn(row_number_col, row_number().over(dedup_window))
        .filter(col(row_number_col) == 1)
        .join(duplicate_keys, key_col, "left_anti")
        .drop(key_col, row_number_col)
    )


def _with_representatives(docs: DataFrame, simhash: SimHash) -> DataFrame:
    """Return (document, fingerprint, keeper), where `keeper` is the group's representative.

    Identical fingerprints are deduplicated before edges are computed.
    """
    fingerprint_udf = make_text_udf(
        docs.sparkSession, simhash.fingerprints, "fingerprint long"
    )
    keyed_docs = with_struct_fields(
        docs.select(document_key().alias("document"), "text"), fingerprint_udf("text")
    )
    fingerprints = materialize(keyed_docs.drop("text"), "fingerprints")
    null_ids_last = struct(isnull("document.doc_id").alias("lacks_id"), "document")
    by_fingerprint = fingerprints.groupBy("fingerprint")
    distinct = by_fingerprint.agg(
        F.min(null_ids_last).alias("least"), count("*").alias("copies")
    )
    distinct = materialize(distinct, "distinct-fingerprints")

    edges = find_spanning_edges(distinct, simhash.max_distance, simhash.max_leaves)
    components = connected_components(edges).toDF("fingerprint", "component")
    grouped = distinct.join(components, "fingerprint", "left")
    grouped = grouped.withColumn("component", coalesce("component", "fingerprint"))
    grouped = materialize(grouped, "fingerprint-groups")
    representatives = grouped.groupBy("component").agg(
        F.min("least").document.alias("keeper"), count("*").alias("members")
    )
    representative_lookup = lookup_join(
        grouped, materialize(representatives, "keepers"), ["component"], "members"
    )
    representative_lookup = materialize(
        representative_lookup.select("fingerprint", "keeper", "copies"), "keeper-of"
    )
    return lookup_join(fingerprints, representative_lookup, ["fingerprint"], "copies")
