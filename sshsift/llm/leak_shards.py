"""Sharded leak detection for benchmarks that are too large to broadcast.

Items are hash-partitioned into shards. Each shard is indexed by the tasks that search it, using the
BM25 statistics of the full benchmark. The corpus is read and hashed once. A passage can only leak
an item if they share a word n-gram, so a shard only receives excerpts around n-grams it may hold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    length,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sshsift.llm.arrays import lengths_to_offsets, run_starts
from sshsift.llm.bm25 import Statistics
from sshsift.llm.hashing import Sequences, ngram_hashes, mix64
from sshsift.llm.leaks import (
    LEAK_SCHEMA,
    MARGIN,
    STRIDE,
    HashedItems,
    LeakDetector,
    LeakSettings,
    extract_excerpt,
    tokenize_for_leak_detection,
)
from sshsift.llm.workers import ship_library, make_text_udf
from sshsift.operators.joins import lookup_join
from sshsift.sources.scratch import materialize

_NUM_PROBES = 3
# A word averages about six bytes, so this gives roughly 50 slots per n-gram.
_SLOTS_PER_BYTE = 8
_WORDS_PER_BATCH = 1 << 16
# Target size of the block of excerpts searched by one task.
_BLOCK_BYTES = 8 << 20
_EXCERPTS_SCHEMA = "excerpts array<struct<shard long, words binary>>"


@dataclass(frozen=True)
class ShardRouter:
    """Per-shard Bloom filters of word n-grams. Each row of `slots` has one bit per shard."""

    slots: np.ndarray
    run_widths: frozenset[int]

    def excerpts(self, texts: list[str]) -> dict[str, list[list[tuple[int, bytes]]]]:
        """For each text, return (shard, excerpt) for every shard that may share an n-gram."""
        words = tokenize_for_leak_detection(texts)
        hits = np.unique(
            np.vstack([np.empty((0, 3), np.int64), *self._hits(words)]), axis=0
        )
        excerpts_by_text: list[list[tuple[int, bytes]]] = [[] for _ in texts]
        for hit_group in np.split(hits, run_starts(hits[:, 0] << 32 | hits[:, 1]))[1:]:
            text_idx, shard, _ = hit_group[0]
            excerpt = extract_excerpt(
                words[text_idx], hit_group[:, 2], MARGIN + 1, MARGIN + 1
            )
            excerpts_by_text[text_idx].append((shard, excerpt.tobytes()))
        return {"excerpts": excerpts_by_text}

    def _hits(self, words: Sequences) -> Iterator[np.ndarray]:
        """Yield Bloom filter hits as rows of (text index, shard, n-gram's starting stride)."""
        for start in range(0, len(words.values), _WORDS_PER_BATCH):
            for width in self.run_widths:
                chunk = words.values[start : start + _WORDS_PER_BATCH + width - 1]
                probes = _probe_indices(
                    ngram_hashes(chunk, range(width)), len(self.slots)
                )
                masks = np.bitwise_and.reduce(self.slots[probes])
                matches = np.flatnonzero(masks.any(axis=1))
                rows, shards = np.nonzero(
                    np.unpackbits(masks[matches], axis=1, bitorder="little")
                )
                positions = start + matches[rows]
                text_indices = np.searchsorted(words.offsets, positions, "right") - 1
                yield np.column_stack(
                    [
                        text_indices,
                        shards,
                        (positions - words.offsets[text_indices]) // STRIDE,
                    ]
                )


def search_shards(
    docs: DataFrame, items: DataFrame, shard_count: int, settings: LeakSettings
) -> DataFrame:
    """Return doc_id and the LEAK_SCHEMA fields for each leak.

    `items` must contain distinct (item_id, question, answer) rows.
    """
    spark = docs.sparkSession
    ship_library(spark)
    by_shard = items.groupBy(
        pmod(xxhash64(*items.columns), lit(shard_count)).alias("shard")
    )
    shards = by_shard.agg(collect_list(struct(*items.columns)).alias("items"))
    max_slots = settings.router_bytes // -(-shard_count // 8)
    slots = max(1, min(_SLOTS_PER_BYTE * settings.index_bytes, max_slots))
    shard_schema = f"""{shards.schema.toDDL()}, entry_count long, word_count long, run_widths array<int>,
        runs binary, terms array<struct<word: long, holders: long>>"""
    add_metadata = partial(
        _add_shard_metadata, _record_type(shard_schema), slots, settings.run_words
    )
    shards = materialize(
        shards.mapInArrow(add_metadata, shard_schema), "benchmark-shards"
    )

    router = _collect_router(shards, shard_count, slots)
    route = make_text_udf(spark, router.excerpts, _EXCERPTS_SCHEMA)
    excerpts = materialize(
        docs.select("doc_id", inline(route("text").excerpts)), "excerpts"
    )
    block_count = 1 + floor(F.sum(length("words")) / _BLOCK_BYTES)
    loads = excerpts.groupBy("shard").agg(
        block_count.alias("blocks"), count("*").alias("rows")
    )
    loads = materialize(loads, "shard-loads")
    block_id = pmod(xxhash64("doc_id", "words"), "blocks").alias("block")
    query_side = lookup_join(excerpts, loads, ["shard"], "rows").select(
        *excerpts.columns, block_id
    )
    all_block_ids = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
    index_side = _with_global_document_frequencies(shards).join(
        loads.select("shard", all_block_ids), "shard"
    )

    totals = tuple(shards.agg(F.sum("entry_count"), F.sum("word_count")).first())
    output_schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {LEAK_SCHEMA}"
    )
    search = partial(_search_block, _record_type(output_schema), totals, settings)
    # The search is CPU-bound even on small inputs, so Spark must not coalesce the partitions.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index_side, query_side = (
        side.repartition(num_partitions, "shard", "block").groupBy("shard", "block")
        for side in (index_side, query_side)
    )
    return index_side.cogroup(query_side).applyInArrow(
        lambda shard, block: search(shard, block), output_schema
    )


def _add_shard_metadata(
    record: pa.StructType, slots: int, run_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add local BM25 statistics and Bloom filter bits to each shard."""
    for shard, rows in (pair for batch in batches for pair in zip(*batch.columns)):
        items = _hash_items(rows)
        bits = np.zeros(slots, dtype=bool)
        item_widths = items.run_widths(run_words)
        widths = set(item_widths.tolist()) - {0}
        for width in widths:
            item_indices, ngrams = items.wholes.grams(range(width))
            bits[_probe_indices(ngrams[item_widths[item_indices] == width], slots)] = (
                True
            )
        stats = Statistics.of(items.entries()[1])
        terms = list(zip(stats.words.view(np.int64).tolist(), stats.holders.tolist()))
        summary = (
            stats.entry_count,
            stats.word_count,
            [*widths],
            np.packbits(bits).tobytes(),
            terms,
        )
        yield pa.RecordBatch.from_struct_array(
            pa.array([(shard.as_py(), rows.as_py(), *summary)], record)
        )


def _collect_router(shards: DataFrame, shard_count: int, slots: int) -> ShardRouter:
    bit_matrix = np.zeros((slots, -(-shard_count // 8)), np.uint8)
    widths = set()
    for shard, bitmap, shard_widths in shards.select(
        "shard", "runs", "run_widths"
    ).toLocalIterator():
        bits = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=slots)
        bit_matrix[:, shard // 8] |= bits << shard % 8
        widths.update(shard_widths)
    return ShardRouter(bit_matrix, frozenset(widths))


def _with_global_document_frequencies(shards: DataFrame) -> DataFrame:
    """Return (shard, items, terms) with document frequencies (`holders`) summed across shards."""
    global_doc_freq = F.sum("holders").over(Window.partitionBy("word"))
    terms = shards.select("shard", inline("terms")).withColumn(
        "holders", global_doc_freq
    )
    terms_by_shard = terms.groupBy("shard").agg(collect_list(struct("word", "holders")))
    return shards.select("shard", "items").join(
        terms_by_shard.toDF("shard", "terms"), "shard"
    )


def _search_block(
    record: pa.StructType,
    totals: tuple[int, int],
    settings: LeakSettings,
    shard: pa.Table,
    excerpts: pa.Table,
) -> pa.Table:
    leaks = []
    if len(shard) and len(excerpts):
        words, doc_freqs = (
            field.to_numpy() for field in shard["terms"][0].values.flatten()
        )
        order = np.argsort(words.view(np.uint64))
        statistics = Statistics(*totals, words.view(np.uint64)[order], doc_freqs[order])
        detector = LeakDetector(_hash_items(shard["items"][0]), settings, statistics)
        doc_ids = excerpts["doc_id"].to_pylist()
        buffers = excerpts["words"].to_pylist()
        offsets = lengths_to_offsets([len(buffer) // 8 for buffer in buffers])
        texts = Sequences(np.frombuffer(b"".join(buffers), np.uint64), offsets)
        leaks = [
            (doc_ids[text_idx], *leak) for text_idx, leak in detector.in_words(texts)
        ]
    return pa.Table.from_struct_array(pa.array(leaks, record))


def _hash_items(items: pa.ListScalar) -> HashedItems:
    return HashedItems([tuple(item.values()) for item in items.as_py()])


def _probe_indices(hashes: np.ndarray, slots: int) -> np.ndarray:
    return np.array(
        [mix64(hashes + probe) % slots for probe in range(_NUM_PROBES)], np.int64
    )


def _record_type(ddl: str) -> pa.StructType:
    return to_arrow_type(StructType.fromDDL(ddl))
