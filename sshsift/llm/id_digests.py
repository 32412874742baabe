"""SHA-256 digests of ID lists that may be too large to fit in a single row."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_list,
    monotonically_increasing_id,
    sha2,
    sort_array,
)

from sshsift.functions.times import floor_div
from sshsift.llm.workers import ship_library
from sshsift.sources.scratch import materialize

EMPTY_LIST_DIGEST = hashlib.sha256().hexdigest()


def id_list_digests(members: DataFrame, ids_per_piece: int = 10_000) -> DataFrame:
    """Aggregate (key, id) rows to (key, sha256), hashing each key's sorted, comma-joined IDs.

    IDs are sorted ascending and serialized in chunks across the cluster. SHA-256 cannot be
    parallelized, so the chunks of a long list are then streamed through one hash, batch by batch.
    """
    partitioned = members.toDF("key", "id").repartitionByRange("key", "id")
    chunk_id = floor_div(monotonically_increasing_id(), ids_per_piece)
    text = array_join(sort_array(collect_list("id")).cast("array<string>"), ",").alias(
        "text"
    )
    chunked_ids = partitioned.sortWithinPartitions("key", "id").withColumn(
        "piece", chunk_id
    )
    chunks = materialize(chunked_ids.groupBy("key", "piece").agg(text), "id-lists")
    split_keys = chunks.groupBy("key").count().filter("count > 1").select("key")
    split_keys = materialize(split_keys, "cut-id-lists")

    ship_library(members.sparkSession)
    digest = sha2("text", 256).alias("sha256")
    single_chunk_digests = chunks.join(split_keys, "key", "left_anti").select(
        "key", digest
    )
    ordered = (
        chunks.join(split_keys, "key")
        .repartition("key")
        .sortWithinPartitions("key", "piece")
    )
    return single_chunk_digests.union(
        ordered.mapInArrow(_hash_chunks, single_chunk_digests.schema)
    )


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (chunk for batch in batches for chunk in zip(batch["key"], batch["text"]))
    for key, key_chunks in groupby(chunks, itemgetter(0)):
        digest = hashlib.sha256(next(key_chunks)[1].as_buffer())
        for _, text in key_chunks:
            digest.update(b",")
            digest.update(text.as_buffer())
        yield pa.record_batch(
            {"key": pa.repeat(key, 1), "sha256": [digest.hexdigest()]}
        )
