"""Weighted mixing of data sources in blocks with a fixed word count.

Each source's documents are concatenated in a seeded order, once per epoch, and the resulting stream
is split into blocks. Sainte-Lague apportionment allocates an integer number of blocks from each
source to each output shard, so every shard and every prefix of the shard sequence has the target
mix. A seeded permutation then selects the blocks that fill those slots. No word is repeated until
all words in its source have been used.
"""

import math
import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from sshsift.llm.apportionment import capped_shares, sainte_lague
from sshsift.llm.frames import ASCII_SPACE, document_key, with_struct_fields
from sshsift.llm.workers import ship_library
from sshsift.operators.ordered import running_sum, with_running_in_chunks
from sshsift.sources.scratch import materialize

MAX_SOURCES = 100_000
DEFAULT_BLOCK_WORDS = 2048

_TARGET_BLOCK_COUNT = 1 << 18
_WORD_PATTERN = f"[^{ASCII_SPACE}]+"
_SOURCES_SCHEMA = """source string, number int, source_size long, target double, epochs int,
    whole struct<size: long, step: long, shift: long>,
    rest struct<size: long, step: long, shift: long>"""

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixSettings:
    """Settings for the size, repetition limit and block layout of a mix.

    The mix has `volume` times the corpus word count and uses no word more than `max_epochs` times.
    Each block has exactly `block_words` words. If that is None, the size is derived from the
    corpus: at most DEFAULT_BLOCK_WORDS, but small enough that the average source gets
    `min_blocks_per_source` blocks and whole blocks closely approximate every target.
    """

    volume: float = 1.0
    max_epochs: int = 3
    block_words: int | None = None
    min_blocks_per_source: int = 512
    blocks_per_shard: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if self.block_words is not None and self.block_words < 1:
            raise ValueError("block_words must be at least 1")


@dataclass(frozen=True)
class Mix:
    """A mixing plan. Its DataFrames contain IDs and counts, but no text."""

    block_words: int
    # Per input row: document, source, size, source_size, target, and position (number, start).
    layout: DataFrame
    # (shard, source, blocks)
    quotas: DataFrame
    # Document spans in each block: shard, block, epoch, document, source, first_word and n_words.
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's word count, source size, source target and sampled word count."""
        sampled_counts = self.spans.groupBy("number", "start").agg(
            F.sum("n_words").alias("taken")
        )
        # A row with no words shares its start offset with the next row, so ignore its join match.
        sampled_words = when(col("size") > 0, col("taken"))
        return self.layout.join(sampled_counts, ["number", "start"], "left").select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            coalesce(sampled_words, lit(0)).alias("taken"),
            "source",
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Apply the plan to `docs`, returning one row per span with its `text`.

        Rows with the same (source, block) form a block. Each text is shuffled and split only once.
        """
        span = struct("source", "shard", "block", "epoch", "first_word", "n_words")
        doc_spans = self.spans.groupBy("document", "number", "start").agg(
            collect_list(span).alias("spans")
        )
        texts = docs.select(document_key().alias("document"), "text").dropDuplicates(
            ["document"]
        )
        words = regexp_extract_all("text", lit(f"{_WORD_PATTERN}[{ASCII_SPACE}]*"), 0)
        tokenized = with_struct_fields(
            texts.join(doc_spans, "document"), struct(words.alias("words"))
        )
        first_word = col("first_word").cast("int")
        word_count = col("n_words").cast("int")
        return (
            tokenized.select("document.doc_id", inline("spans"), "words")
            .withColumn(
                "text", array_join(F.slice("words", first_word + 1, word_count), "")
            )
            .drop("words")
        )


def plan_mix(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> Mix:
    """Build a deterministic plan for mixing documents by `source`.

    `weights` is either a mapping from source to weight, where missing sources default to 0, or a
    list that is cycled over the sources in code point order. Null is a valid source and sorts last.
    Each target is capped at `max_epochs` times the source size, and the excess is redistributed by
    weight. Each source ends up within about one block of its target.

    Words are delimited by ASCII whitespace; null or empty texts have none and are never sampled.
    Duplicate rows are counted separately. Other columns are ignored, and empty input yields an
    empty mix. Only the totals of at most MAX_SOURCES sources are collected to the driver.
    """
    spark = docs.sparkSession
    word_count = regexp_count(coalesce("text", lit("")), lit(_WORD_PATTERN)).cast(
        "long"
    )
    doc_sizes = docs.select(
        document_key().alias("document"), "source", word_count.alias("size")
    )
    doc_sizes = materialize(doc_sizes, "document-sizes")
    totals = dict(
        doc_sizes.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"source has more than {MAX_SOURCES} values")

    allocation = _Apportionment(totals, weights, settings)
    sources = broadcast(materialize(allocation.source_table(spark), "sources"))
    source_permutations = sources.select("number", "source", "whole", "rest")
    quotas = allocation.quota_table(spark).join(source_permutations, "number")
    doc_offsets = _with_start_offsets(doc_sizes, settings.seed).withColumnRenamed(
        "source", "own_source"
    )
    layout = doc_offsets.join(sources, col("own_source").eqNullSafe(col("source")))
    layout = materialize(layout.drop("own_source", "whole", "rest"), "layout")
    spans = _split_into_blocks(layout, allocation.block_words).join(
        _select_blocks(quotas), ["number", "block"]
    )
    return Mix(
        allocation.block_words,
        layout,
        quotas.select("shard", "source", "blocks"),
        spans,
    )


class _Apportionment:
    """Target word counts and block allocations for the sources, in sorted order."""

    def __init__(
        self, totals: dict[str | None, int], weights: Weights, settings: MixSettings
    ):
        self._settings = settings
        self._names = sorted(totals, key=lambda name: (name is None, name))
        self._sizes = [totals[name] for name in self._names]
        if not isinstance(weights, Mapping):
            weights = dict(zip(self._names, cycle(weights)))
        limits = [settings.max_epochs * size for size in self._sizes]
        self._targets = capped_shares(
            Fraction(settings.volume) * sum(self._sizes),
            [Fraction(weights.get(name, 0)) for name in self._names],
            limits,
        )
        target_blocks = min(
            settings.min_blocks_per_source * max(1, len(totals)), _TARGET_BLOCK_COUNT
        )
        auto_block_words = max(
            1, min(DEFAULT_BLOCK_WORDS, sum(self._targets) // target_blocks)
        )
        self.block_words = settings.block_words or auto_block_words
        self._caps = [-(-limit // self.block_words) for limit in limits]
        # Round up the final partial block of a capped source so that tiny sources are not dropped.
        self._claims = [
            Fraction(cap) if target == limit else target / self.block_words
            for target, limit, cap in zip(self._targets, limits, self._caps)
        ]
        self._blocks = round(sum(self._claims))

    def source_table(self, spark: SparkSession) -> DataFrame:
        """Return each source's block permutations for its full epochs and final partial epoch."""
        rows = []
        for source_id, block_count in enumerate(self._held_after(self._blocks)):
            name = self._names[source_id]
            size = self._sizes[source_id]
            fractional_epochs = Fraction(block_count * self.block_words, max(size, 1))
            epochs = min(self._settings.max_epochs, math.ceil(fractional_epochs))
            full_epoch_blocks = min(
                block_count,
                -(-math.floor(fractional_epochs) * size // self.block_words),
            )
            tail_blocks = (
                max(block_count, epochs * size // self.block_words) - full_epoch_blocks
            )
            rng = random.Random(repr((self._settings.seed, name)))
            permutations = _random_affine_permutation(
                full_epoch_blocks, rng
            ), _random_affine_permutation(tail_blocks, rng)
            rows.append(
                (
                    name,
                    source_id,
                    size,
                    float(self._targets[source_id]),
                    epochs,
                    *permutations,
                )
            )
        return spark.createDataFrame(rows, _SOURCES_SCHEMA)

    def quota_table(self, spark: SparkSession) -> DataFrame:
        """Return block counts by shard and source: `blocks` in this shard, `earlier` before it."""
        ship_library(spark)
        shards = spark.range(-(-self._blocks // self._settings.blocks_per_shard))
        return shards.mapInArrow(
            self._quotas, "shard long, number long, earlier long, blocks long"
        )

    def _quotas(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks_per_shard = self._settings.blocks_per_shard
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            cumulative_counts = zip(
                *(self._held_after(n * blocks_per_shard) for n in (shard, shard + 1))
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "shard": shard,
                        "number": source_id,
                        "earlier": before,
                        "blocks": after - before,
                    }
                    for source_id, (before, after) in enumerate(cumulative_counts)
                    if after > before
                ]
            )

    def _held_after(self, block_count: int) -> list[int]:
        return sainte_lague(self._claims, min(block_count, self._blocks), self._caps)


def _random_affine_permutation(size: int, rng: random.Random) -> tuple[int, int, int]:
    """Return (size, step, shift) such that n -> (n * step + shift) % size is a random permutation."""
    while True:
        step = rng.randint(1, max(size, 1))
        if math.gcd(step, size) == 1:
            return size, step, rng.randint(0, size)


def _select_blocks(quotas: DataFrame) -> DataFrame:
    """Assign a block to each quota slot, returning (shard, number, block) rows."""

    def permute(slot: Column, permutation: Column) -> Column:
        return (
            (slot.cast("decimal(19)") * permutation.step + permutation.shift)
            % permutation.size
        ).cast("long")

    slot = col("place")
    full_epochs = col("whole")
    partial_epoch = col("rest")
    block = when(slot < full_epochs.size, permute(slot, full_epochs)).otherwise(
        full_epochs.size + permute(slot - full_epochs.size, partial_epoch)
    )
    slots = sequence("earlier", col("earlier") + col("blocks") - 1)
    return quotas.withColumn("place", explode(slots)).select(
        "shard", "number", block.alias("block")
    )


def _with_start_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add `start`, each row's word offset within its source, using a chunked running sum."""
    num_partitions = int(
        doc_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    doc_hash = xxhash64(lit(seed), "document")
    chunk = shiftright(doc_hash, 64 - (4 * num_partitions).bit_length())
    end_offsets = with_running_in_chunks(
        doc_sizes.withColumns({"lot": doc_hash, "chunk": chunk}),
        ["source"],
        "chunk",
        ["lot", "document"],
        {"end": running_sum(col("size"))},
    )
    return end_offsets.select(
        "document", "source", "size", (col("end") - col("size")).alias("start")
    )


def _split_into_blocks(layout: DataFrame, block_words: int) -> DataFrame:
    """Split documents at their source stream's block boundaries, returning one row per span."""
    doc_start = col("begin")
    doc_end = col("end")
    block_start = col("block") * block_words
    blocks = expr(f"sequence(begin div {block_words}, (end - 1) div {block_words})")
    span_start = greatest(doc_start, block_start)
    return (
        layout.filter((col("size") > 0) & (col("epochs") > 0))
        .withColumn("epoch", explode(sequence(lit(0), col("epochs") - 1)))
        .withColumn("begin", col("epoch") * col("source_size") + col("start"))
        .withColumn("end", doc_start + col("size"))
        .withColumn("block", explode(blocks))
        .select(
            *("document", "source", "number", "start", "epoch", "block"),
            (span_start - doc_start).alias("first_word"),
            (least(doc_end, block_start + block_words) - span_start).alias("n_words"),
        )
    )
