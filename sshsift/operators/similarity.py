"""Exact Jaccard set similarity join that avoids an all-pairs comparison.

Identical sets are deduplicated first. Candidate pairs are then generated by prefix filtering (Xiao
et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008): with each set sorted by
ascending item frequency, two similar sets must share an item in their prefixes. Items that appear
in nearly every set therefore generate no candidates.

As more sets share a vocabulary, even their rarest items become frequent. The second and third
shared items of similar sets also fall within short prefixes, so small sets then use chains of two
or three items as blocking keys. Large sets, and sets whose chains are still frequent, use
`covering` signatures, each of which represents many items. A small bitmap sketch of each set prunes
nearly all false positives before the pair is shuffled. Sets with hundreds of items saturate that
sketch, and are pruned using the outline of the part on which they matched. None of these filters
produces false negatives.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from sshsift.operators.covering import are_outlines_close, covering_signatures
from sshsift.operators.graphs import connected_components, build_group_edges
from sshsift.operators.joins import shuffled_join, skew_join
from sshsift.operators.ordered import find_hot_groups, with_row_number
from sshsift.sources.scratch import materialize

# Approximate maximum array size when comparing sets. Larger sets are sharded.
SHARD_ITEMS = 20_000
# An item in the prefixes of more sets than this is too frequent to use as a blocking key.
MAX_RARE_FREQUENCY = 40
# If at most this many sets share a blocking key, all of their pairs are candidates.
HOT_KEY_THRESHOLD = 200
# Maximum items per chain. Sets larger than _SHORT would generate too many chains.
_CHAIN_ITEMS = 3
_SHORT = 40
# Columns that store the bitmap sketch, 64 bits each.
_SKETCH_COLUMNS = ("sketch0", "sketch1", "sketch2", "sketch3")


class SimilarSets:
    """Similarity join over the sets in an (owner, item) table with at least `min_size` items.

    `owners` maps each qualifying owner to its `size` and `set_id`, which is the minimum owner
    among identical sets.
    """

    def __init__(
        self,
        memberships: DataFrame,
        threshold: Fraction,
        min_size: int = 1,
        shard_items: int = SHARD_ITEMS,
        rare: int = MAX_RARE_FREQUENCY,
    ):
        self._threshold = threshold
        distinct_df = materialize(
            memberships.toDF("owner", "item").distinct(), "memberships"
        )
        self.owners = materialize(
            _deduplicate_sets(distinct_df, min_size), "set-owners"
        )
        self._items = materialize(_rank_items(distinct_df, self.owners), "ranked-items")
        (max_size,) = self.owners.agg(F.max("size")).first()
        self._shards = math.ceil((max_size or 1) / shard_items)
        self._keys = self._meeting_keys(distinct_df, rare)

    def candidates(self) -> DataFrame:
        """Return the candidate pairs (set_a, set_b) that `pairs` verifies exactly."""
        return self._candidates((self._keys, self._keys))

    def pairs(self) -> DataFrame:
        """Return pairs at or above the threshold: (owner_a, owner_b, shared, similarity), a < b."""
        self_pairs = self.owners.filter(col("owner") == col("set_id")).select(
            col("set_id").alias("set_a"),
            col("set_id").alias("set_b"),
            col("size").alias("shared"),
            lit(1.0).alias("similarity"),
        )
        pairs = self._verify(self.candidates()).unionByName(self_pairs)
        for side in "ab":
            owners = self.owners.select("owner", "set_id").toDF(side, f"set_{side}")
            pairs = shuffled_join(pairs, owners, [f"set_{side}"])
        return pairs.filter(
            (col("set_a") != col("set_b")) | (col("a") < col("b"))
        ).select(
            least("a", "b").alias("owner_a"),
            greatest("a", "b").alias("owner_b"),
            "shared",
            "similarity",
        )

    def clusters(self, crowd: int = HOT_KEY_THRESHOLD) -> DataFrame:
        """Return (owner, size, cluster), labeling each connected component by its minimum owner.

        A large cluster has quadratically many similar pairs, but few are needed to connect it. If
        more than `crowd` sets share a key, each is first compared with one representative. Pairs
        within the key's largest resulting cluster are then skipped; all others are still checked.
        """
        keys = self._keys
        hot_keys = keys.groupBy("key").count().filter(col("count") > crowd)
        if hot_keys.isEmpty():
            edges = self._links(self.candidates())
        else:
            hot_key_rows = skew_join(keys, hot_keys, ["key"], "left_semi")
            seed_pairs = build_group_edges(hot_key_rows, ["key"], "set_id").toDF(
                "set_a", "set_b"
            )
            initial_components = connected_components(
                self._links(seed_pairs.distinct())
            )
            remaining_keys = _exclude_largest_clusters(
                _with_cluster(keys, initial_components)
            )
            candidates = self._candidates(
                (remaining_keys, keys), (keys, remaining_keys)
            )
            edges = self._links(candidates).union(initial_components)
        clustered_df = _with_cluster(self.owners, connected_components(edges))
        return clustered_df.select("owner", "size", "cluster")

    def _links(self, candidates: DataFrame) -> DataFrame:
        return self._verify(candidates).select("set_a", "set_b")

    def _reaches(self, overlap: Column, union_size: Column) -> Column:
        return (
            overlap * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )

    def _meeting_keys(self, memberships: DataFrame, rare: int) -> DataFrame:
        """Build blocking keys so similar sets share one, flagged `as_smaller` and `as_larger`.

        The shared key is the shortest rare chain of their rarest shared items. If there is none,
        both sets fall back to signatures. Keys unique to one set yield no pairs and are dropped.
        """
        size, keys, fallback_sets = col("size"), [], []
        chains = self._within_prefixes(self._items.withColumn("key", xxhash64("item")))
        for length in range(1, _CHAIN_ITEMS + 1):
            counts = chains.filter("as_smaller").groupBy("key").count()
            frequent = materialize(
                counts.filter(col("count") > rare).select("key"), "common-keys"
            )
            if frequent.isEmpty():
                keys.append(chains)
                break
            keys.append(skew_join(chains, frequent, ["key"], "left_anti"))
            chains = skew_join(chains, frequent, ["key"], "left_semi")
            fallback_sets.append(
                chains.filter(self._may_end_at(length)).select("set_id", "size")
            )
            if length < _CHAIN_ITEMS:
                chains = materialize(
                    self._extended(chains.filter(size <= _SHORT), length), "chains"
                )
        if fallback_sets:
            keys.append(
                self._signatures(
                    memberships, reduce(DataFrame.union, fallback_sets).distinct()
                )
            )
        keys = materialize(reduce(DataFrame.unionByName, keys), "set-keys")
        shared_keys = keys.groupBy("key").count().filter(col("count") > 1)
        keys = skew_join(keys, shared_keys, ["key"], "left_semi")
        return materialize(
            shuffled_join(keys, _build_sketches(self._items), ["set_id"]),
            "meeting-keys",
        )

    def _within_prefixes(self, chains: DataFrame) -> DataFrame:
        """Prefix-filter to chains that could be the rarest items shared with a similar set.

        `remaining` counts the items in a chain plus those after it. The smaller set of a pair must
        be able to match a set of its own size, which shortens its prefix further.
        """
        remaining = col("remaining")
        size = col("size")
        return chains.filter(self._reaches(remaining, size)).select(
            "set_id",
            size,
            remaining,
            "key",
            lit(None).cast("long").alias("outline"),
            self._reaches(remaining, 2 * size - remaining).alias("as_smaller"),
            lit(True).alias("as_larger"),
        )

    def _extended(self, chains: DataFrame, length: int) -> DataFrame:
        """Extend chains of the given length with each subsequent item in their set."""
        items = self._items.select(
            "set_id", "item", (col("remaining") + length).alias("rest")
        )
        return self._within_prefixes(
            shuffled_join(chains, items, ["set_id"])
            .filter(col("rest") <= col("remaining"))
            .withColumns({"key": xxhash64("key", "item"), "remaining": col("rest")})
        )

    def _may_end_at(self, length: int) -> Column:
        """Check whether the longest chain shared with a similar set could have this length."""
        size = col("size")
        has_enough_overlap = self._reaches(lit(length), size)
        can_match_large_set = self._reaches(size, lit(_SHORT + 1))
        return has_enough_overlap | can_match_large_set | lit(length == _CHAIN_ITEMS)

    def _signatures(self, memberships: DataFrame, sets: DataFrame) -> DataFrame:
        items = memberships.select(
            col("owner").alias("set_id"), xxhash64("item").alias("item")
        )
        items = materialize(skew_join(items, sets, ["set_id"]), "common-sets")
        signatures = covering_signatures(items, self._threshold)
        return signatures.withColumns(
            {"remaining": col("size"), "as_smaller": lit(True)}
        )

    def _candidates(self, *join_inputs: tuple[DataFrame, DataFrame]) -> DataFrame:
        """Return pairs that share a blocking key and pass the positional and sketch filters.

        Each tuple in `join_inputs` holds the keys of the smaller sets and of the larger sets.
        """

        def suffix_columns(keys: DataFrame, side: str) -> DataFrame:
            filter_cols = ("size", "outline", *_SKETCH_COLUMNS)
            aliases = (f"{name}_{side}" for name in ("set", "rest", *filter_cols))
            return keys.select("key", "set_id", "remaining", *filter_cols).toDF(
                "key", *aliases
            )

        joined_dfs = (
            skew_join(
                suffix_columns(smaller.filter("as_smaller"), "a"),
                suffix_columns(larger.filter("as_larger"), "b"),
                ["key"],
            )
            for smaller, larger in join_inputs
        )
        max_overlap = least("rest_a", "rest_b")
        total_size = col("size_a") + col("size_b")
        hamming_dist = sum(
            expr(f"bit_count({word}_a ^ {word}_b)") for word in _SKETCH_COLUMNS
        )
        return (
            reduce(DataFrame.union, joined_dfs)
            .filter(are_outlines_close(col("outline_a"), col("outline_b")))
            .filter(self._reaches(total_size - hamming_dist, total_size + hamming_dist))
            .filter("size_a < size_b OR size_a = size_b AND set_a < set_b")
            .filter(self._reaches(max_overlap, total_size - max_overlap))
            .select("set_a", "set_b")
            .distinct()
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        shard_id = pmod(xxhash64("item"), lit(self._shards))
        shards = self._items.groupBy("set_id", "size", shard_id).agg(
            collect_list("item")
        )
        for side in "ab":
            side_df = shards.toDF(
                f"set_{side}", f"size_{side}", "shard", f"items_{side}"
            )
            join_keys = [name for name in side_df.columns if name in candidates.columns]
            candidates = shuffled_join(candidates, side_df, join_keys)
        overlap = col("shared")
        union_size = col("size_a") + col("size_b") - overlap
        return (
            candidates.groupBy("set_a", "set_b", "size_a", "size_b")
            .agg(F.sum(F.size(array_intersect("items_a", "items_b"))).alias("shared"))
            .filter(self._reaches(overlap, union_size))
            .select(
                "set_a", "set_b", "shared", (overlap / union_size).alias("similarity")
            )
        )


def _deduplicate_sets(memberships: DataFrame, min_size: int) -> DataFrame:
    """Assign identical sets one `set_id`, based on size and an order-independent 120-bit digest."""
    digest = sha2(col("item").cast("string"), 256)
    digest_aggs = {
        name: bit_xor(conv(substring(digest, start, 15), 16, 10).cast("long"))
        for name, start in (("digest_high", 1), ("digest_low", 16))
    }
    fingerprints = (
        memberships.groupBy("owner")
        .agg(
            count("*").alias("size"),
            *(agg.alias(name) for name, agg in digest_aggs.items()),
        )
        .filter(col("size") >= min_size)
    )
    fingerprint_cols = ["size", *digest_aggs]
    set_ids = fingerprints.groupBy(*fingerprint_cols).agg(
        F.min("owner").alias("set_id")
    )
    return shuffled_join(fingerprints, set_ids, fingerprint_cols).select(
        "owner", "size", "set_id"
    )


def _rank_items(memberships: DataFrame, owners: DataFrame) -> DataFrame:
    """Rank each set's items rarest first; `remaining` counts an item and those after it.

    Items unique to one set would sort first and can never match, so they are dropped.
    """
    distinct_sets = owners.filter(col("owner") == col("set_id"))
    items = skew_join(memberships, distinct_sets, ["owner"])
    counts = (
        items.groupBy("item")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    frequency_desc = [-col("holders"), "item"]
    return with_row_number(
        skew_join(items, counts, ["item"]),
        ["owner"],
        frequency_desc,
        "remaining",
        find_hot_groups(memberships, ["owner"]),
    ).select("set_id", "size", "item", "remaining")


def _build_sketches(items: DataFrame) -> DataFrame:
    """Build XOR bitmaps whose Hamming distance is a lower bound on symmetric difference size."""
    item_hash = "xxhash64(item)"
    mask = expr(f"shiftleft(1L, int({item_hash} & 63))")
    index = expr(f"pmod(shiftright({item_hash}, 6), {len(_SKETCH_COLUMNS)})")
    words = (
        bit_xor(when(index == n, mask).otherwise(0))
        for n in range(len(_SKETCH_COLUMNS))
    )
    return items.groupBy("set_id").agg(*words).toDF("set_id", *_SKETCH_COLUMNS)


def _exclude_largest_clusters(keys: DataFrame) -> DataFrame:
    largest_clusters = (
        keys.groupBy("key", "cluster")
        .count()
        .groupBy("key")
        .agg(F.max(struct("count", "cluster"))["cluster"].alias("cluster"))
    )
    return skew_join(keys, largest_clusters, ["key", "cluster"], "left_anti")


def _with_cluster(df: DataFrame, components: DataFrame) -> DataFrame:
    joined_df = skew_join(df, components.toDF("set_id", "cluster"), ["set_id"], "left")
    return joined_df.withColumn("cluster", coalesce("cluster", "set_id"))
