"""Covering LSH: multi-item signatures with a guaranteed collision between any two similar sets.

Similar sets differ in few items. Items are hashed into enough buckets ("parts") that two similar
sets differ in fewer than b items in some bucket, and each item gets a b-bit code. Fewer than b codes
cannot span all b dimensions, so some non-zero mask has even parity with all of them. The items with
odd parity under that mask, about half the bucket, are therefore identical in both sets (Pagh,
"Locality-sensitive Hashing without False Negatives", 2016). Unrelated sets almost never match on
that many items, even with a small vocabulary. They do collide when a mask selects no items from
either set, so each signature carries a bitmap of its bucket ("outline") to reject most such pairs.
"""

from collections.abc import Iterator
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    nvl2,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

# (buckets, code bits) by increasing set size. Each covers set differences below buckets * bits.
_INITIAL_SCHEMES = ((1, 7), (2, 5), (2, 7), (3, 6))
# Number of low bits in an outline that store the code width. Each item sets one of the other bits.
_HEADER = 3


def covering_signatures(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute (set_id, size, key, outline, as_larger) signatures from (set_id, size, item) rows.

    Items are 64-bit hashes. Two sets whose Jaccard similarity meets the threshold share a key that
    is flagged `as_larger` in the larger set and whose outlines satisfy `are_outlines_close`.
    """
    sizes = sorted(size for (size,) in items.select("size").distinct().collect())
    schemes = [
        struct(*(lit(value).alias(name) for name, value in scheme.items()))
        for scheme in _schemes_for(sizes or [1], threshold)
    ]
    size = col("size")
    meets_min_size = size * threshold.denominator >= col("least") * threshold.numerator
    scheme_items = items.select("*", inline(array(*schemes)))
    scheme_items = scheme_items.filter(meets_min_size & (size <= col("most")))
    group_cols = ["set_id", "size", "parts", "bits", "least"]
    # The low bits of an item's hash are its code, and the higher bits determine its bucket.
    bucket = pmod(shiftright("item", 8), "parts")
    bucketed_items = scheme_items.select(*group_cols, bucket.alias("part"), "item")
    # Include empty buckets, since two sets can match on a bucket that is empty in both.
    all_buckets = explode(sequence(lit(0), col("parts") - 1)).alias("part")
    placeholders = (
        scheme_items.select(*group_cols).distinct().select(*group_cols, all_buckets)
    )
    odd_parity_xor = (
        "aggregate(items, 0L, (sum, item) -> sum ^ item * (bit_count(item & mask) % 2))"
    )
    item_bit = expr(
        f"shiftleft(1L, {_HEADER} + int(pmod(xxhash64(item), {64 - _HEADER})))"
    )
    bitmap = bit_or(nvl2("item", item_bit, col("bits").cast("long")))
    return (
        bucketed_items.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(*group_cols, "part")
        .agg(collect_list("item").alias("items"), bitmap.alias("outline"))
        .withColumn("mask", expr("explode(sequence(1, shiftleft(1, bits) - 1))"))
        .select(
            "set_id",
            "size",
            xxhash64("parts", "bits", "part", "mask", expr(odd_parity_xor)).alias(
                "key"
            ),
            "outline",
            (size >= col("least")).alias("as_larger"),
        )
    )


def are_outlines_close(left: Column, right: Column) -> Column:
    """Check whether the outlines' Hamming distance is below the code width, or either is null."""
    is_close = bit_count(left.bitwiseXOR(right)) < left.bitwiseAND((1 << _HEADER) - 1)
    return coalesce(is_close, lit(True))


def _schemes_for(sizes: list[int], threshold: Fraction) -> Iterator[dict[str, int]]:
    """Yield schemes for the ascending `sizes`, each covering sizes from `least` to `most`."""
    max_diff_ratio = 2 * (1 - threshold) / (1 + threshold)
    for n_buckets, bits in _generate_schemes():
        covered = [size for size in sizes if size * max_diff_ratio < n_buckets * bits]
        if covered:
            yield {
                "parts": n_buckets,
                "bits": bits,
                "least": covered[0],
                "most": covered[-1],
            }
        if not (sizes := sizes[len(covered) :]):
            return


def _generate_schemes() -> Iterator[tuple[int, int]]:
    yield from _INITIAL_SCHEMES
    n_buckets, bits = _INITIAL_SCHEMES[-1]
    while True:
        n_buckets += n_buckets // 3
        yield n_buckets, bits
