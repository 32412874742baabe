"""IP address normalization, subnets, and joins between addresses and CIDR ranges.

Range and subnet operations ignore any %zone suffix and treat ::ffff:a.b.c.d as IPv4 a.b.c.d.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    left,
    length,
    max_by,
    struct,
    substring_index,
    when,
)

from sshsift.functions import addresses
from sshsift.operators.joins import skew_join
from sshsift.operators.projection import compute_once

UNKNOWN_ZONE = "unknown"


def with_canonical_address(
    df: DataFrame, ip_expr: str, output_col: str = "source_ip"
) -> DataFrame:
    """Add the canonical form of an IP address, or null if the address is invalid."""
    canonical = f"""
        CASE WHEN _hex IS NOT NULL
            THEN {addresses.hex_to_ipv6("_hex")} || {addresses.zone_suffix(ip_expr)}
        WHEN {addresses.is_ipv4(ip_expr)} THEN {ip_expr} END
    """
    return compute_once(
        _with_ipv6_hex(df, ip_expr), {output_col: expr(canonical)}
    ).drop("_hex")


def with_subnet(df: DataFrame) -> DataFrame:
    """Add the `subnet` of `source_ip`: /24 for IPv4 or /64 for IPv6."""
    ipv4 = addresses.hex_to_ipv4("rpad(left(_hex, 6), 8, '0')")
    ipv6 = addresses.hex_to_ipv6("rpad(left(_hex, 16), 32, '0')")
    subnet = expr(f"if(length(_hex) = 8, {ipv4} || '/24', {ipv6} || '/64')")
    return compute_once(_with_hex(df, "source_ip"), {"subnet": subnet}).drop("_hex")


def join_containing_ranges(
    df: DataFrame, ranges: DataFrame, join_fn: Callable[..., DataFrame] = skew_join
) -> DataFrame:
    """Join each distinct `source_ip` to the rows of `ranges` whose `cidr` contains it.

    Each address is truncated to every prefix length used by ranges of its address family, which
    turns containment into an equi-join run by `join_fn`. The result includes `prefix_length`.
    """
    family = length("_hex")
    bits = expr(addresses.hex_to_bits("_hex"))
    prefix_length = (
        substring_index("cidr", "/", -1).try_cast("int").alias("prefix_length")
    )

    networks = compute_once(
        _with_hex(ranges, "substring_index(cidr, '/', 1)", unwrap_mapped=False),
        {
            "_family": family,
            "prefix_length": prefix_length,
            "_prefix": left(bits, prefix_length),
        },
    ).drop("_hex")
    # Safe to broadcast: at most 129 prefix lengths for each of the two address families.
    prefix_lengths = (
        ranges.select(
            when(col("cidr").contains(":"), 32).otherwise(8).alias("_family"),
            prefix_length,
        )
        .filter(col("prefix_length").between(0, 128))
        .distinct()
    )
    source_ips = _with_hex(df.select("source_ip").distinct(), "source_ip")
    prefixes = (
        compute_once(source_ips, {"_bits": bits, "_family": family})
        .join(broadcast(prefix_lengths), "_family")
        .withColumn("_prefix", left("_bits", "prefix_length"))
    )
    return join_fn(prefixes, networks, ["_family", "prefix_length", "_prefix"]).select(
        "source_ip", *ranges.columns, "prefix_length"
    )


def longest_prefix_match(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the longest-prefix range for each distinct `source_ip` that has a match."""
    return (
        join_containing_ranges(df, ranges)
        .groupBy("source_ip")
        .agg(max_by(struct(*ranges.columns), "prefix_length").alias("narrowest"))
        .select("source_ip", "narrowest.*")
    )


def with_network(df: DataFrame, network_ranges: DataFrame) -> DataFrame:
    """Enrich each row with its longest-prefix range. `net_zone` defaults to 'unknown'."""
    matches = longest_prefix_match(df, network_ranges)
    return skew_join(df, matches, ["source_ip"], "left").fillna(
        {"net_zone": UNKNOWN_ZONE}
    )


def _with_ipv6_hex(df: DataFrame, ip_expr: str) -> DataFrame:
    """Add `_hex`: 32 hex digits for a valid IPv6 address, otherwise null."""
    for step in (
        addresses.ipv6_body(ip_expr),
        addresses.ipv4_tail_to_hex_groups("_hex"),
    ):
        df = df.withColumn("_hex", expr(step))
    return compute_once(df, {"_hex": expr(addresses.ipv6_to_hex("_hex"))})


def _with_hex(df: DataFrame, ip_expr: str, unwrap_mapped: bool = True) -> DataFrame:
    """Add `_hex`: 8 hex digits for an IPv4 address, 32 for IPv6, otherwise null."""
    hex_expr = f"""
        CASE WHEN {addresses.is_ipv4(ip_expr)} THEN {addresses.ipv4_to_hex(ip_expr)}
        WHEN {unwrap_mapped} AND {addresses.is_mapped("_hex")} THEN right(_hex, 8)
        ELSE _hex END
    """
    return compute_once(_with_ipv6_hex(df, ip_expr), {"_hex": expr(hex_expr)})
