"""Spark SQL expressions for parsing and formatting IPv4 and IPv6 addresses.

All functions take and return SQL strings. Most reference their input several times, so nesting them
multiplies the expression size. Put each step in its own column, as `operators.networks` does.
"""

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_GROUP = "[0-9a-f]{1,4}"
_GROUP_SEQUENCE = f"(?:{_GROUP}(?::{_GROUP}){{0,7}})?"
# The 96-bit prefix of an IPv4-mapped IPv6 address.
_MAPPED_PREFIX = "00000000000000000000ffff"


def is_ipv4(address: str) -> str:
    """Check for a dotted-decimal IPv4 address: four octets up to 255, without leading zeros."""
    return rf"{address} RLIKE r'^{_OCTET}(?:\.{_OCTET}){{3}}\z'"


def is_mapped(hex_digits: str) -> str:
    """Check whether 32 hex digits encode an IPv4-mapped address (::ffff:a.b.c.d)."""
    return f"startswith({hex_digits}, '{_MAPPED_PREFIX}')"


def ipv4_to_hex(address: str) -> str:
    """Convert a valid IPv4 address to eight hex digits."""
    terms = (
        f"try_cast(split_part({address}, '.', {4 - n}) AS BIGINT) * {256**n}"
        for n in range(4)
    )
    return f"lpad(lower(hex({' + '.join(terms)})), 8, '0')"


def hex_to_ipv4(hex_digits: str) -> str:
    """Convert the last eight hex digits to dotted-decimal notation."""
    octets = (
        f"conv(substring({hex_digits}, {start}, 2), 16, 10)"
        for start in range(-8, 0, 2)
    )
    return f"concat_ws('.', {', '.join(octets)})"


def ipv6_body(address: str) -> str:
    """Lowercase the address and strip its %zone; null if it has no colon or a malformed zone."""
    return rf"""
        CASE WHEN contains({address}, ':') AND {address} RLIKE r'^[0-9A-Fa-f:.]++(?:%[^%/]++)?\z'
        THEN lower(substring_index({address}, '%', 1)) END
    """


def zone_suffix(address: str) -> str:
    """Extract the %zone suffix unchanged, or '' if there is none."""
    return f"regexp_extract({address}, '(?s)%.*', 0)"


def ipv4_tail_to_hex_groups(address: str) -> str:
    """Replace a trailing dotted-decimal IPv4 address with the equivalent two hex groups."""
    tail = f"substring_index({address}, ':', -1)"
    head = f"left({address}, length({address}) - length({tail}))"
    hex_groups = f"overlay({ipv4_to_hex(tail)}, ':', 5, 0)"
    return f"if({is_ipv4(tail)}, {head} || {hex_groups}, {address})"


def ipv6_to_hex(address: str) -> str:
    """Convert colon-separated groups to 32 hex digits; null unless they expand to eight groups."""
    omitted_count = f"(8 - regexp_count({address}, '[^:]++'))"
    expanded = f"replace({address}, '::', ':' || repeat('0:', {omitted_count}))"
    zero_padded = f"regexp_replace({expanded}, ':?([^:]++):?', '000$1:')"
    return rf"""
        CASE WHEN {address} RLIKE r'^{_GROUP_SEQUENCE}(?:::{_GROUP_SEQUENCE})?\z'
            AND if(contains({address}, '::'), {omitted_count} > 0, {omitted_count} = 0)
        THEN regexp_replace({zero_padded}, '0*([^:]{{4}}):', '$1') END
    """


def hex_to_ipv6(hex_digits: str) -> str:
    """Format 32 hex digits as a canonical IPv6 address (RFC 5952)."""
    delimited = f"regexp_replace({hex_digits}, '.{{4}}', ':$0') || ':'"
    unpadded = f"regexp_replace({delimited}, ':0{{1,3}}', ':')"
    # Compress the leftmost longest run of zero groups: the first not followed by a longer run.
    compressed = (
        rf"regexp_replace({unpadded}, r'^(.*?):((?:0:){{2,}}+)(?!.*:\2[0]:)', '$1::')"
    )
    trimmed = rf"regexp_replace({compressed}, r'^:(?!:)|(?<!:):\z', '')"
    return f"if({is_mapped(hex_digits)}, '::ffff:' || {hex_to_ipv4(hex_digits)}, {trimmed})"


def hex_to_bits(hex_digits: str) -> str:
    """Convert a hex address to a string of 32 or 128 bits for CIDR prefix matching."""

    def slice_to_bits(start: int, length: int) -> str:
        return f"lpad(conv(substring({hex_digits}, {start}, {length}), 16, 2), {4 * length}, '0')"

    return f"if(length({hex_digits}) = 8, {slice_to_bits(1, 8)}, {slice_to_bits(1, 16)} || {slice_to_bits(17, 16)})"
