"""Column expressions for IPv4 addresses, CIDR blocks and domain names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldfold.functions.values import as_column

ADDRESS_BITS = 32

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_IPV4_PATTERN = rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"


def ipv4_to_long(address: Column | str) -> Column:
    """Convert a dotted-decimal IPv4 address to a bigint. IPv6 addresses and malformed values yield null."""
    octets = F.split(address, r"\.").try_cast("array<bigint>")
    numeric_address = sum(
        F.get(octets, index) * 256 ** (3 - index) for index in range(4)
    )
    return F.when(as_column(address).rlike(rf"\A{_IPV4_PATTERN}\z"), numeric_address)


def prefix_length(cidr: Column | str) -> Column:
    """Return the prefix length of a CIDR block (24 for '192.0.2.0/24'), or null if it is malformed."""
    length = F.regexp_extract(cidr, rf"\A{_IPV4_PATTERN}/([0-9]{{1,2}})\z", 1).try_cast(
        "int"
    )
    return F.when(length <= ADDRESS_BITS, length)


def network_prefix(address: Column | str, length: Column | str) -> Column:
    """Return the first ``length`` bits of a numeric address, which all addresses in the subnet share."""
    return F.call_function(
        "shiftright", as_column(address), ADDRESS_BITS - as_column(length)
    )


def label_count(hostname: Column | str) -> Column:
    """Count the dot-separated labels in a hostname."""
    return F.size(F.split(hostname, r"\."))


def last_labels(hostname: Column | str, count: Column | str) -> Column:
    """Return the last ``count`` labels of a hostname, or all of them if it has fewer."""
    return F.call_function(
        "substring_index", as_column(hostname), F.lit("."), -as_column(count)
    )
