"""Session-level filter predicates.

A session spans multiple records, so each condition is an aggregate: it is true if *any* record for the key
matches the predicate. It is false, never null, when the key is absent. Combine conditions with ``&``
and ``|``::

    equals("direction", "inbound") & equals_number("service", 80) & exists("action")
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldfold.functions.times import as_seconds, parse_epoch_seconds
from fieldfold.functions.values import (
    as_number,
    contains_ignore_case,
    equals_ignore_case,
)


@dataclass(frozen=True, eq=False)
class SessionFilter:
    """A composable filter condition on sessions.

    ``keys`` are the meta keys the filter references. ``witness`` is a row-level predicate for the records that
    can contribute to a match; all others can be dropped before the shuffle. ``holds`` is the aggregate
    expression that evaluates the filter over a session's records.
    """

    keys: frozenset[str]
    witness: Column
    holds: Column

    def __and__(self, other: SessionFilter) -> SessionFilter:
        return SessionFilter(
            self.keys | other.keys,
            self.witness | other.witness,
            self.holds & other.holds,
        )

    def __or__(self, other: SessionFilter) -> SessionFilter:
        return SessionFilter(
            self.keys | other.keys,
            self.witness | other.witness,
            self.holds | other.holds,
        )

    def __bool__(self) -> bool:
        raise TypeError("combine session filters with & and |, not with 'and' and 'or'")

    def records(self, also: Iterable[str] = ()) -> Column:
        """Return a predicate for the records needed to evaluate the filter, plus those with a key in ``also``.

        The key filter is a separate conjunct so that it can be pushed down to the Parquet scan.
        """
        key, also = F.col("meta_key"), list(also)
        return key.isin(sorted(self.keys.union(also))) & (key.isin(also) | self.witness)


def require_filter(session_filter: SessionFilter | None) -> SessionFilter:
    """Return the filter, or raise ``ValueError`` if it is not a ``SessionFilter``."""
    if not isinstance(session_filter, SessionFilter):
        raise ValueError(
            "a session filter is required, such as equals('direction', 'inbound')"
        )
    return session_filter


def any_value(key: str, predicate: Column) -> SessionFilter:
    """Match sessions where any record for ``key`` satisfies ``predicate``, a boolean expression on ``meta_value``."""
    if not key:
        raise ValueError("a condition needs a meta key")
    is_match = (F.col("meta_key") == key) & predicate
    return SessionFilter(
        frozenset([key]), is_match, F.bool_or(is_match.eqNullSafe(True))
    )


def equals(key: str, text: str, ignore_case: bool = False) -> SessionFilter:
    """Match sessions where any value of ``key`` equals ``text``. ``ignore_case`` applies to ASCII letters only."""
    return any_value(
        key,
        (
            equals_ignore_case("meta_value", text)
            if ignore_case
            else F.col("meta_value") == text
        ),
    )


def equals_number(key: str, number: int) -> SessionFilter:
    """Match sessions where any value of ``key`` parses to ``number``: '080' matches 80, and 'n/a' never matches."""
    return any_value(key, as_number("meta_value") == number)


def contains(key: str, substring: str) -> SessionFilter:
    """Match sessions where any value of ``key`` contains ``substring``, ignoring ASCII case."""
    return any_value(key, contains_ignore_case("meta_value", substring))


def exists(key: str) -> SessionFilter:
    """Match sessions that have a non-null value for ``key``, including the empty string."""
    return any_value(key, F.col("meta_value").isNotNull())


def number_between(
    key: str, low: int | None = None, high: int | None = None
) -> SessionFilter:
    """Match sessions with a numeric value of ``key`` within the inclusive bounds. ``None`` means unbounded."""
    return any_value(key, _in_range(as_number("meta_value"), low, high))


def time_between(start: str | None = None, end: str | None = None) -> SessionFilter:
    """Some ``time`` value lies within inclusive UTC bounds such as '2020-jan-01 00:00:00'.

    ``None`` leaves a side open. A malformed bound raises ``ValueError`` at once.
    """
    low, high = (
        None if bound is None else parse_epoch_seconds(bound) for bound in (start, end)
    )
    return any_value("time", _in_range(as_seconds("meta_value"), low, high))


def _in_range(number: Column, low: int | None, high: int | None) -> Column:
    if low is None:
        return number.isNotNull() if high is None else number <= high
    return number >= low if high is None else number.between(low, high)
