"""Column expressions for text processing. All use built-in functions that run in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Body of a regex character class: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = r"\x20\x09-\x0D"

# Word index ranges, zero-based and end-exclusive.
SPANS_TYPE = "array<struct<start:int,end:int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding re-evaluation, e.g. for each element of an array."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with one space. The pattern skips single spaces, the common case."""
    return F.regexp_replace(text, rf"[{WHITESPACE}](?:[{WHITESPACE}]++|(?<!\x20))", " ")


def remove_spans(text: Column, spans: Column, separators: str) -> Column:
    """Remove the words in sorted, disjoint ``spans`` (``SPANS_TYPE``), along with their trailing separators.

    A word is a run of characters outside the ``separators`` character class. All other text is unchanged.
    """

    def join_remaining_words(words: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.size(words)))
        remaining_slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return F.concat(
            F.regexp_extract(text, f"^[{separators}]*+", 0),
            F.array_join(F.flatten(remaining_slices), ""),
        )

    words = F.regexp_extract_all(text, F.lit(f"[^{separators}]++[{separators}]*+"), 0)
    return F.when(F.size(spans) > 0, let(words, join_remaining_words)).otherwise(text)


def count_span_words(spans: Column | str) -> Column:
    """Count the words in disjoint ``spans`` (``SPANS_TYPE``)."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
