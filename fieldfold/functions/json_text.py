"""SQL expressions that parse JSON while preserving each value's type and original representation.

With a string schema, Spark's parser accepts any JSON value and tolerates duplicate keys, but it discards the
original type and reformats numbers. To avoid this, the JSON is first *tagged* token by token: every string,
including field names, is prefixed with ``s``, and every number is quoted. The first character of a value parsed
as a string then identifies its type. Valid JSON stays valid after tagging, and malformed JSON stays malformed.
"""

from __future__ import annotations

from collections.abc import Iterable

NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'


def tagged(text: str) -> str:
    """Add type tags to an entire JSON document."""
    tagged_strings = (
        f"""regexp_replace({text}, r'"({_STRING_BODY_PATTERN}"?)', '"s$1')"""
    )
    next_number_pattern = (
        rf'\G((?:"{_STRING_BODY_PATTERN}"|[^"\d-]++)*+)({NUMBER_PATTERN})(?!\s*+:)'
    )
    return f"""regexp_replace({tagged_strings}, r'{next_number_pattern}', '$1"$2"')"""


def members(value: str, field_names: Iterable[str]) -> str:
    """Parse the given fields of a tagged object into a struct. Other values yield null."""
    tagged_schema, untagged_schema = (
        ", ".join(f"{tag}{name}: string" for name in field_names) for tag in ("s", "")
    )
    return f"cast(from_json({_null_unless_prefixed(value, '{')}, 'struct<{tagged_schema}>') AS struct<{untagged_schema}>)"


def as_array(value: str) -> str:
    """Parse a tagged array into its elements. Other values yield null."""
    return f"from_json({_null_unless_prefixed(value, '[')}, 'array<string>')"


def as_integer(value: str) -> str:
    """Parse a tagged integer as a bigint. Other values yield null."""
    return f"if({value} RLIKE '^-?[0-9]++$', try_cast({value} AS bigint), NULL)"


def as_string(value: str) -> str:
    """Extract the content of a tagged string. Other values yield null."""
    return f"substr({_null_unless_prefixed(value, 's')}, 2)"


def as_text(value: str) -> str:
    """Extract the content of a tagged string, or the untagged JSON of any other value."""
    untagged = f"""regexp_replace({value}, r'(")s({_STRING_BODY_PATTERN}")|"([^"]*+)"', '$1$2$3')"""
    return f"coalesce({as_string(value)}, {untagged})"


def quote_json_string(text: str) -> str:
    """Serialize a plain string as a JSON string literal."""
    return f"btrim(to_json(array({text})), '[]')"


def _null_unless_prefixed(value: str, prefix: str) -> str:
    return f"if(startswith({value}, '{prefix}'), {value}, NULL)"
