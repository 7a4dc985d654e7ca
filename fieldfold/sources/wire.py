"""Decode the remote database's JSON wire format.

A response body is a single envelope or an array of envelopes::

    {"flags": 0, "results": {"fields": [{"id1": 1, "id2": 1, "group": 7, "type": "service", "value": 80}]}}

An *entry* is an element of ``fields``, and a *record* is an entry with both a session id and a key.
Decoding renames ``group``, ``type`` and ``value`` to ``session_id``, ``meta_key`` and ``meta_value``. A
member that is missing or of the wrong JSON type becomes null, and a number or boolean value becomes its
JSON text. Decoding happens within each row and needs no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldfold.functions.json_text import (
    NUMBER_PATTERN,
    as_integer,
    as_string,
    as_text,
    as_array,
    members,
    tagged,
)
from fieldfold.functions.records import is_record

ENTRY_SCHEMA = "struct<id1:bigint, id2:bigint, group:bigint, type:string, value:string, count:bigint>"
ENVELOPE_SCHEMA = f"struct<flags:bigint, results:struct<fields:array<{ENTRY_SCHEMA}>>>"

# Prefix added to JSON string values when ``mark_texts`` is set. No other value's text starts with it.
STRING_MARKER = '"'

_DECODED_ENTRY = "struct<id1:bigint, id2:bigint, session_id:bigint, meta_key:string, meta_value:string, count:bigint>"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Matches a `value` that Spark would reformat: a number with a fraction or an exponent, or a negative zero.
_INEXACT_VALUE_PATTERN = rf'"value"\s*+:\s*+(?=-?\d++[.eE]|-0)({NUMBER_PATTERN})'

# Mismatches the schema would not catch: a `type` that is neither string nor null, or an escape that may hide one.
_SCHEMA_MISMATCH_PATTERN = r'"type"\s*+:\s*+[^"n]|\\u00[67]'

# Matches the start of a string `value`, even if the member name uses Unicode escapes.
_STRING_VALUE_PATTERN = (
    '"'
    + "".join(rf"(?:{letter}|\\u00(?i:{ord(letter):x}))" for letter in "value")
    + r'"\s*+:\s*+"'
)

_TYPED_ENVELOPES = f"""
    transform(typed.content[1], envelope -> if(envelope IS NULL, NULL, named_struct(
        'flags', envelope.flags,
        'has_results', envelope.results IS NOT NULL,
        'entries', coalesce(cast(envelope.results.fields AS array<{_DECODED_ENTRY}>), array()))))"""

_TYPED_LINE = f"cast(typed.content[1] AS {_DECODED_ENTRY})"


def _tagged_entries_sql(array_sql: str) -> str:
    return f"""transform(
        transform({array_sql}, text -> {members("text", ["id1", "id2", "group", "type", "value", "count"])}),
        entry -> named_struct(
            'id1', {as_integer("entry.id1")},
            'id2', {as_integer("entry.id2")},
            'session_id', {as_integer("entry.group")},
            'meta_key', {as_string("entry.type")},
            'meta_value', {as_text("entry.value")},
            'count', {as_integer("entry.count")}))"""


_TAGGED_FIELDS = as_array(members("envelope.results", ["fields"]) + ".fields")

_TAGGED_ENVELOPES = f"""
    transform(
        transform({as_array("tagged.content[1]")}, text -> {members("text", ["flags", "results"])}),
        envelope -> if(envelope IS NULL, NULL, named_struct(
            'flags', {as_integer("envelope.flags")},
            'has_results', envelope.results IS NOT NULL,
            'entries', coalesce({_tagged_entries_sql(_TAGGED_FIELDS)}, array()))))"""

_TAGGED_LINE = f"if(startswith(tagged.content[1], '{{'), {_tagged_entries_sql('slice(tagged.content, 2, 1)')}[0], NULL)"


class _HashCodec(NamedTuple):
    """The JSON prefix and suffix that wrap a hash to match a schema, and the SQL template that extracts it."""

    before: str
    after: str
    hash_in: str


_BODY_SEAL = _HashCodec('[{"flags":', "}]", "get(%s, 0).flags")
_LINE_SEAL = _HashCodec('{"id1":', "}", "%s.id1")


def decoded_response_schema() -> StructType:
    """Return the schema of the response columns produced by ``decode_responses``."""
    envelope = (
        f"struct<flags:bigint, has_results:boolean, entries:array<{_DECODED_ENTRY}>>"
    )
    return StructType.fromDDL(
        f"status int, body string, error string, envelopes array<{envelope}>"
    )


def decode_responses(responses: DataFrame, mark_texts: bool = False) -> DataFrame:
    """Decode rows that have a ``status`` and a ``body``.

    A successful response gets ``envelopes`` (each with ``flags``, ``has_results`` and ``entries``) in place of its
    body. A failed one keeps the body and gets an ``error``: 'no_answer', 'http_error' or 'unreadable'. A truncated
    body is unreadable as a whole, so a failure is never mistaken for an empty result. With ``mark_texts``, string
    values are prefixed with ``STRING_MARKER`` to distinguish "80" from 80.
    """
    body = F.when(F.col("status") == 200, F.col("body"))
    if mark_texts:
        body = F.regexp_replace(body, _STRING_VALUE_PATTERN, rf"$0\\{STRING_MARKER}")
    is_object = body.rlike(r"\A\s*+\{")
    json_array = F.when(is_object, F.concat(F.lit("["), body, F.lit("]"))).otherwise(
        body
    )
    decoded = _decode(
        responses,
        json_array,
        f"array<{ENVELOPE_SCHEMA}>",
        _BODY_SEAL,
        _TYPED_ENVELOPES,
        _TAGGED_ENVELOPES,
    )

    is_readable = F.forall("decoded", F.isnotnull) & (
        ~is_object | (F.size("decoded") == 1)
    )
    error = (
        F.when(F.col("status").isNull(), "no_answer")
        .when(F.col("status") != 200, "http_error")
        .when(~is_readable.eqNullSafe(True), "unreadable")
    )
    validated = decoded.select(
        *responses.columns, error.alias("error"), F.col("decoded").alias("envelopes")
    )
    is_valid = F.col("error").isNull()
    return validated.withColumns(
        {
            "body": F.when(~is_valid, F.col("body")),
            "envelopes": F.when(is_valid, F.col("envelopes")),
        }
    )


def decode_lines(lines: DataFrame, text_column: str = "line_text") -> DataFrame:
    """Parse each JSON line into an ``entry`` column, which is null unless the line is exactly one JSON object."""
    decoded = _decode(
        lines, F.col(text_column), ENTRY_SCHEMA, _LINE_SEAL, _TYPED_LINE, _TAGGED_LINE
    )
    return decoded.withColumnRenamed("decoded", "entry")


def _decode(
    df: DataFrame,
    text: Column,
    schema: str,
    codec: _HashCodec,
    typed_sql: str,
    tagged_sql: str,
) -> DataFrame:
    """Add ``decoded``: ``typed_sql`` if the text matches the schema, else ``tagged_sql``; null for invalid JSON.

    Spark's parser discards a whole array when one element does not match the schema. Such input is reparsed as
    described in ``json_text``, which is slower but loses only that element.

    The parser also ignores trailing content after the first value. To detect it, the text is parsed as the
    middle element of an array, between two sentinels holding its own hash, which it cannot forge. The sentinels
    appear at the expected positions only if the text is exactly one JSON value.
    """

    def parse_with_sentinels(
        content: Column, prefix: str, suffix: str, element_type: str
    ) -> Column:
        opening = F.expr(f"""concat('{{"content":[{prefix}', hash, '{suffix},')""")
        closing = F.expr(f"concat(',{prefix}', hash, '{suffix}]}}')")
        return F.from_json(
            F.concat(opening, content, closing),
            f"content array<{element_type}>, misfit string",
            _STRICT_JSON,
        )

    def has_valid_sentinels(name: str, hash_template: str) -> str:
        hash_checks = " AND ".join(
            f"string({hash_template % f'get({name}.content, {index})'}) = hash"
            for index in (0, 2)
        )
        return f"{name}.misfit IS NULL AND size({name}.content) = 3 AND {hash_checks}"

    hashed = df.withColumn("json", text).withColumn(
        "hash", F.xxhash64("json").cast("string")
    )
    typed = parse_with_sentinels(
        F.regexp_replace("json", _INEXACT_VALUE_PATTERN, '"value":"$1"'),
        codec.before,
        codec.after,
        schema,
    )
    parsed = (
        _with_column_evaluated_once(hashed, "typed", typed)
        .withColumn(
            "fits",
            F.col("typed.misfit").isNull()
            & ~F.col("json").rlike(_SCHEMA_MISMATCH_PATTERN),
        )
        .withColumn(
            "tagged",
            F.when(
                ~F.col("fits"),
                parse_with_sentinels(F.expr(tagged("json")), "", "", "string"),
            ),
        )
    )
    decoded_sql = f"""CASE
        WHEN fits AND {has_valid_sentinels("typed", codec.hash_in)} THEN {typed_sql}
        WHEN {has_valid_sentinels("tagged", "%s")} THEN {tagged_sql}
    END"""
    return _with_column_evaluated_once(parsed, "decoded", F.expr(decoded_sql)).select(
        *df.columns, "decoded"
    )


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator, so that filters on it do not re-evaluate it."""
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def entries() -> Column:
    """Return the entries of all envelopes in a decoded response, in body order; null if the response failed."""
    return F.flatten("envelopes.entries")


def records() -> Column:
    """Return the ``entries`` that have both a session id and a key."""
    return F.filter(entries(), is_record)


def good_responses(decoded: DataFrame) -> DataFrame:
    """Return the responses with status 200 and a readable body."""
    return decoded.where(F.col("error").isNull())


def failed_responses(decoded: DataFrame) -> DataFrame:
    """Return the failed responses, each with its ``error``, as rows for a quarantine table."""
    return decoded.where(F.col("error").isNotNull()).drop("envelopes")


def fail_on_errors(decoded: DataFrame, id_column: str) -> DataFrame:
    """Strict mode: fail the job on the first failed response, reporting its id and error."""
    message = F.format_string(f"{id_column} %s failed: %s", id_column, "error")
    return decoded.where(
        F.when(F.col("error").isNotNull(), F.raise_error(message)).otherwise(True)
    )


def explode_envelopes(decoded: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per envelope with ``keep_columns``, a 1-based ``envelope_no`` and the envelope's fields."""
    exploded = decoded.select(
        *keep_columns, F.posexplode("envelopes").alias("index", "envelope")
    )
    return exploded.select(
        *keep_columns, (F.col("index") + 1).alias("envelope_no"), "envelope.*"
    )


def flatten_fields(
    decoded: DataFrame, *keep_columns: str, fields: Column | None = None
) -> DataFrame:
    """Return one row per entry, or per element of ``fields``, with ``keep_columns``, ``position`` and its members.

    The 1-based position continues across envelopes and preserves the arrival order through later shuffles.
    """
    exploded = decoded.select(
        *keep_columns,
        F.posexplode(entries() if fields is None else fields).alias("index", "entry"),
    )
    return exploded.select(
        *keep_columns, (F.col("index") + 1).alias("position"), "entry.*"
    )
