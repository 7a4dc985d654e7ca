"""Template mining for command lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldfold.operators.joins import skew_join
from fieldfold.workspace import materialize

_TOKEN_PATTERN = r'"[^"]*+"|\S++'
_OPTION_PATTERN = r"\A(?:--?|/)[A-Za-z?][\w-]{0,30}\z"
_ASSIGNMENT_PATTERN = r"(?s)\A((?:--?|/)[A-Za-z][\w-]{0,30}[=:]).+"

# Placeholders for arguments that can be identified by regex alone. The first match wins.
PLACEHOLDERS = (
    ("<url>", r"://"),
    ("<number>", r"\A[-+]?\d[\d.:,]*+\z"),
    ("<payload>", r"\A[A-Za-z0-9+/=]{32,}+\z"),
    ("<path>", r"\\|/.*/"),
)


def _mask_token(token: Column) -> Column:
    masked = F.when(token.rlike(_OPTION_PATTERN), F.lower(token))
    masked = masked.when(
        token.rlike(_ASSIGNMENT_PATTERN),
        F.lower(F.regexp_replace(token, _ASSIGNMENT_PATTERN, "$1<*>")),
    )
    for placeholder, pattern in PLACEHOLDERS:
        masked = masked.when(token.rlike(pattern), placeholder)
    return masked.otherwise(F.lower(token))


def learn_templates(commands: DataFrame, max_variants: int) -> DataFrame:
    """Return the ``template`` for each distinct ``command``.

    Paths, URLs, numbers and payloads are masked by regex. Other arguments are inferred from the data:
    among commands with the same options in the same positions, any position with more than ``max_variants``
    distinct tokens becomes ``<*>``, although its majority token, if any, is preserved. Commands are
    grouped rather than compared pairwise.
    """
    tokens = F.transform(
        F.regexp_extract_all("command", F.lit(_TOKEN_PATTERN), 0), _mask_token
    )
    options = F.transform(
        "tokens", lambda token: F.when(token.rlike(r"\A[-/]"), token).otherwise("")
    )
    tokenized = commands.select("command", tokens.alias("tokens")).withColumn(
        "shape", F.xxhash64(F.to_json(options))
    )
    tokenized = materialize(tokenized, "commands")
    majority_token = F.when(
        2 * F.max("count") > F.sum("count"), F.max_by("token", "count")
    )
    variable_positions = (
        tokenized.select("shape", F.posexplode("tokens").alias("place", "token"))
        .groupBy("shape", "place", "token")
        .count()
        .groupBy("shape", "place")
        .agg(F.count("*").alias("variants"), majority_token.alias("majority"))
        .where(F.col("variants") > max_variants)
        .groupBy("shape")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("place", "majority"))).alias(
                "places"
            )
        )
    )

    def mask_variable(token: Column, position: Column) -> Column:
        is_variable = F.map_contains_key("places", position) & ~token.eqNullSafe(
            F.col("places")[position]
        )
        return F.when(is_variable, "<*>").otherwise(token)

    joined = skew_join(
        tokenized, materialize(variable_positions, "variable-places"), "shape", "left"
    )
    return joined.select(
        "command",
        F.array_join(F.transform("tokens", mask_variable), " ").alias("template"),
    )
