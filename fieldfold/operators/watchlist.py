"""Match records against watchlist values, domains and networks.

Only records with a watchlisted key are read, and every match is an equi-join. Each record is looked up once per
distinct domain label count or network prefix length in the watchlist, rather than once per indicator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldfold.functions.names import build_key_pushdown_filter
from fieldfold.functions.network import (
    ipv4_to_long,
    label_count,
    last_labels,
    network_prefix,
    prefix_length,
)
from fieldfold.functions.values import normalize_name


def _filter_by_match_kind(watchlist_df: DataFrame, match_kind: str) -> DataFrame:
    return watchlist_df.where(F.col("match_kind") == match_kind)


def _is_active() -> Column:
    stored_at = F.col("stored_at")
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    return (valid_from.isNull() | (stored_at >= valid_from)) & (
        valid_to.isNull() | (stored_at < valid_to)
    )


def _with_lengths(
    fields_df: DataFrame, indicators_df: DataFrame, length_col: str
) -> DataFrame:
    """Filter to indicator keys and add the few distinct lengths as a literal, avoiding a skewed key-only join."""
    lengths = sorted(indicators_df.agg(F.collect_set(length_col)).first()[0])
    return fields_df.where(build_key_pushdown_filter(indicators_df)).withColumn(
        "lengths", F.lit(lengths).cast("array<int>")
    )


def match_values(fields_df: DataFrame, watchlist_df: DataFrame) -> DataFrame:
    """Join records to equal watchlist values, ignoring case and surrounding spaces. Supports streaming records."""
    indicators_df = _filter_by_match_kind(watchlist_df, "value").withColumn(
        "name", normalize_name("indicator_text")
    )
    normalized_df = fields_df.where(
        build_key_pushdown_filter(indicators_df)
    ).withColumn("name", normalize_name("meta_value"))
    return normalized_df.join(indicators_df, ["meta_key", "name"]).where(_is_active())


def match_domains(fields_df: DataFrame, watchlist_df: DataFrame) -> DataFrame:
    """Join records to watchlist domains by label suffix: 'bad.test' matches 'up.bad.test' but not 'notbad.test'."""
    domain = normalize_name("indicator_text")
    indicators_df = _filter_by_match_kind(watchlist_df, "domain").withColumns(
        {"domain": domain, "labels": label_count(domain)}
    )
    return (
        _with_lengths(fields_df, indicators_df, "labels")
        .withColumn("name", normalize_name("meta_value"))
        .withColumn("labels", F.explode("lengths"))
        .withColumn("domain", last_labels("name", "labels"))
        .join(indicators_df, ["meta_key", "labels", "domain"])
        .where(_is_active())
    )


def match_networks(fields_df: DataFrame, watchlist_df: DataFrame) -> DataFrame:
    """Join records to every watchlist IPv4 network containing their address, and include its ``prefix_length``."""
    base_address = ipv4_to_long(F.substring_index("indicator_text", "/", 1))
    indicators_df = (
        _filter_by_match_kind(watchlist_df, "network")
        .withColumn("prefix_length", prefix_length("indicator_text"))
        .withColumn("prefix", network_prefix(base_address, "prefix_length"))
    )
    return (
        _with_lengths(fields_df, indicators_df, "prefix_length")
        .withColumn("number", ipv4_to_long("meta_value"))
        .withColumn("prefix_length", F.explode("lengths"))
        .withColumn("prefix", network_prefix("number", "prefix_length"))
        .join(indicators_df, ["meta_key", "prefix_length", "prefix"])
        .where(_is_active())
    )


def malformed_networks(watchlist_df: DataFrame) -> DataFrame:
    """Return the network indicators that cannot be parsed and therefore never match."""
    return _filter_by_match_kind(watchlist_df, "network").where(
        prefix_length("indicator_text").isNull()
    )
