"""Evaluation of a table of saved hunts in a single pass over the field records.

A hunt matches a session if all conditions in any one of its branches are satisfied. Hunts are joined to the
records as data, so neither the query plan nor the number of scans grows with the number of hunts. Identical
conditions are deduplicated into one *test*, which is evaluated once, and only records with tested keys are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldfold.functions.names import build_key_pushdown_filter
from fieldfold.functions.values import as_number

HUNT_KINDS = ("sessions", "values")


def validate_hunts(hunts: DataFrame) -> DataFrame:
    """Add each hunt's first validation error as ``problem`` (null if valid) and deduplicate ``select_keys``."""
    has_incomplete_condition = F.exists(
        "conditions",
        lambda condition: condition["branch"].isNull() | condition["meta_key"].isNull(),
    )
    validation_error = (
        F.when(~F.col("hunt_kind").isin(*HUNT_KINDS).eqNullSafe(True), "unknown_kind")
        .when(_is_empty(F.col("conditions")), "no_conditions")
        .when(has_incomplete_condition, "bad_condition")
        .when(
            (F.col("hunt_kind") == "values")
            & _is_empty(F.array_compact("select_keys")),
            "no_keys",
        )
        .when(F.col("max_rows") < 0, "bad_limit")
    )
    keys = F.array_distinct(F.coalesce("select_keys", F.array()))
    return hunts.withColumns({"problem": validation_error, "select_keys": keys})


def _is_empty(array: Column) -> Column:
    return F.coalesce(F.array_size(array), F.lit(0)) == 0


@dataclass(frozen=True)
class HuntMatcher:
    """Matches sessions against hunt tests and branches, in batch or streaming. Conditions must be complete."""

    tests: DataFrame
    branches: DataFrame

    @classmethod
    def of(cls, hunts: DataFrame) -> HuntMatcher:
        """Build a matcher from ``hunts``. Test ids are content hashes, so they are stable across stream restarts."""
        test_cols = ("meta_key", "text_value", "low", "high")
        test_id = F.xxhash64(*[F.col(name).isNull() for name in test_cols], *test_cols)
        conditions = hunts.select("hunt_id", F.inline("conditions")).withColumn(
            "test_id", test_id
        )
        # A branch is only evaluated for sessions that pass its anchor, so anchor on the most selective test.
        selectivity = F.struct(
            F.col("text_value").isNotNull(), F.col("low") == F.col("high"), "test_id"
        )
        branches = conditions.groupBy("hunt_id", "branch").agg(
            F.collect_set("test_id").alias("needed"),
            F.max_by("test_id", selectivity).alias("anchor"),
        )
        return cls(conditions.select("test_id", *test_cols).distinct(), branches)

    def passed_tests(
        self, fields: DataFrame, include_when: Column | None = None, **extra: Column
    ) -> DataFrame:
        """Return the set of tests each session has ``passed``. Its size is bounded by the number of tests.

        ``extra`` defines named aggregates, which must be insensitive to duplicates (e.g. a minimum). Their input
        includes the ``meta_key`` and ``id1`` of at least the records that match ``include_when``.
        """
        include_when = F.lit(False) if include_when is None else include_when
        is_tested = (
            build_key_pushdown_filter(self.tests) & F.col("meta_value").isNotNull()
        )
        # Probe each record twice: with its value for text equality tests, and with null for tests with no text value.
        probe_texts = F.when(is_tested, F.array("meta_value", F.lit(None)))
        probes = fields.where(is_tested | include_when).withColumn(
            "probe_text", F.explode_outer(probe_texts)
        )
        tests_by_text = self.tests.groupBy(
            F.col("meta_key").alias("tested_key"), "text_value"
        ).agg(F.collect_list(F.struct("test_id", "low", "high")).alias("tests"))
        join_condition = (F.col("meta_key") == F.col("tested_key")) & F.col(
            "probe_text"
        ).eqNullSafe(F.col("text_value"))
        joined = probes.join(
            tests_by_text, join_condition & F.col("meta_value").isNotNull(), "left"
        )
        numeric_value = as_number("meta_value")
        low = F.col("low")
        high = F.col("high")
        passed_test_id = F.when(
            (low.isNull() | (numeric_value >= low))
            & (high.isNull() | (numeric_value <= high)),
            F.col("test_id"),
        )
        return (
            joined.where(F.col("tests").isNotNull() | include_when)
            .select(*fields.columns, F.inline_outer("tests"))
            .select("session_id", "meta_key", "id1", passed_test_id.alias("test_id"))
            .where(F.col("test_id").isNotNull() | include_when)
            .groupBy("session_id")
            .agg(
                F.collect_set("test_id").alias("passed"),
                *[aggregate.alias(name) for name, aggregate in extra.items()],
            )
        )

    def satisfied_hunts(self, test_results: DataFrame) -> DataFrame:
        """Convert ``passed_tests`` output to one row per ``hunt_id`` and matching ``session_id``, plus extra columns."""
        return (
            test_results.withColumn("anchor", F.explode("passed"))
            .join(self.branches, "anchor")
            .where(F.size(F.array_except("needed", "passed")) == 0)
            .select("hunt_id", *test_results.drop("passed").columns)
            .distinct()
        )

    def matches(self, fields: DataFrame) -> DataFrame:
        """Return one row per ``hunt_id`` and matching ``session_id``."""
        return self.satisfied_hunts(self.passed_tests(fields))
