"""Frequent itemset mining over sessions."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldfold.operators.joins import skew_join
from fieldfold.workspace import materialize


def find_frequent_itemsets(items: DataFrame, min_sessions: int) -> DataFrame:
    """Return every ``item_set`` that occurs in at least ``min_sessions`` sessions, given ``(session_id, item)`` rows.

    Infrequent items are dropped before the baskets are built, which bounds the basket size by the
    number of frequent items even for a session with millions of values.
    """
    frequent_items = materialize(
        items.groupBy("item").count().where(F.col("count") >= min_sessions),
        "common-items",
    )
    per_session = skew_join(items, frequent_items, "item", "left_semi").groupBy(
        "session_id"
    )
    baskets = materialize(
        per_session.agg(F.collect_set("item").alias("items")).select("items"), "baskets"
    )
    basket_count = baskets.count()
    if basket_count < min_sessions:
        itemsets = baskets.limit(0).withColumn("freq", F.lit(0).cast("bigint"))
    else:
        # MLlib takes support as a fraction and rounds the count up; subtract 0.5 to absorb floating-point error.
        itemsets = (
            FPGrowth(minSupport=(min_sessions - 0.5) / basket_count)
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.select(
        F.sort_array("items").alias("item_set"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("session_count"),
    )
