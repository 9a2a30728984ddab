"""Movie sequences that many users rate in the same order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.session import ensure_checkpoint_dir


def frequent_sequences(current: DataFrame, min_users: int = 20, min_percent: int = 2) -> DataFrame:
    """``items, users`` of every sequence of two or more items that enough users rate in this order.

    ``current`` holds one row for each user and item.  Enough are ``min_users`` and
    ``min_percent`` percent of all users.  Sequences grow by one item at a time: a longer one
    can only be frequent if it is without its first and without its last item, so only such
    candidates are looked up, and a user's place in a sequence is the time of its last item.
    """
    ensure_checkpoint_dir(current.sparkSession)
    rated = current.select("user_id", "item_id", "rated_at").checkpoint()
    n_users = rated.agg(F.count_distinct("user_id")).first()[0]
    enough = max(min_users, -(-n_users * min_percent // 100))
    frequent = rated.groupBy("item_id").agg(F.count(F.lit(1)).alias("users")).filter(F.col("users") >= enough)
    rated = rated.join(frequent.select("item_id"), "item_id", "left_semi").checkpoint()

    following = rated.select("user_id", F.col("item_id").alias("next_item"), F.col("rated_at").alias("next_at"))
    places, keys, levels = rated.select("user_id", F.array("item_id").alias("items"), "rated_at"), ["user_id"], []
    while True:
        grown = (places.join(following, keys).filter("next_at > rated_at")
                 .select("user_id", F.array_append("items", F.col("next_item")).alias("items"), F.col("next_at").alias("rated_at"))).checkpoint()
        found = grown.groupBy("items").agg(F.count(F.lit(1)).alias("users")).filter(F.col("users") >= enough).checkpoint()
        levels.append(found)
        if found.isEmpty():
            return reduce(DataFrame.union, levels)
        size = len(levels) + 1
        heads = found.select("items", F.slice("items", 2, size - 1).alias("shared"))
        tails = found.select(F.slice("items", 1, size - 1).alias("shared"), F.element_at("items", -1).alias("next_item"))
        longer = heads.join(tails, "shared").filter(~F.array_contains("items", F.col("next_item"))).select("items", "next_item")
        places, keys = grown.join(longer, "items"), ["user_id", "next_item"]
