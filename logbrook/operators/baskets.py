"""Items that often occur in the same group.

A pair cannot be more frequent than its rarer item, so items below the limit
go first.  What is left is small: with a limit of one percent of all groups,
there are at most a hundred times as many frequent items as a group holds on
average, and no group holds more than all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logbrook.session import stored

#: Items of a group that one task pairs with the later ones.
ITEMS_PER_TASK = 256


def frequent_pairs(rows: DataFrame, group: Sequence[str], item: str, least_percent: int,
                   items_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """Unordered pairs of different items that at least ``least_percent`` of all groups hold both.

    ``rows`` holds one row per occurrence; repeated ones count once.  Returns
    ``first`` and ``second`` in ascending order, ``groups`` with both, their share
    of all groups (``support``) and ``lift``, the ratio to what independent items
    would reach.  Null items are none, but their groups count.

    Large groups are cut: each part pairs some of the items with all later
    ones, so a group of many items is spread over tasks.
    """
    held = stored(rows.select(*group, F.col(item).alias("item")).distinct(), "group_items")
    total = held.select(*group).distinct().count()
    items = held.where("item is not null").groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") * 100 >= total * least_percent)
    # Few enough for one task: see above.  Their numbers follow their order.
    items = stored(items.withColumn("number", F.row_number().over(Window.orderBy("item"))), "frequent_items")
    sets = (held.join(items, "item").groupBy(*group).agg(F.sort_array(F.collect_list("number")).alias("numbers"))
            .where(F.size("numbers") > 1))
    parts = sets.withColumn("start", F.explode(F.sequence(F.lit(0), F.size("numbers") - 1, F.lit(items_per_task))))
    several = F.size("numbers") > items_per_task
    parts = parts.where(~several).union(parts.where(several).repartition(*group, "start"))
    firsts = parts.select("numbers", "start", F.posexplode(F.slice("numbers", F.col("start") + 1, F.lit(items_per_task)))
                          .alias("place", "a"))
    pairs = firsts.select("a", F.explode(F.slice(
        "numbers", F.col("start") + F.col("place") + 2, F.size("numbers"))).alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("groups")).where(
        F.col("groups") * 100 >= total * least_percent)
    a = items.select(F.col("number").alias("a"), F.col("item").alias("first"), F.col("n").alias("n_first"))
    b = items.select(F.col("number").alias("b"), F.col("item").alias("second"), F.col("n").alias("n_second"))
    return counts.join(a, "a").join(b, "b").select(
        "first", "second", "groups", (F.col("groups") / F.lit(total)).alias("support"),
        (F.col("groups").cast("double") * total / (F.col("n_first") * F.col("n_second"))).alias("lift"))
