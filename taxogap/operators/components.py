"""Connected components of links between items, or of items that share keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxogap.settings import ensure_checkpoint_dir


def linked_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """Label every linked item with the smallest item of its connected component: (item, label).

    Each round hooks every item to its smallest neighbour, follows those hooks to their end by doubling, and goes on
    with the links between the ends. A chain of n links thus takes about log2(n) joins, not n rounds. Every step is
    checkpointed to the shared checkpoint folder, so a lost executor costs only that step.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = links.select(F.col(left).alias("_a"), F.col(right).alias("_b"))
    edges = pairs.unionByName(pairs.select(F.col("_b").alias("_a"), F.col("_a").alias("_b"))).distinct().checkpoint()
    labels = None
    while True:
        hooks = edges.groupBy("_a").agg(F.min("_b").alias("_low")).select("_a", F.least("_a", "_low").alias("_top")).checkpoint()
        while True:  # each item's hook is replaced by its hook's hook until nothing moves
            above = hooks.select(F.col("_a").alias("_top"), F.col("_top").alias("_next"))
            moved = hooks.join(above, "_top").select("_a", F.col("_next").alias("_top"), (F.col("_next") != F.col("_top")).alias("_moved")).checkpoint()
            hooks = moved.drop("_moved")
            if moved.filter("_moved").isEmpty():
                break
        if labels is None:
            labels = hooks
        else:
            onward = hooks.select(F.col("_a").alias("_top"), F.col("_top").alias("_next"))
            labels = labels.join(onward, "_top", "left").select("_a", F.coalesce("_next", "_top").alias("_top")).checkpoint()
        ends = hooks.select(F.col("_a").alias("_b"), F.col("_top").alias("_to"))
        edges = (
            edges.join(hooks, "_a").join(ends, "_b").filter(F.col("_top") != F.col("_to"))
            .select(F.col("_top").alias("_a"), F.col("_to").alias("_b")).distinct().checkpoint()
        )
        if edges.isEmpty():
            return labels.select(F.col("_a").alias("item"), F.col("_top").alias("label"))


def connected_components(links: DataFrame, item: str = "item", key: str = "key") -> DataFrame:
    """Label every item with the smallest item of its connected component.

    ``links`` holds (item, key) pairs; two items are connected when they share a key, and connections chain. Each
    item is linked to the smallest item of its key, so a key shared by very many items gives as many links as it has
    items, and items that share no key with another are set aside before the rounds begin. Returns (item, label).
    """
    ensure_checkpoint_dir(links.sparkSession)
    members = links.select(F.col(item).alias("_item"), F.col(key).alias("_key")).distinct()
    first = members.groupBy("_key").agg(F.min("_item").alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    stars = members.join(first, "_key").filter(F.col("_item") != F.col("_first")).select(F.col("_item").alias("left"), F.col("_first").alias("right"))
    labels = linked_components(stars)
    items = members.select("_item").distinct()
    return items.join(labels, F.col("_item") == F.col("item"), "left").select(F.col("_item").alias(item), F.coalesce("label", "_item").alias("label"))
