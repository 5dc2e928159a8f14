"""Groups of things that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.sources.store import written


def connected_groups(links: DataFrame) -> DataFrame:
    """(id, group_id) of everything that ``links`` (a, b) connect: the smallest id within reach.

    In each round, every id takes the smallest group among its neighbours', and
    then the group of that group, so long chains close in few rounds. Each
    round is written, which keeps the plan short and survives lost executors.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    groups = written(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
                     .select("id", F.least("id", "near").alias("group_id")), "groups")
    changed = True
    while changed:
        near = both.join(groups.select(F.col("id").alias("b"), "group_id"), "b").groupBy(F.col("a").alias("id")) \
            .agg(F.min("group_id").alias("near"))
        closer = written(groups.join(near, "id").select("id", F.least("group_id", "near").alias("next"), F.col("group_id").alias("was")), "groups")
        beyond = closer.select(F.col("id").alias("next"), F.col("next").alias("group_id"))
        moved = written(closer.join(beyond, "next").select("id", "group_id", "was"), "groups")
        changed = not moved.filter("group_id <> was").isEmpty()
        groups = moved.drop("was")
    return groups
