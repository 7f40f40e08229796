"""Groups of rows that are connected by shared values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercurate.operators.sizing import materialize


def linked_groups(members: DataFrame) -> DataFrame:
    """``id`` and ``group``, the smallest id that is reached from it over shared values.

    ``members`` has a row for every ``id`` and ``value`` that belongs to it.
    Each shared value links its ids to the smallest of them. In each round every
    id joins the smallest id it is linked to, and only links between different
    groups are left for the next round, so groups that are complete cost nothing
    more. Only smallest values are kept, in every task first, so a value that very
    many ids share is never gathered.
    """
    members = members.where("id IS NOT NULL AND value IS NOT NULL")
    shared = members.groupBy("value").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    links = materialize(members.join(shared, "value").where("id > least").select("id", F.col("least").alias("other")).distinct())
    rounds = []
    while not links.isEmpty():
        joined = _follow(links.groupBy("id").agg(F.min("other").alias("group")))
        rounds.append(joined)
        of_other = joined.select(F.col("id").alias("other"), F.col("group").alias("other_group"))
        ends = links.join(joined, "id").where("other <> group").join(of_other, "other", "left").select(
            "group", F.coalesce("other_group", "other").alias("other"))
        links = materialize(ends.where("group <> other").select(
            F.greatest("group", "other").alias("id"), F.least("group", "other").alias("other")).distinct())
    ids = members.select("id").distinct()
    if not rounds:
        return ids.select("id", F.col("id").alias("group"))
    groups = reduce(lambda later, earlier: _through(earlier, later).select("id", "group").union(later), reversed(rounds))
    return materialize(ids.join(groups, "id", "left").select("id", F.coalesce("group", "id").alias("group")))


def _through(ids: DataFrame, groups: DataFrame) -> DataFrame:
    """``ids`` with the group of the id that their group is named after, and whether that one had a group."""
    named = groups.select(F.col("id").alias("group"), F.col("group").alias("further"))
    return ids.join(named, "group", "left").select("id", F.coalesce("further", "group").alias("group"), F.col("further").isNotNull().alias("moved"))


def _follow(groups: DataFrame) -> DataFrame:
    """Groups named after the last id on each way from id to group; every step doubles the distance covered."""
    groups, done = materialize(groups), []
    moving = groups
    while True:
        step = materialize(_through(moving, groups))
        done.append(step.where("NOT moved").select("id", "group"))
        moving = step.where("moved").select("id", "group")
        if moving.isEmpty():
            return reduce(DataFrame.union, done)
        groups = reduce(DataFrame.union, done, moving)
