"""Joins linked things into groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.session import ensure_checkpoint_dir


def linked_groups(members: DataFrame, links: DataFrame) -> DataFrame:
    """``id, group``: members get the same group if links (``a, b``) connect them, directly or through others.

    ``group`` is the id of one of them.  In every round each member merges into the neighbour that comes first in an
    order drawn anew, itself included.  That leaves a fixed share of them on average, so the rounds grow with the
    logarithm of the longest chain.
    """
    ensure_checkpoint_dir(members.sparkSession)
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    links = links.where("a <> b").select(both.alias("link")).select("link.*").distinct().checkpoint()
    found = members.select("id", F.col("id").alias("group"))
    turn = 0
    while not links.isEmpty():
        turn += 1

        def place(column: str, turn: int = turn) -> F.Column:
            return F.struct(F.xxhash64(F.lit(turn), column).alias("order"), F.col(column).alias("id"))

        first = links.groupBy("a").agg(F.min(place("b")).alias("near"))
        merged = first.select("a", F.least("near", place("a"))["id"].alias("into")).checkpoint()
        found = (
            found.join(merged, found["group"] == merged["a"], "left")
            .select("id", F.coalesce("into", "group").alias("group"))
            .checkpoint()
        )
        links = (
            links.join(merged.withColumnRenamed("into", "from"), "a")
            .join(merged.select(F.col("a").alias("b"), "into"), "b")
            .where(F.col("from") != F.col("into"))
            .select(F.col("from").alias("a"), F.col("into").alias("b"))
            .distinct()
            .checkpoint()
        )
    return found
