"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordaudit.session import shared_folder


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node: the smallest node it reaches. ``links`` has two long columns, one pair a row.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to its smallest one, then its smaller neighbours. Rounds grow
    with the logarithm of a component's size. Each round's links and minima
    are checkpointed, so a lost executor costs one round, and joins read plain
    tables, in which adaptive execution can split the rows of a hot node.
    Returns (node, component); no links give no rows.
    """
    shared_folder(links.sparkSession)
    x, y = (F.col(c) for c in links.columns[:2])
    pairs = links.where(x != y).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m")).checkpoint()
        pairs = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct().checkpoint()
        least = pairs.groupBy("a").agg(F.min("b").alias("m"))
        down = pairs.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = down.union(least.select("a", "m")).distinct().checkpoint()
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
