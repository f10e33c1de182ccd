"""Employee ids that probably belong to one person, linked through what they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordaudit.functions.text import trimmed_lower
from recordaudit.operators.skew import DEFAULT_HEAVY_FRACTION, heavy_keys, lookup_join
from recordaudit.session import shared_folder


def shared_value_links(records: DataFrame, heavy_fraction: float = DEFAULT_HEAVY_FRACTION) -> DataFrame:
    """(id, first_id): every employee id with the smallest id that holds the same tax id or e-mail.

    Values are compared without spaces at both ends and without the case of
    A-Z; null and empty ones link nobody, nor does an e-mail without '@'. Tying
    all holders of a value to one of them connects them with as many links as
    there are holders, however many these are.
    """
    pan, email = trimmed_lower("pan_number"), trimmed_lower("email")
    values = F.array(F.struct(F.lit("pan").alias("kind"), pan.alias("value")),
                     F.struct(F.lit("email").alias("kind"), F.when(email.contains("@"), email).alias("value")))
    held = records.select("employee_id", F.inline(values)).where("value <> ''").distinct()
    holders = held.groupBy("kind", "value").agg(F.min("employee_id").alias("first_id"), F.count("*").alias("_n"))
    shared = holders.where("_n > 1").select("kind", "value", "first_id")
    linked = lookup_join(held, shared, ["kind", "value"], heavy_keys(holders, ["kind", "value"], "_n", heavy_fraction))
    return linked.where("employee_id <> first_id").select(F.col("employee_id").alias("id"), "first_id")


def connected_groups(links: DataFrame) -> DataFrame:
    """(id, group): every linked id with the smallest id that it reaches through any number of links.

    ``links`` has two columns of ids. Ids are drawn towards smaller ones in
    rounds: each id first points its larger neighbours to its smallest
    neighbour, then its smaller ones. Links never grow in number, and long
    chains shrink by a constant share per round. Every round is checkpointed, so
    a lost executor costs one round, and an id with very many links is split by
    adaptive execution, which sees a plain join of stored tables.
    """
    shared_folder(links.sparkSession)
    x, y = links.columns
    link = links.select(F.greatest(x, y).alias("id"), F.least(x, y).alias("to")).where("id <> to").distinct().checkpoint()
    before = None
    while before != (before := link.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()):
        both = link.union(link.select("to", "id"))
        smallest = both.groupBy("id").agg(F.min(F.least("id", "to")).alias("least"))
        larger = both.where("to > id").join(smallest, "id").select(F.col("to").alias("id"), F.col("least").alias("to")).distinct().checkpoint()
        smallest = larger.groupBy("id").agg(F.min("to").alias("least"))
        smaller = larger.join(smallest, "id").where("to > least").select("to", "least")
        link = smallest.union(smaller).distinct().toDF("id", "to").checkpoint()
    return link.union(link.select("to", "to").distinct()).toDF("id", "group")


def identity_clusters(records: DataFrame) -> DataFrame:
    """Every employee id in a cluster of two or more, with the cluster's smallest id and its size."""
    groups = connected_groups(shared_value_links(records))
    sizes = groups.groupBy("group").agg(F.count("*").alias("cluster_size"))
    return groups.join(sizes, "group").select(F.col("id").alias("employee_id"), F.col("group").alias("cluster_id"), "cluster_size")
