"""The management hierarchy given by manager ids: depth, cycles and risk per manager."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordaudit.functions.text import is_blank
from recordaudit.operators.skew import DEFAULT_HEAVY_FRACTION, heavy_keys, lookup_join

#: Levels of the hierarchy that are read as separate tables before they are put into one.
LEVELS_PER_TABLE = 50


def manager_risk_exposure(audited: DataFrame) -> DataFrame:
    """Per present manager_id: direct report rows, HIGH and MEDIUM among them, HIGH share.

    A grouped aggregate with partial aggregation, so managers holding most
    reports are summed on every task before the shuffle.
    """
    level = F.col("risk_level")
    grouped = (
        audited.where(~is_blank("manager_id"))
        .groupBy("manager_id")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(level == "HIGH").alias("high_risk"),
            F.count_if(level == "MEDIUM").alias("medium_risk"),
        )
    )
    return grouped.withColumn("high_share", F.col("high_risk") / F.col("reports"))


def reporting_chain_depth(
    records: DataFrame,
    heavy_fraction: float = DEFAULT_HEAVY_FRACTION,
) -> DataFrame:
    """Management levels above every distinct employee_id; ids that reach no top are cycles.

    Breadth-first search from the tops down the reporting edges, one join per
    level. depth(x) is 1 + the smallest depth among x's managers, which is the
    level at which the search first reaches x. Each level's new ids are
    checkpointed to the session's checkpoint folder, so lineage stays short
    and a lost executor recomputes one level only. The loop ends when a level
    adds no employee; ids never reached get a null depth and in_cycle true.
    """
    spark = records.sparkSession
    from recordaudit.session import shared_folder

    shared_folder(spark)
    edges = (
        records.where(~is_blank("manager_id"))
        .select("employee_id", "manager_id")
        .distinct()
    )
    edges = edges.checkpoint()
    ids = records.select("employee_id").distinct().checkpoint()
    has_manager = edges.select("employee_id").distinct()
    # Tops: ids without an edge, and manager ids that name no employee.
    tops = ids.join(has_manager, "employee_id", "left_anti").union(
        edges.select(F.col("manager_id").alias("employee_id"))
        .distinct()
        .join(ids, "employee_id", "left_anti")
    )
    reached = tops.withColumn("depth", F.lit(0)).checkpoint()
    frontier = reached
    counts = edges.groupBy("manager_id").agg(F.count("*").alias("_n"))
    heavy = heavy_keys(counts, ["manager_id"], "_n", heavy_fraction).checkpoint()
    level = 0
    while True:
        level += 1
        parents = frontier.select(F.col("employee_id").alias("manager_id"), F.lit(True).alias("_hit"))
        children = (
            lookup_join(edges, parents, ["manager_id"], heavy)
            .where(F.col("_hit"))
            .select("employee_id")
            .distinct()
            .join(reached.select("employee_id"), "employee_id", "left_anti")
            .withColumn("depth", F.lit(level))
            .checkpoint()
        )
        if children.isEmpty():
            break
        reached = reached.unionByName(children)
        if level % LEVELS_PER_TABLE == 0:  # very long chains would otherwise make very long plans
            reached = reached.checkpoint()
        frontier = children
    depth = ids.join(reached, "employee_id", "left")
    return depth.select(
        "employee_id",
        F.col("depth").cast("int").alias("depth"),
        F.col("depth").isNull().alias("in_cycle"),
    )
