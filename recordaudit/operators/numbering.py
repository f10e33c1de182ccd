"""Consecutive numbers for the rows of a large table, in key order, without one task holding all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordaudit.session import shared_folder


def number_by_key(df: DataFrame, key: str, partitions: int | None = None, name: str = "n") -> DataFrame:
    """Add ``name`` = 1, 2, ... in ascending ``key`` order (keys must be distinct).

    Range partitioning sorts the keys across tasks; each task numbers its own
    rows, and the offsets come from the per-partition counts, a table with
    one row per partition. The range-partitioned keys are checkpointed
    first: range bounds come from a sample, so both uses must read the same
    materialised partitions.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_folder(spark)
    ranged = (
        df.repartitionByRange(parts, key)
        .sortWithinPartitions(key)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(key))
    )
    sizes = local.groupBy("_part").agg(F.count("*").alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )
