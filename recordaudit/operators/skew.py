"""Joins that stay balanced when one key holds a large share of the rows.

A placeholder e-mail or a manager with thousands of reports can hold a third
of a table. A plain shuffle join sends all of those rows to one task. Here
the few heavy keys (each above a fraction of all rows, so at most
1/fraction of them) are answered from a broadcast, and their rows are
scattered over many tasks of the one shuffle join that serves the rest.
Finding the heavy keys reads only the key column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HEAVY_FRACTION = 1e-4


def heavy_keys(
    counts: DataFrame, keys: Sequence[str], count_col: str, fraction: float, total=None
) -> DataFrame:
    """Keys whose count is above ``fraction`` of the summed counts.

    At most ``1 / fraction`` keys qualify, which bounds the size of the result
    and makes it safe to broadcast. ``total`` may give the summed counts as a
    scalar column computed elsewhere (it then can share an aggregate with
    other statistics of the same table).
    """
    if total is None:
        total = counts.select(F.sum(count_col)).scalar()
    return counts.where(F.col(count_col) > F.lit(fraction) * total).select(*keys)


def lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    heavy: DataFrame,
    salt_buckets: int | None = None,
) -> DataFrame:
    """Left join ``big`` to ``lookup``, which holds at most one row per key.

    ``heavy`` names the keys that hold many rows of ``big`` and must have a
    proven size bound (see ``heavy_keys``). One broadcast join marks the rows
    of heavy keys and attaches their lookup values; then a single shuffle
    join on (key, salt) serves every other row. Heavy rows, and rows with a
    null key, get a salt in 1..salt_buckets that matches nothing on the
    lookup side, so they spread over many tasks instead of one; the lookup
    keeps salt 0. ``big`` is scanned once.

    The salt hashes the row's position in its input partition. It reads no
    column, so ``big`` is scanned for the needed columns only, and identical
    copies of a row spread like any others. By default there are as many salts
    as shuffle partitions.
    """
    keys = list(keys)
    values = [c for c in lookup.columns if c not in keys]
    marks = heavy.select(*keys).withColumn("_heavy", F.lit(True))
    heavy_values = lookup.join(F.broadcast(marks.select(*keys)), keys, "inner").select(
        *keys, *[F.col(v).alias(f"_h_{v}") for v in values]
    )
    heavy_side = marks.join(heavy_values, keys, "left")
    tagged = big.join(F.broadcast(heavy_side), keys, "left")
    spread = F.col("_heavy").isNotNull()
    for k in keys:
        spread = spread | F.col(k).isNull()
    salt_buckets = salt_buckets or int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_hash = F.xxhash64(F.monotonically_increasing_id())
    salted = tagged.withColumn(
        "_salt", F.when(spread, F.pmod(row_hash, F.lit(salt_buckets)).cast("int") + 1).otherwise(0)
    )
    joined = salted.join(lookup.withColumn("_salt", F.lit(0)), keys + ["_salt"], "left")
    return joined.select(
        *big.columns,
        *[F.when(F.col("_heavy"), F.col(f"_h_{v}")).otherwise(F.col(v)).alias(v) for v in values],
    )
