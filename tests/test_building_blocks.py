"""Building blocks: the skew-split join, distributed numbering, synthesis and plan shapes."""

import os

from pyspark.sql import functions as F

from recordaudit.operators.numbering import number_by_key
from recordaudit.operators.scoring import audit
from recordaudit.operators.skew import heavy_keys, lookup_join
from recordaudit.sources.tables import staff_records
from tests.compare import assert_same_rows, rows_of_spark


def test_lookup_join_equals_plain_left_join_with_heavy_and_null_keys(spark):
    rows = [("hot", i) for i in range(300)] + [(None, i) for i in range(50)]
    rows += [(f"k{i % 40}", i) for i in range(200)] + [("lonely", 1)]
    big = spark.createDataFrame(rows, "k string, v int")
    lookup = spark.createDataFrame(
        [("hot", "H")] + [(f"k{i}", f"V{i}") for i in range(0, 40, 2)], "k string, w string"
    )
    counts = big.groupBy("k").agg(F.count("*").alias("n"))
    heavy = heavy_keys(counts, ["k"], "n", 0.1)
    assert {r.k for r in heavy.collect()} == {"hot"}
    got = lookup_join(big, lookup, ["k"], heavy)
    expected = big.join(lookup, "k", "left")
    assert_same_rows(rows_of_spark(got.select("k", "v", "w")), rows_of_spark(expected.select("k", "v", "w")))


def test_number_by_key_is_dense_and_ordered(spark):
    keys = spark.createDataFrame([(f"id{i:05d}",) for i in range(2000)], "key string").repartition(7)
    numbered = number_by_key(keys, "key", partitions=5).collect()
    by_key = sorted((r.key, r.n) for r in numbered)
    assert [n for _, n in by_key] == list(range(1, 2001))


def test_audit_plan_has_no_python_and_no_global_window(spark, data_root):
    audited = audit(staff_records(spark, os.path.join(data_root, "sf0.001")))
    plan = audited._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
