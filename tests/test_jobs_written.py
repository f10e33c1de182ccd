"""Jobs that write: round trips, reruns that replace, bundles that read back whole."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from recordaudit.operators.scoring import audit
from recordaudit.plans import exports
from recordaudit.plans.audit_run import append_to_history, run_audit
from recordaudit.schema import RESULT_COLUMNS
from recordaudit.sources.tables import audit_history, staff_records
from tests.compare import assert_same_rows, rows_of_spark

TS = dt.datetime(2027, 1, 1, 2, 0, 0)


def _tables(data_root):
    return os.path.join(data_root, "odd")


def test_csv_round_trip_keeps_every_row(spark, data_root):
    records = staff_records(spark, _tables(data_root))
    # Made-up rows with quotes, commas, line breaks and edge spaces, added for this test.
    extra = spark.createDataFrame(
        [("X1", ' "quoted", name ', 30, None, "F", "a\tb@example.com", "", "Sales\nEast", None, None,
          None, "Active", None, "  ", None)],
        records.schema,
    )
    both = records.unionByName(extra)
    back = exports.export_csv(both, os.path.join(tempfile.mkdtemp(prefix="csv-"), "out"))

    def canon(df):
        cols = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                for c, t in df.dtypes]
        return rows_of_spark(df.select(*cols))

    assert_same_rows(canon(back), canon(both))


def test_report_bundle_reads_back(spark, data_root):
    audited = audit(staff_records(spark, _tables(data_root)))
    folder = tempfile.mkdtemp(prefix="bundle-")
    day = dt.date(2027, 1, 10)
    manifest = {r.table_name: r.row_count for r in exports.write_report_bundle(audited, folder, day).collect()}
    assert set(manifest) == {n for n, _ in exports.REPORT_TABLES}
    for name, build in exports.REPORT_TABLES:
        back = spark.read.parquet(os.path.join(folder, f"run_date={day}", name))
        assert back.count() == manifest[name]
        assert_same_rows(rows_of_spark(back), rows_of_spark(build(audited)))
    again = exports.write_report_bundle(audited, folder, day)
    assert {r.table_name: r.row_count for r in again.collect()} == manifest


def test_audit_run_stores_each_row_once_and_rerun_replaces(spark, data_root):
    records = staff_records(spark, _tables(data_root))
    out = tempfile.mkdtemp(prefix="run-")
    first = run_audit(records, out, TS)
    expected = audit(records).withColumn("audit_date", F.lit(TS).cast("timestamp_ntz")).select(*RESULT_COLUMNS)
    assert_same_rows(rows_of_spark(first), rows_of_spark(expected))
    run_audit(records, out, TS)
    stored = spark.read.parquet(os.path.join(out, "audit_results"))
    assert stored.count() == records.count()


def test_history_append_is_idempotent(spark, data_root):
    tables = _tables(data_root)
    history = audit_history(spark, tables)
    path = os.path.join(tempfile.mkdtemp(prefix="hist-"), "h")
    history.withColumn("run_date", F.to_date("audit_date")).write.partitionBy("run_date").parquet(path)
    # An audit time equal to a stored one replaces only rows of that exact time.
    ts = history.agg(F.max("audit_date")).first()[0]
    records = staff_records(spark, tables)
    once = rows_of_spark(append_to_history(path, records, ts))
    twice = rows_of_spark(append_to_history(path, records, ts))
    ts_col = F.lit(ts).cast("timestamp_ntz")
    kept = history.where(F.col("audit_date") != ts_col)
    added = audit(records).withColumn("audit_date", ts_col).select(*RESULT_COLUMNS)
    expected = rows_of_spark(kept.select(*RESULT_COLUMNS).unionByName(added))
    assert_same_rows(once, expected)
    assert_same_rows(twice, expected)
