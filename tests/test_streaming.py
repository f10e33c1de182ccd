"""Streaming jobs: split into many batches, stopped and restarted, they match the batch result."""

import os
import tempfile

from pyspark.sql import functions as F

from recordaudit.operators.extracts import accepted_lines
from recordaudit.operators.master import apply_versions, current_versions
from recordaudit.operators.scoring import audit
from recordaudit.sources.tables import staff_extract_lines, staff_records
from recordaudit.streaming.extract_stream import (
    CONTINUOUS_RESULT_COLUMNS,
    read_line_checks,
    start_line_checks_stream,
    start_master_stream,
)
from recordaudit.operators.extracts import extract_line_checks
from tests.compare import assert_same_rows, rows_of_spark


def _stage(lines, folder, part, n_files):
    """Write lines as n_files files named after their arrival order."""
    slices = lines.withColumn("_slice", F.ntile(n_files).over(
        __import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy("received_at", "extract_id", "line_no")
    ))
    for i in range(1, n_files + 1):
        slices.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(
            os.path.join(folder, f"_tmp{part}_{i}")
        )
        src = os.path.join(folder, f"_tmp{part}_{i}")
        (data,) = [f for f in os.listdir(src) if f.endswith(".parquet")]
        os.rename(os.path.join(src, data), os.path.join(folder, f"staff_extract_lines-{part}-{i:03d}.parquet"))


def test_master_stream_survives_restart_and_late_files(spark, data_root):
    tables = os.path.join(data_root, "odd")
    lines = staff_extract_lines(spark, tables)
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    master_path = os.path.join(work, "master")
    staff_records(spark, tables).write.parquet(master_path)
    # First leg: the older half of the lines in four files; second leg: the rest, restarted.
    cutoff = lines.select(F.percentile_approx("received_at", 0.5)).first()[0]
    _stage(lines.where(F.col("received_at") <= cutoff), landing, "a", 4)
    glob = os.path.join(landing, "staff_extract_lines-*.parquet")
    q, updater = start_master_stream(
        spark, glob, master_path, os.path.join(work, "state"), os.path.join(work, "ckpt"),
        files_per_batch=1, rescore=True,
    )
    q.awaitTermination()
    _stage(lines.where(F.col("received_at") > cutoff), landing, "b", 3)
    q, updater = start_master_stream(
        spark, glob, master_path, os.path.join(work, "state"), os.path.join(work, "ckpt"),
        files_per_batch=2, rescore=True,
    )
    q.awaitTermination()
    expected_master = apply_versions(staff_records(spark, tables), current_versions(accepted_lines(lines)))
    assert_same_rows(rows_of_spark(updater.master()), rows_of_spark(expected_master))
    results = updater.results()
    assert_same_rows(
        rows_of_spark(results),
        rows_of_spark(audit(expected_master).select(*CONTINUOUS_RESULT_COLUMNS)),
    )
    # Replaying every line once more (a full redelivery) changes nothing.
    _stage(lines, landing, "c", 2)
    q, updater = start_master_stream(
        spark, glob, master_path, os.path.join(work, "state"), os.path.join(work, "ckpt"),
        rescore=False,
    )
    q.awaitTermination()
    assert_same_rows(rows_of_spark(updater.master()), rows_of_spark(expected_master))


def test_line_checks_stream_matches_batch(spark, data_root):
    tables = os.path.join(data_root, "odd")
    lines = staff_extract_lines(spark, tables)
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    _stage(lines, landing, "a", 3)
    q = start_line_checks_stream(
        spark, os.path.join(landing, "staff_extract_lines-*.parquet"), os.path.join(work, "out"),
        os.path.join(work, "ckpt"), files_per_batch=1,
    )
    q.awaitTermination()
    got = read_line_checks(spark, os.path.join(work, "out"))
    assert_same_rows(rows_of_spark(got), rows_of_spark(extract_line_checks(accepted_lines(lines))))


def test_line_rejected_by_a_late_first_delivery_has_no_checks(spark, data_root):
    lines = staff_extract_lines(spark, os.path.join(data_root, "odd"))
    line = lines.join(accepted_lines(lines).select("extract_id", "line_no", "received_at").limit(1), ["extract_id", "line_no", "received_at"])
    line = line.select(*lines.columns).limit(1).checkpoint()
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    first = line.withColumns({"age": F.lit("unknown age"), "received_at": F.col("received_at") - F.expr("interval 1 hour")})
    for part, arrived, checked in (("a", line, 1), ("b", first, 0)):
        _stage(arrived, landing, part, 1)
        start_line_checks_stream(
            spark, os.path.join(landing, "staff_extract_lines-*.parquet"), os.path.join(work, "out"), os.path.join(work, "ckpt")
        ).awaitTermination()
        assert read_line_checks(spark, os.path.join(work, "out")).count() == checked
