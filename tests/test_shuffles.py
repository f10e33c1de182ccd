"""Jobs move wide rows between tasks no more often than they need to."""

import datetime as dt
import glob
import os

from recordaudit.operators.loading import loadable_records
from recordaudit.operators.matching import similar_names
from recordaudit.operators.scoring import audit
from recordaudit.operators.versions import with_lone_emails
from recordaudit.plans.sql_suite import sql_audit_suite
from recordaudit.plans.streams import continuous_audit, extract_stream_upsert
from recordaudit.session import shared_folder
from tests.test_histories_and_upkeep import lines, people


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def staff(spark):
    """Made-up employees."""
    return people(spark, *[{"employee_id": f"E{i}", "full_name": f"Ann Lee {i}", "email": f"e{i % 3}@x.org"} for i in range(5)])


def tables(spark, folder) -> str:
    """A tables folder with the made-up employees and an extract line of one of them."""
    staff(spark).write.parquet(f"{folder}/staff_records.parquet")
    lines(spark, (1, 1, 0, {"employee_id": "E1", "full_name": "Ann Li"})).write.parquet(f"{folder}/staff_extract_lines.parquet")
    return str(folder)


def test_name_parts_are_never_broadcast(spark):
    plan = plan_of(similar_names(staff(spark), staff(spark)))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_records_to_load_are_shuffled_once(spark):
    plan = plan_of(loadable_records(staff(spark)))
    assert plan.count("Exchange") == 1


def test_only_emails_of_several_employees_are_compared(spark):
    # Made-up employees: A has one e-mail on two days, B and C share one, D has none.
    rows = [("A", "a@x.org", 1), ("A", "a@x.org", 2), ("B", "b@x.org", 1), ("C", "b@x.org", 3), ("D", None, 1)]
    standing = spark.createDataFrame([(i, e, dt.date(2025, 1, d)) for i, e, d in rows], "employee_id string, email string, extract_date date")
    assert {(r.employee_id, r.lone_email) for r in with_lone_emails(standing).collect()} == {("A", True), ("B", False), ("C", False), ("D", True)}


def test_the_stream_does_not_copy_its_first_master(spark, tmp_path):
    folders = os.path.join(shared_folder(spark).removeprefix("file:"), "extract_stream_upsert-*")
    before = set(glob.glob(folders))
    extract_stream_upsert(spark, tables(spark, tmp_path))
    (folder,) = set(glob.glob(folders)) - before
    assert sorted(os.listdir(folder)) == ["checkpoint", "work"]


def test_the_continuous_audit_keeps_narrow_results_and_only_changed_records(spark, tmp_path):
    folders = os.path.join(shared_folder(spark).removeprefix("file:"), "continuous_audit-*")
    before = set(glob.glob(folders))
    assert continuous_audit(spark, tables(spark, tmp_path)).count() == 5
    (folder,) = set(glob.glob(folders)) - before
    last = max(glob.glob(f"{folder}/work/master/generation-*"))
    assert "full_name" not in spark.read.parquet(f"{last}/results").columns
    assert [r.full_name for r in spark.read.parquet(f"{last}/versions").collect()] == ["Ann Li"]


def test_the_employee_file_is_compressed(spark, tmp_path):
    files = os.path.join(shared_folder(spark).removeprefix("file:"), "sql_audit_suite-*", "employees_csv", "part-*")
    before = set(glob.glob(files))
    sql_audit_suite(spark, tables(spark, tmp_path))
    new = set(glob.glob(files)) - before
    assert new and all(f.endswith(".csv.gz") for f in new)
