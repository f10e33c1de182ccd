"""Laws of the jobs that build histories and look after the tables, on small rows made up for these tests."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from recordaudit.operators import repair
from recordaudit.operators.clusters import connected_groups, identity_clusters
from recordaudit.operators.extracts import accepted_lines
from recordaudit.operators.kept_audit import first_state, next_state
from recordaudit.operators.master import apply_versions, changed_fields, current_versions
from recordaudit.operators.retention import due_leavers
from recordaudit.operators.rules import with_duplicate_flag
from recordaudit.operators.scoring import audit
from recordaudit.operators.matching import similar_names
from recordaudit.operators.pseudonyms import with_pseudonyms
from recordaudit.plans.backfill import backfill_audits
from recordaudit.plans.file_audit import audit_csv_files
from recordaudit.plans.ingest import update_version_history
from recordaudit.plans.upkeep import purge_leavers
from recordaudit.schema import EMPLOYEE_COLUMNS, EMPLOYEE_SCHEMA, EXTRACT_SCHEMA, FLAG_COLUMNS
from recordaudit.sources.generations import END_MARK, Generations
from recordaudit.sources.tables import staff_extract_lines, staff_records
from tests.compare import assert_same_rows, rows_of_spark

NIGHT = dt.datetime(2025, 1, 2, 1, 0)


def folder(name):
    return os.path.join(tempfile.mkdtemp(prefix=name), "out")


def people(spark, *rows):
    """Employee records from dictionaries of their filled columns."""
    return spark.createDataFrame([tuple(r.get(c) for c in EMPLOYEE_COLUMNS) for r in rows], EMPLOYEE_SCHEMA)


def lines(spark, *rows):
    """Extract lines of file n on the n-th of January; further fields as given."""
    made = []
    for n, line, received, fields in rows:
        meta = (n, line, f"hr_{n}.csv", dt.date(2025, 1, n), NIGHT + dt.timedelta(days=received))
        made.append(meta + tuple(fields.get(c) for c in EMPLOYEE_COLUMNS))
    return spark.createDataFrame(made, EXTRACT_SCHEMA)


def test_late_file_corrects_the_versions_around_its_date(spark):
    early = [(1, 2, 1, {"employee_id": "A", "gender": "F"}), (5, 2, 5, {"employee_id": "A", "gender": "F"}),
             (5, 3, 5, {"employee_id": "B", "gender": "M"})]
    late = [(3, 2, 9, {"employee_id": "A", "gender": "X"})]
    out = folder("versions")
    before = update_version_history(lines(spark, *early), out)
    assert [tuple(r)[:4] for r in before.where("employee_id = 'A'").collect()] == [("A", 1, dt.date(2025, 1, 1), None)]
    after = rows_of_spark(update_version_history(lines(spark, *late), out))
    assert sorted(r[:4] for r in after) == [
        ("A", 1, "2025-01-01", "2025-01-03"), ("A", 2, "2025-01-03", "2025-01-05"), ("A", 3, "2025-01-05", None),
        ("B", 1, "2025-01-05", None),
    ]
    assert_same_rows(after, rows_of_spark(update_version_history(lines(spark, *early), out)))
    # An earlier delivery of a line wins even if it comes last, and then the line belongs to someone else.
    moved = rows_of_spark(update_version_history(lines(spark, (5, 3, 4, {"employee_id": "C"})), out))
    assert sorted({r[0] for r in moved}) == ["A", "C"]


def test_open_versions_are_the_merged_master(spark, data_root):
    raw = staff_extract_lines(spark, os.path.join(data_root, "odd"))
    half = F.col("extract_id") % 2 == 0
    out = folder("versions")
    update_version_history(raw.where(~half), out)
    versions = update_version_history(raw.where(half), out)
    current = current_versions(accepted_lines(raw)).select("employee_id", "v.*").select(*EMPLOYEE_COLUMNS)
    assert_same_rows(rows_of_spark(versions.where("valid_to is null").select(*EMPLOYEE_COLUMNS)), rows_of_spark(current))


def test_backfill_replaces_only_the_repeated_run_dates(spark):
    typed = accepted_lines(lines(spark, (1, 2, 1, {"employee_id": "A", "email": "a@x.example"}),
                                 (4, 2, 4, {"employee_id": "B", "email": "a@x.example"})))
    runs = spark.createDataFrame([(dt.date(2025, 1, d),) for d in (1, 2, 4, 5)], "day date")
    path = folder("backfill")
    duplicate = {(r.run_date.day, r.employee_id): r.duplicate_email for r in backfill_audits(typed, runs, path).collect()}
    assert duplicate == {(2, "A"): False, (4, "A"): False, (5, "A"): True, (5, "B"): True}
    changed = typed.withColumn("email", F.lit(None).cast("string"))
    again = backfill_audits(changed, runs.where("day = date'2025-01-05'"), path)
    assert {(r.run_date.day, r.missing_email) for r in again.collect()} == {(2, False), (4, False), (5, True)}


def test_unfinished_generation_does_not_count(spark):
    store = Generations(spark, folder("state"))
    store.write(numbers=spark.range(3))
    spark.range(9).write.parquet(store._path(2) + "/numbers")  # a job that died before its end mark
    assert store.number == 1 and store.read("numbers").count() == 3
    for n in (4, 5, 6):
        store.write(numbers=store.read("numbers").union(spark.range(1)))
        assert store.read("numbers").count() == n
    kept = [g for g in os.listdir(store.folder) if os.path.exists(os.path.join(store.folder, g, END_MARK))]
    assert len(kept) == 2


def test_kept_audit_equals_a_new_audit(spark, data_root):
    records = staff_records(spark, os.path.join(data_root, "odd"))
    raw = staff_extract_lines(spark, os.path.join(data_root, "odd"))
    versions = current_versions(accepted_lines(raw)).checkpoint()
    employees = versions.select("employee_id")
    fresh = apply_versions(records.join(employees, "employee_id", "left_semi"), versions).checkpoint()
    # A salary far above all others moves the limits for everyone.
    fresh = fresh.unionByName(people(spark, {"employee_id": "Z", "email": "noemail", "salary": Decimal("9999999999.99")}))
    got = next_state(first_state(records), employees, fresh)
    master = got["master"].select(*EMPLOYEE_COLUMNS)
    assert_same_rows(rows_of_spark(got["master"]), rows_of_spark(audit(master)))
    again = first_state(master)
    for summary in ("email_counts", "salary_totals"):
        assert_same_rows(rows_of_spark(got[summary]), rows_of_spark(again[summary]))


@pytest.mark.parametrize("fraction", [0.0, 0.01, 1.0])
def test_duplicates_do_not_depend_on_the_way_of_frequent_values(spark, data_root, fraction):
    records = staff_records(spark, os.path.join(data_root, "odd"))
    usual = with_duplicate_flag(records)
    assert_same_rows(rows_of_spark(with_duplicate_flag(records, heavy_fraction=fraction)), rows_of_spark(usual))


def test_groups_of_a_long_chain_and_of_a_crowd(spark):
    chain = [(f"c{n:03d}", f"c{n + 1:03d}") for n in range(60)]
    crowd = [(f"w{n:03d}", "w000") for n in range(1, 40)]
    links = spark.createDataFrame(chain + crowd + [("z", "z")], "a string, b string")
    groups = {r["id"]: r["group"] for r in connected_groups(links).collect()}
    assert groups == {f"c{n:03d}": "c000" for n in range(61)} | {f"w{n:03d}": "w000" for n in range(40)}


def test_clusters_ignore_placeholders(spark):
    rows = people(
        spark,
        {"employee_id": "1", "pan_number": " abcde1234f", "email": "noemail"},
        {"employee_id": "2", "pan_number": "ABCDE1234F ", "email": "B@x.example"},
        {"employee_id": "3", "email": " b@X.example"}, {"employee_id": "3", "email": " b@X.example"},
        {"employee_id": "4", "email": "noemail", "pan_number": "  "}, {"employee_id": "5", "pan_number": ""},
    )
    assert sorted(map(tuple, identity_clusters(rows).collect())) == [("1", "1", 3), ("2", "1", 3), ("3", "1", 3)]


def test_repairing_twice_changes_nothing(spark, data_root):
    records = staff_records(spark, os.path.join(data_root, "odd"))
    once = repair.repair_records(records).checkpoint()
    assert_same_rows(rows_of_spark(repair.repair_records(once)), rows_of_spark(once))
    by_join = repair.repair_records(records, most_spellings=0, heavy_fraction=0.1)
    assert_same_rows(rows_of_spark(by_join), rows_of_spark(once))


def test_recovered_values_name_their_line_and_are_final(spark):
    typed = accepted_lines(lines(
        spark, (1, 2, 1, {"employee_id": "A", "email": "a@x.example", "salary": "10"}),
        (2, 7, 2, {"employee_id": "A", "email": "bad", "salary": "-5", "phone": "1"}),
    ))
    once = repair.recover_values(people(spark, {"employee_id": "A", "email": "", "phone": "9"}, {"employee_id": "B"}), typed)
    rows = {r.employee_id: r for r in once.collect()}
    assert rows["A"].filled == ["email", "salary"] and (rows["A"].email, rows["A"].phone) == ("a@x.example", "9")
    assert [tuple(s) for s in rows["A"].sources] == [("email", 1, 2), ("salary", 1, 2)]
    assert rows["B"].filled == []
    assert all(not r.filled for r in repair.recover_values(once.select(*EMPLOYEE_COLUMNS), typed).collect())


def test_merge_leaves_nothing_to_preview(spark, data_root):
    records = staff_records(spark, os.path.join(data_root, "odd"))
    versions = current_versions(accepted_lines(staff_extract_lines(spark, os.path.join(data_root, "odd")))).checkpoint()
    assert not changed_fields(records, versions).isEmpty()
    assert changed_fields(apply_versions(records, versions), versions).isEmpty()


def test_second_purge_removes_nothing(spark):
    old, new = dt.date(2020, 1, 1), dt.date(2026, 1, 1)
    records = people(
        spark, {"employee_id": "a1 ", "employment_status": "Inactive", "contract_expiry": old},
        {"employee_id": "A2", "employment_status": "Inactive", "contract_expiry": old},
        {"employee_id": "a2", "employment_status": "Inactive", "contract_expiry": new},
        {"employee_id": "A3", "employment_status": "Active", "contract_expiry": old},
    )
    other = spark.createDataFrame([("A1",), (" a1",), ("a2",), (None,), ("unknown",)], "employee_id string")
    out, as_of = folder("purge"), dt.date(2026, 6, 1)
    counts = purge_leavers({"records": records, "other": other}, due_leavers(records, as_of), out)
    assert sorted(map(tuple, counts.collect())) == [("other", 2, 3), ("records", 1, 3)]
    left = {name: spark.read.parquet(os.path.join(out, name)) for name in ("records", "other")}
    again = purge_leavers(left, due_leavers(left["records"], as_of), folder("purge"))
    assert all(r.removed_rows == 0 for r in again.collect())


def test_files_are_read_by_their_own_header(spark):
    root = tempfile.mkdtemp(prefix="files-")
    texts = {  # made up: other column orders, other cases, a missing and a further column, a quoted line break
        1: 'line_no,employee_id,email,salary,age\n2,A,"x@y.example",100,30\n3,B,x@y.example,abc,NA\n',
        2: 'AGE,Note,Employee_ID,line_no,email,full_name\n17,hi,A,2,x@y.example,"Smith,\nAnn ""Al"""\n',
    }
    for n, text in texts.items():
        os.makedirs(os.path.join(root, f"extract_id={n}"))
        with open(os.path.join(root, f"extract_id={n}", "part.csv"), "w") as f:
            f.write(text)
    out = folder("audit")
    rows = {(r.extract_id, r.line_no): r for r in audit_csv_files(spark, root, out).collect()}
    assert set(rows) == {(1, 2), (1, 3), (2, 2)}
    assert rows[1, 2].duplicate_email and rows[1, 3].duplicate_email and not rows[2, 2].duplicate_email
    assert rows[2, 2].full_name == 'Smith,\nAnn "Al"' and rows[2, 2].age == 17 and rows[2, 2].underage_risk
    assert rows[1, 3].bad_fields == 1 and rows[1, 3].age is None
    assert [tuple(r) for r in spark.read.parquet(os.path.join(out, "bad_values")).collect()] == [(1, 3, "salary", "abc")]


def test_names_two_edits_apart_are_found_among_equal_birth_dates(spark):
    born = dt.date(1990, 1, 1)
    names = ["Ann Lee", "Lee, Anne", "Lea Ann", "Li Ann", "Bo", "B", "Bob Xu", "Ann Lee Smith", "Éva Nagy", "Nagy Eva", "O'Hara", None, "12"]
    staff = people(spark, *[{"employee_id": f"S{i}", "full_name": n, "date_of_birth": born} for i, n in enumerate(names)])
    new = people(spark, *[{"employee_id": f"N{i}", "full_name": n, "date_of_birth": born} for i, n in enumerate(names)])
    pairs = {(int(r.new_id[1:]), int(r.staff_id[1:])) for r in similar_names(new, staff).collect()}

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    plain = [" ".join(sorted("".join(c if c.isalpha() else " " for c in (n or "")).lower().split())) for n in names]
    assert pairs == {(i, j) for i, a in enumerate(plain) for j, b in enumerate(plain) if a and b and distance(a, b) <= 2}


def test_a_shared_copy_has_the_same_issues_and_no_names(spark, data_root):
    records = staff_records(spark, os.path.join(data_root, "odd")).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    copy, other = with_pseudonyms(records, "made-up secret"), with_pseudonyms(records, "another")
    issues = ["place", *FLAG_COLUMNS, "risk_score", "total_issues"]
    assert_same_rows(rows_of_spark(audit(copy).select(*issues)), rows_of_spark(audit(records).select(*issues)))
    both = records.alias("r").join(copy.alias("c"), "place").join(other.alias("o"), "place")
    for column in ("employee_id", "full_name", "email", "phone", "manager_id", "pan_number"):
        r, c, o = (F.col(f"{t}.{column}") for t in "rco")
        filled = both.where(r.rlike("[^ \\t]"))
        assert filled.where((r == c) | (c == o)).isEmpty()
        counts = filled.agg(F.count_distinct(r), F.count_distinct(c), F.count_distinct(r, c)).first()
        assert len(set(counts)) == 1
    managers = [t.select("employee_id").join(t.select(F.col("manager_id").alias("employee_id")), "employee_id").count() for t in (records, copy)]
    assert managers[0] == managers[1] > 0
