"""Small hand-built tables for the hierarchy walk, file ordering and raw field typing.

All names, ids and values here are made up for the tests.
"""

import datetime as dt


from recordaudit.operators.extracts import accepted_lines, out_of_order_files, type_violations
from recordaudit.operators.hierarchy import reporting_chain_depth
from recordaudit.schema import EMPLOYEE_COLUMNS, EMPLOYEE_SCHEMA, EXTRACT_SCHEMA


def _records(spark, pairs):
    rows = []
    for emp, mgr in pairs:
        row = {c: None for c in EMPLOYEE_COLUMNS}
        row.update(employee_id=emp, manager_id=mgr)
        rows.append(tuple(row[c] for c in EMPLOYEE_COLUMNS))
    return spark.createDataFrame(rows, EMPLOYEE_SCHEMA)


def test_chain_depth_with_cycles_missing_managers_and_repeated_ids(spark):
    records = _records(spark, [
        ("A", None), ("B", "A"), ("C", "B"),
        ("D", "E"), ("E", "D"), ("F", "D"),
        ("G", "X"),
        ("H", "A"), ("H", "C"),
        ("I", ""), ("J", "I"),
        ("K", "K"),
    ])
    got = {r.employee_id: (r.depth, r.in_cycle) for r in reporting_chain_depth(records).collect()}
    assert got == {
        "A": (0, False), "B": (1, False), "C": (2, False),
        "D": (None, True), "E": (None, True), "F": (None, True),
        "G": (1, False), "H": (1, False), "I": (0, False), "J": (1, False), "K": (None, True),
    }


def _line(extract_id, line_no, date, received, **fields):
    row = {c: None for c in EXTRACT_SCHEMA.fieldNames()}
    row.update(extract_id=extract_id, line_no=line_no, file_name=f"f{extract_id}.csv",
               extract_date=date, received_at=received, employee_id=f"E{extract_id}{line_no}")
    row.update(fields)
    return tuple(row[c] for c in EXTRACT_SCHEMA.fieldNames())


def test_out_of_order_files_including_an_early_file(spark):
    d = dt.date
    t = dt.datetime
    lines = spark.createDataFrame([
        _line(1, 2, d(2025, 1, 1), t(2025, 1, 2, 3)),
        _line(2, 2, d(2025, 1, 2), t(2025, 1, 20, 3)),   # 18 days late
        _line(3, 2, d(2025, 1, 3), t(2025, 1, 4, 3)),
        _line(4, 2, d(2025, 1, 4), t(2025, 1, 5, 3)),
        _line(4, 3, d(2025, 1, 4), t(2025, 1, 9, 3)),    # redelivery, later
        _line(5, 2, d(2025, 1, 30), t(2025, 1, 3, 0)),   # arrived before its own date
    ], EXTRACT_SCHEMA)
    got = {r.extract_id: r.newer_files_before for r in out_of_order_files(lines).collect()}
    # File 1 (arrived Jan 2 03:00): only file 5 (Jan 3) is not earlier; nothing counts.
    # File 2 (Jan 20): files 3, 4 and 5 have later dates and arrived earlier.
    # File 3 (Jan 4): file 5 arrived Jan 3. File 4 (first arrival Jan 5): file 5.
    assert got == {2: 3, 3: 1, 4: 1}


def test_raw_field_typing_edges(spark):
    d, t = dt.date(2025, 3, 1), dt.datetime(2025, 3, 2, 1)
    cases = [
        ("age", "30.0", None), ("age", "thirty", "bad type"), ("age", "-0", None),
        ("age", "99999999999", "bad type"), ("age", "N/A", None),
        ("salary", "56,690.00", "bad type"), ("salary", "1e5", "bad type"), ("salary", "-12.5", None),
        ("salary", "12345678901", "bad type"), ("salary", "1234567890.12", None),
        ("join_date", "2025-02-30", "bad type"), ("join_date", "0000-01-01", "bad type"),
        ("join_date", "2024-02-29 00:00:00", None), ("join_date", "01/02/2025", "bad type"),
        ("full_name", "x" * 101, "too long"), ("full_name", "é" * 100, None),
        ("gender", "Female    x", "too long"), ("email", "#N/A", None),
    ]
    rows = [_line(1, i + 2, d, t, **{c: v}) for i, (c, v, _) in enumerate(cases)]
    lines = spark.createDataFrame(rows, EXTRACT_SCHEMA)
    found = {(r.line_no, r.column_name): r.problem for r in type_violations(lines).collect()}
    expected = {(i + 2, c): p for i, (c, _, p) in enumerate(cases) if p}
    assert found == expected
    typed = {r.line_no: r for r in accepted_lines(lines).collect()}
    assert typed[2].age == 30 and typed[4].age == 0 and typed[6].age is None
    assert str(typed[9].salary) == "-12.50"
    assert typed[14].join_date == dt.date(2024, 2, 29)
    assert typed[19].email is None
    assert not {3, 5, 7, 8, 10, 12, 13, 15, 16, 18} & set(typed)


def test_files_that_arrive_before_their_date_count_for_all_older_ones(spark):
    import datetime as dt
    import random

    from recordaudit.operators.extracts import out_of_order_files

    draw, start = random.Random(7), dt.datetime(2025, 3, 1)
    files = [(i, draw.randint(0, 9), start + dt.timedelta(hours=draw.randint(0, 240))) for i in range(60)]
    rows = [(i, f"f{i}", (start + dt.timedelta(days=d)).date(), arrived) for i, d, arrived in files]
    got = out_of_order_files(spark.createDataFrame(rows, "extract_id long, file_name string, extract_date date, received_at timestamp_ntz"))
    want = {i: sum(e > d and b < a for _, e, b in files) for i, d, a in files}
    assert {r.extract_id: r.newer_files_before for r in got.collect()} == {i: n for i, n in want.items() if n}
