"""Raw HR extract lines: field checks, typing, quarantine and file bookkeeping.

Extract lines arrive as text. A field is null-like when null or a null token;
every other field must fit its declared type or length, and a line with any
unfit field is quarantined. Deliveries of the same file repeat its lines with
a later received_at; one row per (extract_id, line_no) is kept, from the
earliest delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordaudit.functions.text import null_like, without_null_tokens
from recordaudit.operators.rules import ROW_LEVEL_FLAGS, WEIGHTS, row_flags
from recordaudit.schema import DATE_COLUMNS, EMPLOYEE_COLUMNS, TEXT_LIMITS

# Accepted written forms of the typed fields.
AGE_FORM = r"^-?[0-9]+(\.0)?\z"
SALARY_FORM = r"^-?[0-9]{1,10}(\.[0-9]{1,2})?\z"
DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

LINE_KEY = ["extract_id", "line_no"]


def typed_age(raw: Column) -> Column:
    return F.when(raw.rlike(AGE_FORM), F.regexp_replace(raw, r"\.0$", "").try_cast("int"))


def typed_salary(raw: Column) -> Column:
    return F.when(raw.rlike(SALARY_FORM), raw.try_cast("decimal(12,2)"))


def typed_date(raw: Column) -> Column:
    """A real calendar date written YYYY-MM-DD, with an optional time of day dropped."""
    day = F.substring(raw, 1, 10)
    return F.when(
        raw.rlike(DATE_FORM) & (F.substring(raw, 1, 4) != "0000"),
        F.try_to_date(day, "yyyy-MM-dd"),
    )


def field_problem(name: str, raw: Column) -> Column:
    """'too long', 'bad type' or null for one raw field."""
    value = F.when(~null_like(raw), raw)
    if name in TEXT_LIMITS:
        return F.when(F.char_length(value) > TEXT_LIMITS[name], F.lit("too long"))
    if name == "age":
        typed = typed_age(value)
    elif name == "salary":
        typed = typed_salary(value)
    elif name in DATE_COLUMNS:
        typed = typed_date(value)
    else:
        return F.lit(None).cast("string")
    return F.when(value.isNotNull() & typed.isNull(), F.lit("bad type"))


PROBLEM_STRUCT = "struct<column_name:string,value:string,problem:string>"


def _with_field_problems(lines: DataFrame) -> DataFrame:
    """Adds one ``_p_<field>`` column per record field: its problem, or null."""
    return lines.select(
        "*", *[field_problem(c, F.col(c)).alias(f"_p_{c}") for c in EMPLOYEE_COLUMNS]
    )


def _any_problem() -> Column:
    out = F.lit(False)
    for c in EMPLOYEE_COLUMNS:
        out = out | F.col(f"_p_{c}").isNotNull()
    return out


def _problem_entries() -> Column:
    """Array of (column_name, value, problem) for every field (problem may be null)."""
    return F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"), F.col(c).alias("value"), F.col(f"_p_{c}").alias("problem")
            )
            for c in EMPLOYEE_COLUMNS
        ]
    )


def type_violations(lines: DataFrame) -> DataFrame:
    """One row per unfit field of every line (repeats kept): where, what and why.

    The checks run as plain columns; only lines with a problem, a small
    share, are expanded to one row per field.
    """
    checked = _with_field_problems(lines).where(_any_problem())
    return (
        checked.select("extract_id", "line_no", "received_at", F.explode(_problem_entries()).alias("p"))
        .where(F.col("p.problem").isNotNull())
        .select("extract_id", "line_no", "received_at", "p.column_name", "p.value", "p.problem")
    )


def first_deliveries(lines: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
    """One row per (extract_id, line_no): the one with the earliest received_at.

    A min over a struct led by received_at, so copies collapse in the partial
    aggregation before the shuffle. ``dealt_by`` names columns that follow from
    the line key; lines that are already partitioned by them are not shuffled again.
    """
    keys = [*dealt_by, *LINE_KEY]
    rest = [c for c in lines.columns if c not in keys and c != "received_at"]
    first = lines.groupBy(*keys).agg(F.min(F.struct("received_at", *rest)).alias("r"))
    return first.select(*keys, "r.*").select(*lines.columns)


def with_line_problems(lines: DataFrame) -> DataFrame:
    """Adds ``problems``: the unfit fields of each line (empty for a line that fits).

    The array is only built for lines with a problem.
    """
    problems = F.when(
        _any_problem(), F.filter(_problem_entries(), lambda e: e["problem"].isNotNull())
    ).otherwise(F.array().cast(f"array<{PROBLEM_STRUCT}>"))
    checked = _with_field_problems(lines)
    return checked.select(*lines.columns, problems.alias("problems"))


def typed_lines(checked: DataFrame) -> DataFrame:
    """Accepted lines with every field typed: null tokens become null, text is kept as written."""
    fields = []
    for c in EMPLOYEE_COLUMNS:
        value = without_null_tokens(F.col(c))
        if c == "age":
            value = typed_age(value)
        elif c == "salary":
            value = typed_salary(value)
        elif c in DATE_COLUMNS:
            value = typed_date(value)
        fields.append(value.alias(c))
    return checked.where(F.size("problems") == 0).select(
        "extract_id", "line_no", "extract_date", "received_at", *fields
    )


def lenient_records(lines: DataFrame) -> DataFrame:
    """All lines with every record field typed; a value that does not fit its type becomes null.

    Empty fields and null tokens become null, and texts stay as written, however
    long. ``bad_values`` names the column and raw text of every value that did not fit.
    """
    typed_forms = {"age": typed_age, "salary": typed_salary} | {c: typed_date for c in DATE_COLUMNS}
    raw = {c: F.when(F.col(c) != "", without_null_tokens(c)) for c in EMPLOYEE_COLUMNS}
    typed = {c: typed_forms[c](raw[c]) if c in typed_forms else raw[c] for c in EMPLOYEE_COLUMNS}
    bad = [
        F.when(raw[c].isNotNull() & typed[c].isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c in typed_forms
    ]
    others = [c for c in lines.columns if c not in EMPLOYEE_COLUMNS]
    return lines.select(
        *others, *[typed[c].alias(c) for c in EMPLOYEE_COLUMNS], F.array_compact(F.array(*bad)).alias("bad_values")
    )


def quarantined_lines(checked: DataFrame) -> DataFrame:
    """Rejected lines with the column, raw value and reason of each problem."""
    return checked.where(F.size("problems") > 0).select(
        "extract_id", "line_no", "file_name", "extract_date", "received_at",
        F.explode("problems").alias("p"),
    ).select(
        "extract_id", "line_no", "file_name", "extract_date", "received_at",
        "p.column_name", "p.value", "p.problem",
    )


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of the accepted lines, one per (extract_id, line_no)."""
    return typed_lines(with_line_problems(first_deliveries(lines)))


def extract_line_checks(typed: DataFrame) -> DataFrame:
    """The nine row-level checks and their partial score for each accepted line."""
    flags = row_flags()
    score = F.lit(0)
    for f in ROW_LEVEL_FLAGS:
        score = score + F.when(flags[f], WEIGHTS[f]).otherwise(0)
    return typed.select(
        "extract_id", "line_no", "employee_id",
        *[flags[f].alias(f) for f in ROW_LEVEL_FLAGS],
        score.cast("int").alias("partial_score"),
    )


def extract_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: rows, lines, deliveries, arrival times, lateness in days and rejected lines."""
    rejected = F.when(_any_problem(), F.col("line_no"))
    per_file = _with_field_problems(lines).groupBy("extract_id").agg(
        F.min("file_name").alias("file_name"),
        F.min("extract_date").alias("extract_date"),
        F.count("*").alias("rows"),
        F.count_distinct("line_no").alias("lines"),
        F.count_distinct("received_at").alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count_distinct(rejected).alias("rejected_lines"),
    )
    return per_file.select(
        "extract_id", "file_name", "extract_date", "rows", "lines", "deliveries",
        "first_received_at", "last_received_at",
        (F.datediff(F.to_date("first_received_at"), F.col("extract_date")) - 1).alias("days_late"),
        "rejected_lines",
    )


def out_of_order_files(lines: DataFrame) -> DataFrame:
    """Files that arrived after a file of a later business date had already arrived.

    With one row per file (first arrival), a file g counts for file f when
    g's date is later and g arrived earlier. A file that arrives on or after
    its own business date can only count for f if its date lies between f's
    date and the day f arrived, so f is paired with the files of exactly
    those dates: an equi-join on extract_date over f's lateness window, not
    a pairwise comparison of all files. Files that arrived before their own
    business date can count for files of any earlier date: those of the same
    arrival day are joined by that day, and those of earlier days are counted
    from two tables of days, whose size follows the calendar, not the files.
    """
    files = lines.groupBy("extract_id").agg(
        F.min("file_name").alias("file_name"),
        F.min("extract_date").alias("extract_date"),
        F.min("received_at").alias("first_received_at"),
    )
    arrival_day = F.to_date("first_received_at")
    window_dates = F.when(
        arrival_day > F.col("extract_date"),
        F.sequence(F.date_add("extract_date", 1), arrival_day),
    ).otherwise(F.array().cast("array<date>"))
    candidates = files.select(
        "extract_id", "first_received_at", F.explode(window_dates).alias("_date")
    )
    others = files.select(
        F.col("extract_id").alias("_other"),
        F.col("extract_date").alias("_other_date"),
        F.col("first_received_at").alias("_other_arrival"),
        (F.to_date("first_received_at") < F.col("extract_date")).alias("_early"),
    )
    regular = candidates.join(
        others.where(~F.col("_early")), F.col("_date") == F.col("_other_date")
    ).where(F.col("_other_arrival") < F.col("first_received_at"))
    early = others.where("_early").withColumn("_day", F.to_date("_other_arrival"))
    dated = files.withColumn("_day", arrival_day)
    newer = F.col("_other_date") > F.col("extract_date")
    same_day = dated.join(early, "_day").where(newer & (F.col("_other_arrival") < F.col("first_received_at")))
    days = dated.groupBy("extract_date", "_day").count().drop("count")
    early_days = early.groupBy("_other_date", F.col("_day").alias("_other_day")).agg(F.count("*").alias("_n"))
    before = days.join(early_days, newer & (F.col("_other_day") < F.col("_day"))).groupBy("extract_date", "_day").agg(F.sum("_n").alias("_n"))
    counts = (
        regular.select("extract_id", F.lit(1).alias("_n"))
        .unionByName(same_day.select("extract_id", F.lit(1).alias("_n")))
        .unionByName(dated.join(before, ["extract_date", "_day"]).select("extract_id", "_n"))
        .groupBy("extract_id").agg(F.sum("_n").alias("newer_files_before"))
    )
    return files.join(counts, "extract_id").select(
        "extract_id", "file_name", "extract_date", "first_received_at", "newer_files_before"
    )
