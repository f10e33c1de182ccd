"""Jobs over the employee tables, one per audit question.

Each job takes ``(spark, tables_dir)``, reads the Parquet tables named in its
docstring and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordaudit.operators import (
    analyses,
    constraints,
    extracts,
    hierarchy,
    history,
    identity,
    master,
    profile,
    quality,
    reports,
)
from recordaudit.operators.scoring import audit, score_with_rule_table
from recordaudit.operators.rules import employee_flags
from recordaudit.sources.tables import audit_history, audit_rules, staff_extract_lines, staff_records


def _audited(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit(staff_records(spark, tables_dir))


def audited_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """staff_records with the eleven flags, risk score, level and issue count."""
    return _audited(spark, tables_dir)


def rule_table_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """staff_records scored with the weights of audit_rules."""
    flagged = employee_flags(staff_records(spark, tables_dir))
    return score_with_rule_table(flagged, audit_rules(spark, tables_dir))


def audit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline counts: records, rows per risk level and the total of raised checks."""
    return reports.audit_summary(_audited(spark, tables_dir))


def department_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department: ids, HIGH rows, mean score and mean salary (negatives kept), halves to even."""
    return reports.department_summary(_audited(spark, tables_dir))


def issue_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows raising each of the eleven checks, zeros kept, largest first."""
    return reports.issue_counts(_audited(spark, tables_dir))


def issue_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered issue list with readable labels and each count as a share of records."""
    return reports.issue_breakdown(_audited(spark, tables_dir))


def department_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department panel: counts, score to one decimal, mean salary as whole rupees."""
    return reports.department_dashboard(_audited(spark, tables_dir))


def kpi_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five labelled headline figures of the dashboard."""
    return reports.kpi_cards(_audited(spark, tables_dir))


def audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with key fields, score, level, issue count and all eleven flags."""
    return reports.audit_log(_audited(spark, tables_dir))


def high_risk_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HIGH records, highest score first, with the three most serious flags."""
    return reports.high_risk_records(_audited(spark, tables_dir))


def clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that raise no check, twelve columns, values as delivered."""
    return reports.clean_records(_audited(spark, tables_dir))


def workbook_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit log, high-risk list and clean data as the report workbook displays them."""
    return reports.workbook_sheets(_audited(spark, tables_dir))


def headcount_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share per raw department, blanks labelled missing, largest first."""
    return analyses.headcount_share(staff_records(spark, tables_dir))


def missing_field_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row counting records missing each of six critical fields."""
    return analyses.missing_field_summary(staff_records(spark, tables_dir))


def invalid_email_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present e-mails failing the ASCII address pattern."""
    return analyses.invalid_email_records(staff_records(spark, tables_dir))


def nonpositive_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative and zero salaries, labelled, lowest first."""
    return analyses.nonpositive_salaries(staff_records(spark, tables_dir))


def underage_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a stored age under 18, labelled as a legal risk, youngest first."""
    return analyses.underage_compliance(staff_records(spark, tables_dir))


def salary_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive salaries more than two population deviations from their mean."""
    return analyses.salary_zscores(staff_records(spark, tables_dir))


def duplicate_email_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mails held by several records with the full sorted list of their ids."""
    return analyses.duplicate_email_groups(staff_records(spark, tables_dir))


def risk_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, share, mean and highest score per risk level, HIGH first."""
    return analyses.risk_distribution(_audited(spark, tables_dir))


def department_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department: rows, HIGH and MEDIUM rows, mean score, mean positive salary; riskiest first."""
    return analyses.department_risk(_audited(spark, tables_dir))


def top_risk_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-scoring HIGH records with a short text of their serious issues."""
    return analyses.top_risk_records(_audited(spark, tables_dir))


def hiring_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hires and mean salary per month of joining."""
    return analyses.hiring_trend(staff_records(spark, tables_dir))


def expired_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inactive records whose contract ended before today, longest overdue first."""
    return analyses.expired_contracts(staff_records(spark, tables_dir))


def headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw department value, null and '' as groups of their own."""
    return analyses.headcount(staff_records(spark, tables_dir))


def missing_email_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with no e-mail (null or '')."""
    return analyses.missing_email_records(staff_records(spark, tables_dir))


def null_or_negative_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose salary is missing or below zero."""
    return analyses.null_or_negative_salaries(staff_records(spark, tables_dir))


def underage_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a stored age under 18."""
    return analyses.underage_records(staff_records(spark, tables_dir))


def department_high_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw department value, blanks kept: rows, HIGH rows, mean score."""
    return analyses.department_high_risk(_audited(spark, tables_dir))


def duplicate_email_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per present e-mail held more than once."""
    return analyses.duplicate_email_counts(staff_records(spark, tables_dir))


def missing_pan_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with no tax id."""
    return analyses.missing_pan_records(staff_records(spark, tables_dir))


def salary_above_multiple(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salaries above twice the mean positive salary."""
    return analyses.salary_above_multiple(staff_records(spark, tables_dir))


def primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee ids that are null or held by several records."""
    return constraints.primary_key_violations(staff_records(spark, tables_dir))


def not_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records without the required full name."""
    return constraints.not_null_violations(staff_records(spark, tables_dir))


def manager_reference_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose manager id names no employee."""
    return constraints.manager_reference_violations(staff_records(spark, tables_dir))


def foreign_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored audit results whose employee id matches no record."""
    return history.foreign_key_violations(
        audit_history(spark, tables_dir), staff_records(spark, tables_dir)
    )


def audit_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored audit run: employees, rows per level and mean score."""
    return history.audit_trend(audit_history(spark, tables_dir))


def risk_level_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change of an employee's level between consecutive stored audits."""
    return history.risk_level_changes(audit_history(spark, tables_dir))


def latest_audit_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's most recent stored result."""
    return history.latest_audit_status(audit_history(spark, tables_dir))


def new_high_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees HIGH now whose latest stored result was not HIGH or is missing."""
    return history.new_high_risk(_audited(spark, tables_dir), audit_history(spark, tables_dir))


def persistent_high_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees HIGH in each of the three latest audit runs."""
    return history.persistent_high_risk(audit_history(spark, tables_dir))


def risk_transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees per (from level, to level) between the two latest runs."""
    return history.risk_transition_matrix(audit_history(spark, tables_dir))


def stored_result_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored results whose score, level or issue count contradict their flags."""
    return history.stored_result_consistency(audit_history(spark, tables_dir))


def history_repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit results stored more than once for one employee and time."""
    return history.history_repeated_rows(audit_history(spark, tables_dir))


def shared_identifier_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax ids and phone numbers held by several distinct employees."""
    return identity.shared_identifier_groups(staff_records(spark, tables_dir))


def case_insensitive_duplicate_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mails shared once case and accents are ignored."""
    return identity.case_insensitive_duplicate_emails(staff_records(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: filled, empty, exact distinct values and longest text."""
    return profile.column_profile(staff_records(spark, tables_dir))


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: filled and empty values with estimated distinct counts."""
    return profile.approx_column_profile(staff_records(spark, tables_dir))


def approx_distinct_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw department value: rows and an estimate of distinct e-mails."""
    return profile.approx_distinct_emails(staff_records(spark, tables_dir))


def approx_salary_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department: salary count and approximate percentiles."""
    return profile.approx_salary_quantiles(staff_records(spark, tables_dir))


def sampled_risk_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of records per risk level estimated from a Bernoulli sample."""
    records = profile.with_row_key(staff_records(spark, tables_dir))
    return profile.sampled_risk_shares(audit(records))


def frequent_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mails held by more than a thousandth of the records."""
    return profile.frequent_emails(staff_records(spark, tables_dir))


def manager_risk_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per manager: direct reports and how many of them are HIGH or MEDIUM."""
    return hierarchy.manager_risk_exposure(_audited(spark, tables_dir))


def reporting_chain_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Management levels above every employee; ids caught in cycles are marked."""
    return hierarchy.reporting_chain_depth(staff_records(spark, tables_dir))


def type_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw extract fields that do not fit the employee table's types or lengths."""
    return extracts.type_violations(staff_extract_lines(spark, tables_dir))


def extract_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract file: lines, deliveries, arrival, lateness and rejected lines."""
    return extracts.extract_file_summary(staff_extract_lines(spark, tables_dir))


def out_of_order_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract files that arrived after a file of a later business date."""
    return extracts.out_of_order_files(staff_extract_lines(spark, tables_dir))


def age_birth_date_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose stored age disagrees with their birth date as of today."""
    return quality.age_birth_date_mismatch(staff_records(spark, tables_dir))


def future_join_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that joined after today."""
    return quality.future_join_dates(staff_records(spark, tables_dir))


def category_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department, gender and status values that differ only by case or surrounding spaces."""
    return quality.category_spelling_variants(staff_records(spark, tables_dir))


def identifier_format_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax ids and phone numbers not written in their expected form."""
    return quality.identifier_format_violations(staff_records(spark, tables_dir))


def stale_master_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """staff_records rows whose latest accepted extract line is over 180 days old."""
    typed = extracts.accepted_lines(staff_extract_lines(spark, tables_dir))
    return master.stale_employees(staff_records(spark, tables_dir), typed)


def issue_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee and check in audit_history: when an issue was opened, last seen and resolved."""
    return history.issue_episodes(audit_history(spark, tables_dir))
