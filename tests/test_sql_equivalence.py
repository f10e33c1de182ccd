"""Each job against its SQL restatement, run by DuckDB on the same tables."""

import os

import pytest

from recordaudit.operators import (
    analyses_sql,
    constraints_sql,
    extracts_sql,
    hierarchy_sql,
    history_sql,
    identity_sql,
    profile_sql,
    quality_sql,
    reports_sql,
    scoring_sql,
)
from recordaudit.plans import backfill, exports, exports_sql, file_audit, ingest, jobs, upkeep, upkeep_sql
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = {
    "audited_records": (jobs.audited_records, scoring_sql.AUDITED_RECORDS_SQL, False),
    "rule_table_scoring": (jobs.rule_table_scoring, scoring_sql.RULE_TABLE_SCORING_SQL, False),
    "audit_summary": (jobs.audit_summary, reports_sql.AUDIT_SUMMARY_SQL, False),
    "department_summary": (jobs.department_summary, reports_sql.DEPARTMENT_SUMMARY_SQL, False),
    "issue_counts": (jobs.issue_counts, reports_sql.ISSUE_COUNTS_SQL, True),
    "issue_breakdown": (jobs.issue_breakdown, reports_sql.ISSUE_BREAKDOWN_SQL, True),
    "department_dashboard": (jobs.department_dashboard, reports_sql.DEPARTMENT_DASHBOARD_SQL, False),
    "kpi_cards": (jobs.kpi_cards, reports_sql.KPI_CARDS_SQL, False),
    "audit_log": (jobs.audit_log, reports_sql.AUDIT_LOG_SQL, False),
    "high_risk_records": (jobs.high_risk_records, reports_sql.HIGH_RISK_RECORDS_SQL, False),
    "clean_records": (jobs.clean_records, reports_sql.CLEAN_RECORDS_SQL, False),
    "headcount_share": (jobs.headcount_share, analyses_sql.HEADCOUNT_SHARE_SQL, False),
    "missing_field_summary": (jobs.missing_field_summary, analyses_sql.MISSING_FIELD_SUMMARY_SQL, False),
    "invalid_email_records": (jobs.invalid_email_records, analyses_sql.INVALID_EMAIL_RECORDS_SQL, False),
    "nonpositive_salaries": (jobs.nonpositive_salaries, analyses_sql.NONPOSITIVE_SALARIES_SQL, False),
    "underage_compliance": (jobs.underage_compliance, analyses_sql.UNDERAGE_COMPLIANCE_SQL, False),
    "salary_zscores": (jobs.salary_zscores, analyses_sql.SALARY_ZSCORES_SQL, False),
    "duplicate_email_groups": (jobs.duplicate_email_groups, analyses_sql.DUPLICATE_EMAIL_GROUPS_SQL, False),
    "risk_distribution": (jobs.risk_distribution, analyses_sql.RISK_DISTRIBUTION_SQL, True),
    "department_risk": (jobs.department_risk, analyses_sql.DEPARTMENT_RISK_SQL, False),
    "top_risk_records": (jobs.top_risk_records, analyses_sql.TOP_RISK_RECORDS_SQL, True),
    "hiring_trend": (jobs.hiring_trend, analyses_sql.HIRING_TREND_SQL, True),
    "expired_contracts": (jobs.expired_contracts, analyses_sql.EXPIRED_CONTRACTS_SQL, False),
    "headcount": (jobs.headcount, analyses_sql.HEADCOUNT_SQL, False),
    "missing_email_records": (jobs.missing_email_records, analyses_sql.MISSING_EMAIL_RECORDS_SQL, False),
    "null_or_negative_salaries": (jobs.null_or_negative_salaries, analyses_sql.NULL_OR_NEGATIVE_SALARIES_SQL, False),
    "underage_records": (jobs.underage_records, analyses_sql.UNDERAGE_RECORDS_SQL, False),
    "department_high_risk": (jobs.department_high_risk, analyses_sql.DEPARTMENT_HIGH_RISK_SQL, False),
    "duplicate_email_counts": (jobs.duplicate_email_counts, analyses_sql.DUPLICATE_EMAIL_COUNTS_SQL, False),
    "missing_pan_records": (jobs.missing_pan_records, analyses_sql.MISSING_PAN_RECORDS_SQL, False),
    "salary_above_multiple": (jobs.salary_above_multiple, analyses_sql.SALARY_ABOVE_MULTIPLE_SQL, False),
    "primary_key_violations": (jobs.primary_key_violations, constraints_sql.PRIMARY_KEY_VIOLATIONS_SQL, False),
    "not_null_violations": (jobs.not_null_violations, constraints_sql.NOT_NULL_VIOLATIONS_SQL, False),
    "manager_reference_violations": (jobs.manager_reference_violations, constraints_sql.MANAGER_REFERENCE_VIOLATIONS_SQL, False),
    "foreign_key_violations": (jobs.foreign_key_violations, history_sql.FOREIGN_KEY_VIOLATIONS_SQL, False),
    "audit_trend": (jobs.audit_trend, history_sql.AUDIT_TREND_SQL, False),
    "risk_level_changes": (jobs.risk_level_changes, history_sql.RISK_LEVEL_CHANGES_SQL, False),
    "latest_audit_status": (jobs.latest_audit_status, history_sql.LATEST_AUDIT_STATUS_SQL, False),
    "new_high_risk": (jobs.new_high_risk, history_sql.NEW_HIGH_RISK_SQL, False),
    "persistent_high_risk": (jobs.persistent_high_risk, history_sql.PERSISTENT_HIGH_RISK_SQL, False),
    "risk_transition_matrix": (jobs.risk_transition_matrix, history_sql.RISK_TRANSITION_MATRIX_SQL, False),
    "stored_result_consistency": (jobs.stored_result_consistency, history_sql.STORED_RESULT_CONSISTENCY_SQL, False),
    "history_repeated_rows": (jobs.history_repeated_rows, history_sql.HISTORY_REPEATED_ROWS_SQL, False),
    "shared_identifier_groups": (jobs.shared_identifier_groups, identity_sql.SHARED_IDENTIFIER_GROUPS_SQL, False),
    "case_insensitive_duplicate_emails": (jobs.case_insensitive_duplicate_emails, identity_sql.CASE_INSENSITIVE_DUPLICATE_EMAILS_SQL, False),
    "column_profile": (jobs.column_profile, profile_sql.COLUMN_PROFILE_SQL, False),
    "manager_risk_exposure": (jobs.manager_risk_exposure, hierarchy_sql.MANAGER_RISK_EXPOSURE_SQL, False),
    "reporting_chain_depth": (jobs.reporting_chain_depth, hierarchy_sql.REPORTING_CHAIN_DEPTH_SQL, False),
    "type_violations": (jobs.type_violations, extracts_sql.TYPE_VIOLATIONS_SQL, False),
    "extract_file_summary": (jobs.extract_file_summary, extracts_sql.EXTRACT_FILE_SUMMARY_SQL, False),
    "out_of_order_files": (jobs.out_of_order_files, extracts_sql.OUT_OF_ORDER_FILES_SQL, False),
    "age_birth_date_mismatch": (jobs.age_birth_date_mismatch, quality_sql.AGE_BIRTH_DATE_MISMATCH_SQL, False),
    "future_join_dates": (jobs.future_join_dates, quality_sql.FUTURE_JOIN_DATES_SQL, False),
    "category_spelling_variants": (jobs.category_spelling_variants, quality_sql.CATEGORY_SPELLING_VARIANTS_SQL, False),
    "identifier_format_violations": (jobs.identifier_format_violations, quality_sql.IDENTIFIER_FORMAT_VIOLATIONS_SQL, False),
    "stale_master_employees": (jobs.stale_master_employees, extracts_sql.STALE_MASTER_EMPLOYEES_SQL, False),
    "issue_episodes": (jobs.issue_episodes, history_sql.ISSUE_EPISODES_SQL, False),
    "csv_export": (exports.csv_export, exports_sql.CSV_EXPORT_SQL, False),
    "extract_ingest": (ingest.extract_ingest, extracts_sql.EXTRACT_INGEST_SQL, False),
    "employee_version_history": (ingest.employee_version_history, extracts_sql.EMPLOYEE_VERSION_HISTORY_SQL, False),
    "identity_clusters": (upkeep.identity_clusters, upkeep_sql.IDENTITY_CLUSTERS_SQL, False),
    "record_repair": (upkeep.record_repair, upkeep_sql.RECORD_REPAIR_SQL, False),
    "merge_preview": (upkeep.merge_preview, upkeep_sql.MERGE_PREVIEW_SQL, False),
    "missing_value_recovery": (upkeep.missing_value_recovery, upkeep_sql.MISSING_VALUE_RECOVERY_SQL, False),
    "new_hire_matching": (upkeep.new_hire_matching, upkeep_sql.NEW_HIRE_MATCHING_SQL, False),
    "extract_file_gate": (upkeep.extract_file_gate, upkeep_sql.EXTRACT_FILE_GATE_SQL, False),
    "constrained_load": (upkeep.constrained_load, upkeep_sql.CONSTRAINED_LOAD_SQL, False),
    "leaver_purge": (upkeep.leaver_purge, upkeep_sql.LEAVER_PURGE_SQL, False),
    "csv_file_audit": (file_audit.csv_file_audit, extracts_sql.CSV_FILE_AUDIT_SQL, False),
    "workbook_sheets": (jobs.workbook_sheets, reports_sql.WORKBOOK_SHEETS_SQL, False),
    "audit_backfill": (backfill.audit_backfill, extracts_sql.AUDIT_BACKFILL_SQL, False),
    "employee_master_upsert": (ingest.employee_master_upsert, extracts_sql.EMPLOYEE_MASTER_UPSERT_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    job, sql, ordered = CASES[name]
    tables = os.path.join(data_root, folder)
    got = rows_of_spark(job(spark, tables))
    expected = rows_of_duck(duck(tables), sql)
    assert_same_rows(got, expected, ordered=ordered)
