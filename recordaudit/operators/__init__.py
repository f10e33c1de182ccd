"""DataFrame operators of the audit: checks, scoring, reports, analyses, constraints."""
