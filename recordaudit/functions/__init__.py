"""Column expressions shared by the audit operators: blanks, patterns, exact rounding."""
