"""Record audit on Spark: check, score and report on tabular records at scale.

The first rule set audits employee records: missing, malformed, duplicate and
outlying values become boolean flags, the flags become a weighted risk score and
level per record, and the scored table feeds summaries, exception lists,
constraint reports, history analyses and a clean subset. Every step is a
DataFrame plan built from native Spark expressions.
"""

__version__ = "0.1.0"
