"""Hold back extract files with many more faulty lines than their source usually delivers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordaudit.operators.extracts import first_deliveries, lenient_records
from recordaudit.operators.rules import OUTLIER_DEVIATIONS, ROW_LEVEL_FLAGS, row_flags


def file_fault_shares(lines: DataFrame, deviations: int = OUTLIER_DEVIATIONS) -> DataFrame:
    """Per extract file and row-level check: faulty lines against the share in the source's earlier files.

    A file's source is its name up to the last underscore. A count is unusual if it
    lies more than ``deviations`` binomial deviations above the expected one, and a
    file with an unusual count is held. The comparison is made in whole numbers, so
    it is exact. ``bad_fields`` is a check of its own: lines with a value that does not fit its type.
    """
    files = lines.groupBy("extract_id").agg(F.min("file_name").alias("file_name"), F.min("extract_date").alias("extract_date"))
    flags = row_flags() | {"bad_fields": F.size("bad_values") > 0}
    rules = [*ROW_LEVEL_FLAGS, "bad_fields"]
    counts = lenient_records(first_deliveries(lines)).groupBy("extract_id").agg(
        F.count("*").alias("lines"), *[F.count_if(flags[r]).alias(r) for r in rules]
    )
    stacked = F.inline(F.array(*[F.struct(F.lit(r).alias("rule_name"), F.col(r).alias("faulty_lines")) for r in rules]))
    source = F.regexp_replace("file_name", r"(?s)_[^_]*\z", "")
    rows = counts.select("extract_id", "lines", stacked).join(files, "extract_id").withColumn("source", source)
    day = F.unix_date("extract_date")
    earlier = Window.partitionBy("source", "rule_name").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    known = {"_all": F.sum("lines").over(earlier), "_bad": F.sum("faulty_lines").over(earlier)}
    whole = {c: F.col(c).cast("decimal(19,0)") for c in ("lines", "faulty_lines", "_all", "_bad")}
    above = (whole["faulty_lines"] * whole["_all"] - whole["lines"] * whole["_bad"]).cast("decimal(19,0)")
    spread = (whole["_bad"] * (whole["_all"] - whole["_bad"])).cast("decimal(28,0)") * F.col("lines").cast("decimal(10,0)")
    unusual = F.coalesce((above > 0) & (above * above > spread * (deviations * deviations)), F.lit(False))
    judged = rows.withColumns(known).withColumn("unusual", unusual)
    return judged.select(
        "extract_id", "rule_name", "lines", "faulty_lines", (F.col("_bad") / F.col("_all")).alias("expected_share"), "unusual",
        F.bool_or("unusual").over(Window.partitionBy("extract_id")).alias("held"),
    )
