"""Keep the employee master and its audit current from a stream of extract lines.

Extract files land in a source folder; the file source reads them oldest
first. Each micro-batch is merged into the line registry (see
``sources.line_registry``), which keeps per line its earliest delivery, however
late it comes. Then the employees in the batch get their current version among
all accepted lines (latest extract_date, line_no, extract_id), and the table of
current versions its next generation (see ``sources.generations``): their rows
are replaced, all others copied. The master is that table and, of everyone else,
the records as they were before any line; these are never copied. Both steps
give the same when they run again, so late files, redeliveries, lines loaded
twice and batches replayed after a crash end in the same master. Progress is kept in the query's checkpoint folder, so a
restarted query resumes with the next unprocessed file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordaudit.operators.extracts import LINE_KEY, extract_line_checks, typed_lines
from recordaudit.operators.kept_audit import first_state, judged, next_state
from recordaudit.operators.master import current_versions
from recordaudit.schema import EMPLOYEE_COLUMNS, EXTRACT_SCHEMA, FLAG_COLUMNS
from recordaudit.session import shared_folder
from recordaudit.sources.generations import Generations
from recordaudit.sources.line_registry import merge_lines, read_quarantine, read_registry, touched_employees, typed_lines_of

CONTINUOUS_RESULT_COLUMNS = ["employee_id", "risk_score", "risk_level", *FLAG_COLUMNS, "total_issues"]


def read_extract_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Extract lines as a stream with the all-text schema fixed up front."""
    reader = spark.readStream.schema(EXTRACT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _named(audit: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables of a kept audit under the names they are stored by."""
    return {"results" if name == "master" else name: table for name, table in audit.items()}


class MasterUpdater:
    """The foreachBatch step, and the master and results that it keeps under ``work_dir``.

    ``master_path`` holds the master as it was before any line; it stays as it is.
    With ``rescore`` the audit of the master is kept with it.
    """

    def __init__(self, spark: SparkSession, master_path: str, work_dir: str, rescore: bool):
        self.first_master = spark.read.parquet(master_path).select(*EMPLOYEE_COLUMNS)
        self.work_dir = work_dir
        self.store = Generations(spark, os.path.join(work_dir, "master"))
        if not self.store.number:
            audit = first_state(judged(self.first_master)) if rescore else {}
            self.store.write(versions=self.first_master.limit(0), **_named(audit))
        elif rescore and not self.audited:
            self.store.write(versions=self.store.read("versions"), **_named(first_state(judged(self.master()))))

    @property
    def audited(self) -> bool:
        return self.store.holds("results")

    def _stored(self, name: str, table: DataFrame) -> DataFrame:
        """A table of the current batch, written once; a batch that runs again replaces it."""
        path = os.path.join(self.work_dir, name, str(self.store.number))
        table.write.mode("overwrite").parquet(path)
        return table.sparkSession.read.schema(table.schema).parquet(path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        employees = touched_employees(batch, self.work_dir, os.path.join(self.work_dir, "touched", str(store.number)))
        merge_lines(batch, self.work_dir)
        current = current_versions(typed_lines_of(employees, self.work_dir))
        versions = self._stored("versions", current.select("employee_id", "v.*").select(*EMPLOYEE_COLUMNS))
        # An earlier delivery can reject an employee's only accepted line; their first rows then count again.
        earlier = store.read("versions")
        lost = earlier.select("employee_id").join(employees, "employee_id", "left_semi").join(versions, "employee_id", "left_anti")
        lost = self._stored("lost", lost)
        changed = versions.select("employee_id").union(lost)
        tables = {"versions": earlier.join(changed, "employee_id", "left_anti").select(*EMPLOYEE_COLUMNS).unionByName(versions)}
        if self.audited:
            fresh = versions.unionByName(self.first_master.join(lost, "employee_id", "left_semi").select(*EMPLOYEE_COLUMNS))
            state = {"email_counts": store.read("email_counts"), "salary_totals": store.read("salary_totals"), "master": store.read("results")}
            tables |= _named(next_state(state, changed, judged(fresh)))
        store.write(**tables)

    def master(self) -> DataFrame:
        """The master with all lines applied that have arrived."""
        versions = self.store.read("versions")
        first = self.first_master.join(versions.select("employee_id"), "employee_id", "left_anti")
        return versions.select(*EMPLOYEE_COLUMNS).unionByName(first.select(*EMPLOYEE_COLUMNS))

    def results(self) -> DataFrame:
        """The audit results of the master; needs ``rescore``."""
        return self.store.read("results").select(*CONTINUOUS_RESULT_COLUMNS)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return read_quarantine(spark, self.work_dir)


def start_master_stream(
    spark: SparkSession,
    source: str,
    master_path: str,
    work_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    rescore: bool = False,
    available_now: bool = True,
) -> tuple[StreamingQuery, MasterUpdater]:
    """Start applying extract lines from ``source`` to the master at ``master_path``."""
    shared_folder(spark)
    updater = MasterUpdater(spark, master_path, work_dir, rescore)
    writer = (
        read_extract_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(updater)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), updater


def _line_checks(registry_rows: DataFrame) -> DataFrame:
    return extract_line_checks(typed_lines(registry_rows))


def start_line_checks_stream(
    spark: SparkSession,
    source: str,
    work_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Row-level checks of every accepted line, kept current as extract files arrive.

    Each batch is merged into the line registry under ``work_dir`` (so a
    line is judged by its first delivery, whatever the arrival order), and
    the checks of the touched buckets are rewritten in ``work_dir/line_checks``.
    """
    shared_folder(spark)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_lines(batch, work_dir, derived={"line_checks": _line_checks})

    writer = (
        read_extract_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_line_checks(spark: SparkSession, work_dir: str) -> DataFrame:
    """The line checks written by ``start_line_checks_stream``, of all lines that are accepted by now.

    An earlier delivery that comes late may turn an accepted line into a rejected one.
    """
    lines = read_registry(spark, work_dir).drop("bucket")
    schema = _line_checks(lines).schema  # the table may still be empty
    stored = spark.read.schema(schema).parquet(os.path.join(work_dir, "line_checks")).select(*schema.names)
    return stored.join(lines.where(F.size("problems") == 0), LINE_KEY, "left_semi")
