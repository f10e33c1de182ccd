"""State that is replaced as a whole and never lost: generations of Parquet tables side by side.

A new generation is written into a folder of its own, from any earlier one, and
counts from the moment its end mark stands. A job that dies while writing leaves
the last finished generation as it was, and readers never see half of a state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordaudit.session import shared_folder

END_MARK = "_FINISHED"


class Generations:
    """The generations under one folder, on whatever file system holds it."""

    def __init__(self, spark: SparkSession, folder: str):
        shared_folder(spark)
        self.spark, self.folder = spark, folder
        self.path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.files = self.path_class(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.written: list[int] = []

    def _path(self, number: int) -> str:
        return f"{self.folder}/generation-{number:012d}"

    @property
    def number(self) -> int:
        """The number of the last finished generation; 0 when there is none."""
        marks = self.files.globStatus(self.path_class(f"{self.folder}/generation-*/{END_MARK}"))
        return max((int(m.getPath().getParent().getName().split("-")[1]) for m in marks or []), default=0)

    def read(self, table: str) -> DataFrame:
        """A table of the last finished generation."""
        return self.spark.read.parquet(f"{self._path(self.number)}/{table}")

    def holds(self, table: str) -> bool:
        """Whether the last finished generation has a table of this name."""
        return self.files.exists(self.path_class(f"{self._path(self.number)}/{table}"))

    def write(self, **tables: DataFrame) -> None:
        """Write the next generation: all its tables, then its end mark.

        Tables may be computed from the last generation. Of the generations that
        this object wrote, only the last two are kept, so that running readers
        can finish; those written by others stay.
        """
        number = self.number + 1
        for name, table in tables.items():
            table.write.mode("overwrite").parquet(f"{self._path(number)}/{name}")
        self.files.create(self.path_class(f"{self._path(number)}/{END_MARK}"), True).close()
        self.written.append(number)
        while len(self.written) > 2:
            self.files.delete(self.path_class(self._path(self.written.pop(0))), True)
