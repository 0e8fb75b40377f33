"""Tables between the steps of one job, kept in the shared scratch folder.

A step table is written once as Parquet and read back, which cuts lineage:
a lost executor costs a reread, not a recomputation, and later steps see the
table's real size. Tables no longer needed are deleted by the object that
wrote them, so a long loop leaves its last state only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.session import delete_folder, scratch_path


class StepTables:
    """Writes step tables below one new folder and deletes those it wrote."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = scratch_path(spark, label)
        self._made: dict[int, tuple[DataFrame, str]] = {}
        self._count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it as a scan of the written table."""
        path = f"{self.root}/step-{self._count}"
        self._count += 1
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._made[id(table)] = (table, path)
        return table

    def keep_only(self, *tables: DataFrame) -> None:
        """Delete every table written so far but ``tables``."""
        wanted = {id(t) for t in tables}
        for key in [k for k in self._made if k not in wanted]:
            delete_folder(self.spark, self._made.pop(key)[1])
