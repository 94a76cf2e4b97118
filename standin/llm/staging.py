"""Intermediate tables in the cluster's shared folder.

Long jobs cut their lineage by writing a Parquet table under the folder that
``spark.checkpoint.dir`` names and reading it back. A lost executor then costs
a re-read, not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from standin.sources.storage import delete_path, fresh_dir


class Staging:
    """Tables of one run, each in a folder of its own. Only tables made here can be dropped here."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = fresh_dir(spark, name)
        self._made: dict[str, str] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a table and return it as read back."""
        path = f"{self.root}/{name}"
        schema = df.schema
        df.write.parquet(path)
        self._made[name] = path
        return self.spark.read.schema(schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that no later step reads."""
        for name in names:
            delete_path(self.spark, self._made.pop(name))

    def drop_all(self, beginning: str) -> None:
        """Delete all tables whose names begin so."""
        self.drop(*[name for name in self._made if name.startswith(beginning)])
