"""Intermediate tables for multi-step operators."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tallyloom.storage import Workspace

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchSpace(Workspace):
    """A workspace that materializes intermediate results on shared storage so they survive executor loss."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, label)
        self._step_numbers = count()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back. Its shuffle files are no longer needed, so Spark deletes them immediately."""
        conf = self.spark.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return self.materialize(df, f"{next(self._step_numbers)}_{name}")
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
