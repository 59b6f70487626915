"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortkit.session import work_dir


class WorkTables:
    """Writes intermediate results under a fresh folder of the shared work
    folder, so that later steps neither recompute them nor lose them with an
    executor."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = work_dir(spark, purpose, uuid.uuid4().hex)
        self.count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count:03d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
