"""Intermediate tables and grouped Arrow streams shared by the text jobs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from govlake.session import run_folder


class Workspace:
    """A new folder in shared storage that holds one run's intermediate tables.

    Writing a table cuts its lineage: a lost executor costs the tasks of the
    current step, never the steps before it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self.written = 0

    def keep(self, rows: DataFrame, name: str = "part") -> DataFrame:
        """Write ``rows`` and return the written table."""
        self.written += 1
        path = f"{self.folder}/{self.written}-{name}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut a stream sorted by ``keys`` into one table for each key."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_pylist() for k in keys]
        start = 0
        for i, key in enumerate(zip(*columns)):
            if key != current:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, current = [], i, key
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
