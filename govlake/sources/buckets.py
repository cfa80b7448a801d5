"""Tables kept in buckets of their key, so that new rows find old ones without moving these.

The files of such a table are plain Parquet, which any reader can take as they are. A
session that opens the table by its path also knows which bucket each file belongs to: a
join on the whole key then shuffles the other side only.

The number of buckets is fixed when a table is made and kept in its folder. A table has one
writer at a time. A writer that stops halfway may have added some of its rows; what it meant to
replace is completed when the table is next opened.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from govlake.sources.lake import file_names, path_exists, read_parquet

BUCKETS = 16
_MARK = "_buckets="
_REPLACING, _DONE = "_replacing", "_done"


def _columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class BucketedTable:
    """The table in folder ``path``, made when missing.

    ``schema`` is that of new tables; ``keys`` are the columns that identify a row. With
    ``partition_cols``, the folder has a subfolder for each of their values.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str],
                 partition_cols: tuple[str, ...] = (), buckets: int = BUCKETS):
        self.spark, self.path, self.partition_cols = spark, path, partition_cols
        self.name = f"bucketed_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
        marks = [n for n in file_names(spark, path) if n.startswith(_MARK)]
        if marks:
            buckets = int(marks[0].removeprefix(_MARK))
            if not partition_cols:
                schema = read_parquet(spark, path).schema
        elif path_exists(spark, path):
            raise ValueError(f"{path} holds something else than a bucketed table")
        if not spark.catalog.tableExists(self.name):
            layout = f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
            by = ", ".join(f"`{k}`" for k in keys)
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"CREATE TABLE {self.name} ({_columns(schema)}) USING parquet "
                      f"OPTIONS (partitionOverwriteMode 'dynamic') {layout} CLUSTERED BY ({by}) SORTED BY ({by}) INTO {buckets} BUCKETS LOCATION '{location}'")
        self.keys, self.buckets = keys, buckets
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._fs_path, self._fs = hadoop.Path, hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not marks:
            self._make(schema)
        self.refresh()
        for name in file_names(spark, f"{path}/{_REPLACING}"):
            found = file_names(spark, f"{path}/{_REPLACING}/{name}")
            if "_SUCCESS" in found and _DONE not in found:
                self._put_in_place(name)

    def _make(self, schema: StructType) -> None:
        """Note the number of buckets, and leave an empty file from which readers learn the columns."""
        spark, fs, fs_path = self.spark, self._fs, self._fs_path
        if not self.partition_cols:
            made = f"{self.path}/_columns"
            spark.createDataFrame([], schema).coalesce(1).write.parquet(made)
            file = next(n for n in file_names(spark, made) if n.startswith("part-"))
            # The digits at the end are the bucket that the file counts as.
            fs.rename(fs_path(f"{made}/{file}"), fs_path(f"{self.path}/columns_00000.snappy.parquet"))
        fs.mkdirs(fs_path(f"{self.path}/{_MARK}{self.buckets}"))

    def refresh(self) -> None:
        """See what other sessions have written."""
        if self.partition_cols:
            self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
        self.spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def by_bucket(self, rows: DataFrame) -> DataFrame:
        """``rows`` with those of each bucket in one task, where later steps and checkpoints leave them."""
        return rows.repartition(self.buckets, *self.keys)

    def _insert(self, rows: DataFrame, mode: str, placed: bool = False) -> None:
        known = {f.name.lower() for f in self.read().schema.fields}
        new = StructType([f for f in rows.schema.fields if f.name.lower() not in known])
        if new.fields:
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({_columns(new)})")
        given = {c.lower() for c in rows.columns}
        rows = rows.selectExpr(*[f"`{f.name}`" if f.name.lower() in given else f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                                 for f in self.read().schema.fields])
        # One task for each bucket writes one file for it and each partition.
        (rows if placed else self.by_bucket(rows)).write.mode(mode).insertInto(self.name)

    def append(self, rows: DataFrame, placed: bool = False) -> None:
        """Add ``rows``; columns that either side lacks become null.

        ``placed`` rows come from ``by_bucket`` and are written where they are.
        """
        self._insert(rows, "append", placed)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Put ``rows`` in the place of all rows of their partitions; ``rows`` may come from this table."""
        name = uuid.uuid4().hex
        rows.write.parquet(f"{self.path}/{_REPLACING}/{name}")
        self._put_in_place(name)

    def _put_in_place(self, name: str) -> None:
        folder = f"{self.path}/{_REPLACING}/{name}"
        self._insert(self.spark.read.parquet(folder), "overwrite")
        self._fs.mkdirs(self._fs_path(f"{folder}/{_DONE}"))
