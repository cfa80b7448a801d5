"""Reading and writing lake tables: partitioned Parquet and JSON, and path checks.

Silver tables are partitioned by tenant and day. A run replaces exactly the
partitions it was asked to produce: partitions with rows through Spark's
dynamic partition overwrite, and requested partitions that came out empty by
overwriting that one partition folder with an empty file, so stale rows of an
earlier run never survive a rerun that found nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Characters Spark escapes (as %XX) in partition folder names.
_PARTITION_ESCAPES = set('"#%\'*/:=?\\{[]^') | {chr(c) for c in range(0x20)} | {"\x7f"}


def escape_partition_value(value: object) -> str:
    """A partition value as it appears in a folder name."""
    if value is None or value == "":
        return "__HIVE_DEFAULT_PARTITION__"
    text = value.isoformat() if isinstance(value, (dt.date, dt.datetime)) else str(value)
    return "".join(f"%{ord(ch):02X}" if ch in _PARTITION_ESCAPES else ch for ch in text)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def file_names(spark: SparkSession, folder: str) -> set[str]:
    """Names of what lies in ``folder``; none when it does not exist."""
    if not path_exists(spark, folder):
        return set()
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {status.getPath().getName() for status in fs.listStatus(hpath)}


def read_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a Parquet table, merging the schemas of its files unless one is declared."""
    reader = spark.read.schema(schema) if schema is not None else spark.read.option("mergeSchema", "true")
    return reader.parquet(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str, documents: bool = False) -> DataFrame:
    """Read JSON with a declared schema: one record for each line, or with ``documents`` whole files.

    A whole file holds one object, or one array whose elements are the records.
    """
    return spark.read.schema(schema).option("multiLine", str(documents).lower()).option("mode", "FAILFAST").json(path)


def write_json(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> None:
    """Replace a JSON Lines table (partitions touched by ``df`` only, when partitioned)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.json(path)


def write_text_files(lines: DataFrame, path: str, partition_cols: list[str], order: list[str], rows_per_file: int = 0) -> None:
    """Write ``value`` as UTF-8 text, one file for each partition, with its rows in ``order``.

    Partitions written before are replaced. ``rows_per_file`` cuts partitions into several files.
    """
    (lines.repartition(*partition_cols).sortWithinPartitions(*partition_cols, *order)
     .select(*partition_cols, "value").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", rows_per_file).partitionBy(*partition_cols).text(path))


def read_json_records(spark: SparkSession, path: str, partition_schema: str, whole_files: bool = False) -> DataFrame:
    """JSON of any shape as the variant ``record``, from each line or each whole file; text that is no JSON raises an error."""
    text = spark.read.schema(f"value string, {partition_schema}").text(path, wholetext=whole_files)
    return text.where(F.trim("value") != "").withColumn("record", F.parse_json("value")).drop("value")


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str],
                       requested: DataFrame) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing every requested partition.

    ``requested`` lists the partitions (values of ``partition_cols``) this run
    is responsible for; those that end up without rows but hold files from an
    earlier run are overwritten with an empty file. Which ones these are shows in
    their files: a partition that was written has none of its earlier files left. So
    ``df`` is computed once. The list of requested partitions is small (tenants x
    days) and is the only thing brought to the driver.
    """
    spark = df.sparkSession
    before = {}
    if path_exists(spark, path):
        for row in requested.select(*partition_cols).distinct().collect():
            folder = "/".join([path, *[f"{c}={escape_partition_value(row[c])}" for c in partition_cols]])
            before[folder] = file_names(spark, folder)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))
    stale = [folder for folder, names in before.items() if names and names & file_names(spark, folder)]
    if not stale:
        return
    data_schema = StructType([f for f in df.schema.fields if f.name not in partition_cols])
    blank = spark.createDataFrame([], data_schema)
    for folder_path in stale:
        blank.coalesce(1).write.mode("overwrite").parquet(folder_path)


def read_partitions(spark: SparkSession, path: str, schema: StructType, requested: DataFrame,
                    partition_cols: list[str]) -> DataFrame:
    """Rows of the requested partitions of a table written by ``replace_partitions``.

    The small list of partitions goes to all tasks, so that the table's rows stay where they
    are read. Shuffled, those of one large tenant would meet in a few tasks.
    """
    wanted = F.broadcast(requested.select(*partition_cols).distinct())
    return read_parquet(spark, path, schema).join(wanted, partition_cols, "left_semi")


def partition_counts(spark: SparkSession, path: str, schema: StructType,
                     requested: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Rows per requested partition as stored, 0 for empty ones."""
    stored = (read_partitions(spark, path, schema, requested, partition_cols)
              .groupBy(*partition_cols).agg(F.count(F.lit(1)).alias("rows_written")))
    return (requested.select(*partition_cols).distinct()
            .join(stored, partition_cols, "left")
            .select(*partition_cols, F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written")))


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """All files below ``root`` (path, size, modification time) without reading their content."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
            .select("path", "length", "modificationTime"))


def landed_names(spark: SparkSession, root: str) -> DataFrame:
    """The distinct ``name`` of every file below ``root``, subfolders included."""
    return file_inventory(spark, root).select(F.substring_index("path", "/", -1).alias("name")).distinct()
