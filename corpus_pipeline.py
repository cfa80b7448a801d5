"""Documents as training sequences: filtered, cleaned, deduplicated, decontaminated and packed.

``run`` applies ``STAGES`` in order. Each stage's result is written as a table, so a
later failure never repeats an earlier stage. All but the last stage return the
columns of their documents. Documents with a null id are kept by all filters that
decide by id. Among rows that repeat an id, the quality and near-duplicate stages judge
each text by itself, and one of equal documents stays; decontamination drops them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlake.llm.boilerplate import remove_boilerplate
from govlake.llm.contamination import SLOP, benchmark_matches
from govlake.llm.near_duplicates import near_duplicate_classes
from govlake.llm.packing import pack_documents
from govlake.llm.quality import classify_quality
from govlake.llm.tables import Workspace


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without those that a doc_id and text_hash of ``rejected`` name."""
    named = rejected.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    return docs.join(named, docs["doc_id"].eqNullSafe(named["_id"]) & (F.xxhash64(docs["text"]) == named["_hash"]), "left_anti")


def drop_unfit(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return _without(docs, classify_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).where(~F.col("kept")))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sites share; n_chars follows the text."""
    apart = {c: f"own {c}" for c in ("n_lines", "n_removed") if c in docs.columns}
    cleaned = remove_boilerplate(docs.withColumnsRenamed(apart))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*[F.col(apart.get(c, c)).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, and one row of each document."""
    classes = Workspace(spark, "near-duplicate-stage").keep(near_duplicate_classes(docs), "classes")
    kept = _without(docs, classes.where(~F.col("kept")))
    repeated = classes.where("kept").groupBy("doc_id", "text_hash").count().where("count > 1")
    # Only texts of rows that occur twice are shuffled to drop the second one.
    once = kept.join(repeated.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")),
                     kept["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(kept["text"]) == F.col("_hash")), "left_semi").dropDuplicates(["doc_id", "text"])
    return _without(kept, repeated).unionByName(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item, not even a slightly edited one."""
    found = benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), slop=SLOP)
    return docs.join(found.where(F.size("matches") > 0).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", drop_unfit),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed training sequences of the documents in ``sf_dir``."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
