"""Jobs over a folder of text tables, one function for each question.

Each takes a session and the folder that holds the Parquet tables ``documents``,
``benchmark``, ``labels`` and ``pages``, and returns one row for each document,
page or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlake.llm.alignment import align_texts, rate_links
from govlake.llm.boilerplate import remove_boilerplate
from govlake.llm.contamination import SLOP, benchmark_matches, covered_words
from govlake.llm.language_model import score_documents
from govlake.llm.near_duplicates import near_duplicate_classes
from govlake.llm.packing import pack_documents
from govlake.llm.personal_data import BASE_KINDS, find_personal_data
from govlake.llm.quality import classify_quality
from govlake.llm.secrets import KINDS, find_secrets
from govlake.llm.sharding import shuffle_into_shards
from govlake.llm.target_ngrams import judge_by_target
from govlake.llm.urls import judge_urls


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of each document, and whether it is the one that stays."""
    return near_duplicate_classes(_table(spark, data_dir, "documents"))


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without the lines that many sites share."""
    return remove_boilerplate(_table(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document belong to passages of which benchmark items, and edited passages as item:start:end."""
    found = benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), slop=SLOP)
    exact = F.filter("matches", lambda m: m["exact"])
    near = F.transform(F.filter("matches", lambda m: ~m["exact"]), lambda m: F.concat_ws(":", *[m[k].cast("string") for k in ("item", "start", "end")]))
    items = F.array_sort(F.transform(F.array_distinct(F.filter(exact["item"], lambda x: x.isNotNull())), lambda x: x.cast("string")))
    hit = covered_words(exact)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), F.array_join(near, ",").alias("nearby"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(_table(spark, data_dir, "documents"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard and place there, in a uniform shuffle with shard sizes at most one apart."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(sized).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _joined(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _number_of(spans: F.Column, kind: str) -> F.Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _span_columns(kinds: tuple[str, ...]) -> list[F.Column]:
    """Counts of known kinds, the digest of their spans, and all spans as text."""
    spans, known = F.col("spans"), F.array(*map(F.lit, kinds))
    return [*[_number_of(spans, kind).alias(f"n_{kind}") for kind in kinds],
            F.sha2(_joined(F.filter(spans, lambda s: F.array_contains(known, s["kind"]))), 256).alias("base_sha256"), _joined(spans).alias("spans")]


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document, by kind and position."""
    return find_secrets(_table(spark, data_dir, "documents")).select("doc_id", *_span_columns(KINDS))


#: Sites whose pages are wanted or not, as (host, path, accepted).
SITE_RULES = (
    ("org", "/", True),
    ("example.org", "/es/", False),
    ("example.org", "/en/1", False),
    ("com", "/fr/", True),
    ("com", "/de/", False),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page by its address, and the site rule that decided."""
    judged = judge_urls(_table(spark, data_dir, "pages"), SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", F.when(F.col("accepted"), "allow").otherwise("block").alias("verdict"), "score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document, by kind and position."""
    return find_personal_data(_table(spark, data_dir, "documents")).select("doc_id", *_span_columns(BASE_KINDS))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the plain quality rules of each document, and whether it stays."""
    return judge_by_target(_table(spark, data_dir, "documents"), _trusted(_table(spark, data_dir, "labels")))


def _trusted(labels: DataFrame) -> DataFrame:
    """Ids of documents that people have labelled as good and civil."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is fit for training, and whether it stays."""
    return classify_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two vocabularies spell each document, where their tokens end together, and how usual these meetings are."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_texts(_table(spark, data_dir, "documents")).select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links")
    return rate_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of the corpus, which a tenth of the documents is kept out of."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_documents(_table(spark, data_dir, "documents"), held_out)
