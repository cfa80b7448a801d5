"""Lines that different documents share, removed from all documents but the first.

A long line is shared as soon as two documents hold it, any other line from a number of
distinct sites on. HyperLogLog sketches of the sites, one for each line, merge map-side
and across the cluster, so a line on a third of all pages costs no more than any other.
Where a sketch is too close to the threshold to decide, the line's sites are counted exactly.

Equal texts and near-duplicates are one document here: what only they share stays, since
whole-document deduplication judges it, and what they share with others leaves all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.llm.near_duplicates import near_duplicate_classes
from govlake.llm.tables import Workspace

MIN_SITES = 3
#: Per cent of equal minima from which two texts are copies here, a little below the documents' own threshold.
COPY_SIMILARITY = 80
#: Lines of more words are no chance repetition: two documents suffice.
LONG_WORDS = 50
#: Relative error that a sketch of 2**SKETCH_BITS registers stays within in all but rare cases (four standard errors).
SKETCH_BITS = 10
MARGIN = 4 * 1.04 / (1 << (SKETCH_BITS // 2))


def _lines(documents: DataFrame) -> DataFrame:
    line = F.trim(F.col("line"))
    return documents.select("id", "site", "print", "twin", F.posexplode(F.split("text", "\n")).alias("place", "line")).where(
        F.col("line").rlike(r"\S")).select(
        "id", "site", "print", "twin", "place", F.xxhash64(line).alias("key"), (F.size(F.split(line, "\\s+")) > LONG_WORDS).alias("long"))


def repeated_lines(lines: DataFrame, min_sites: int, work: Workspace) -> DataFrame:
    """Those of ``lines`` that stand in different texts and are long or on at least ``min_sites`` sites."""
    sketched = work.keep(lines.groupBy("key").agg(
        F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"), F.max("long").alias("long"),
        F.min("print").alias("least"), F.max("print").alias("greatest"),
    ).where("least < greatest").select("key", "long", F.hll_sketch_estimate("sketch").alias("sites")).where(
        F.col("long") | (F.col("sites") >= min_sites * (1 - MARGIN))), "spread")
    held = work.keep(lines.drop("long").join(sketched, "key"), "held")
    near = held.where(~F.col("long") & (F.col("sites") <= min_sites * (1 + MARGIN)))
    few = near.groupBy("key", "site").agg(F.lit(1).alias("one")).groupBy("key").agg(
        F.count("site").alias("n")).where(F.col("n") < min_sites)
    return held.join(few, "key", "left_anti").select("id", "print", "twin", "key", "place")


def remove_boilerplate(documents: DataFrame, min_sites: int = MIN_SITES, id_column: str = "doc_id", text_column: str = "text",
                       site_column: str = "source") -> DataFrame:
    """``documents`` without shared lines, with n_lines and n_removed added.

    Lines of any length count, without the white space around them, but not blank ones.
    The document with the least id keeps its first copy, as do its near-duplicates,
    so no text is lost from the corpus and copies stay copies. Null texts stay null;
    a null site counts for no spread; documents with a null id keep no first copy
    unless all ids of the line are null. Equal texts are treated alike. Columns named
    n_lines or n_removed are replaced.
    """
    work = Workspace(documents.sparkSession, "boilerplate")
    text = F.col(text_column)
    # Two hashes name a text: among billions, some differ with one of them equal.
    name, twin = F.xxhash64(text), F.xxhash64(F.lit(1), text)
    keyed = documents.select(F.col(id_column).alias("id"), F.col(site_column).alias("site"), text.cast("string").alias("text"),
                             name.alias("print"), twin.alias("twin"))
    # One row for each line of each distinct text, however many documents have that text.
    held = work.keep(repeated_lines(_lines(keyed), min_sites, work).groupBy("print", "twin", "key").agg(
        F.min("id").alias("id"), F.collect_set("place").alias("places")), "repeated")
    copies = near_duplicate_classes(keyed, COPY_SIMILARITY, id_column="print", exact=False)
    classed = work.keep(held.join(copies.groupBy("print").agg(F.min("component_id").alias("class")), "print"), "classed")
    shared = classed.groupBy("key").agg(
        F.min("class").alias("least"), F.max("class").alias("greatest"),
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "class"))["class"].alias("first_class"),
    ).where("least < greatest").select("key", "first_class")
    extra = F.when(F.col("class") == F.col("first_class"), F.array_remove("places", F.array_min("places"))).otherwise(F.col("places"))
    drops = work.keep(classed.join(shared, "key").groupBy("print", "twin").agg(F.flatten(F.collect_list(extra)).alias("places")).where(
        F.size("places") > 0), "drops")
    own = documents.drop("n_lines", "n_removed")
    own_text, places = own[text_column], drops["places"]
    joined = own.join(drops, (F.xxhash64(own_text) == drops["print"]) & (F.xxhash64(F.lit(1), own_text) == drops["twin"]), "left")
    parts = F.split(own_text, "\n")
    dropped = places.isNotNull()
    cleaned = F.when(dropped, F.array_join(F.filter(parts, lambda x, i: ~F.array_contains(places, i)), "\n")).otherwise(own_text)
    return joined.select(
        *[(cleaned.alias(c) if c == text_column else own[c]) for c in own.columns],
        F.coalesce(F.size(parts), F.lit(0)).alias("n_lines"), F.when(dropped, F.size(places)).otherwise(0).alias("n_removed"))
