"""Documents that read like a trusted target, by hashed n-grams.

Words, word endings and pairs of neighbouring words are counted in hashed slots over the
whole corpus and over trusted documents. A document's score is the mean log-likelihood ratio of
its n-grams between the two distributions. Every document is compared with one
threshold, taken from the scores of trusted documents: nothing is sampled by score.
Only built-in functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.llm.columns import let
from govlake.llm.tables import Workspace

#: Slots of words, of word endings and of word pairs, as powers of two.
WORD_SLOTS, ENDING_SLOTS, PAIR_SLOTS = 1 << 12, 1 << 12, 1 << 13
SLOTS = WORD_SLOTS + ENDING_SLOTS + PAIR_SLOTS
#: Trusted documents that the target distribution is counted from, at most.
TRUSTED = 20_000
#: Trusted documents may score this many standard deviations below their mean.
DEVIATIONS = 6.0
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def words_of(text: F.Column) -> F.Column:
    """Runs of anything but ASCII white space. Splitting at a single character is much faster than at a pattern."""
    for space in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def repeated_words(words: F.Column) -> F.Column:
    """Words inside three-word windows that occur at least twice."""
    runs = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                       lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    placed = lambda found: F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda x, other: F.coalesce(x["h"] == other["h"], F.lit(False))
    again = lambda ordered: F.filter(ordered, lambda x, k: same(x, F.get(ordered, k - 1)) | same(x, F.get(ordered, k + 1)))
    starts = lambda found: F.array_sort(F.transform(let(placed(found), again), lambda x: x["i"]))
    covered = lambda found: F.aggregate(starts(found), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda done, i: F.struct(
        (done["n"] + i + 3 - F.greatest(i, done["end"])).alias("n"), (i + 3).alias("end")), lambda done: done["n"])
    return let(runs, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found)).cast("long"))


def followed(words: F.Column) -> F.Column:
    """Each word with the next one, which the last word lacks."""
    return F.arrays_zip(words.alias("word"), F.slice(words, 2, F.size(words)).alias("next"))


def _slots(pair: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    """Slots of a word, of its last three characters, and of the word with the next one, if there is any."""
    word = pair["word"]
    return (F.hash(word).bitwiseAND(WORD_SLOTS - 1),
            F.hash(F.substring(word, -3, 3)).bitwiseAND(ENDING_SLOTS - 1) + WORD_SLOTS,
            F.hash(word, pair["next"]).bitwiseAND(PAIR_SLOTS - 1) + (WORD_SLOTS + ENDING_SLOTS))


def log_ratios(slots: DataFrame) -> list[list[float]]:
    """For each slot the log ratio of its share in the target and in the corpus.

    ``slots`` has the columns slot, target and half (0 or 1). Documents of half 0 are to be scored by
    the first list, which is learned from the target's half 1, and the others by the second. So no
    document is compared with itself. Both lists have a bounded size.
    """
    counts = slots.groupBy("slot").agg(
        F.count(F.lit(1)).alias("all"), *[F.count_if(F.col("target") & (F.col("half") != k)).alias(f"for_{k}") for k in (0, 1)]).collect()
    total, tables = sum(r["all"] for r in counts), []
    for column in ("for_0", "for_1"):
        trusted, ratios = sum(r[column] for r in counts), [0.0] * SLOTS
        for r in counts if trusted else ():
            # Each slot starts with its share of the corpus, worth one observation for every slot.
            share = r["all"] / total
            ratios[r["slot"]] = math.log((r[column] + SLOTS * share) / (trusted + SLOTS)) - math.log(share)
        tables.append(ratios)
    return tables


def judge_by_target(documents: DataFrame, trusted: DataFrame, max_trusted: int = TRUSTED, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each row of ``documents``: ``id_column``, counts, base_failed, score and kept.

    The counts are n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.
    ``trusted`` holds ids in a column ``id_column``; at most ``max_trusted`` of them, chosen by
    hash, are used. Documents with fewer than ``MIN_WORDS`` words or mostly repeated
    ones fail in any case; null texts have no words. Without trusted documents only
    these plain rules decide. Repeated rows are judged alike; other columns are not read.
    """
    work = Workspace(documents.sparkSession, "target-ngrams")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    chosen = trusted.select(F.col(id_column).alias("id")).where("id is not null").distinct().orderBy(F.xxhash64("id"), "id").limit(max_trusted)
    chosen = work.keep(chosen.withColumn("target", F.lit(True)), "trusted")
    # The join's small side is bounded by max_trusted.
    texts = documents.select(F.col(id_column).alias("id"), text.alias("text")).join(F.broadcast(chosen), "id", "left").withColumn(
        "target", F.coalesce("target", F.lit(False)))
    # Equal texts lie in the same half.
    half = F.pmod(F.xxhash64("text"), F.lit(2)).alias("half")
    split = texts.select("id", "target", "text", half, words_of(F.col("text")).alias("words"))
    ratios = log_ratios(split.select("target", "half", F.explode(followed(F.col("words"))).alias("pair")).select(
        "target", "half", F.explode(F.array(*_slots(F.col("pair")))).alias("slot")))
    tables = [F.split(F.lit(",".join(f"{r:.6f}" for r in table)), ",").cast("array<double>") for table in ratios]
    total = let(F.when(F.col("half") == 0, tables[0]).otherwise(tables[1]), lambda weights: F.aggregate(
        followed(F.col("words")), F.lit(0.0), lambda done, pair: sum((F.get(weights, slot) for slot in _slots(pair)), done)))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    repeated_lines = let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))
    n = F.size("words")
    counted = work.keep(split.select(
        "id", "target", n.cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        repeated_lines.cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"), F.when(n > 0, total / n).otherwise(0.0).alias("score")), "counted")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    usual = counted.where(F.col("target") & ~failed).agg(F.avg("score"), F.stddev_pop("score")).first()
    floor = usual[0] - DEVIATIONS * usual[1] if usual[0] is not None else -math.inf
    return counted.select(F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          failed.alias("base_failed"), (~failed & (F.col("score") >= floor)).alias("kept"), "score")
