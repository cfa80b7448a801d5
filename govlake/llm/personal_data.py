"""Personal data in texts: known forms, and identifiers that stand where those stand.

Addresses, numbers and the like are found by pattern. They are the seeds: the words
around them are patterns of context, and other identifiers in the same contexts are
instances. Scores go back and forth between patterns and instances a few times; what
confident patterns surround is personal data too. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from govlake.llm.columns import let
from govlake.llm.tables import Workspace

BASE_KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
#: A context counts from this many different values on, and marks new ones from this score on.
MIN_VALUES = 5
CONFIDENT = 0.9

# Possessive loops match the same text as plain ones here, without their steps back.
_LOCAL = r"[A-Za-z0-9._%+-]"
_EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_IDENTIFIER = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{6,}+"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CONTEXT_CHARS = 40


def _matches(text: F.Column, pattern: str, kind: str) -> F.Column:
    """Leftmost matches without overlap: kind, value, the length of the text since the match before, and the text around."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(F.split(text, pattern, -1), lambda between: F.transform(values, lambda value, k: F.struct(
        F.lit(kind).alias("kind"), value.alias("value"), F.length(F.get(between, k)).cast("long").alias("gap"),
        F.right(F.get(between, k), F.lit(_CONTEXT_CHARS)).alias("before"), F.left(F.get(between, k + 1), F.lit(_CONTEXT_CHARS)).alias("after"))))


def _located(found: DataFrame) -> DataFrame:
    """A row for each of the ``matches`` of each row, with its start and end.

    Positions are running sums over a text's matches, so a text with many costs no more for each.
    """
    so_far = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return found.select("row", F.posexplode("matches").alias("place", "m")).select("row", "place", "m.*").withColumn(
        "end", F.sum(F.col("gap") + F.length("value")).over(so_far)).withColumn("start", F.col("end") - F.length("value")).drop("gap", "place")


def _digits(value: F.Column) -> F.Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: F.Column) -> F.Column:
    backwards = F.array_remove(F.split(F.reverse(digits), ""), "")
    double = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    return F.aggregate(F.transform(backwards, lambda c, i: F.when(i % 2 == 1, double(c.cast("int"))).otherwise(c.cast("int"))),
                       F.lit(0), lambda total, d: total + d) % 10 == 0


def _between(value: F.Column, least: int, most: int) -> F.Column:
    return F.length(_digits(value)).between(least, most)


def _holds() -> F.Column:
    """Whether a match is what its kind says, beyond its form."""
    kind, value = F.col("kind"), F.col("value")
    return (F.when(kind == "ip", value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
            .when(kind == "card", _between(value, 12, 19) & _passes_luhn(_digits(value)))
            .when(kind == "phone", _between(value, 9, 15)).otherwise(True))


def _apart(matches: DataFrame) -> DataFrame:
    """``matches`` without those of the kind context that overlap another kind's."""
    seed = F.col("kind") != "context"
    text = Window.partitionBy("row")
    before = F.max(F.when(seed, F.col("end"))).over(text.orderBy("start").rangeBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(seed, F.col("start"))).over(text.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0))
    return matches.withColumns({"_before": before, "_after": after}).where(
        seed | (F.coalesce(F.col("_before") <= F.col("start"), F.lit(True)) & F.coalesce(F.col("_after") >= F.col("end"), F.lit(True)))).drop("_before", "_after")


def confident_contexts(mentions: DataFrame, work: Workspace, rounds: int = ROUNDS) -> DataFrame:
    """Contexts that surround personal data; ``mentions`` has the columns context, value and seed.

    A context's score is the mean score of its values, with two unknown ones added; a
    value's score is 1 for seeds and else that of its best context.
    """
    pairs = work.keep(mentions.groupBy("context", "value").agg(F.max("seed").alias("seed")), "pairs")
    values = pairs.select("context", "value", F.col("seed").cast("double").alias("score"))
    for turn in range(rounds):
        contexts = work.keep(values.groupBy("context").agg(
            (F.sum("score") / (F.count(F.lit(1)) + 2)).alias("confidence"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_VALUES), "contexts")
        if turn < rounds - 1:
            scored = pairs.join(contexts, "context", "left")
            best = scored.where("not seed").groupBy("value").agg(F.max(F.coalesce("confidence", F.lit(0.0))).alias("best"))
            values = pairs.join(best, "value", "left").select("context", "value", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))
    return contexts.where(F.col("confidence") >= CONFIDENT).select("context")


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns ``id_column`` and spans, one row for each row of ``documents``.

    ``spans`` is an array of (start, rank, kind, end, value), ordered by start and then
    by kind: those of ``BASE_KINDS``, and ``context`` for identifiers of at least six
    characters with a digit that a confident context surrounds. Positions count code
    points. Null and empty texts have no spans; other columns are not read.
    """
    work = Workspace(documents.sparkSession, "personal-data")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    some = F.col("text").rlike("[0-9@]")
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), text.alias("text")).withColumn(
        "text", F.when(some, F.col("text")).otherwise(""))
    patterns = {"email": _EMAIL, "ip": _IP, "card": _CARD, "phone": _PHONE, "context": _IDENTIFIER}
    matches = F.concat(*[_matches(F.col("text"), pattern, kind) for kind, pattern in patterns.items()])
    found = work.keep(texts.select("row", "id", matches.alias("matches")), "found")
    mentions = work.keep(_apart(_located(found).where(_holds())), "mentions")
    left, right = F.lower(F.regexp_extract("before", r"([^\s]+)\s*$", 1)), F.lower(F.regexp_extract("after", r"^\s*([^\s]+)", 1))
    sides = F.explode(F.array(F.concat(F.lit("< "), left), F.concat(F.lit("> "), right), F.concat(left, F.lit(" _ "), right))).alias("context")
    around = mentions.select("row", "start", "end", "kind", "value", sides)
    contexts = confident_contexts(around.select("context", "value", (F.col("kind") != "context").alias("seed")), work)
    inferred = around.where("kind = 'context'").join(contexts, "context", "left_semi").drop("context").distinct()
    rank = F.array_position(F.array(*map(F.lit, patterns)), F.col("kind")).alias("rank")
    spans = mentions.where("kind != 'context'").select(*inferred.columns).unionByName(inferred).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", rank, "kind", "end", "value"))).alias("spans"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return found.select("row", "id").join(spans, "row", "left").select(F.col("id").alias(id_column), F.coalesce("spans", none).alias("spans"))
