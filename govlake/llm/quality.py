"""Documents fit for training, learned from overlapping heuristics instead of labels.

1. Simple heuristics vote on each document: reject, accept or abstain. They judge
   form (marks, capitals, repetition) or tone (insults), with several for each.
   One of them looks for beginnings of words that labelled toxic documents dwell on,
   which finds insults of any language and in any inflection.
2. Expectation-maximisation over the counts of vote patterns estimates how accurate
   the heuristics for one fault are, and with that how likely each pattern is to mean it.
3. A linear scorer on hashed words and word shapes learns these posteriors from a
   bounded sample. It sees what the heuristics do not, and judges every document.

Each text is read once; votes and features are stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.llm.tables import Workspace
from govlake.llm.text import ALPHANUMERIC, SPACED, chunks, hashed, words

#: English insults by kind; each kind is a heuristic of its own.
INSULTS = (
    ("idiot", "moron", "imbecile", "fool", "clown", "dumbass", "jerk"),
    ("stupid", "pathetic", "worthless", "disgusting", "ugly", "filthy"),
    ("trash", "scum", "loser", "garbage", "vermin", "bastard"),
)
#: Documents from which the linear scorer is fitted, about.
SAMPLE = 10_000
#: At most so many labelled documents teach the beginnings of toxic words.
LABELLED = 5_000
#: Letters in the beginning of a word, and the most beginnings learned.
STEM, STEMS = 5, 32
#: A text dwells on beginnings found in two words or more, and in this share of its words.
DWELLS_FROM = 0.0075
SLOTS = 1 << 17
#: A document is rejected from this probability of being unfit.
REJECT_FROM = 0.5

ACCEPT, ABSTAIN, REJECT = 0, 1, 2
#: Heuristics of form by what they look for. Each has a share up to which a text is accepted, and from which it is rejected.
FORM = {
    "marks": {"symbols": (0.05, 0.3), "doubled marks": (0.05, 0.3), "odd words": (0.15, 0.4)},
    "capitals": {"of letters": (0.2, 0.5), "for each word": (0.5, 1.5), "shouted words": (0.1, 0.4)},
    "repetition": {"last word": (0.03, 0.2), "word before that": (0.06, 0.2), "third last word": (0.06, 0.2)},
}
#: Shares are taken as if a text had this many more words, so that a few odd ones don't fail a short text.
MORE_WORDS = 10

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#$%&*+/<=>@[\\]^_`{|}~")] = True
_MARK = np.zeros(256, bool)
_MARK[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_LETTER = _CAPITAL.copy()
_LETTER[97:123] = True
_LETTER[0x80:] = True
#: Letters, capitals and digits by class, marks as they are.
_SHAPE = np.where(np.arange(256) >= 0x80, ord("a"), np.arange(256)).astype(np.uint8)
_SHAPE[97:123], _SHAPE[65:91], _SHAPE[48:58] = ord("a"), ord("A"), ord("0")
_AS_IS = SPACED.copy()
_AS_IS[65:91] -= 32


def _hashes_of(terms: Sequence[str], table: np.ndarray) -> np.ndarray:
    return np.concatenate([w.hashes for w in words(pa.array(terms), table)])


_SHOUTED_SHAPES = _hashes_of(["A", "A!", "A.", "A,", "A!.", "A?", "A,!", "A.!"], _AS_IS)
_USUAL_SHAPES = _hashes_of(["a", "Aa", "A", "a.", "a,", "Aa.", "Aa,", "A.", "A,", "a;", "a:", "a?", "a!", "0", "0.", "0,"], _AS_IS)


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _same(hashes: np.ndarray, rows: np.ndarray, back: int) -> np.ndarray:
    """Words that equal the word ``back`` words before them in their text."""
    same = np.zeros(len(hashes), bool)
    same[back:] = (hashes[back:] == hashes[:-back]) & (rows[back:] == rows[:-back])
    return same


def _describe(insults: Sequence[Sequence[str]]):
    groups = [_hashes_of(g, ALPHANUMERIC) for g in insults]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in chunks(batch.column("text")):
                rows = len(offsets) - 1
                marks = _MARK[data]
                doubled = marks.copy()
                doubled[1:] &= data[1:] == data[:-1]
                doubled[:1] = False
                plain = hashed(first, offsets, data, ALPHANUMERIC)
                shape = _SHAPE[data]
                starts = np.append(True, shape[1:] != shape[:-1])[: len(shape)]
                starts[offsets[:-1][offsets[:-1] < len(data)]] = True
                places = np.concatenate(([0], np.cumsum(starts)))[offsets]
                shapes = hashed(first, places, shape[starts], _AS_IS)
                n = np.diff(shapes.bounds) + MORE_WORDS
                spaced = plain.rows()
                again = [_same(plain.hashes, spaced, k) for k in (1, 2, 3)]
                share = lambda flags, found: np.bincount(found.rows()[flags], minlength=rows) / n
                capitals = _per_row(_CAPITAL[data], offsets)
                shares = [
                    _per_row(_SYMBOL[data], offsets) / n, _per_row(doubled, offsets) / n, share(~np.isin(shapes.hashes, _USUAL_SHAPES), shapes),
                    capitals / (_per_row(_LETTER[data], offsets) + MORE_WORDS), capitals / n, share(np.isin(shapes.hashes, _SHOUTED_SHAPES), shapes),
                    *[share(x, plain) for x in again]]
                votes = []
                for name, heuristics in FORM.items():
                    votes.append(np.zeros(rows, np.int64))
                    for good, bad in heuristics.values():
                        own = shares.pop(0)
                        votes[-1] = votes[-1] * 3 + np.where(own >= bad, REJECT, np.where(own <= good, ACCEPT, ABSTAIN))
                votes.append(np.zeros(rows, np.int64))
                for group in groups:
                    votes[-1] = votes[-1] * 3 + REJECT * (np.bincount(spaced[np.isin(plain.hashes, group)], minlength=rows) > 0)
                learned = batch.column("learned").slice(first, rows).to_numpy()
                dwells = (learned >= 2) & (learned >= DWELLS_FROM * n)
                votes.append(REJECT * dwells.astype(np.int64))
                slots, values, ends = _features(plain, shapes, again[0], dwells, n)
                columns = [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(x)) for x in (slots, values)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, rows), batch.column("print").slice(first, rows), pa.array(list(np.stack(votes, 1))), *columns],
                    ["id", "print", "votes", "slots", "weights"])

    return run


def _features(plain, shapes, again: np.ndarray, dwells: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's distinct words and whether it dwells on learned ones (value 1), and the shares of its word shapes and repetitions."""
    half = np.uint64(SLOTS // 2 - 1)
    slots = np.concatenate([(plain.hashes & half).astype(np.int64), (shapes.hashes & half).astype(np.int64) + SLOTS // 2, np.full(again.sum(), SLOTS - 1), np.full(dwells.sum(), SLOTS - 2)])
    rows = np.concatenate([plain.rows(), shapes.rows(), plain.rows()[again], np.flatnonzero(dwells)])
    keys, counts = np.unique(rows * SLOTS + slots, return_counts=True)
    rows, slots = keys // SLOTS, keys % SLOTS
    values = np.where((slots < SLOTS // 2) | (slots == SLOTS - 2), 1.0, 4 * np.sqrt(np.minimum(counts / n[rows], 1)))
    return slots.astype(np.int32), values.astype(np.float32), np.searchsorted(rows, np.arange(len(n) + 1))


def posteriors(patterns: dict[int, int], heuristics: int, rounds: int = 100) -> dict[int, float]:
    """Probability that documents with a vote pattern are unfit, by expectation-maximisation.

    ``patterns`` counts documents by pattern: their votes as digits of base three.
    Two classes of documents have vote probabilities of their own for each heuristic;
    they start from the majority of votes. Heuristics that contradict the others lose weight.
    A single heuristic has no others to be weighed against, so its starting beliefs stand,
    as they do where nothing is rejected.
    """
    keys = np.array(sorted(patterns))
    if not len(keys):
        return {}
    counts = np.array([patterns[k] for k in keys], float)
    votes = np.stack([keys // 3**k % 3 for k in reversed(range(heuristics))])
    unfit = np.where((votes == REJECT).any(0), 0.9, 0.01)
    if heuristics == 1 or not (votes == REJECT).any():
        return dict(zip(keys.tolist(), unfit.tolist()))
    for _ in range(rounds):
        before = unfit
        logs = []
        for belief in (unfit, 1 - unfit):
            weight = counts * belief
            total = math.log((weight.sum() + 1) / (counts.sum() + 2))
            for own in votes:
                seen = np.bincount(own, weight, 3) + 0.01
                total = total + np.log(seen / seen.sum())[own]
            logs.append(total)
        unfit = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
        if np.abs(unfit - before).max() < 1e-9:
            break
    return dict(zip(keys.tolist(), unfit.tolist()))


def fit_scorer(slots: np.ndarray, values: np.ndarray, ends: np.ndarray, target: np.ndarray, rounds: int = 150, penalty: float = 2e-4) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic scorer with few weights (accelerated proximal gradient steps)."""
    rows = np.repeat(np.arange(len(target)), np.diff(ends))
    held, slots = np.unique(slots, return_inverse=True)
    # Steps are scaled by feature, so rare words are learned as fast as common shapes.
    size = np.bincount(slots, values**2, len(held))
    crowd = np.bincount(rows, values * np.ones(len(rows)), len(target))
    step = 4.0 / np.maximum(np.bincount(slots, values * crowd[rows], len(held)), 1e-9)
    weights, ahead, bias, t = np.zeros(len(held)), np.zeros(len(held)), math.log((target.mean() + 1e-6) / (1 - target.mean() + 1e-6)), 1.0
    limit = penalty * len(target)
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(np.bincount(rows, ahead[slots] * values, len(target)) + bias, -30, 30))) - target
        moved = ahead - step * np.bincount(slots, values * error[rows], len(held))
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * limit, 0)
        bias -= error.mean()
        following = (1 + math.sqrt(1 + 4 * t * t)) / 2
        ahead, weights, t = moved + (t - 1) / following * (moved - weights), moved, following
    full = np.zeros(SLOTS, np.float32)
    full[held] = weights
    return full, bias


def _score(weights: np.ndarray, bias: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column("slots")
            ends = held.offsets.to_numpy()
            sums = np.concatenate(([0], np.cumsum(weights[held.flatten().to_numpy()] * batch.column("weights").flatten().to_numpy(), dtype=np.float64)))
            total = sums[ends[1:] - ends[0]] - sums[ends[:-1] - ends[0]] + bias
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("print"), pa.array(1 / (1 + np.exp(-np.clip(total, -50, 50))))], ["id", "print", "unfit"])

    return run


def toxic_beginnings(documents: DataFrame, labels: DataFrame, sample: int = LABELLED, id_column: str = "doc_id",
                     text_column: str = "text") -> list[str]:
    """Beginnings of words on which toxic documents dwell, and others hardly ever.

    ``labels`` has ``id_column`` and toxic (1 or 0; others are ignored). At most
    ``sample`` labelled ids, chosen by hash, are looked up; equal texts count once.
    """
    judged = labels.where(F.col("toxic").isin(0, 1) & F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("_id")).agg(F.max("toxic").alias("toxic"))
    chosen = F.broadcast(judged.orderBy(F.xxhash64("_id"), "_id").limit(sample))
    texts = documents.select(F.col(id_column).alias("_id"), F.lower(F.col(text_column).cast("string")).alias("text")).join(chosen, "_id")
    found = (texts.groupBy(F.xxhash64("text").alias("print")).agg(F.max("toxic").alias("toxic"), F.first("text").alias("text"))
             .select("print", "toxic", F.regexp_extract_all("text", F.lit(r"(\p{L}+)"), 1).alias("words"))
             .select("print", "toxic", F.size("words").alias("n"), F.explode("words").alias("word")).where(F.length("word") >= STEM)
             .groupBy("print", "toxic", "n", F.substring("word", 1, STEM).alias("stem")).count()
             .where((F.col("count") >= 2) & (F.col("count") >= DWELLS_FROM * F.col("n")))
             .groupBy("stem").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("others")))
    telling = found.where((F.col("toxic") >= 5) & (F.col("toxic") > 5 * F.col("others")))
    return [row["stem"] for row in telling.orderBy(F.desc("toxic"), "stem").limit(STEMS).collect()]


def classify_quality(documents: DataFrame, labels: DataFrame | None = None, insults: Sequence[Sequence[str]] = INSULTS, sample: int = SAMPLE, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Columns ``id_column``, text_hash, unfit and kept, one row for each row of ``documents``.

    ``unfit`` is the linear scorer's probability that the document should not be
    trained on; ``text_hash`` (xxhash64) tells rows with repeated ids apart. Null and
    empty texts are judged by the intercept alone, so they stay. About ``sample``
    documents, chosen by the hash of their text, fit the scorer; votes are counted and
    scores computed for all. Other columns are not read. With ``labels`` (see
    ``toxic_beginnings``), one more heuristic judges tone by labelled examples.
    """
    work = Workspace(documents.sparkSession, "quality")
    text = F.col(text_column).cast("string")
    stems = toxic_beginnings(documents, labels, id_column=id_column, text_column=text_column) if labels is not None else []
    learned = F.regexp_count(F.lower(text), F.lit(rf"(?<!\p{{L}})(?:{'|'.join(stems)})")) if stems else F.lit(0)
    texts = documents.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("print"), text.alias("text"),
                             F.coalesce(learned, F.lit(0)).alias("learned"))
    id_type = texts.schema["id"].dataType.simpleString()
    described = work.keep(texts.mapInArrow(
        _describe(insults), f"id {id_type}, print long, votes array<long>, slots array<int>, weights array<float>"), "described")
    patterns = described.groupBy("votes").count().collect()
    weights, bias = np.zeros(SLOTS, np.float32), -1.0
    if patterns:
        unfit = []
        for k, heuristics in enumerate([*map(len, FORM.values()), len(insults), 1]):
            counts: dict[int, int] = {}
            for row in patterns:
                counts[row["votes"][k]] = counts.get(row["votes"][k], 0) + row["count"]
            unfit.append(posteriors(counts, heuristics))
        share = min(1.0, sample / sum(r["count"] for r in patterns))
        chosen = described.where(F.pmod(F.xxhash64("print"), F.lit(1_000_000)) < F.lit(round(share * 1_000_000))).select(
            "votes", "slots", "weights").toArrow().combine_chunks()
        if chosen.num_rows:
            target = np.array([1 - math.prod(1 - p[v] for p, v in zip(unfit, votes)) for votes in chosen["votes"].to_pylist()])
            lengths = np.array([len(x) for x in chosen["slots"]])
            weights, bias = fit_scorer(chosen["slots"].combine_chunks().flatten().to_numpy(), chosen["weights"].combine_chunks().flatten().to_numpy(),
                                       np.concatenate(([0], np.cumsum(lengths))), target)
    scored = described.select("id", "print", "slots", "weights").mapInArrow(_score(weights, bias), f"id {id_type}, print long, unfit double")
    return scored.select(F.col("id").alias(id_column), F.col("print").alias("text_hash"), "unfit", (F.col("unfit") < REJECT_FROM).alias("kept"))
