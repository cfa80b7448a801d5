"""How likely each document is under a language model of the corpus.

The model is a hidden Markov model over words (``hidden_markov``). Its states get their start
from how often frequent words follow each other, counted over all documents to learn from.
Then Baum-Welch rounds run over the same documents:
every task infers the states of its texts, and Spark adds up the expected numbers of each
word and state, in whole thousandths, so that the sum doesn't depend on its order.

Every word of the corpus has its own emission. The most frequent ones, a fixed number of
which make up most of any corpus, go to all tasks; the others are joined with the texts
that hold them. While the states are learned, the others say nothing about them.

The chance of a word never seen is estimated by the words seen once, and so is its
leaning towards states.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlake.llm import hidden_markov as hmm
from govlake.llm.hidden_markov import STATES
from govlake.llm.tables import Workspace
from govlake.llm.text import SPACED, words

#: Words with a count of their own for each word that follows; all others share one. Rounds over these counts.
PAIRED_WORDS, START_ROUNDS = 1023, 100
#: Rounds over all documents.
ROUNDS = 2
#: Words at most whose emissions go to every task (24 bytes each).
FREQUENT_WORDS = 1 << 19
#: Tokens of whole texts that are looked at together.
TOGETHER = 1 << 18

#: Stands behind the last word of every text.
_END = np.uint64(0)
_EXPECTED = [f"s{k}" for k in range(STATES)]
_NUMBERS = ", ".join(f"{c} bigint" for c in ["word", "n", *_EXPECTED])


class Words(NamedTuple):
    """Emissions of some words, by their hashes in order."""

    hashes: np.ndarray
    seen: np.ndarray
    leaning: np.ndarray  # packed, one row for each word

    @classmethod
    def of(cls, table: pa.Table | pa.StructArray) -> Words:
        fields = table.flatten() if isinstance(table, pa.StructArray) else [c.combine_chunks() for c in table.columns]
        hashes, at = np.unique(fields[0].to_numpy().view(np.uint64), return_index=True)
        return cls(hashes, fields[1].to_numpy()[at], np.frombuffer(b"".join(fields[2].to_pylist()), np.uint8).reshape(-1, STATES)[at])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are here, and where these are."""
        at = np.searchsorted(self.hashes, hashes)
        held = at < len(self.hashes)
        held[held] = self.hashes[at[held]] == hashes[held]
        return held, at[held]


class Model(NamedTuple):
    """What tasks need to know beside rarer words."""

    chain: hmm.Chain
    frequent: Words
    total: int = 0  # tokens learned from
    distinct: int = 0
    new: float = 1.0  # the chance of a word never seen
    new_leaning: np.ndarray = np.ones(STATES)
    norm: np.ndarray = np.ones(STATES)  # makes the emissions of each state sum up to 1


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, distinct hashes, each token's number among them, and tokens of each row, the end included."""
    held: list[np.ndarray] = []
    lengths: list[np.ndarray] = []
    first = rows = 0
    for found in words(column, SPACED):
        sizes = np.diff(found.bounds) + 1
        hashes = np.full(sizes.sum(), _END)
        inner = np.ones(len(hashes), bool)
        inner[np.cumsum(sizes) - 1] = False
        hashes[inner] = found.hashes
        held.append(hashes)
        lengths.append(sizes)
        rows += len(sizes)
        if rows == len(column) or sum(map(len, held)) >= TOGETHER:
            yield first, *np.unique(np.concatenate(held), return_inverse=True), np.concatenate(lengths)
            first, held, lengths = rows, [], []


def _numbers(hashes: np.ndarray, seen: np.ndarray, states: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (hashes.view(np.int64), seen, *states)], ["word", "n", *_EXPECTED])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, distinct, tokens, _ in _tokens(batch.column("text")):
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(np.bincount(tokens))], ["word", "n"])


def _follow(paired: np.ndarray):
    """How often words follow each other in a text: places in ``paired``, or its length for any other word, as one number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, distinct, tokens, sizes in _tokens(batch.column("text")):
                at = np.searchsorted(paired, distinct)
                at[(paired[np.minimum(at, len(paired) - 1)] != distinct)] = len(paired)
                own, inner = at[tokens], np.ones(len(tokens), bool)
                inner[np.cumsum(sizes) - 1] = False
                pairs, n = np.unique((own[:-1] * (len(paired) + 1) + own[1:])[inner[:-1]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    return run


def following_words(texts: DataFrame, paired: np.ndarray) -> np.ndarray:
    """How often each of ``paired``, hashes in order, is followed by each; the last row and column stand for all other words."""
    size = len(paired) + 1
    pairs = np.zeros(size * size)
    if len(paired):
        found = texts.select("text").mapInArrow(_follow(paired), "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
        pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(size, size)


def _start(texts: DataFrame, frequent: DataFrame) -> Model:
    """A first model, in which only the most frequent words lean to states."""
    rows = frequent.toArrow()
    hashes, seen = rows["word"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(hashes)
    hashes, seen = hashes[order], seen[order]
    chosen = np.sort(np.argsort(-seen, kind="stable")[:PAIRED_WORDS])
    chain, leaning = hmm.fit_pairs(following_words(texts, hashes[chosen]), START_ROUNDS)
    codes = hmm.packed(np.ones((len(hashes), STATES), np.float32))
    codes[chosen] = hmm.packed(leaning[:-1])
    return Model(chain, Words(hashes, seen, codes))


def _chain_rows(first: np.ndarray, moves: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Numbers of first states and of moves from each state, told from words by a negative n."""
    rows = np.rint(np.vstack([first, moves]) * 1000).astype(np.int64)
    yield _numbers(np.arange(STATES + 1).astype(np.uint64), -np.ones(STATES + 1, np.int64), rows.T)


def _expect(model: Model, all_words: bool):
    """Expected numbers of each word and state, in thousandths; without ``all_words``, of frequent words only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, distinct, tokens, sizes in _tokens(batch.column("text")):
                held, at = model.frequent.find(distinct)
                leaning = np.ones((len(distinct), STATES), np.float32)
                leaning[held] = hmm.unpacked(model.frequent.leaning[at])
                counts = hmm.Counts(len(distinct))
                counts.add(model.chain, leaning, tokens, sizes)
                yield from _chain_rows(counts.first, counts.moves)
                wanted = held | all_words
                yield _numbers(distinct[wanted], np.bincount(tokens)[wanted], np.rint(counts.words[:, wanted] * 1000).astype(np.int64))

    return run


def _lean(share: np.ndarray):
    """Each word's packed leanings from its expected numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                states = np.stack([batch.column(c).to_numpy() for c in _EXPECTED], 1) / 1000
                codes = hmm.packed(hmm.leanings(states, share))
                seen, lean = batch.column("n").to_numpy(), hmm.unpacked(codes)
                sums = np.zeros((batch.num_rows, STATES))
                sums[0] = seen @ lean  # one row holds the batch's part of the sum over words
                yield pa.RecordBatch.from_arrays(
                    [batch.column("word"), batch.column("n"), pa.array([c.tobytes() for c in codes], pa.binary()), *map(pa.array, sums.T)], ["word", "n", "leaning", *_EXPECTED])

    return run


def _unfamiliar(frequent: np.ndarray):
    """Words of each row that are not among the frequent ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, distinct, tokens, sizes in _tokens(batch.column("text")):
                at = np.minimum(np.searchsorted(frequent, distinct), max(len(frequent) - 1, 0))
                rare = frequent[at] != distinct if len(frequent) else np.ones(len(distinct), bool)
                chosen = np.flatnonzero(rare[tokens])
                pairs = np.unique(np.repeat(np.arange(len(sizes)), sizes)[chosen] * len(distinct) + tokens[chosen])
                yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(first + pairs // len(distinct))), pa.array(distinct[pairs % len(distinct)].view(np.int64))], ["row", "word"])

    return run


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, distinct, tokens, sizes in _tokens(batch.column("text")):
                seen, leaning = np.zeros(len(distinct), np.int64), np.tile(model.new_leaning, (len(distinct), 1))
                for own in (model.frequent, Words.of(batch.column("rare").slice(first, len(sizes)).flatten())):
                    held, at = own.find(distinct)
                    seen[held], leaning[held] = own.seen[at], hmm.unpacked(own.leaning[at])
                share = np.where(seen > 0, seen * ((1 - model.new) / max(model.total, 1)), model.new)
                layout = hmm.Layout.of(sizes)
                placed = np.empty_like(tokens)
                placed[layout.place] = tokens
                scale = hmm.forward(model.chain, (share[:, None] * leaning / model.norm)[placed], layout.steps)
                starts = np.cumsum(sizes) - sizes
                plain = np.log10((seen + 0.1) / (model.total + 0.1 * (model.distinct + 1)))
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(first, len(sizes)) for c in ("id", "held_out")], pa.array(sizes),
                     *[pa.array(np.add.reduceat(x, starts)) for x in ((seen > 0).astype(np.int64)[tokens], plain[tokens], np.log10(scale)[layout.place])]],
                    ["id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    return run


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Words seen at least so often that there are no more than ``most`` of them."""
    level = F.floor(16 * F.log2("n"))
    chosen, total = None, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        total += row["count"]
        if total > most:
            break
        chosen = row["level"]
    return counts.where(F.lit(False) if chosen is None else level >= chosen)


def _round(numbers: DataFrame, work: Workspace) -> tuple[hmm.Chain, np.ndarray, DataFrame]:
    """The chain, each state's share of all tokens, and the expected numbers of each word."""
    summed = work.keep(numbers.groupBy("word", (F.col("n") < 0).alias("_chain")).agg(*[F.sum(c).alias(c) for c in ["n", *_EXPECTED]]), "expected")
    rows = np.zeros((STATES + 1, STATES))
    for row in summed.where("_chain").collect():
        rows[row["word"]] = [row[c] / 1000 for c in _EXPECTED]
    own = summed.where("not _chain").drop("_chain")
    total = np.array([x or 0 for x in own.agg(*[F.sum(c) for c in _EXPECTED]).first()], float) / 1000
    return hmm.Chain.learned(rows[0], rows[1:]), total / max(total.sum(), 1), own


def learn(texts: DataFrame, work: Workspace, frequent_words: int = FREQUENT_WORDS) -> tuple[Model, DataFrame]:
    """The model of the column ``text``, and the emissions of all words: word, n and leaning."""
    counts = work.keep(texts.select("text").mapInArrow(_count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "counts")
    total, distinct, once = (x or 0 for x in counts.agg(F.sum("n"), F.count("n"), F.count_if(F.col("n") == 1)).first())
    common = _most_frequent(counts, frequent_words)

    model = _start(texts, _most_frequent(counts, max(frequent_words, PAIRED_WORDS)))
    for k in range(ROUNDS):
        if k:
            known = common.select("word").join(leaning.select("word", "n", "leaning"), "word")
            model = Model(chain, Words.of(known.toArrow()))
        numbers = texts.select("text").mapInArrow(_expect(model, all_words=k == ROUNDS - 1), _NUMBERS)
        chain, share, expected = _round(numbers, work)
        leaning = expected.mapInArrow(_lean(share), f"word bigint, n bigint, leaning binary, {', '.join(f'{c} double' for c in _EXPECTED)}")

    leaning = work.keep(leaning, "leaning")
    new = (once + 0.1) / (total + once + 0.2)
    rare = np.array([[x or 0 for x in expected.where("n = 1").agg(*[F.sum(c) for c in _EXPECTED]).first()]], float) / 1000
    new_leaning = hmm.leanings(rare, share)[0].astype(float)
    known = np.array([x or 0 for x in leaning.agg(*[F.sum(c) for c in _EXPECTED]).first()]) * ((1 - new) / max(total, 1))
    emissions = leaning.select("word", "n", "leaning")
    frequent = Words.of(emissions.join(common.select("word"), "word").toArrow())
    return Model(chain, frequent, total, distinct, new, new_leaning, known + new * new_leaning), emissions


def score_documents(documents: DataFrame, held_out: Column | None = None, id_column: str = "doc_id", text_column: str = "text",
                    frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """The log10 probability of each document's whole text.

    The model learns from the documents for which ``held_out`` isn't true (default: from all).
    Words are stretches of anything but ASCII white space, A-Z as a-z, and an end follows the
    last one. Returns ``id_column``, held_out, n_tokens (the end included), n_known
    (tokens that the model has learned from), train_tokens, score, and for comparison base_score:
    each token by its frequency alone. Null and empty texts are an end alone; repeated rows
    and null ids are rows like any others; without documents to learn from, every word is a
    new one. Other columns are not read.
    """
    work = Workspace(documents.sparkSession, "language-model")
    apart = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    texts = work.keep(documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), apart.alias("held_out"), F.col(text_column).cast("string").alias("text")), "texts")
    model, emissions = learn(texts.where("not held_out"), work, frequent_words)
    rare = (texts.select("row", "text").mapInArrow(_unfamiliar(model.frequent.hashes), "row bigint, word bigint")
            .join(emissions, "word").groupBy("row").agg(F.collect_list(F.struct("word", "n", "leaning")).alias("rare")))
    scored = texts.join(rare, "row", "left").select("id", "held_out", "text", F.coalesce("rare", F.array().cast(rare.schema["rare"].dataType)).alias("rare")).mapInArrow(
        _score(model), f"id {texts.schema['id'].dataType.simpleString()}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select(F.col("id").alias(id_column), "held_out", "n_tokens", "n_known", F.lit(model.total).cast("bigint").alias("train_tokens"), "base_score", "score")
