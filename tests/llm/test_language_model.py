"""The hidden Markov language model against plain recursions, and on texts it hasn't seen."""

from __future__ import annotations

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from govlake.llm import hidden_markov as hmm
from govlake.llm.jobs import language_model_scores
from govlake.llm.language_model import following_words, score_documents
from govlake.llm.text import SPACED, words
from tests.conftest import landed_dirs


def chain(seed: int, states: int) -> hmm.Chain:
    rng = np.random.default_rng(seed)
    return hmm.Chain(rng.dirichlet(np.ones(states)), rng.dirichlet(np.ones(states), states))


def test_recursions_equal_the_sum_over_all_paths():
    states, sizes = 3, np.array([4, 1, 5, 2])
    emitted = np.random.default_rng(2).random((sizes.sum(), states)) + 0.1
    model, layout = chain(1, states), hmm.Layout.of(sizes)
    placed = np.empty_like(emitted)
    placed[layout.place] = emitted
    scale = hmm.forward(model, placed.copy(), layout.steps)[layout.place]
    inferred, moves = hmm.expected(model, placed.astype(np.float32), layout.steps)
    inferred, all_moves = inferred[layout.place], np.zeros((states, states))
    for start, size in zip(np.cumsum(sizes) - sizes, sizes):
        own, posterior, own_moves = emitted[start : start + size], np.zeros((size, states)), np.zeros((states, states))
        for path in itertools.product(range(states), repeat=int(size)):
            p = model.first[path[0]] * math.prod(model.moves[a, b] for a, b in zip(path, path[1:])) * math.prod(own[t, s] for t, s in enumerate(path))
            posterior[range(size), path] += p
            for a, b in zip(path, path[1:]):
                own_moves[a, b] += p
        whole = posterior[0].sum()
        assert math.isclose(np.prod(scale[start : start + size]), whole, rel_tol=1e-9)
        assert np.allclose(inferred[start : start + size], posterior / whole, atol=1e-5)
        all_moves += own_moves / whole
    assert np.allclose(moves, all_moves, atol=1e-4)


def test_sequences_are_cut_into_pieces_that_keep_all_words():
    assert hmm.pieces(np.array([5, 1, 4, 8]), 4).tolist() == [4, 1, 1, 4, 4, 4]


def texts_of_two_languages(n: int) -> list[str]:
    """Made-up sentences whose words all come from one of two vocabularies."""
    rng = random.Random(6)
    return [" ".join(rng.choice("ab"[k % 2]) * rng.randrange(1, 4) + str(rng.randrange(40)) for _ in range(60)) for k in range(n)]


@pytest.mark.parametrize("frequent", [1 << 20, 5])
def test_the_model_predicts_unseen_texts_better_than_frequencies(spark, frequent):
    documents = spark.createDataFrame(list(enumerate(texts_of_two_languages(400))), "doc_id long, text string")
    rows = score_documents(documents, F.col("doc_id") >= 360, frequent_words=frequent).where("held_out").collect()
    assert len(rows) == 40 and all(r["n_known"] == r["n_tokens"] == 61 for r in rows)
    # Knowing the vocabulary saves one bit for each word.
    gain = sum(r["score"] - r["base_score"] for r in rows) / (40 * 60 * math.log10(2))
    assert gain > (0.8 if frequent > 5 else 0.0)


def test_states_start_from_all_texts(spark, monkeypatch):
    def partly(*_, **__):
        raise AssertionError("the model learns from a part of the texts")

    monkeypatch.setattr(type(spark.range(0)), "sample", partly)
    texts = ["a b a c", "b a", "", "c d A b"] * 50
    documents = spark.createDataFrame([(t,) for t in texts], "text string")
    hashes = {w: int(next(words(pa.array([w]), SPACED)).hashes[0]) for w in "abcd"}
    paired = sorted("abc", key=hashes.get)
    expected = Counter()
    for own in (t.lower().split() + ["end"] for t in texts):
        expected.update((paired.index(a) if a in paired else 3, paired.index(b) if b in paired else 3) for a, b in zip(own, own[1:]))
    found = following_words(documents.repartition(3), np.array([hashes[w] for w in paired], np.uint64))
    assert {at: n for at, n in np.ndenumerate(found) if n} == expected
    assert score_documents(documents.withColumn("doc_id", F.lit(1))).count() == len(texts)


def test_odd_rows_and_tables(spark):
    rows = [(1, None, 1), (1, None, 1), (None, "x y", 2), (2, "\x00 \t", 3), (3, "word " * 3000, 4)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score int")
    found = score_documents(documents).collect()
    assert Counter((r["doc_id"], r["n_tokens"]) for r in found) == Counter([(1, 1), (1, 1), (None, 3), (2, 2), (3, 3001)])
    assert all(r["train_tokens"] == 3008 and r["score"] < 0 for r in found)
    assert score_documents(documents.limit(0)).count() == 0
    assert all(r["n_known"] == 0 for r in score_documents(documents, F.lit(True)).collect())


@pytest.mark.parametrize("data_dir", landed_dirs())
def test_frequencies_equal_a_plain_count(spark, data_dir):
    documents = {r["doc_id"]: [w for w in (r["text"] or "").translate({c: c + 32 for c in range(65, 91)}).replace("\x1c", "\x1c").split(" ")]
                 for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", F.regexp_replace("text", r"[\x09-\x0D]", " ").alias("text")).collect()}
    tokens = {k: [w for w in words if w] + [None] for k, words in documents.items()}
    apart = {k: zlib.crc32(str(k).encode()) % 10 == 0 for k in tokens}
    seen = Counter(w for k, own in tokens.items() if not apart[k] for w in own)
    total = sum(seen.values())
    for r in language_model_scores(spark, data_dir).collect():
        own = tokens[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (apart[r["doc_id"]], len(own), sum(seen[w] > 0 for w in own), total)
        assert math.isclose(r["base_score"], sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in own), rel_tol=1e-9)
