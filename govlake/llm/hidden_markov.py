"""A hidden Markov model over sequences of words, for whole columns of texts at once.

Texts are laid out by time: the first words of all texts, then all second words, and so
on, longest texts first. One matrix product then moves all texts a word onwards.

An emission is a word's share in the corpus times its leaning towards a state,
P(word | state) / P(word), so words without a known leaning say nothing about the state.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

STATES = 8
#: Sequences that the model learns from are cut after so many words, which bounds memory; scores are of whole texts.
TRAINED_WORDS = 1024
#: Words whose states are inferred together.
BATCH_WORDS = 1 << 18
#: Weight, in words seen, of the belief that a word leans to no state.
PRIOR = 0.5


class Chain(NamedTuple):
    """How states follow each other."""

    first: np.ndarray
    moves: np.ndarray  # from the row's state to the column's

    @classmethod
    def start(cls, states: int = STATES) -> Chain:
        """All states alike, but each rather stays than moves."""
        return cls(np.full(states, 1 / states), np.full((states, states), 0.5 / states) + np.eye(states) / 2)

    @classmethod
    def learned(cls, first: np.ndarray, moves: np.ndarray) -> Chain:
        """From expected numbers of first states and of moves."""
        first, moves = first + 1, moves + 1
        return cls(first / first.sum(), moves / moves.sum(1, keepdims=True))


class Layout(NamedTuple):
    """Sequences by time."""

    order: np.ndarray  # the sequences, longest first
    steps: np.ndarray  # places of each time's words: steps[t]:steps[t + 1]
    place: np.ndarray  # the place of each word

    @classmethod
    def of(cls, sizes: np.ndarray) -> Layout:
        """Sequences of ``sizes`` words (none of 0) that follow each other."""
        order = np.argsort(-sizes, kind="stable")
        longer = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0)), "right")
        steps = np.concatenate(([0], np.cumsum(longer)))
        rank = np.empty(len(sizes), np.int64)
        rank[order] = np.arange(len(sizes))
        time = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return cls(order, steps, steps[time] + np.repeat(rank, sizes))


def forward(chain: Chain, emitted: np.ndarray, steps: np.ndarray, keep: bool = False) -> np.ndarray:
    """The scale of each word, whose product is the likelihood; with ``keep``, ``emitted`` becomes the scaled forward variables."""
    kind = emitted.dtype
    moves, first, scale = chain.moves.astype(kind), chain.first.astype(kind), np.empty(len(emitted), kind)
    ones, held = np.ones(emitted.shape[1], kind), None
    bounds = steps.tolist()
    for a, b in zip(bounds[:-1], bounds[1:]):
        now = emitted[a:b]
        own = now * first if held is None else (held[: b - a] @ moves) * now
        total = own @ ones
        own /= total[:, None]
        scale[a:b], held = total, own
        if keep:
            emitted[a:b] = own
    return scale


def expected(chain: Chain, emitted: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probabilities of the states given its whole sequence, and the expected number of moves."""
    moves = chain.moves.astype(np.float32)
    back = np.ascontiguousarray(moves.T)
    reached = emitted.copy()
    scale = forward(chain, reached, steps, keep=True)
    emitted /= scale[:, None]
    later = np.ones_like(emitted)  # scaled backward variables; a sequence's last word keeps 1
    counts = np.zeros(moves.shape)
    bounds = steps.tolist()
    for t in range(len(bounds) - 2, 0, -1):
        before, a, b = bounds[t - 1], bounds[t], bounds[t + 1]
        ahead = emitted[a:b] * later[a:b]
        later[before : before + b - a] = ahead @ back
        counts += reached[before : before + b - a].T @ ahead
    return reached * later, counts * chain.moves


def pieces(sizes: np.ndarray, most: int = TRAINED_WORDS) -> np.ndarray:
    """Sizes of the sequences that texts of ``sizes`` words are cut into."""
    number = -(-sizes // most)
    cut = np.full(number.sum(), most, np.int64)
    ends = np.cumsum(number)[number > 0] - 1
    cut[ends] = (sizes - (number - 1) * most)[number > 0]
    return cut


class Counts:
    """Expected numbers from the sequences seen so far."""

    def __init__(self, words: int, states: int = STATES):
        self.words = np.zeros((states, words))
        self.first, self.moves = np.zeros(states), np.zeros((states, states))

    def add(self, chain: Chain, leaning: np.ndarray, tokens: np.ndarray, sizes: np.ndarray) -> None:
        """Infer the states of texts of ``sizes`` words; ``leaning`` has a row for each number in ``tokens``."""
        sizes = pieces(sizes)
        ends = np.cumsum(sizes)
        start = at = 0
        while at < len(sizes):
            stop = max(at + 1, int(np.searchsorted(ends, start + BATCH_WORDS, "right")))
            own, layout = tokens[start : ends[stop - 1]], Layout.of(sizes[at:stop])
            placed = np.empty_like(own)
            placed[layout.place] = own
            states, moves = expected(chain, leaning[placed], layout.steps)
            for k, column in enumerate(states.T):
                self.words[k] += np.bincount(placed, column, self.words.shape[1])
            self.first += states[: layout.steps[1]].sum(0)
            self.moves += moves
            start, at = ends[stop - 1], stop


def leanings(counts: np.ndarray, share: np.ndarray | None = None) -> np.ndarray:
    """P(word | state) / P(word) from expected numbers, one row for each word and column for each state.

    ``share`` is each state's part of all tokens (default: of those in ``counts``).
    """
    share = np.maximum(counts.sum(0) / max(counts.sum(), 1) if share is None else share, 1e-9)
    return ((counts + PRIOR * share) / ((counts.sum(1, keepdims=True) + PRIOR) * share)).astype(np.float32)


#: Leanings are kept as one byte each: sixteenths of a power of two around 1.
_STEPS, _MIDDLE = 16, 128


def packed(leaning: np.ndarray) -> np.ndarray:
    """Leanings as bytes, 4 % apart, between 1/256 and 246."""
    return np.clip(np.rint(np.log2(leaning) * _STEPS) + _MIDDLE, 0, 255).astype(np.uint8)


_UNPACKED = np.exp2((np.arange(256) - _MIDDLE) / _STEPS)


def unpacked(codes: np.ndarray) -> np.ndarray:
    """The leanings that bytes stand for."""
    return _UNPACKED[codes]


def fit_pairs(pairs: np.ndarray, rounds: int, states: int = STATES, seed: int = 1) -> tuple[Chain, np.ndarray]:
    """Expectation maximisation on how often each word (row) is followed by each word (column).

    Returns the chain and each word's leanings. Every pair counts as a sequence of two words.
    """
    emitted = np.exp(np.random.default_rng(seed).normal(0, 0.3, (states, len(pairs)))) * (pairs.sum(0) + pairs.sum(1) + 1e-9)
    emitted /= emitted.sum(1, keepdims=True)
    joint = Chain.start(states).moves / states
    for _ in range(rounds if pairs.any() else 0):
        ahead, before = joint @ emitted, joint.T @ emitted
        weight = pairs / np.maximum(emitted.T @ ahead, 1e-300)
        first, second = ahead @ weight.T, before @ weight
        joint = joint * (emitted @ weight @ emitted.T)
        emitted = emitted * (first + second) + 1e-12
        joint, emitted = joint / joint.sum(), emitted / emitted.sum(1, keepdims=True)
    counts = emitted * (joint.sum(0) + joint.sum(1))[:, None] * max(pairs.sum(), 1)
    return Chain.learned(joint.sum(1) * pairs.sum(), joint * pairs.sum()), leanings(counts.T)
