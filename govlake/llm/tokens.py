"""Token ids of whole text columns, with every distinct stretch of text encoded once.

Most words of a corpus repeat. A column is cut at spaces where no token of the
vocabulary can reach across, the stretches are hashed, and only those that the
process has not met yet go through the tokenizer; ids are then gathered with NumPy.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken

from govlake.llm.text import chunks, stretch_hashes

#: How the byte-level vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Known stretches and ids that a process keeps before it starts anew.
CACHED_STRETCHES, CACHED_IDS = 600_000, 4_000_000

# A space belongs to the word behind it unless white space may follow: ASCII white space and
# control characters, or the first byte of a wider white space character.
_FOLLOWS_SPACE = np.ones(256, bool)
_FOLLOWS_SPACE[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False


class Encoded(NamedTuple):
    """Ids of consecutive rows of a column."""

    first: int  # the first row
    ids: np.ndarray
    bounds: np.ndarray  # row first + i has the ids bounds[i]:bounds[i + 1]


class ColumnEncoder:
    """Encodes text columns with ``encode``, which turns a list of texts into lists of ids.

    With ``special``, ``encode`` knows special tokens by their strings, all of which begin with "<".
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], special: bool = False):
        self.encode = encode
        self.joins = _FOLLOWS_SPACE.copy()
        self.joins[ord("<")] &= not special
        self._forget()

    def _forget(self) -> None:
        self.known, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # hashes in order, and where their ids are
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _cut(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The first byte of each stretch."""
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-2] = (data[1:-1] == 0x20) & (data[:-2] != 0x20) & self.joins[data[2:]]
        # A space at the end of a row is followed by nothing of its own.
        begins[offsets[1:] - 1] = False
        begins[offsets] = True
        return np.flatnonzero(begins[:-1])

    def _places(self, distinct: np.ndarray, starts: np.ndarray, ends: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Where the ids of each distinct stretch are kept."""
        if len(self.known) > CACHED_STRETCHES or len(self.ids) > CACHED_IDS:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        held = at < len(self.known)
        held[held] = self.known[at[held]] == distinct[held]
        new = np.flatnonzero(~held)
        places = np.empty(len(distinct), np.int64)
        places[held] = self.places[at[held]]
        if len(new):
            text = data.tobytes()
            found = self.encode([text[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            places[new] = np.arange(len(self.known), len(self.known) + len(new))
            self.known, self.places = np.insert(self.known, at[new], distinct[new]), np.insert(self.places, at[new], places[new])
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(list(map(len, found)))))
            self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.int32)))
        return places

    def column(self, texts: pa.Array) -> Iterator[Encoded]:
        """The ids of every row; a null is an empty text."""
        for first, offsets, data in chunks(texts):
            yield self.rows(first, offsets, data)

    def rows(self, first: int, offsets: np.ndarray, data: np.ndarray) -> Encoded:
        """The ids of one chunk of a column."""
        if not len(data):
            return Encoded(first, np.zeros(0, np.int32), np.zeros(len(offsets), np.int64))
        starts = self._cut(offsets, data)
        distinct, at, which = np.unique(stretch_hashes(data, starts), return_index=True, return_inverse=True)
        ends = np.append(starts[1:], len(data))
        place = self._places(distinct, starts[at], ends[at], data)[which]
        sizes = self.ends[place + 1] - self.ends[place]
        total = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(self.ends[place] - total[:-1], sizes) + np.arange(total[-1])]
        return Encoded(first, ids, total[np.searchsorted(starts, offsets)])


def _bytes_of_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, others in order from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _folder(folder: str | None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]


class ByteVocabulary:
    """The byte-level vocabulary ``byte_bpe_50k.json`` in ``folder`` (default: the environment's TOKENIZER_DIR)."""

    def __init__(self, folder: str | None = None, special: bool = True):
        with open(os.path.join(_folder(folder), "byte_bpe_50k.json"), encoding="utf-8") as file:
            entries = json.load(file)["model"]["vocab"]
        values = _bytes_of_characters()
        entries.pop(END_OF_TEXT, None)
        ranks = {bytes(map(values.__getitem__, entry)): number for entry, number in entries.items()}
        self.tokens = sorted(ranks, key=ranks.__getitem__)
        encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        plain = encoding.encode_ordinary

        def encode(text: str) -> list[int]:
            return encoding.encode(text, allowed_special="all") if special and END_OF_TEXT in text else plain(text)

        self.encoder = ColumnEncoder(lambda texts: list(map(encode, texts)), special)


class PieceVocabulary:
    """The vocabulary ``piece_bpe_32k.model`` in ``folder``, for texts that begin with a space.

    The tokenizer itself puts a space before each text, so the first one is taken off.
    """

    def __init__(self, folder: str | None = None):
        model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(_folder(folder), "piece_bpe_32k.model"))
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.tokens = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.encoder = ColumnEncoder(lambda texts: model.encode([t[1:] for t in texts], num_threads=1))


@cache
def byte_vocabulary(folder: str | None = None, special: bool = True) -> ByteVocabulary:
    """The process's own ``ByteVocabulary``, which keeps what it has met from task to task."""
    return ByteVocabulary(folder, special)


@cache
def piece_vocabulary(folder: str | None = None) -> PieceVocabulary:
    """The process's own ``PieceVocabulary``."""
    return PieceVocabulary(folder)
