"""Benchmark passages in a corpus, found through a positional inverted index.

1. The index holds, for each document, where each word of the benchmark's
   vocabulary stands: posting lists ordered by word. It is stored once.
2. A benchmark item is a set of windows of consecutive words. Each window is
   looked up from its rarest word: the word's postings, moved by its place in the
   window, are intersected with those of the next rarest word, and so on.
3. What is left are exact phrase matches. With ``slop``, windows whose words all
   stand near their rarest word, in any order, are returned as proximity matches.

The index is spread over the cluster by document. The benchmark is the query set:
its vocabulary goes to every task as 8 bytes for each distinct word, its windows in
blocks of about ``BLOCK_WORDS``, so a task's memory does not grow with either table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.llm.tables import Workspace
from govlake.llm.text import ALPHANUMERIC, words

WINDOW = 10
#: Words by which a proximity match may reach beyond its window's length on either side.
SLOP = 2
BLOCK_WORDS = 500_000
#: Words of documents whose postings are laid out at once.
SLICE_WORDS = 1_000_000


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values.astype(np.int32)))


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Items as arrays of word hashes."""
    for batch in batches:
        done = 0
        for found in words(batch.column("text"), ALPHANUMERIC):
            rows = len(found.bounds) - 1
            hashes = pa.ListArray.from_arrays(pa.array(found.bounds.astype(np.int32)), pa.array(found.hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(done, rows), hashes], ["id", "words"])
            done += rows


def _index(vocabulary: np.ndarray):
    """Posting lists of each document: words as places in ``vocabulary``, and positions."""
    near = np.zeros(1 << 16, bool)
    near[vocabulary >> np.uint64(48)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for found in words(batch.column("text"), ALPHANUMERIC):
                maybe = np.flatnonzero(near[found.hashes >> np.uint64(48)])
                place = np.minimum(np.searchsorted(vocabulary, found.hashes[maybe]), len(vocabulary) - 1)
                same = vocabulary[place] == found.hashes[maybe] if len(maybe) else np.zeros(0, bool)
                at, term = maybe[same], place[same]
                row = np.searchsorted(found.bounds, at, "right") - 1
                order = np.argsort(row * len(vocabulary) + term, kind="stable")
                rows = len(found.bounds) - 1
                ends = np.searchsorted(row, np.arange(rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(done, rows), batch.column("id").slice(done, rows), pa.array(np.diff(found.bounds)),
                     _lists(term[order], ends), _lists((at - found.bounds[row])[order], ends)],
                    ["row", "id", "n_words", "terms", "positions"])
                done += rows

    return run


def _term_counts(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    return run


class Windows:
    """Distinct windows of a block of items, as places in the vocabulary, each with its words from rarest to commonest."""

    def __init__(self, items: list[np.ndarray], size: int, frequency: np.ndarray):
        owners, rows = [], []
        for k, terms in enumerate(items):
            length = min(size, len(terms))
            for start in range(len(terms) - length + 1) if length else ():
                owners.append(k)
                rows.append(np.pad(terms[start : start + length], (0, size - length), constant_values=-1))
        self.terms, which = np.unique(np.array(rows, np.int64).reshape(-1, size), axis=0, return_inverse=True)
        order = np.argsort(which.ravel(), kind="stable")
        self.items = np.array(owners, np.int64)[order]
        self.item_bounds = np.searchsorted(which.ravel()[order], np.arange(len(self.terms) + 1))
        self.length = (self.terms >= 0).sum(1)
        rank = np.where(self.terms >= 0, frequency[self.terms], np.iinfo(np.int64).max)
        self.order = np.argsort(rank, axis=1, kind="stable")
        anchor = self.terms[np.arange(len(self.terms)), self.order[:, 0]] if len(self.terms) else np.zeros(0, np.int64)
        self.by_anchor = np.argsort(anchor, kind="stable")
        self.anchor_bounds = np.searchsorted(anchor[self.by_anchor], np.arange(len(frequency) + 1))

    def find(self, term_at: np.ndarray, postings: np.ndarray, slop: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window, first position, position of its rarest word, and exactness of each match; ``term_at`` has free room at both ends."""
        terms = term_at[postings]
        n = self.anchor_bounds[terms + 1] - self.anchor_bounds[terms]
        postings, terms, n = postings[n > 0], terms[n > 0], n[n > 0]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        all_windows = self.by_anchor[np.repeat(self.anchor_bounds[terms], n) + step]
        all_starts = np.repeat(postings, n) - self.order[all_windows, 0]
        window, start = all_windows, all_starts
        for k in range(1, self.order.shape[1]):
            place = self.order[window, k]
            wanted = self.terms[window, place]
            same = (wanted < 0) | (term_at[start + place] == wanted)
            window, start = window[same], start[same]
        exact = np.ones(len(window), bool)
        if slop is not None:
            near, near_start = self._near(term_at, all_windows, all_starts, slop)
            new = ~np.isin(near * len(term_at) + near_start, window * len(term_at) + start)
            window, start = np.append(window, near[new]), np.append(start, near_start[new])
            exact = np.append(exact, np.zeros(new.sum(), bool))
        return window, start, start + self.order[window, 0], exact

    def _near(self, term_at: np.ndarray, window: np.ndarray, start: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows whose words all stand, as often as they occur in the window, at most ``slop`` words outside its place."""
        size = self.order.shape[1]
        for k in range(1, size):  # the next rarest word first, so that few candidates are left soon
            place = self.order[window, k]
            wanted = self.terms[window, place]
            held, needed = np.zeros(len(window), np.int8), np.zeros(len(window), np.int8)
            for at in range(-slop, size + slop):
                held += (term_at[start + at] == wanted) & (at < self.length[window] + slop)
            for at in range(size):
                needed += self.terms[window, at] == wanted
            same = (wanted < 0) | (held >= needed)
            window, start = window[same], start[same]
        return window, start


def _match(windows: Windows, slop: int | None):
    room = windows.order.shape[1] + (slop or 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("n_words").to_numpy()
            ends = np.cumsum(lengths)
            first = 0
            while first < len(lengths):
                before = ends[first] - lengths[first]
                last = max(first + 1, int(np.searchsorted(ends, before + SLICE_WORDS, "right")))
                part = batch.slice(first, last - first)
                bases = room + np.cumsum(lengths[first:last] + room) - lengths[first:last] - room
                held = np.diff(part.column("terms").offsets.to_numpy())
                postings = part.column("positions").flatten().to_numpy() + np.repeat(bases, held)
                term_at = np.full(bases[-1] + lengths[last - 1] + 2 * room, -2, np.int64)
                term_at[postings] = part.column("terms").flatten().to_numpy()
                window, start, anchor, exact = windows.find(term_at, postings, slop)
                n = windows.item_bounds[window + 1] - windows.item_bounds[window]
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                item = windows.items[np.repeat(windows.item_bounds[window], n) + step]
                row = np.searchsorted(bases, np.repeat(anchor, n), "right") - 1
                found = pd.DataFrame({
                    "row": part.column("row").to_numpy()[row], "row_at": row, "item": item, "exact": np.repeat(exact, n),
                    "start": np.repeat(start, n) - bases[row], "length": np.repeat(windows.length[window], n)})
                # Windows of an item that overlap or touch make one passage.
                found = found.sort_values(["row", "item", "exact", "start"], ignore_index=True)
                end = np.minimum(found["start"] + found["length"], lengths[first:last][found["row_at"]])
                found["start"] = found["start"].clip(lower=0)
                same = found[["row", "item", "exact"]].eq(found[["row", "item", "exact"]].shift()).all(axis=1)
                passage = (~(same & (found["start"] <= end.shift()))).cumsum()
                spans = found.assign(end=end).groupby(passage).agg(
                    row=("row", "first"), item=("item", "first"), exact=("exact", "first"), start=("start", "first"), end=("end", "max"))
                yield pa.RecordBatch.from_pandas(spans.astype({"start": "int64", "end": "int64"}), preserve_index=False)
                first = last

    return run


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int | None = None,
                      id_column: str = "doc_id", item_column: str = "item_id", text_column: str = "text",
                      block_words: int = BLOCK_WORDS) -> DataFrame:
    """Columns ``id_column``, n_words and matches, one row for each row of ``documents``.

    ``matches`` is an array of (item, start, end, exact): passages by word position,
    end exclusive, that consist of windows of the item. With ``slop``, those that are
    not exact hold all words of a window nearby, in any order. Words are runs of ASCII
    letters and digits (A-Z as a-z) and of any non-ASCII characters. An item with
    fewer words than a window is one window. Null texts and items without words
    match nothing; repeated rows are returned as often as they occur. Other columns
    are not read.
    """
    work = Workspace(documents.sparkSession, "benchmark-matches")
    item_type = benchmark.schema[item_column].dataType.simpleString()
    items = work.keep(benchmark.select(F.col(item_column).alias("id"), F.col(text_column).cast("string").alias("text")).distinct()
                      .mapInArrow(_hash_words, f"id {item_type}, words array<long>").where("size(words) > 0"), "items")
    distinct = items.select(F.explode("words").alias("word")).distinct().toArrow().column("word")
    vocabulary = np.sort(distinct.to_numpy().view(np.uint64))
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                             F.col(text_column).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    index = work.keep(texts.mapInArrow(_index(vocabulary if len(vocabulary) else np.zeros(1, np.uint64)),
                                       f"row long, id {id_type}, n_words long, terms array<int>, positions array<int>"), "index")
    spans = None
    if len(vocabulary):
        counts = index.select("terms").mapInArrow(_term_counts(len(vocabulary)), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
        frequency = np.zeros(len(vocabulary), np.int64)
        frequency[counts.column("term").to_numpy()] = counts.column("n").to_numpy()
        blocks = -(-items.agg(F.sum(F.size("words"))).first()[0] // block_words)
        for block in range(blocks):
            held = items.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).toArrow()
            if not held.num_rows:
                continue
            terms = [np.searchsorted(vocabulary, np.array(x.as_py(), np.int64).view(np.uint64)) for x in held.column("words")]
            found = index.select("row", "n_words", "terms", "positions").mapInArrow(
                _match(Windows(terms, window, frequency), slop), "row long, item long, exact boolean, start long, end long")
            names = F.lit(held.column("id").to_pylist()) if held.num_rows < 2 else F.array(*[F.lit(x).cast(item_type) for x in held.column("id").to_pylist()])
            found = found.select("row", F.struct(F.get(names, F.col("item").cast("int")).alias("item"), "start", "end", "exact").alias("match"))
            spans = found if spans is None else spans.unionByName(found)
    if spans is None:
        spans = index.where("false").select("row", F.struct(
            F.lit(None).cast(item_type).alias("item"), F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("end"), F.lit(True).alias("exact")).alias("match"))
    matches = spans.groupBy("row").agg(F.sort_array(F.collect_set("match")).alias("matches"))
    return index.select("row", "id", "n_words").join(matches, "row", "left").select(
        F.col("id").alias(id_column), "n_words", F.coalesce("matches", F.array().cast(matches.schema["matches"].dataType)).alias("matches"))


def covered_words(matches: F.Column) -> F.Column:
    """Words inside at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("n"), zero.alias("reached")),
        lambda done, s: F.struct((done["n"] + F.greatest(zero, s["end"] - F.greatest(s["start"], done["reached"]))).alias("n"),
                                 F.greatest(s["end"], done["reached"]).alias("reached")),
        lambda done: done["n"])
