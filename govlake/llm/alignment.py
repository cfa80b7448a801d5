"""Which tokens of two vocabularies cover the same text, and how often they meet.

Tokens of both vocabularies are laid over the bytes of each text. Where two of them end
at the same byte they are linked, and the links cut the text into groups that both
vocabularies spell in full. Tables of tokens are Arrow tables throughout: lists are
flattened with the text of each token beside it, cumulative sums give the byte at which each
token ends, and a hash join on (text, end) finds the links. Pairs of ids are counted
in each task first and then over the corpus.

A linked pair has one token that is a suffix of the other. So there are never more
different pairs than the two vocabularies have bytes, half a million here, and
their counts fit into every task whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.llm.tables import Workspace
from govlake.llm.text import chunks
from govlake.llm.tokens import Encoded, byte_vocabulary, piece_vocabulary

#: Text that is aligned at once.
ALIGNED_BYTES = 1 << 19

_ALIGNED = "id {id}, n_a bigint, n_b bigint, n_groups bigint, groups string, links binary"
_PAIR = np.dtype([("a", "<u2"), ("b", "<u2")])


class Side(NamedTuple):
    """One vocabulary as Arrow columns, by id."""

    spelled: pa.Array  # the bytes of each token
    sizes: pa.Array  # their number
    names: pa.Array  # the id in decimal

    @classmethod
    def of(cls, tokens: list[bytes]) -> Side:
        spelled = pa.array(tokens, pa.large_binary())
        return cls(spelled, pc.binary_length(spelled), pa.array(map(str, range(len(tokens))), pa.large_string()))

    def tokens(self, encoded: Encoded) -> pa.Table:
        """One row for each token: its text, the byte of this text behind it, its id and its place."""
        lists = pa.LargeListArray.from_arrays(pa.array(encoded.bounds), pa.array(encoded.ids))
        text, ids = pc.list_parent_indices(lists), pc.list_flatten(lists)
        total = pc.cumulative_sum(self.sizes.take(ids))
        before = pa.array(np.concatenate(([0], total.to_numpy()))[encoded.bounds[:-1]])
        return pa.table({"text": text, "end": pc.subtract(total, before.take(text)), "id": ids, "place": pa.array(np.arange(len(ids)))})


def _joined(lists: np.ndarray, values: pa.Array, separator: str) -> pa.Array:
    """The values of each list, whose bounds are given, as one string."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(lists, pa.int32()), values), pa.scalar(separator, values.type))


def _spelled(side: Side, encoded: Encoded) -> pa.Array:
    return _joined(encoded.bounds, side.spelled.take(pa.array(encoded.ids)), b"")


def _only(encoded: Encoded, whole: np.ndarray) -> Encoded:
    """The same rows, those that are not ``whole`` without ids."""
    if whole.all():
        return encoded
    sizes = np.diff(encoded.bounds)
    return Encoded(encoded.first, encoded.ids[np.repeat(whole, sizes)], np.concatenate(([0], np.cumsum(sizes * whole))))


def align(texts: pa.Array, a: Encoded, b: Encoded, one: Side, other: Side) -> tuple[Encoded, Encoded, pa.Array, np.ndarray, np.ndarray]:
    """Tokens of both sides, groups as text, linked id pairs, and the bounds of each row's links.

    Rows that a vocabulary can't spell exactly, and empty ones, have no tokens.
    """
    whole = np.diff(a.bounds) > 0
    for side, encoded in ((one, a), (other, b)):
        whole &= pc.equal(_spelled(side, encoded), texts).to_numpy(zero_copy_only=False)
    a, b = _only(a, whole), _only(b, whole)
    links = one.tokens(a).join(other.tokens(b), ["text", "end"], join_type="inner", right_suffix="_b", use_threads=False)
    links = links.take(pc.sort_indices(links["place"]))
    last_a, last_b = links["place"].to_numpy(), links["place_b"].to_numpy()
    bounds = np.searchsorted(last_a, a.bounds)
    sides = [_joined(np.concatenate(([0], last + 1)), side.names.take(pa.array(encoded.ids)), ",") for side, encoded, last in ((one, a, last_a), (other, b, last_b))]
    groups = _joined(bounds, pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string())), ";")
    pairs = np.empty(len(links), _PAIR)
    pairs["a"], pairs["b"] = links["id"].to_numpy(), links["id_b"].to_numpy()
    return a, b, groups, pairs, bounds


def _align(folder: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte, piece = byte_vocabulary(folder, special=False), piece_vocabulary(folder)
        one, other = Side.of(byte.tokens), Side.of(piece.tokens)
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            blank, nothing = pa.scalar(b" ", texts.type), pa.scalar(b"", texts.type)
            for first, offsets, _ in chunks(batch.column("text"), ALIGNED_BYTES):
                # Both vocabularies spell words with the space before them; an empty text has no tokens.
                rows = texts.slice(first, len(offsets) - 1).fill_null(nothing)
                rows = pc.if_else(pc.equal(rows, nothing), nothing, pc.binary_join_element_wise(blank, rows, nothing))
                _, offsets, data = next(chunks(rows, limit=rows.nbytes))
                a, b, groups, pairs, bounds = align(rows, byte.encoder.rows(first, offsets, data), piece.encoder.rows(first, offsets, data), one, other)
                links = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(bounds * _PAIR.itemsize), pa.py_buffer(pairs)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, len(rows)), *[pa.array(np.diff(x)) for x in (a.bounds, b.bounds, bounds)], groups.cast(pa.string()), links.cast(pa.binary())],
                    ["id", "n_a", "n_b", "n_groups", "groups", "links"])
                # Joins leave memory behind that Arrow would keep for later ones.
                pa.default_memory_pool().release_unused()

    return run


def _pairs(column: pa.Array) -> np.ndarray:
    """All linked pairs of a column."""
    return np.frombuffer(b"".join(column.to_pylist()), _PAIR)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair is linked in this task."""
    total = pa.table({"a": pa.array([], pa.int32()), "b": pa.array([], pa.int32()), "n": pa.array([], pa.int64())})
    for batch in batches:
        pairs = _pairs(batch.column("links"))
        own = pa.table({"a": pairs["a"].astype(np.int32), "b": pairs["b"].astype(np.int32)}).group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")])
        both = pa.concat_tables([total, own.rename_columns(["a", "b", "n"])])
        total = both.group_by(["a", "b"], use_threads=False).aggregate([("n", "sum")]).rename_columns(["a", "b", "n"])
    yield from total.to_batches()


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids (a, b) is linked in all documents: n."""
    return aligned.select("links").mapInArrow(_count, "a int, b int, n bigint").groupBy("a", "b").agg(F.sum("n").alias("n"))


def _rate(counts: pa.Table):
    """Turns a column of links into numbers of links, of those with their second id's best partner, and the sum of counts."""
    code = counts["a"].to_numpy().astype(np.int64) << 16 | counts["b"].to_numpy()
    order = np.argsort(code)
    code, n = code[order], counts["n"].to_numpy()[order]
    most = np.zeros(1 << 16, np.int64)
    np.maximum.at(most, code & 0xFFFF, n)
    best = n == most[code & 0xFFFF]

    def run(links: pa.Array) -> pa.Array:
        pairs = _pairs(links)
        at = np.searchsorted(code, pairs["a"].astype(np.int64) << 16 | pairs["b"])
        sizes = pc.binary_length(links).to_numpy().astype(np.int64) // _PAIR.itemsize
        ends = np.concatenate(([0], np.cumsum(sizes)))
        sums = [np.concatenate(([0], np.cumsum(x[at], dtype=np.int64)))[ends] for x in (best, n)]
        return pa.StructArray.from_arrays([pa.array(sizes), *[pa.array(np.diff(x)) for x in sums]], ["n_links", "n_best", "count_sum"])

    return F.arrow_udf(run, "n_links bigint, n_best bigint, count_sum bigint")


def align_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """How the vocabularies ``byte_bpe_50k.json`` (a) and ``piece_bpe_32k.model`` (b) spell each document.

    Returns ``id_column``, n_a and n_b (tokens), n_groups, groups and links. groups reads
    ``a1,a2|b1;a3|b2,b3``: ids of both sides between bytes at which both end. links holds the pairs of ids that end
    together, for ``rate_links``. Null and empty texts, and texts that a vocabulary doesn't spell
    exactly, have no tokens, numbers of 0 and empty groups. Strings of special tokens are text. Repeated
    rows and null ids are rows like any others; other columns are not read.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = _ALIGNED.format(id=texts.schema["id"].dataType.simpleString())
    return texts.mapInArrow(_align(tokenizer_dir), schema).withColumnRenamed("id", id_column)


def rate_links(aligned: DataFrame) -> DataFrame:
    """Replace the column ``links`` of aligned documents by what the whole corpus says about them.

    n_links is their number, n_best that of links whose pair is met as often as any pair of its id b,
    and count_sum how often the linked pairs are met, added up over the links. ``aligned`` is written
    once, so columns that aren't needed should be dropped before.
    """
    aligned = Workspace(aligned.sparkSession, "alignment").keep(aligned, "aligned")
    rated = aligned.withColumn("_rated", _rate(count_links(aligned).toArrow())("links"))
    return rated.select(*[c for c in aligned.columns if c != "links"], "_rated.*")
