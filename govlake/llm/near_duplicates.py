"""Near-duplicate documents by MinHash banding and verified Jaccard similarity.

1. Each text becomes its set of distinct word shingles, a 128-bit fingerprint of
   that set, and the minima of ``BANDS * ROWS`` universal hash functions.
   Documents with equal sets form one class from here on, however many there are.
2. Classes that agree on all minima of a band share a bucket. Two sets with a
   similarity of 0.85 share none with a probability of 0.0001.
3. Within each bucket full sets are compared until its members' components are
   known. Only one link for each member leaves a task. Large buckets are cut into
   blocks, and each pair of blocks is its own task, so memory stays bounded.
4. Links become components by large-star and small-star.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.llm.components import connected_components
from govlake.llm.tables import Workspace, grouped
from govlake.llm.text import SPACED, mix, shingles, words

BANDS, ROWS = 16, 5
#: Shingles of a bucket that one side of a comparison task holds (8 bytes each).
BLOCK_SHINGLES = 1_000_000

_HASHES = BANDS * ROWS
_FACTORS = mix(np.arange(1, _HASHES + 1, dtype=np.uint64) * np.uint64(0xBF58476D1CE4E5B9)) | np.uint64(1)
_TERMS = mix(np.arange(1, _HASHES + 1, dtype=np.uint64) * np.uint64(0x94D049BB133111EB))


def _sets(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct shingles of consecutive rows, concatenated, and each row's number of them."""
    for found in words(column, SPACED):
        rows, hashes = shingles(found, size)
        bounds = np.searchsorted(rows, np.arange(len(found.bounds)))
        parts = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield np.concatenate(parts), np.array([len(p) for p in parts], np.int64)


def _fingerprints(flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """16 bytes for each set."""
    sums = [np.add.reduceat(mix(flat ^ np.uint64(k)), starts) for k in (0x51ED27, 0xA5A5A5A5A5)]
    return np.stack(sums, 1).view("S16").ravel() if len(starts) else np.zeros(0, "S16")


def _binary(rows: np.ndarray, width: int, valid: np.ndarray) -> pa.Array:
    """Fixed-size byte rows as a binary column that is null where ``valid`` is false."""
    ends = np.concatenate(([0], np.cumsum(valid * width))).astype(np.int32)
    nulls = pa.py_buffer(np.packbits(valid, bitorder="little").tobytes())
    return pa.Array.from_buffers(pa.binary(), len(valid), [nulls, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def _describe(size: int, minima: bool):
    """Replace the last column, ``text``, by n_shingles and fingerprint, and by the minima or the set itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for flat, counts in _sets(batch.column("text"), size):
                valid = counts > 0
                starts = (np.cumsum(counts) - counts)[valid]
                own = batch.slice(done, len(counts))
                done += len(counts)
                prints = _binary(_fingerprints(flat, starts), 16, valid)
                if minima:
                    least = np.empty((len(starts), _HASHES), np.uint32)
                    if len(starts):
                        for k in range(_HASHES):
                            hashed = flat * _FACTORS[k]
                            hashed += _TERMS[k]
                            least[:, k] = np.minimum.reduceat(hashed, starts) >> np.uint64(32)
                    last = _binary(least, 4 * _HASHES, valid)
                else:
                    ends = np.concatenate(([0], np.cumsum(counts * 8)))
                    last = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(flat)])
                    last = last.cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*own.columns[:-1], pa.array(counts), prints, last],
                    [*own.schema.names[:-1], "n_shingles", "fingerprint", "minima" if minima else "shingles"])

    return run


def linked(sets: list[np.ndarray], similarity: float, left: np.ndarray | None = None) -> np.ndarray:
    """Component (its first member) of each set under ``100 * intersection >= similarity * union``.

    ``left`` marks one side of a pair of blocks: then only links between the sides count.
    """
    flat, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    coded = np.split(codes, np.cumsum(sizes)[:-1])
    label = np.arange(len(sets))
    marks = np.zeros(len(flat), bool)
    for u in range(len(sets) - 1) if left is None else np.flatnonzero(left):
        others = label != label[u]
        if left is None:
            others[: u + 1] = False
        else:
            others &= ~left
        others &= (100 * np.minimum(sizes, sizes[u]) >= similarity * np.maximum(sizes, sizes[u]))
        others = np.flatnonzero(others)
        if not len(others):
            continue
        marks[coded[u]] = True
        lengths = sizes[others]
        both = np.add.reduceat(marks[np.concatenate([coded[v] for v in others])], np.cumsum(lengths) - lengths, dtype=np.int64)
        marks[coded[u]] = False
        met = others[100 * both >= similarity * (lengths + sizes[u] - both)]
        if len(met):
            joined = np.unique(np.append(label[met], label[u]))
            label[np.isin(label, joined)] = joined[0]
    return label


def _tagged(minima: bytes) -> np.ndarray:
    """Minima as a set: two such sets have in common what two signatures agree on."""
    return (np.arange(_HASHES, dtype=np.uint64) << np.uint64(32)) | np.frombuffer(minima, np.uint32)


def _compare(similarity: float, exact: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, ["bucket", "one", "two"]):
            sets = [np.frombuffer(x.as_py(), np.uint64) if exact else _tagged(x.as_py()) for x in group.column("compared")]
            crossed = group.column("one")[0].as_py() != group.column("two")[0].as_py()
            left = group.column("is_one").to_numpy() if crossed else None
            label = linked(sets, similarity, left)
            a = np.flatnonzero(label != np.arange(len(label)))
            if len(a):
                prints = group.column("fingerprint").combine_chunks()
                yield pa.RecordBatch.from_arrays([prints.take(pa.array(a)), prints.take(pa.array(label[a]))], ["a", "b"])

    return run


def near_duplicate_classes(documents: DataFrame, similarity: int = 85, shingle_words: int = 5, id_column: str = "doc_id",
                           text_column: str = "text", block_shingles: int = BLOCK_SHINGLES, exact: bool = True) -> DataFrame:
    """Columns ``id_column``, n_shingles, component_id, kept and text_hash, one row for each document.

    Words are runs of anything but ASCII white space, with A-Z as a-z. Documents
    are linked if their sets' similarity is at least ``similarity`` per cent;
    ``component_id`` is the least id that links lead to. Texts that are null or
    without words are linked with nothing. Rows with a null id get the least id
    of documents with the same set and their links (null if there is none);
    repeated rows are returned as often as they occur, all with the same class.
    ``text_hash`` is the text's xxhash64 and tells rows apart that repeat an id.
    Other columns of ``documents`` are not read.

    Without ``exact``, the share of equal minima stands for the similarity (standard
    error: 0.045). Texts are then read once, and only signatures are shuffled.
    """
    work = Workspace(documents.sparkSession, "near-duplicates")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    described = work.keep(texts.select("id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        _describe(shingle_words, minima=True), f"id {id_type}, text_hash long, n_shingles long, fingerprint binary, minima binary"), "described")

    classes = described.where("n_shingles > 0").groupBy("fingerprint").agg(
        F.min("id").alias("id"), F.min("n_shingles").alias("n_shingles"), F.min("minima").alias("minima"))
    classes = work.keep(classes, "classes")
    width = 4 * ROWS
    size = F.col("n_shingles") if exact else F.lit(_HASHES)
    banded = classes.where("id is not null").select("fingerprint", size.alias("size"), F.explode(F.array(*[
        F.xxhash64(F.lit(k), F.substring("minima", 1 + k * width, width)) for k in range(BANDS)])).alias("bucket"))
    # Buckets of equal members are compared once.
    shared = banded.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("total"), F.bit_xor(F.xxhash64("fingerprint")).alias("x"),
        F.bit_xor(F.xxhash64("fingerprint", F.lit(1))).alias("y"),
    ).where("n > 1").groupBy("n", "total", "x", "y").agg(F.min("bucket").alias("bucket"))
    blocks = F.ceil(F.col("total") / block_shingles).cast("long")
    members = work.keep(banded.join(shared, "bucket").select(
        "bucket", "fingerprint", blocks.alias("blocks"), F.pmod(F.xxhash64("fingerprint", F.lit(2)), blocks).alias("own")), "members")

    if exact:
        wanted = classes.join(members.select("fingerprint").distinct(), "fingerprint").select("id", F.col("fingerprint").alias("expected"))
        sets = texts.join(wanted.select("id").distinct(), "id").mapInArrow(
            _describe(shingle_words, minima=False), f"id {id_type}, n_shingles long, fingerprint binary, shingles binary")
        # Ids can repeat with other texts; only the class's own text counts, once.
        sets = sets.join(wanted, (sets["id"] == wanted["id"]) & (sets["fingerprint"] == wanted["expected"]), "left_semi").select(
            "fingerprint", F.col("shingles").alias("compared"))
    else:
        sets = classes.select("fingerprint", F.col("minima").alias("compared"))
        # Of 2n minima, n * s agree at a similarity of s: as sets they have s / (2 - s) in common.
        similarity = 100 * similarity / (200 - similarity)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    tasks = members.withColumn("other", other).select(
        "bucket", "fingerprint", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"),
        (F.col("own") <= F.col("other")).alias("is_one"))
    links = (tasks.join(sets, "fingerprint")
             .repartition("bucket", "one", "two").sortWithinPartitions("bucket", "one", "two")
             .mapInArrow(_compare(similarity, exact), "a binary, b binary"))
    components = connected_components(links, work)

    labelled = classes.select("fingerprint", "id").join(components, classes["fingerprint"] == components["node"], "left").select(
        "fingerprint", "id", F.coalesce("component", "fingerprint").alias("component"))
    least = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    named = labelled.join(least, "component").select("fingerprint", "component_id")
    return described.select("id", "text_hash", "n_shingles", "fingerprint").join(named, "fingerprint", "left").select(
        F.col("id").alias(id_column), "text_hash", "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.col("component_id").isNull())).select(
        id_column, "n_shingles", "component_id", "kept", "text_hash")
