"""Stretches of text that repeat themselves word by word, and texts without the repeats.

The words of a text are named by a dictionary of basic factors: for each power of two,
equal names stand for equal stretches of that many words, and a name of twice the length
is a pair of names. An occurrence whose successor lies within twice that length proposes
their distance as a period. Neighbouring positions that propose the same period form one
progression, which reaches as far as the period holds once the length is no less than it;
shorter pieces of the same run, found at lesser lengths, are dropped. Only positions whose
stretch occurs again are looked at for the next length, so ordinary text costs little
more than naming its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.llm.text import CASED, Words, mix, words

MIN_LENGTH = 6
#: How often a run holds its period at least. Three is the least number for which all runs are found.
MIN_EXPONENT = 4

_FOUND = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def _progressions(found: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First word, word behind the last and period of repeating stretches, for each length of factors."""
    rows = found.rows()
    last = found.bounds[1:][rows]  # the word behind each word's text
    place = np.arange(len(rows))
    # Texts share no names, so no factor recurs in another text.
    key = mix(found.hashes ^ mix(rows.astype(np.uint64)))
    name = np.full(len(rows), -1, np.int64)
    named = place
    size = 1
    while len(place):
        order = np.argsort(key, kind="stable")
        at, sorted_key = place[order], key[order]
        again = sorted_key[1:] == sorted_key[:-1]
        gap = np.zeros(len(place), np.int64)
        gap[order[:-1][again]] = np.diff(at)[again]
        gap[gap > 2 * size] = 0
        cut = np.flatnonzero(np.concatenate(([True], (np.diff(place) != 1) | (np.diff(gap) != 0))))
        end = np.append(cut[1:], len(place)) - 1
        proposed = gap[cut] > 0
        first, period = place[cut[proposed]], gap[cut[proposed]]
        yield first, place[end[proposed]] + size + period, period

        repeated = np.concatenate(([False], again)) | np.concatenate((again, [False]))
        name[named] = -1
        name[at[repeated]] = np.cumsum(np.concatenate(([True], ~again)))[repeated]
        named = np.sort(at[repeated])
        place = named[named + 2 * size <= last[named]]
        place = place[name[place + size] >= 0]
        key = name[place] * (len(rows) + 1) + name[place + size]
        size *= 2


def runs(found: Words, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT) -> np.ndarray:
    """First word, length and period of each run, by first word and period; words are counted over all rows."""
    kept = []
    for first, end, period in _progressions(found):
        long = end - first >= np.maximum(min_length, min_exponent * period)
        kept.append(np.stack([first[long], end[long], period[long]]))
    first, end, period = np.concatenate(kept, 1) if kept else np.zeros((3, 0), np.int64)
    # Pieces of a run lie within it: by period and first word, no end is past the furthest one before.
    order = np.lexsort((-end, first, period))
    first, end, period = first[order], end[order], period[order]
    furthest = np.maximum.accumulate(end + period * (len(found.hashes) + 1)) if len(end) else end
    whole = np.ones(len(end), bool)
    whole[1:] = (end + period * (len(found.hashes) + 1))[1:] > furthest[:-1]
    first, end, period = first[whole], end[whole], period[whole]
    order = np.lexsort((period, first))
    return np.stack([first, end - first, period], 1)[order]


def collapsed(found: Words, repeats: np.ndarray) -> pa.Array:
    """Each row's words joined by single spaces, without those that ``repeats`` holds after its first period."""
    n = len(found.hashes)
    dropped = np.zeros(n + 1, np.int64)
    np.add.at(dropped, repeats[:, 0] + repeats[:, 2], 1)
    np.add.at(dropped, repeats[:, 0] + repeats[:, 1], -1)
    stays = np.cumsum(dropped[:-1]) == 0
    kept = np.zeros(len(found.data), bool)
    if n:
        kept[found.starts[0] :] = np.repeat(stays, np.diff(np.append(found.starts, len(found.data))))
    kept &= CASED[found.data] != 0
    # The separator before each word but a row's first one becomes the space; a row's first word always stays.
    inner = np.ones(n, bool)
    inner[found.bounds[:-1][np.diff(found.bounds) > 0]] = False
    spaces = found.starts[stays & inner] - 1
    kept[spaces] = True
    data = found.data.copy()
    data[spaces] = 0x20
    ends = np.concatenate(([0], np.cumsum(kept)))[found.offsets]
    return pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[kept])]).cast(pa.string())


def _find(min_length: int, min_exponent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in words(batch.column("text"), CASED):
                repeats = runs(found, min_length, min_exponent)
                texts = collapsed(found, repeats)
                row = np.searchsorted(found.bounds, repeats[:, 0], "right") - 1
                values = [repeats[:, 0] - found.bounds[row], repeats[:, 1], repeats[:, 2]]
                spans = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in values], ["start", "length", "period"])
                ends = np.searchsorted(row, np.arange(len(found.bounds))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(found.first, len(texts)), pa.array(np.diff(found.bounds), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends), spans), texts], ["id", "n_words", "runs", "collapsed"])

    return run


def find_runs(documents: DataFrame, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT,
              id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The periodic runs of each document, and its text without the repeats.

    Words are stretches of anything but ASCII white space and compare exactly. A run is
    a stretch of at least ``min_length`` words and ``min_exponent`` (3 or more) times its
    smallest period, in which words one period apart are equal, and which no neighbouring
    word extends. Returns ``id_column``, n_words, runs (start, length and period in words,
    by start and period) and collapsed: the words joined by single spaces, of each run only
    the first period. Null and empty texts have no words; repeated rows and null ids
    are rows like any others. Other columns are not read. A task needs memory for its
    longest text, about 150 bytes a word.
    """
    if min_exponent < 3:
        raise ValueError("min_exponent is 3 or more")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, {_FOUND}"
    return texts.mapInArrow(_find(min_length, min_exponent), schema).withColumnRenamed("id", id_column)


def summarize_runs(found: DataFrame) -> DataFrame:
    """One row of numbers and digests for each row of ``find_runs``.

    Adds to its id n_runs; start, length, period and exponent_milli of the run that repeats
    most often (ties: the first, then the shortest period; nulls without runs); and
    SHA-256 digests of all runs and of the collapsed text.
    """
    id_column = found.columns[0]
    none = F.lit(None).cast(found.schema["runs"].dataType.elementType)
    most = F.reduce("runs", none, lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[k].cast("string") for k in ("start", "length", "period")]), F.lit("\n")))
    return found.select("*", most.alias("_most")).select(
        id_column, F.size("runs").cast("long").alias("n_runs"), *[F.col("_most")[k].alias(k) for k in ("start", "length", "period")],
        F.floor(F.col("_most.length") * 1000 / F.col("_most.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
