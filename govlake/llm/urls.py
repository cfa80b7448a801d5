"""Which web addresses to accept: site rules first, then a character language model.

Addresses that a rule decides are the labelled examples. Character n-grams of the
accepted and of the rejected ones are counted over the whole table. Each address
without a rule is scored by the difference of its log-likelihoods under the two
models, divided by its length, and compared with a threshold calibrated on labelled
addresses that the models have not counted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.llm.tables import Workspace
from govlake.llm.text import chunks, mix

#: (host, path, accepted); a rule holds for the host, its subdomains, and paths that start with its own.
Rule = tuple[str, str, bool]

ORDER = 5
#: Size of the tables of hashed n-gram counts: the models' bound, whatever the number of addresses.
SLOTS = 1 << 18
#: Weight of the next lower order in the smoothed estimate.
SMOOTHING = 2.0
#: One labelled address in this many calibrates the threshold instead of being counted.
HELD_OUT = 5


def host_and_path(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host with A-Z as a-z, and path; both are empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: F.Column, path: F.Column, rules: Sequence[Rule]) -> F.Column:
    """The longest fitting rule as struct(rule, accepted), or null."""
    choice = F.lit(None).cast("struct<rule:string,accepted:boolean>")
    for own_host, own_path, accepted in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(own_path)
        choice = F.when(fits, F.struct(F.lit(own_host + own_path).alias("rule"), F.lit(accepted).alias("accepted"))).otherwise(choice)
    return choice


def _grams(column: pa.Array) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Each byte's row, and for each order the slots of the n-gram ending there (a row's start is padded)."""
    done = 0
    for _, offsets, data in chunks(column):
        lengths = np.diff(offsets)
        rows = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(data)) - offsets[:-1][rows]
        slots, context = [], np.zeros(len(data), np.uint64)
        for k in range(ORDER + 1):
            shifted = np.zeros(len(data), np.uint64)
            shifted[k:] = data[: len(data) - k]
            context = context + mix((np.where(place >= k, shifted, 256) + np.uint64(257 * k + 1)).astype(np.uint64))
            slots.append((mix(context + np.uint64(k)) & np.uint64(SLOTS - 1)).astype(np.int64))
        yield rows + done, slots
        done += len(lengths)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, ORDER + 1, SLOTS), np.int64)
    for batch in batches:
        accepted = batch.column("accepted").to_numpy(zero_copy_only=False).astype(int)
        for rows, slots in _grams(batch.column("url")):
            for k, held in enumerate(slots):
                for label in (0, 1):
                    totals[label, k] += np.bincount(held[accepted[rows] == label], minlength=SLOTS)
    slot = np.flatnonzero(totals.any(axis=0).ravel())
    flat = totals.reshape(2, -1)[:, slot]
    yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(flat[0]), pa.array(flat[1])], ["slot", "rejected", "accepted"])


def _likelihoods(rows: np.ndarray, slots: list[np.ndarray], n: int, counts: np.ndarray) -> np.ndarray:
    """Summed log-likelihood of each row's bytes, interpolated over all orders.

    A context's count is that of the n-gram one byte back, read one order lower.
    """
    chance = np.full(len(rows), 1 / 256)
    first = np.append(True, rows[1:] != rows[:-1])[: len(rows)]
    context = np.full(len(rows), counts[0].sum())
    for k, held in enumerate(slots):
        seen = counts[k][held]
        # Slots are shared by chance; a context has at least the counts of its n-grams.
        context = np.maximum(context, seen)
        chance = (seen + SMOOTHING * chance) / (context + SMOOTHING)
        context = np.where(first, 0, np.append(0, seen[:-1])[: len(rows)])
    return np.bincount(rows, np.log(chance), n)


def _score(models: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, length = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for rows, slots in _grams(batch.column("url")):
                total += _likelihoods(rows, slots, batch.num_rows, models[1]) - _likelihoods(rows, slots, batch.num_rows, models[0])
                length += np.bincount(rows, minlength=batch.num_rows)
            yield batch.append_column("score", pa.array(total / np.maximum(length, 1)))

    return run


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Columns ``id_column``, host, path, rule, score and accepted, one row for each row of ``pages``.

    A rule that fits decides; the longest wins. Otherwise ``accepted`` is true from the
    calibrated score on. Null urls have an empty host and path and score 0. Without
    labelled addresses of both kinds every score is 0 and such addresses are accepted.
    Repeated rows are judged alike; other columns are not read.
    """
    work = Workspace(pages.sparkSession, "urls")
    url = F.col(url_column).cast("string")
    host, path = host_and_path(url)
    parsed = pages.select(F.col(id_column).alias("id"), url.alias("url"), host.alias("host"), path.alias("path"))
    ruled = parsed.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    labelled = ruled.where("rule is not null").select(
        F.lower(F.concat("host", "path")).alias("url"), F.col("rule.accepted").alias("accepted"), (F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0).alias("held"))
    totals = labelled.where("not held").select("url", "accepted").mapInArrow(_count, "slot long, rejected long, accepted long").groupBy("slot").agg(
        F.sum("rejected").alias("rejected"), F.sum("accepted").alias("accepted")).toArrow()
    models = np.zeros((2, (ORDER + 1) * SLOTS), np.float32)
    slot = totals.column("slot").to_numpy()
    models[0, slot], models[1, slot] = totals.column("rejected").to_numpy(), totals.column("accepted").to_numpy()
    models = models.reshape(2, ORDER + 1, SLOTS)
    cut = 0.0
    if models[:, 0].sum(axis=1).all():
        # The threshold with the best balanced accuracy, from counts in fixed bins.
        bins = labelled.where("held").select("url", "accepted").mapInArrow(_score(models), "url string, accepted boolean, score double").groupBy(
            F.least(F.lit(500), F.greatest(F.lit(-500), F.round(F.col("score") * 100))).cast("int").alias("bin"), "accepted").count().collect()
        held = np.zeros((2, 1001))
        for bin_, accepted, n in bins:
            held[int(accepted), bin_ + 500] += n
        shares = held / np.maximum(held.sum(axis=1, keepdims=True), 1)
        good = np.cumsum(shares[0]) - shares[0] + shares[1][::-1].cumsum()[::-1]
        best = np.flatnonzero(good >= good.max() - 1e-12)
        cut = (best[len(best) // 2] - 500.5) / 100
    else:
        models[:] = 0
    scored = ruled.select("id", "host", "path", "rule", F.lower(F.concat("host", "path")).alias("url")).mapInArrow(
        _score(models), f"id {parsed.schema['id'].dataType.simpleString()}, host string, path string, rule struct<rule:string,accepted:boolean>, url string, score double")
    return scored.select(F.col("id").alias(id_column), "host", "path", F.col("rule.rule").alias("rule"), "score",
                         F.coalesce("rule.accepted", F.col("score") >= cut).alias("accepted"))
