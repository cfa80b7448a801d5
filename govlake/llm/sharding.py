"""A uniform shuffle of a table into shards of exact sizes.

Rows are dealt into blocks. A communication matrix says how many rows each block
sends to each shard; drawing it from the multivariate hypergeometric distribution
gives it the law that a shuffle of the whole table would have. Each block permutes
its rows and cuts them by its line of the matrix, the pieces are exchanged, and each
shard permutes what it received. No step sorts the whole table or meets a hot key.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from govlake.llm.tables import Workspace

SHARDS = 16
BLOCK_ROWS = 20_000
MAX_BLOCKS = 4096


def hypergeometric(rng: random.Random, marked: int, others: int, drawn: int) -> int:
    """How many marked items a draw of ``drawn`` items without replacement holds."""
    low, high = max(0, drawn - others), min(marked, drawn)
    if low == high:
        return low
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    mode = min(high, max(low, (drawn + 1) * (marked + 1) // (marked + others + 2)))
    up = down = mode
    above = below = math.exp(choose(marked, mode) + choose(others, drawn - mode) - choose(marked + others, drawn))
    left = rng.random() - above
    # From the mode outwards, so the expected number of steps is the standard deviation.
    while left > 0 and (up < high or down > low):
        if up < high:
            above *= (marked - up) * (drawn - up) / ((up + 1) * (others - drawn + up + 1))
            up += 1
            left -= above
            if left <= 0:
                return up
        if down > low:
            below *= down * (others - drawn + down) / ((marked - down + 1) * (drawn - down + 1))
            down -= 1
            left -= below
            if left <= 0:
                return down
        if above < 1e-300 and below < 1e-300:
            break
    return mode


def communication_matrix(blocks: list[int], shards: list[int], rng: random.Random) -> list[list[int]]:
    """Rows that each block sends to each shard; lines and columns sum up to the given sizes."""
    free, matrix = list(shards), []
    for size in blocks:
        line, room = [], sum(free)
        for k, own in enumerate(free):
            sent = hypergeometric(rng, own, room - own, size)
            line.append(sent)
            room, size = room - own, size - sent
            free[k] -= sent
        matrix.append(line)
    return matrix


def _numbers(values: list[int]) -> F.Column:
    """A constant array, made from one literal."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _sums(values: list[int]) -> list[int]:
    total, out = 0, []
    for v in values:
        out.append(total)
        total += v
    return out


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with ``shard`` and ``slot`` (from 0, without gaps) added; columns of these names are replaced.

    Every assignment with shard sizes at most one apart is equally likely, whatever
    the rows hold: nulls and repeated rows are dealt like any others. The random
    numbers are stored before they are used, so repeated tasks see the same ones.
    """
    work = Workspace(rows.sparkSession, "sharding")
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    own = rows.select(F.struct(*[rows[c] for c in names]).alias("row") if names else F.struct(F.lit(1).alias("_")).alias("row"),
                      F.rand(seed).alias("one"), F.rand(seed + 1).alias("two"))
    own = work.keep(own, "numbered")
    total = own.count()
    blocks = max(1, min(MAX_BLOCKS, -(-total // block_rows)))
    cut = lambda column: F.least(F.floor(F.col(column) * blocks), F.lit(blocks - 1)).cast("int")
    own = own.withColumn("block", cut("one"))
    held = dict(own.groupBy("block").count().collect())
    sizes = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = communication_matrix([held.get(b, 0) for b in range(blocks)], sizes, random.Random(seed))

    place = F.row_number().over(Window.partitionBy("block").orderBy("one", "two")) - 1
    starts = _numbers([s for line in matrix for s in _sums(line)[1:] + [sum(line)]])
    line = F.slice(starts, F.col("block") * shards + 1, shards)
    sent = work.keep(own.withColumn("place", place).select(
        "row", "two", F.size(F.filter(line, lambda end: end <= F.col("place"))).alias("shard"), cut("two").alias("part")), "sent")

    # The second permutation orders each shard by its rows' second random number, part by part.
    received = {(s, p): n for s, p, n in sent.groupBy("shard", "part").count().collect()}
    before = _numbers([x for s in range(shards) for x in _sums([received.get((s, p), 0) for p in range(blocks)])])
    rank = F.row_number().over(Window.partitionBy("shard", "part").orderBy("two")) - 1
    slot = F.get(before, F.col("shard") * blocks + F.col("part")) + rank
    return sent.select(*([F.col("row")[c].alias(c) for c in names]), "shard", slot.cast("long").alias("slot"))
