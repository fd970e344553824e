"""Packing of documents into training sequences of several permitted lengths.

Best fit over variable capacities: longest pieces first, each goes to the open sequence that it
fills best.  If none has room, a new sequence gets the length whose price is least for the tokens
that the remaining pieces can fill it with.  At the end each sequence shrinks to the shortest length that holds it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITIES = (512, 1024, 2048, 4096, 8192)
#: What a sequence costs besides its length, in tokens.
OVERHEAD = 64
#: Pieces that one task packs together; each shard leaves a few sequences less full.
SHARD = 100_000


def _filled(free: int, pieces: list[int], n: int) -> int:
    """Tokens of ``free`` that the first ``n`` of the ascending pieces fill, largest first."""
    rest = free
    while (n := bisect_right(pieces, rest, 0, n) - 1) >= 0 and pieces[n]:
        rest -= pieces[n]
    return free - rest


def pack_lengths(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES,
                 overhead: int = OVERHEAD) -> tuple[list[int], list[int], list[int]]:
    """Sequence number and offset of each piece, and the length of each sequence."""
    sizes = sorted(capacities)
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    ascending = sorted(lengths)
    room: list[tuple[int, int]] = []
    filled, limits = [], []
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    for done, i in enumerate(order, 1):
        n = lengths[i]
        k = bisect_left(room, (n, -1))
        if k < len(room):
            free, b = room.pop(k)
        else:
            left = len(lengths) - done
            free = min((((c + overhead) / max(1, n + _filled(c - n, ascending, left)), c)
                        for c in sizes if c >= n))[1]
            b = len(filled)
            filled.append(0)
            limits.append(free)
        bins[i], offsets[i] = b, filled[b]
        filled[b] += n
        if free > n:
            insort(room, (free - n, b))
    return bins, offsets, [next(c for c in sizes if c >= n) for n in filled]


def pack_documents(docs: DataFrame, length: Column, id_column: str = "doc_id",
                   capacities: Sequence[int] = CAPACITIES, overhead: int = OVERHEAD) -> DataFrame:
    """Deal the tokens of all documents out to sequences; one row for each piece.

    ``length`` is a document's number of tokens.  A document longer than the largest capacity is
    cut into pieces of that size and a rest; one without tokens is a piece of length 0.  Returns
    ``doc_id``, ``piece``, ``piece_start`` and ``n_tokens`` (the piece in the document),
    ``sequence`` (shard and number), ``capacity`` and ``offset`` (its place in the sequence).
    Null lengths count as 0; rows that repeat are packed each.
    """
    most = max(capacities)
    total = F.coalesce(length, F.lit(0)).cast("long")
    pieces = (docs.select(F.col(id_column).alias("doc_id"), total.alias("total"))
              .withColumn("piece", F.explode(F.sequence(
                  F.lit(0), F.greatest(F.ceil(F.col("total") / most) - 1, F.lit(0)))))
              .withColumn("piece_start", F.col("piece") * most)
              .withColumn("n_tokens", F.least(F.col("total") - F.col("piece_start"), F.lit(most)))
              .drop("total"))
    tokens = docs.agg(F.count(F.lit(1)), F.sum(F.floor(total / most))).first()
    shards = ((tokens[0] or 0) + (tokens[1] or 0)) // SHARD + 1
    sharded = pieces.withColumn("shard", F.pmod(
        F.xxhash64("doc_id", "piece", "n_tokens") + F.monotonically_increasing_id(),
        F.lit(shards)).cast("int"))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets, sizes = pack_lengths(rows["n_tokens"].tolist(), capacities, overhead)
        shard = rows["shard"].iloc[0]
        return rows.drop(columns="shard").assign(
            sequence=[f"{shard}-{b}" for b in bins], capacity=[sizes[b] for b in bins],
            offset=offsets)

    kind = next(t for c, t in pieces.dtypes if c == "doc_id")
    return sharded.groupBy("shard").applyInPandas(
        run, f"doc_id {kind}, piece long, piece_start long, n_tokens long, sequence string, "
             "capacity long, offset long")
