"""Compress vectors to a few bytes by product quantisation with exact integer arithmetic.

Vectors are cut into equal parts, and each part is replaced by the number of the nearest
entry in a codebook of its position.  Codebooks come from Lloyd's rounds: assign every part,
then move every entry to the mean of its parts.

A round compares trees instead of points.  The parts of a block of vectors form a tree whose
nodes hold their bounds and the sum of their parts; the entries of a codebook form another.
Bounds on the distance between two nodes rule out entries for all parts below a node at once,
and a node with one entry left is assigned whole by its cached sum.  Only leaves that stay
uncertain are measured part by part, in integers, so results do not depend on how rows are
dealt to tasks.  Trees are built once and read again in every round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from meterline.llm.storage import stored
from meterline.llm.vectors import as_matrix, usable

BLOCK = 4096
LEAF = 32
#: Components are held between these integers, so that squared distances fit 64 bits.
LIMIT = 1 << 25


def _cuts(size: int, levels: int) -> list[np.ndarray]:
    """Where the nodes of each level begin and end when every node is halved."""
    out = [np.array([0, size])]
    for _ in range(levels):
        mid = (out[-1][:-1] + out[-1][1:]) // 2
        out.append(np.insert(out[-1], np.arange(1, len(out[-1])), mid))
    return out


def _levels(size: int, leaf: int) -> int:
    return max(0, (max(size, 1) // leaf).bit_length() - 1)


def tree_order(points: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """An order of the points in which every node is one stretch: each node is halved along
    its widest side."""
    order = np.arange(len(points))
    for level in cuts[:-1]:
        for a, b in zip(level, level[1:], strict=False):
            inside = points[order[a:b]]
            side = inside[:, np.argmax(np.ptp(inside, axis=0))]
            order[a:b] = order[a:b][np.argpartition(side, (a + b) // 2 - a)]
    return order


@dataclass
class Tree:
    """Bounds and sums of all nodes, level by level from the root."""

    cuts: list[np.ndarray]
    low: list[np.ndarray]
    high: list[np.ndarray]
    total: list[np.ndarray]

    @classmethod
    def over(cls, points: np.ndarray, cuts: list[np.ndarray]) -> Tree:
        """The tree of points that are in tree order."""
        starts = cuts[-1][:-1]
        low, high, total = ([f.reduceat(points, starts, axis=0)]
                            for f in (np.minimum, np.maximum, np.add))
        for _ in cuts[1:]:
            low.insert(0, np.minimum(low[0][::2], low[0][1::2]))
            high.insert(0, np.maximum(high[0][::2], high[0][1::2]))
            total.insert(0, total[0][::2] + total[0][1::2])
        return cls(cuts, low, high, total)

    def packed(self) -> bytes:
        return b"".join(np.concatenate(x).astype(np.int64).tobytes()
                        for x in (self.low, self.high, self.total))

    @classmethod
    def unpacked(cls, data: bytes, cuts: list[np.ndarray], width: int) -> Tree:
        rows = np.frombuffer(data, np.int64).reshape(3, -1, width)
        ends = np.cumsum([len(c) - 1 for c in cuts])[:-1]
        return cls(cuts, *(np.split(x, ends) for x in rows))


def _squares(a: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, a)


def _near(tree: Tree, level: int, node: np.ndarray, books: Tree, depth: int,
          book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs without those whose entries are farther from all points than others are."""
    p_low, p_high = tree.low[level][node], tree.high[level][node]
    e_low, e_high = books.low[depth][book], books.high[depth][book]
    nearest = _squares(np.maximum(0, np.maximum(e_low - p_high, p_low - e_high)))
    farthest = _squares(np.maximum(e_high - p_low, p_high - e_low))
    bound = np.full(len(tree.low[level]), np.iinfo(np.int64).max)
    np.minimum.at(bound, node, farthest)
    stays = nearest <= bound[node]
    return node[stays], book[stays]


def _children(fixed: np.ndarray, opened: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair twice, once with either child of its second node."""
    opened = np.repeat(2 * opened, 2)
    opened[1::2] += 1
    return np.repeat(fixed, 2), opened


def nearest_entries(points: np.ndarray, tree: Tree, entries: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point (ties to the lower number), and by entry the number and
    the sum of its points.  ``points`` are in the order of ``tree``."""
    cuts = _cuts(len(entries), _levels(len(entries), 1))
    ranks = tree_order(entries, cuts)
    books = Tree.over(entries[ranks], cuts)
    code = np.zeros(len(points), np.uint8)
    count = np.zeros(len(entries), np.int64)
    total = np.zeros(entries.shape, np.int64)

    # Pairs of a node of points and a node of entries that may hold its nearest entry.
    node, book, depth, last = np.zeros(1, int), np.zeros(1, int), 0, len(cuts) - 1
    for level in range(len(tree.cuts)):
        while True:
            node, book = _near(tree, level, node, books, depth, book)
            if depth == last:
                break
            depth += 1
            node, book = _children(node, book)
            if level < len(tree.cuts) - 1:
                break
        if depth == last:
            alone = (np.bincount(node)[node] == 1) & (np.diff(cuts[last])[book] == 1)
            for n, e in zip(node[alone], ranks[cuts[last][book[alone]]], strict=True):
                a, b = tree.cuts[level][n:n + 2]
                code[a:b] = e
                count[e] += b - a
                total[e] += tree.total[level][n]
            node, book = node[~alone], book[~alone]
        if level < len(tree.cuts) - 1:
            book, node = _children(book, node)
    _measure(points, tree, entries, ranks, cuts[last], (node, book), (code, count, total))
    return code, count, total


def _measure(points: np.ndarray, tree: Tree, entries: np.ndarray, ranks: np.ndarray,
             leaves: np.ndarray, pairs: tuple, out: tuple) -> None:
    """Assign the points of uncertain leaves by their distances to the entries left."""
    node, book = pairs
    if not len(node):
        return
    allowed = np.zeros((len(tree.low[-1]), len(entries)), bool)
    for k in range(int(np.diff(leaves).max())):
        at = leaves[book] + k
        inside = at < leaves[book + 1]
        allowed[node[inside], ranks[at[inside]]] = True
    sizes = np.diff(tree.cuts[-1])
    rows = np.repeat(np.arange(len(sizes)), sizes)
    at = np.flatnonzero(allowed.any(axis=1)[rows])
    rows, points = rows[at], points[at]
    best = np.full(len(at), np.iinfo(np.int64).max)
    chosen = np.zeros(len(at), np.uint8)
    for e, entry in enumerate(entries):
        of = np.flatnonzero(allowed[rows, e])
        far = _squares(points[of] - entry)
        nearer = far < best[of]
        best[of[nearer]] = far[nearer]
        chosen[of[nearer]] = e
    code, count, total = out
    code[at] = chosen
    count += np.bincount(chosen, minlength=len(entries))
    order = np.argsort(chosen, kind="stable")
    used, starts = np.unique(chosen[order], return_index=True)
    total[used] += np.add.reduceat(points[order], starts, axis=0)


def _integers(column: pa.ListArray, scale: int, size: int) -> np.ndarray:
    values = np.floor(as_matrix(column, size).astype(float) * scale)
    return np.clip(values, -LIMIT, LIMIT).astype(np.int64)


def _blocks(vectors: DataFrame, parts: int, scale: int, size: int) -> DataFrame:
    """Rows of up to ``BLOCK`` vectors: their ids and labels, and for each part the points in
    tree order, that order, and the tree."""
    width = size // parts
    label = vectors.schema["label"].dataType
    kind = StructType([
        StructField("id", ArrayType(LongType())), StructField("label", ArrayType(label)),
        *(StructField(c, ArrayType(BinaryType())) for c in ("points", "order", "tree"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                whole = _integers(block.column("vector"), scale, size)
                cuts = _cuts(len(whole), _levels(len(whole), LEAF))
                points, orders, trees = [], [], []
                for p in range(parts):
                    part = whole[:, p * width:(p + 1) * width]
                    order = tree_order(part, cuts)
                    points.append(part[order].astype(np.int32).tobytes())
                    orders.append(order.astype(np.uint16).tobytes())
                    trees.append(Tree.over(part[order], cuts).packed())
                ends = pa.array([0, len(whole)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(ends, block.column("id")),
                     pa.ListArray.from_arrays(ends, block.column("label")),
                     *(pa.array([x], pa.list_(pa.binary())) for x in (points, orders, trees))],
                    names=kind.names)

    return vectors.mapInArrow(run, kind)


def _assigned(row: dict, part: int, entries: np.ndarray) -> tuple:
    """Points, codes, counts and sums of one part of a block."""
    width = entries.shape[1]
    points = np.frombuffer(row["points"][part], np.int32).reshape(-1, width).astype(np.int64)
    cuts = _cuts(len(points), _levels(len(points), LEAF))
    tree = Tree.unpacked(row["tree"][part], cuts, width)
    return points, *nearest_entries(points, tree, entries)


def _moved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round; an entry without parts stays."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                for p in range(parts):
                    _, _, count, total = _assigned(row, p, books[p])
                    sums[p, :, :width] += total
                    sums[p, :, width] += count
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())],
                                         names=["slot", "value"])

    found = blocks.select("points", "tree").mapInArrow(run, "slot long, value long") \
        .groupBy("slot").agg(F.sum("value")).collect()
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for slot, value in found:
        sums[slot] = value
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[:, :, width:]
    return np.where(count > 0, sums[:, :, :width] // np.maximum(count, 1), books)


def compress_vectors(vectors: DataFrame, id_column: str = "vec_id",
                     vector_column: str = "embedding", label_column: str = "label",
                     parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
                     ) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array (part, entry, component).

    Components count as ``floor(scale * x)``.  The first entries of each codebook are the
    parts of the vectors with the smallest ids.  The table has one row for each vector:
    ``vec_id``, ``label``, ``code`` (the number of each part's entry as two hex digits) and
    ``error`` (squared distances to the entries, summed).

    Vectors that are null or empty or hold null or non-finite components are left out.
    Shorter vectors count as if zeros followed, also to a length that the parts divide;
    components beyond 2^25 count as that bound.  Repeated ids keep a row each.  With fewer
    vectors than entries, the codebooks are shorter; with none, both results are empty.  Other
    columns are ignored.
    """
    kept = vectors.select(F.col(id_column).cast("long").alias("id"),
                          F.col(label_column).alias("label"),
                          F.col(vector_column).alias("vector")).where(usable("vector"))
    size = -(-(kept.agg(F.max(F.size("vector"))).first()[0] or 0) // parts) * parts
    first = pa.array([r.vector for r in kept.orderBy("id", "vector").limit(entries).collect()],
                     pa.list_(pa.float64()))
    books = _integers(first, scale, size).reshape(len(first), parts, size // parts).transpose(1, 0, 2)
    blocks = stored(_blocks(kept, parts, scale, size), "vector-trees")
    for _ in range(rounds if len(first) else 0):
        books = _moved(blocks, books)

    label = kept.schema["label"].dataType
    kind = StructType([StructField("vec_id", LongType()), StructField("label", label)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                row = one.select(["points", "order", "tree"]).to_pylist()[0]
                n = len(row["order"][0]) // 2
                codes, errors = np.zeros((n, parts), np.uint8), np.zeros(n, np.int64)
                for p in range(parts):
                    order = np.frombuffer(row["order"][p], np.uint16)
                    points, code, _, _ = _assigned(row, p, books[p])
                    codes[order, p] = code
                    errors[order] += _squares(points - books[p][code])
                text = codes.tobytes().hex()
                yield pa.RecordBatch.from_arrays(
                    [one.column("id").flatten(), one.column("label").flatten(),
                     pa.array([text[k:k + 2 * parts] for k in range(0, len(text), 2 * parts)]),
                     pa.array(errors)], names=["vec_id", "label", "code", "error"])

    return blocks.mapInArrow(run, StructType(
        [*kind.fields, *StructType.fromDDL("code string, error long").fields])), books
