"""Near-duplicate vectors: pairs of one label whose cosine reaches a threshold.

All vectors of a label are compared, tile by tile, along their principal components.  The
first components hold most of the variance, so products are summed from them onward; what
the remaining components can still add is bounded by the norms of the two remainders.  A
pair is dropped as soon as its cosine can no longer reach the threshold, and few are summed
to the end.

Vectors are sorted by their first component before they are cut into tiles: two tiles whose
ranges lie too far apart are never brought together.  Equal vectors count as one.  A pair of
tiles returns for each vector its number of links and one member of its group, never the
pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from meterline.llm.components import connected_components
from meterline.llm.storage import stored
from meterline.llm.vectors import as_matrix, usable

TILE = 4096
#: Vectors of a tile that are compared with another tile at a time.
STRIP = 256
#: Components after which pairs are dropped.
STEPS = (8, 16, 32)
#: Sums differ in their last digits with the order of their terms.  This close to the
#: threshold, the exactly rounded sum of the plain products decides.
SLACK = 1e-9


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows at length 1, scaled by their greatest component first, against overflow."""
    vectors = vectors.astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """The principal components of all vectors at length 1, as columns."""
    if vectors.limit(2).count() < 2:
        return np.eye(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = unit_rows(as_matrix(batch.column("vector"), size))
                yield pa.RecordBatch.from_arrays([pa.array(list(rows))], names=["unit"])

    units = vectors.select("vector").mapInArrow(run, "unit array<double>")
    model = PCA(k=size, inputCol="unit", outputCol="turned").fit(
        units.select(array_to_vector("unit").alias("unit")))
    return np.linalg.qr(model.pc.toArray())[0]


def _tiles(vectors: DataFrame, axes: np.ndarray) -> DataFrame:
    """Rows of up to ``TILE`` vectors of one label, neighbours along the first component."""
    size = len(axes)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                first = unit_rows(as_matrix(batch.column("vector"), size)) @ axes[:, 0]
                yield batch.append_column("lead", pa.array(first))

    def tile(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        first = rows["lead"].to_numpy()
        packed = (rows["rep"].to_numpy(), rows["copies"].to_numpy(),
                  as_matrix(rows["vector"].chunk(0), size))
        return pa.RecordBatch.from_arrays(
            [rows["label"].chunk(0)[:1], pa.array([first.min()]), pa.array([first.max()]),
             *(pa.array([x.tobytes()]) for x in packed)],
            names=["label", "low", "high", "reps", "copies", "vectors"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])])
            codes = held["label"].combine_chunks().dictionary_encode().indices.to_numpy()
            ends = [*(np.flatnonzero(np.diff(codes)) + 1), len(codes)]
            start = 0
            for end in ends:
                while end - start >= TILE or start < end < len(codes):
                    yield tile(held.slice(start, min(end - start, TILE)))
                    start = min(end, start + TILE)
            held = held.slice(start) if start < len(codes) else None
        if held:
            yield tile(held)

    columns = vectors.select("label", "rep", "copies", "vector")
    kind = StructType([*columns.schema.fields, StructField("lead", DoubleType())])
    sorted_ = columns.mapInArrow(lead, kind).sort("label", "lead")
    return sorted_.mapInArrow(cut, "label string, low double, high double, reps binary, "
                                   "copies binary, vectors binary") \
        .withColumn("tile", F.monotonically_increasing_id())


def linked_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Rows i of ``a`` and j of ``b``, all of length 1, whose cosine is at least ``least``."""
    turned = a @ axes, b @ axes
    steps = [*(k for k in STEPS if k < len(axes)), len(axes)]
    total, i, j = np.zeros((len(a), len(b))), None, None
    for begin, end in zip([0, *steps], steps, strict=False):
        x, y = (t[:, begin:end] for t in turned)
        rest = [np.sqrt(np.square(t[:, end:]).sum(axis=1)) for t in turned]
        if i is None:
            total += x @ y.T
            stays = total + rest[0][:, None] * rest[1] >= least - SLACK
            if end == len(axes) or 16 * np.count_nonzero(stays) < stays.size:
                i, j = np.nonzero(stays)
                total = total[i, j]
        else:
            total = total + np.einsum("ij,ij->i", x[i], y[j])
            stays = total + rest[0][i] * rest[1][j] >= least - SLACK
            i, j, total = i[stays], j[stays], total[stays]
    for k in np.flatnonzero(np.abs(total - least) <= SLACK):
        total[k] = math.fsum(a[i[k]] * b[j[k]])
    return i[total >= least], j[total >= least]


def join_groups(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Label every vertex with the smallest member of its group, now that i and j are linked."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        parent = np.arange(len(root))
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        root = parent[root]


def _links(tiles: DataFrame, axes: np.ndarray, least: float, kind: np.dtype) -> DataFrame:
    """``rep``, its number of links in a pair of tiles, and a member of its group there."""
    reach = math.sqrt(max(0.0, 2 - 2 * least)) + SLACK
    ranges = tiles.select("label", "tile", "low", "high")
    a, b = (ranges.select("label", *(F.col(c).alias(f"{c}_{s}") for c in ("tile", "low", "high")))
            for s in "ab")
    near = (F.col("low_b") <= F.col("high_a") + reach) & (F.col("low_a") <= F.col("high_b") + reach)
    pairs = a.join(b, "label").where((F.col("tile_a") <= F.col("tile_b")) & near)
    sent = pairs.select("tile_a", "tile_b", F.explode(F.array_distinct(F.array("tile_a", "tile_b")))
                        .alias("tile")).join(tiles.drop("label", "low", "high"), "tile")
    size = len(axes)

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("tile").to_pylist()
        reps, copies = (np.concatenate([np.frombuffer(r[c], np.int64) for r in rows])
                        for c in ("reps", "copies"))
        units = [unit_rows(np.frombuffer(r["vectors"], kind).reshape(-1, size)) for r in rows]
        first, last = units[0], units[-1]
        shift = len(reps) - len(last)
        count, root = np.zeros(len(reps), np.int64), np.arange(len(reps))
        for start in range(0, len(first), STRIP):
            i, j = linked_pairs(first[start:start + STRIP], last, axes, least)
            i, j = i + start, j + shift
            i, j = i[i != j], j[i != j]
            np.add.at(count, i, copies[j])
            if shift:
                np.add.at(count, j, copies[i])
            root = join_groups(root, i, j)
        found = np.flatnonzero(count)
        return pa.table({"rep": reps[found], "n": count[found], "member": reps[root[found]]})

    # Comparing takes far longer than reading: as many tasks as the session's shuffles have.
    tasks = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sent.repartition(tasks, "tile_a", "tile_b").groupBy("tile_a", "tile_b") \
        .applyInArrow(run, "rep long, n long, member long")


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 label_column: str = "label", least: float = 0.98) -> DataFrame:
    """Link the vectors of equal labels whose cosine is at least ``least``.

    Returns one row for each row of ``vectors``: ``vec_id``, ``n_links`` (other rows linked
    with it), ``component_id`` (smallest id reachable by links) and ``kept`` (whether the row
    has that id).  Rows without label, and vectors that are null, empty or zero or hold null or
    non-finite components, are linked with nothing.  Shorter vectors count as if zeros
    followed.  Repeated rows are linked like others.  Other columns are ignored.
    """
    label = F.col("label").cast("string")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"),
                          F.col(label_column).alias("label"),
                          F.col(vector_column).alias("vector")) \
        .select("id", label.alias("label"), "vector")
    compared = usable("vector") & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull()
    # Two hashes name a vector of a label where the vector itself would have to be shuffled.
    keys = F.xxhash64("label", "vector").alias("key"), F.xxhash64("vector", "label").alias("key2")

    sets = stored(rows.where(compared).groupBy("label", "vector")
                  .agg(F.min("id").alias("least_id"), F.count(F.lit(1)).alias("copies"))
                  .withColumn("rep", F.monotonically_increasing_id()), "vector-sets")
    size = sets.agg(F.max(F.size("vector"))).first()[0] or 1
    axes = principal_axes(sets, size)
    element = rows.schema["vector"].dataType.elementType.typeName()
    tiles = stored(_tiles(sets, axes), "vector-tiles")
    links = stored(_links(tiles, axes, least, np.dtype("f4" if element == "float" else "f8")),
                   "vector-links")

    groups = connected_components(links.select(F.col("rep").alias("u"), F.col("member").alias("v")))
    named = sets.select("rep", "least_id", "copies", *keys) \
        .join(links.groupBy("rep").agg(F.sum("n").alias("n")), "rep", "left") \
        .where("n > 0 or copies > 1") \
        .join(groups.withColumnRenamed("vertex", "rep"), "rep", "left") \
        .withColumn("root", F.coalesce("root", "rep"))
    least_ids = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = named.join(least_ids, "root").select(
        "key", "key2", "component_id",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "id")
    return rows.select("id", *(F.when(compared, k).alias(n) for k, n in
                               zip(keys, ("key", "key2"), strict=True))) \
        .join(named, ["key", "key2"], "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
