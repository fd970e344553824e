"""Near-duplicate documents by MinHash, with exact confirmation.

Two documents are linked when the Jaccard similarity of their sets of word shingles
reaches a threshold; linked documents form groups and the smallest id of a group stays.

1. One-permutation hashing: a set's shingle hashes fall into bins, each bin keeps its
   least hash, and an empty bin borrows from the first filled bin in an order of its own
   (optimal densification).  Groups of bins are bands; sets that agree on a band meet in
   a bucket.
2. Each bucket becomes a few stars: its smallest sets are compared with every other
   member on the full sets, never all members with each other.
3. In a larger bucket, two members may be linked although neither star shows it.  Its
   members are then described by their differences from the centre that has most links;
   for copies these are short, and they give the exact similarity of any two members.
   Members that are not yet in one group are compared this way, block by block.

Sets that are equal count as one vertex, so large groups of copies cost one comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.components import connected_components
from meterline.llm.storage import stored
from meterline.llm.words import column_bytes, mix, runs, slices, word_hashes

BANDS = 40
ROWS = 5
CENTRES = 4
BLOCK = 1024
_BINS = BANDS * ROWS
_ORDERS = np.argsort(np.random.Generator(np.random.PCG64(7)).random((_BINS, _BINS)), axis=1)
_ORDERS = np.concatenate((np.arange(_BINS)[:, None], _ORDERS), axis=1)


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text, letters A-Z in lower case.

    A text of fewer words than ``width`` is one shingle; one without words has none.
    """
    words, bounds = word_hashes([t.lower() for t in texts])
    for a, b in zip(bounds, bounds[1:], strict=False):
        yield np.unique(runs(words[a:b], min(width, b - a))) if b > a else words[:0]


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band of a non-empty sorted set."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(_BINS)) >> np.uint64(32)
    first = np.flatnonzero(np.diff(bins, prepend=np.uint64(_BINS)))
    filled = np.zeros(_BINS, bool)
    least = np.zeros(_BINS, np.uint64)
    filled[bins[first]] = True
    least[bins[first]] = shingles[first]
    source = _ORDERS[np.arange(_BINS), filled[_ORDERS].argmax(axis=1)]
    rows = least[source].reshape(BANDS, ROWS)
    out = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return out.view(np.int64)


def _fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """``docs`` (id, text) as id, text_key, set_key, n_shingles and bands."""
    kind = pa.schema([("id", pa.int64()), ("text_key", pa.string()), ("set_key", pa.binary()),
                      ("n_shingles", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, sizes, bands = [], [], []
            for found in shingle_sets(column_bytes(batch.column("text")), width):
                sizes.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                bands.append(band_hashes(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(keys, pa.binary()),
                 pa.array(sizes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))], schema=kind)

    return docs.select("id", "text", F.md5("text").alias("text_key")).mapInArrow(
        run, "id long, text_key string, set_key binary, n_shingles long, bands array<long>")


def _stars(buckets: DataFrame) -> DataFrame:
    """For buckets given as (bucket, rep), each of the smallest members as a centre with
    every larger member.  ``onward`` marks members that are no centres: what these have to
    do with each other stays open."""
    placed = buckets.withColumn(
        "place", F.row_number().over(Window.partitionBy("bucket").orderBy("rep")))
    heads = placed.where(F.col("place") <= CENTRES) \
        .select("bucket", F.col("rep").alias("centre"), F.col("place").alias("head"))
    return placed.join(heads, "bucket").where("place > head").select(
        "bucket", "centre", F.col("rep").alias("member"),
        (F.col("place") > CENTRES).alias("onward"))


def _compare(pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Whether each pair is linked; for onward pairs also the shingles that only one of
    the two has (``diff``), how many of them are the centre's (``lost``), and the sizes."""
    kind = pa.schema([("centre", pa.int64()), ("member", pa.int64()), ("linked", pa.bool_()),
                      ("size", pa.int64()), ("centre_size", pa.int64()), ("lost", pa.int64()),
                      ("diff", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, centre = None, np.zeros(0, np.uint64)
        for batch in slices(batches, "member_text"):
            rows = []
            members = shingle_sets(column_bytes(batch.column("member_text")), width)
            texts = batch.column("centre_text")
            onward = batch.column("onward").to_pylist()
            for i, (c, member) in enumerate(zip(batch.column("centre").to_pylist(), members,
                                                strict=True)):
                if c != last:
                    last, centre = c, next(shingle_sets([texts[i].as_py().encode()], width))
                at = np.minimum(np.searchsorted(centre, member), len(centre) - 1)
                common = centre[at] == member
                both = int(common.sum())
                diff = None
                if onward[i]:
                    missing = np.ones(len(centre), bool)
                    missing[at[common]] = False
                    diff = np.concatenate((centre[missing], member[~common])).view(np.int64)
                rows.append((100 * both >= percent * (len(member) + len(centre) - both),
                             len(member), len(centre), len(centre) - both, diff))
            columns = [pa.array(x, f.type) for x, f in
                       zip(zip(*rows, strict=True), list(kind)[2:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("centre"), batch.column("member"), *columns], schema=kind)

    return pairs.mapInArrow(run, "centre long, member long, linked boolean, size long, "
                                 "centre_size long, lost long, diff array<long>")


def _shared(diffs: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the arrays have in common."""
    owner = np.repeat(np.arange(len(diffs)), [len(d) for d in diffs])
    _, element, counts = np.unique(np.concatenate(diffs), return_inverse=True,
                                   return_counts=True)
    often = counts[element] > 1
    owner, element = owner[often], np.unique(element[often], return_inverse=True)[1]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    out = np.zeros((len(diffs), len(diffs)), np.float32)
    for start in range(0, int(element[-1]) + 1 if len(element) else 0, 4096):
        a, b = np.searchsorted(element, [start, start + 4096])
        has = np.zeros((len(diffs), 4096), np.float32)
        has[owner[a:b], element[a:b] - start] = 1
        out += has @ has.T
    return out.astype(np.int64)


def _links_within(stars: DataFrame, compared: DataFrame, links: DataFrame,
                  percent: int) -> DataFrame:
    """Links (u, v) between members of larger buckets that are in different groups so far;
    one for each two groups that a block shows to be one.

    Most members of a bucket are in one group already.  They are not compared with each other:
    each goes to one block, and only the others meet all blocks.
    """
    stars = stars.where("onward").select("bucket", "centre", "member")
    linked = compared.where("linked").groupBy("centre").agg(F.count(F.lit(1)).alias("n"))
    best = (stars.select("bucket", "centre").distinct().join(linked, "centre", "left")
            .groupBy("bucket").agg(F.max_by("centre", F.struct("n", "centre")).alias("centre")))
    members = (stars.join(best, ["bucket", "centre"]).select("centre", "member").distinct()
               .join(links.withColumnRenamed("vertex", "member"), "member", "left")
               .withColumn("root", F.coalesce("root", "member")))
    blocks = (members.groupBy("centre", "root").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("centre").agg(F.max_by("root", F.struct("n", "root")).alias("main"),
                                     F.max("n").alias("most"), F.sum("n").alias("n"))
              .where("n > most").select("centre", "main", F.ceil(F.col("most") / BLOCK).alias("mains"),
                                        F.ceil((F.col("n") - F.col("most")) / BLOCK).alias("others")))
    is_main, spread = F.col("root") == F.col("main"), F.xxhash64("member")
    block = F.when(is_main, F.col("others") + F.pmod(spread, "mains")) \
        .otherwise(F.pmod(spread, "others"))
    last = F.col("others") - 1 + F.when(is_main, 0).otherwise(F.col("mains"))
    dealt = (members.join(blocks, "centre").join(compared.drop("linked"), ["centre", "member"])
             .withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
             .withColumn("low", F.least("block", "other"))
             .withColumn("high", F.greatest("block", "other"))
             .select("centre", "low", "high", "root", "size", "centre_size", "lost", "diff"))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        root, size, lost = (rows[c].to_numpy() for c in ("root", "size", "lost"))
        both = _shared(list(rows["diff"])) - lost[:, None] - lost + rows["centre_size"].iloc[0]
        alike = (100 * both >= percent * (size[:, None] + size - both)) & (root[:, None] < root)
        a, b = np.nonzero(alike)
        return pd.DataFrame({"u": root[a], "v": root[b]}).drop_duplicates()

    return dealt.groupBy("centre", "low", "high").applyInPandas(run, "u long, v long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose shingle sets have a similarity of ``percent`` or more.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_shingles`` (size of the
    set), ``component_id`` (smallest id of the group) and ``kept`` (whether the row has
    that id).  Null and blank texts have an empty set and are linked with nothing.  Rows
    with one id keep their own texts; a row without id gets the smallest id of the others
    in its group, or null, and is kept only if its group has no id at all.  Other columns
    are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    prints = stored(_fingerprints(docs, width), "near-fingerprints")

    # Numbered by size: the smallest number of a bucket is its smallest set.
    sets = stored(
        prints.where("set_key is not null").groupBy("set_key")
        .agg(F.min("id").alias("least_id"), F.min("n_shingles").alias("n"),
             F.min("text_key").alias("text_key"))
        .sort("n", "set_key").withColumn("rep", F.monotonically_increasing_id()), "near-sets")
    bands = prints.where("set_key is not null").select("text_key", "bands") \
        .join(sets.select("text_key", "rep"), "text_key").dropDuplicates(["rep"])
    stars = stored(_stars(bands.select(F.explode("bands").alias("bucket"), "rep")), "near-stars")

    wanted = stars.select(F.explode(F.array("centre", "member")).alias("rep")).distinct()
    texts = stored(
        docs.select(F.md5("text").alias("text_key"), "text").dropDuplicates(["text_key"])
        .join(sets.join(wanted, "rep").select("rep", "text_key"), "text_key")
        .select("rep", "text"), "near-texts")

    pairs = stars.groupBy("centre", "member").agg(F.max("onward").alias("onward"))
    compared = stored(_compare(
        pairs.join(texts.select(F.col("rep").alias("member"),
                                F.col("text").alias("member_text")), "member")
        .join(texts.select(F.col("rep").alias("centre"),
                           F.col("text").alias("centre_text")), "centre")
        .select("centre", "member", "onward", "centre_text", "member_text"),
        width, percent), "near-compared")
    links = connected_components(compared.where("linked").select(
        F.col("centre").alias("u"), F.col("member").alias("v")))
    links = connected_components(
        _links_within(stars, compared, links, percent)
        .union(links.select(F.col("vertex").alias("u"), F.col("root").alias("v"))))

    groups = (sets.select("set_key", "rep", "least_id")
              .join(links.withColumnRenamed("vertex", "rep"), "rep", "left")
              .withColumn("root", F.coalesce("root", "rep")))
    groups = groups.join(groups.groupBy("root").agg(F.min("least_id").alias("component_id")),
                         "root")
    return (prints.select("id", "n_shingles", "set_key")
            .join(groups.select("set_key", "component_id"), "set_key", "left")
            .withColumn("component_id", F.when(F.col("set_key").isNull(), F.col("id"))
                        .otherwise(F.col("component_id")))
            .select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         width: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with all columns.

    The row with the smallest id stays, as in ``near_duplicates``.  Rows that share an id stay
    or go together, and stay if one of them is kept.  Texts without words aren't compared, so
    all of them stay.
    """
    groups = near_duplicates(docs, id_column, text_column, width, percent)
    gone = groups.groupBy(F.col("doc_id").alias("__gone")) \
        .agg(F.max("kept").alias("stays")).where("not stays").select("__gone")
    return docs.join(gone, F.col(id_column).cast("long").eqNullSafe(F.col("__gone")), "left_anti")
