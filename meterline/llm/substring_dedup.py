"""Word sequences that repeat anywhere in a corpus, found by recompression.

Each round names runs of one symbol and then pairs of neighbours, starting from the words.
Names are hashes of what they stand for, so every task gives the same name to the same words,
and a pair is formed only by looking at its two symbols.  Inside equal passages the symbols
are therefore equal, but for some at the ends; each symbol carries the range of words that
decided it.  Every window is represented by one symbol decided inside it.  Only windows
whose symbol occurs more than once can repeat, and these are confirmed on all their words: first
in whole stretches, then, where stretches differ, one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.storage import stored
from meterline.llm.words import column_bytes, hashes_of, mix, slices, windows, word_hashes

ROUNDS = 3
SLICE_BYTES = 1 << 20
_FAR = 1 << 40


def _decided(low: np.ndarray, high: np.ndarray, left: np.ndarray,
             right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges widened by those of the neighbours that were looked at."""
    before = np.concatenate(([-_FAR], low[:-1]))
    after = np.concatenate((high[1:], [_FAR]))
    return np.where(left, before, low), np.where(right, after, high)


def recompress(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of a text after all rounds, each with the range of words that decided it."""
    names, low = words, np.arange(len(words))
    high = low + 1
    for k in range(ROUNDS):
        starts = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
        lengths = np.diff(starts, append=len(names))
        # A run ends where the next symbol differs; how far the next run goes does not matter.
        low = np.concatenate(([-_FAR], low[starts[1:] - 1]))
        high = np.concatenate((high[starts[1:]], [_FAR]))
        names = np.where(lengths > 1, mix(names[starts] + lengths.astype(np.uint64)), names[starts])

        first = (mix(names + np.uint64(k)) & np.uint64(1)).astype(bool)
        pair = np.concatenate((first[:-1] & ~first[1:], [False]))
        second = np.concatenate(([False], pair[:-1]))
        after = np.concatenate((names[1:], names[:1]))
        wide_low, wide_high = _decided(low, high, ~first & ~second, first)
        names = np.where(pair, mix(names * np.uint64(0x9E3779B97F4A7C15) + after), names)
        names, low, high = names[~second], wide_low[~second], wide_high[~second]
    return names, low, high


def window_symbols(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """One symbol for each window of ``size`` words, and which symbol of the text it is.
    Equal windows get equal symbols, at the same distance from their starts.

    It is the least name decided inside the window, or a name of the whole window where a
    long run leaves none.
    """
    names, low, high = recompress(words)
    starts = np.arange(len(words) - size + 1)
    a = np.searchsorted(low, starts)
    b = np.searchsorted(high, starts + size, "right")
    ranks = np.append(mix(names), np.uint64(2**64 - 1))
    place = np.minimum(a, len(names))
    best = np.where(a < b, ranks[place], ranks[-1])
    for k in range(1, int((b - a).max(initial=0))):
        at = np.where(a + k < b, a + k, len(names))
        less = ranks[at] < best
        place[less] = at[less]
        best[less] = ranks[at[less]]
    # Named by all words that decided it: a symbol of few words occurs in many other places.
    inside = (low >= 0) & (high <= len(words))
    ranks[:-1][inside] ^= hashes_of(words, low[inside], (high - low)[inside])
    best = ranks[place]
    alone = a >= b
    if alone.any():
        best[alone] = mix(windows(words, size)[alone] + np.uint64(1))
        place[alone] = -1 - starts[alone]
    return best, place


def _apart(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray,
                                                      np.ndarray]:
    """All words of a batch with a mark between texts; the windows without a mark, the text of
    each and its first word there.  Symbols next to a mark depend on it, so none is used."""
    words, bounds = word_hashes(column_bytes(batch.column("text")))
    marks = np.arange(len(bounds) - 2, dtype=np.uint64)
    words = np.insert(words, bounds[1:-1], mix(marks + np.uint64(1)))
    begins = bounds[:-1] + np.arange(len(bounds) - 1)
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return words, begins[text] + first, text, first


def _symbols(texts: DataFrame, size: int) -> DataFrame:
    """Stretches of windows that one symbol represents: symbol, hash of all their words, row,
    first window and number of windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            words, at, text, first = _apart(batch, size)
            if not len(at):
                continue
            found, place = window_symbols(words, size)
            found, place = found[at], place[at]
            new = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
            n = np.diff(new, append=len(at))
            stretch = hashes_of(words, at[new], n + size - 1)
            rows = batch.column("row").to_numpy()[text[new]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (
                    found[new].view(np.int64), stretch.view(np.int64), rows,
                    first[new].astype(np.int32), n.astype(np.int32))],
                ["symbol", "stretch", "row", "first", "n"])

    return texts.mapInArrow(run, "symbol long, stretch long, row long, first int, n int")


def _windows(marked: DataFrame, size: int) -> DataFrame:
    """The single windows of marked stretches: symbol, hash of all words, row, first word, and
    whether the whole stretch repeats."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            words, bounds = word_hashes(column_bytes(batch.column("text")))
            lists = batch.column("stretches")
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(lists).to_numpy())
            symbol, first, n, repeats = (
                lists.flatten().field(k).to_numpy(zero_copy_only=False)
                for k in ("symbol", "first", "n", "repeats"))
            stretch = np.repeat(np.arange(len(n)), n)
            start = first[stretch] + np.arange(len(stretch)) - (np.cumsum(n) - n)[stretch]
            found = hashes_of(words, bounds[row[stretch]] + start, size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (
                    symbol[stretch], found.view(np.int64),
                    batch.column("row").to_numpy()[row[stretch]], start.astype(np.int32),
                    repeats[stretch])],
                ["symbol", "window", "row", "first", "repeats"])

    return marked.mapInArrow(
        run, "symbol long, window long, row long, first int, repeats boolean")


def _without_repeats(texts: DataFrame, size: int) -> DataFrame:
    """(row, doc_id, text, repeats) as doc_id, n_words, n_removed and kept_text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            repeats = batch.column("repeats")
            for k, text in enumerate(column_bytes(batch.column("text"))):
                words = text.split()
                kept = words
                if repeats[k].is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    first, n = (repeats[k].values.field(c).to_numpy() for c in ("first", "n"))
                    np.add.at(change, first, 1)
                    np.add.at(change, first + n + size - 1, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
            n, removed, kept = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"])

    return texts.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_text string")


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id",
                             text_column: str = "text", size: int = 50) -> DataFrame:
    """Remove every word that lies in a window of ``size`` words found anywhere else.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, the other words joined by one space.  All windows are judged on the input,
    so no copy of a repeated passage stays.  Null and blank texts have no words; equal texts
    repeat each other, whatever their ids.  Other columns are ignored.

    Stretches of windows around a shared symbol are compared whole.  Where the stretches of one
    symbol differ, as at the ends of a passage, one of each kind is compared window by window.
    """
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"),
                               F.col(id_column).cast("long").alias("doc_id"),
                               F.coalesce(F.col(text_column), F.lit("")).alias("text")),
                   "passage-texts").where("row is not null")
    stretches = _symbols(texts.select("row", "text"), size)
    shared = stretches.groupBy("symbol").count().where("count > 1").select("symbol")
    stretches = stored(stretches.join(shared, "symbol"), "passage-stretches")

    kinds = stored(stretches.groupBy("symbol", "stretch").agg(
        F.min(F.struct("row", "first", "n")).alias("one"),
        (F.count(F.lit(1)) > 1).alias("repeats")), "passage-kinds")
    whole = stretches.join(kinds.where("repeats").select("symbol", "stretch"),
                           ["symbol", "stretch"]).select("row", "first", "n")
    differing = kinds.groupBy("symbol").count().where("count > 1").select("symbol")
    marked = kinds.join(differing, "symbol").groupBy(F.col("one.row").alias("row")).agg(
        F.collect_list(F.struct("symbol", "one.first", "one.n", "repeats")).alias("stretches"))

    windows = _windows(texts.join(marked, "row"), size)
    times = F.sum(F.when(F.col("repeats"), 2).otherwise(1))
    again = windows.groupBy("symbol", "window").agg(times.alias("times")).where("times > 1")
    single = windows.where("not repeats").join(again, ["symbol", "window"]) \
        .select("row", "first", F.lit(1).alias("n"))
    repeats = whole.unionByName(single).groupBy("row") \
        .agg(F.collect_list(F.struct("first", "n")).alias("repeats"))
    return _without_repeats(texts.join(repeats, "row", "left"), size)
