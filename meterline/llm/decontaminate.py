"""Benchmark passages in documents, found by spaced seeds.

A seed is a mask over consecutive words that ignores some of them, so a passage is found
although words in it were replaced.  The benchmark is a stated set of queries: it is read in
blocks of bounded size, and each block meets every document in the tasks that read them.
Around each hit the passage is laid over the document and counted word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.words import column_bytes, mix, slices, word_hashes

MASKS = ("11111", "1101011", "110010011", "1010010101", "10001100011")
#: Lighter masks, each with the most words of an item that needs it.
SHORT_MASKS = {"11011": 10, "1111": 10, "1101": 5, "111": 5, "11": 2, "1": 1}
BLOCK_BYTES = 16 << 20
MIN_WORDS = 13
PERCENT = 80
_FILTER_BITS = 24


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, int(mask, 2), np.uint64)
    for k, bit in enumerate(mask):
        if bit == "1":
            out = (out ^ words[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
    return mix(out)


class PassageFinder:
    """Looks for the passages of one block of benchmark items."""

    def __init__(self, items: list[tuple[int | None, str]], min_words: int, percent: int) -> None:
        self.ids = [i for i, _ in items]
        self.words, self.bounds = word_hashes([t.encode().lower() for _, t in items])
        self.min_words, self.percent = min_words, percent
        sizes = np.diff(self.bounds)
        self.masks = [*MASKS, *(m for m, most in SHORT_MASKS.items()
                                if ((sizes >= len(m)) & (sizes <= most)).any())]
        seeds, places = [], []
        for a, b in zip(self.bounds, self.bounds[1:], strict=False):
            for mask in self.masks:
                if b - a <= SHORT_MASKS.get(mask, b - a):
                    found = _seeds(self.words[a:b], mask)
                    seeds.append(found)
                    places.append(np.arange(a, a + len(found)))
        seeds = np.concatenate(seeds) if seeds else np.zeros(0, np.uint64)
        order = np.argsort(seeds, kind="stable")
        self.seeds = seeds[order]
        self.places = np.concatenate(places)[order] if places else np.zeros(0, np.int64)
        self.present = np.zeros(1 << _FILTER_BITS, bool)
        self.present[self.seeds >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, first word, words, equal words) for each passage in the texts."""
        shifts, items, texts = [], [], []
        for mask in self.masks:
            seeds = _seeds(words, mask)
            at = np.flatnonzero(self.present[seeds >> np.uint64(64 - _FILTER_BITS)])
            first = np.searchsorted(self.seeds, seeds[at])
            n = np.searchsorted(self.seeds, seeds[at], "right") - first
            hits = np.repeat(at, n)
            place = self.places[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
            shifts.append(hits - place)
            items.append(np.searchsorted(self.bounds, place, "right") - 1)
            texts.append(np.searchsorted(bounds, hits, "right") - 1)
        found = np.unique(np.stack([np.concatenate(x) for x in (texts, items, shifts)]), axis=1)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, item, shift in found.T.tolist():
            a = max(int(self.bounds[item]), int(bounds[text]) - shift)
            b = min(int(self.bounds[item + 1]), int(bounds[text + 1]) - shift)
            size = min(self.min_words, int(self.bounds[item + 1] - self.bounds[item]))
            if b - a < size:
                continue
            equal = np.concatenate(([0], np.cumsum(self.words[a:b] == words[a + shift:b + shift])))
            good = np.flatnonzero(100 * (equal[size:] - equal[:-size]) >= self.percent * size)
            if len(good):
                start, end = int(good[0]), int(good[-1]) + size
                row = (int(equal[end] - equal[start]), end - start,
                       a + shift + start - int(bounds[text]))
                best[text, item] = max(best.get((text, item), row), row)
        for (text, item), (same, n, start) in sorted(best.items()):
            yield text, item, start, n, same


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[list]:
    """The items that have text, in blocks of about ``BLOCK_BYTES``."""
    items = benchmark.select(F.col(id_column).cast("long").alias("id"),
                             F.col(text_column).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for k in range(blocks):
        yield [tuple(r) for r in
               items.where(F.pmod(F.xxhash64("text", "id"), F.lit(blocks)) == k).collect()]


def find_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text", item_id: str = "item_id", item_text: str = "text",
                  min_words: int = MIN_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row for each document and benchmark item that share a passage.

    A passage is a stretch of an item, at least ``min_words`` long or the whole of a shorter
    item, of which ``percent`` of the words stand at the same distances in the document.
    Case of A-Z is ignored.  Returns ``doc_id``, ``item_id``, ``first_word``, ``n_words`` and
    ``n_equal``.  Null or empty texts share nothing; rows that repeat are reported each.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"),
                       F.col(text_column).alias("text"))
    schema = "doc_id long, item_id long, first_word long, n_words long, n_equal long"

    def finder(items: list) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = PassageFinder(items, min_words, percent)
            for batch in slices(batches, "text"):
                ids = batch.column("id").to_pylist()
                words = word_hashes([t.lower() for t in column_bytes(batch.column("text"))])
                rows = [(ids[t], passages.ids[i], *x) for t, i, *x in passages.find(*words)]
                columns = zip(*rows, strict=True) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns],
                    ["doc_id", "item_id", "first_word", "n_words", "n_equal"])

        return docs.mapInArrow(run, schema)

    found = None
    for items in _blocks(benchmark, item_id, item_text):
        found = finder(items) if found is None else found.union(finder(items))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                      item_id: str = "item_id", item_text: str = "text",
                      min_words: int = MIN_WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark, with all columns."""
    def clean(docs: DataFrame, items: list) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = PassageFinder(items, min_words, percent)
            for batch in slices(batches, text_column):
                words = word_hashes([t.lower() for t in column_bytes(batch.column(text_column))])
                keep = np.ones(batch.num_rows, bool)
                keep[[t for t, *_ in passages.find(*words)]] = False
                yield batch.filter(pa.array(keep))

        return docs.mapInArrow(run, docs.schema)

    for items in _blocks(benchmark, item_id, item_text):
        docs = clean(docs, items)
    return docs
