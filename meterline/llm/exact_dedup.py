"""Exact duplicates, found by inserting whole texts into Patricia tries.

Texts are dealt out by length and content hash.  Each task keeps its texts in a compressed
radix trie whose terminal nodes hold the owner of a text and the number of its copies.
Tasks that read the input first fold their own copies the same way, so a text that a third
of all rows share crosses the network once for each of them.  A trie that outgrows its
memory moves whole subtrees to a temporary file and works them off afterwards.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.words import column_bytes, slices

TRIE_BYTES = 64 << 20


def _common(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            high = mid - 1
    return low


def _spilled(file: IO[bytes]) -> Iterator[tuple[bytes, int | None, int]]:
    """The entries of a temporary file, which is gone afterwards."""
    with file:
        file.seek(0)
        while True:
            try:
                yield pickle.load(file)
            except EOFError:
                return


class _Node:
    __slots__ = ("children", "count", "label", "owner", "spilled")

    def __init__(self, label: bytes) -> None:
        self.label, self.children = label, {}
        self.owner, self.count, self.spilled = None, 0, None


class PatriciaTrie:
    """Byte strings with the largest owner and the number of insertions of each."""

    def __init__(self, most_bytes: int = TRIE_BYTES) -> None:
        self.root, self.held, self.most = _Node(b""), 0, most_bytes

    def insert(self, text: bytes, owner: int | None, count: int = 1) -> None:
        node, at = self.root, 0
        while at < len(text):
            if node.spilled:
                break
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = _Node(text[at:])
                self.held += len(child.label) + 200
                node = child
                break
            if not text.startswith(child.label, at):
                n = _common(child.label, text[at:at + len(child.label)])
                upper = _Node(child.label[:n])
                child.label = child.label[n:]
                upper.children[child.label[0]] = child
                node.children[text[at]] = child = upper
                self.held += 200
            node, at = child, at + len(child.label)
        if node.spilled:
            pickle.dump((text, owner, count), node.spilled)
            return
        if owner is not None and (node.owner is None or owner > node.owner):
            node.owner = owner
        node.count += count

    def full(self) -> bool:
        return self.held > self.most

    def _entries(self, node: _Node, prefix: bytes) -> Iterator[tuple[bytes, int | None, int]]:
        stack = [(node, prefix)]
        while stack:
            node, prefix = stack.pop()
            if node.count:
                yield prefix, node.owner, node.count
            stack += [(c, prefix + c.label) for c in node.children.values() if not c.spilled]

    def _files(self, node: _Node) -> list[IO[bytes]]:
        files, stack = [], [node]
        while stack:
            node = stack.pop()
            if node.spilled:
                files.append(node.spilled)
            stack += node.children.values()
        return files

    def spill(self) -> None:
        """Move the largest subtree below the first fork to a file."""
        node, prefix = self.root, b""
        while True:
            inner = [c for c in node.children.values() if not c.spilled]
            if len(inner) != 1 or not inner[0].children:
                break
            node = inner[0]
            prefix += node.label
        if not inner:
            self.most *= 2
            return
        sizes = {id(c): sum(len(t) for t, _, _ in self._entries(c, c.label)) for c in inner}
        child = max(inner, key=lambda c: sizes[id(c)])
        file = tempfile.TemporaryFile()
        for entry in self._entries(child, prefix + child.label):
            pickle.dump(entry, file)
        for older in self._files(child):
            for entry in _spilled(older):
                pickle.dump(entry, file)
        kept = _Node(child.label[:1])
        kept.spilled = file
        node.children[child.label[0]] = kept
        self.held -= min(self.held, sizes[id(child)])
        if len(inner) == 1:
            self.most *= 2

    def drain(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Every distinct text with its owner and count; the trie is empty afterwards."""
        yield from self._entries(self.root, b"")
        files = self._files(self.root)
        self.root, self.held = _Node(b""), 0
        for file in files:
            inner = PatriciaTrie(self.most)
            for entry in _spilled(file):
                inner.insert(*entry)
                if inner.full():
                    inner.spill()
            yield from inner.drain()


def _normalised(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).cast("long").alias("id"),
                       F.col(text_column).cast("string").alias("text"))


def _hashed(docs: DataFrame) -> DataFrame:
    """(id, text) as (id, text_sha256) of the text with A-Z in lower case."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys = [hashlib.sha256(t.lower()).hexdigest()
                    for t in column_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(keys, pa.string())],
                                             ["id", "text_sha256"])

    return docs.mapInArrow(run, "id long, text_sha256 string")


def text_owners(docs: DataFrame, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """One row for each distinct text: ``text_sha256``, ``keep_id`` (its largest id) and
    ``group_size``.  Texts are equal if they differ at most in the case of A-Z."""
    columns = ["text", "text_sha256", "n_bytes", "owner", "n"]

    def rows(entries: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for text, owner, n in entries:
            held.append((text, hashlib.sha256(text).hexdigest(), len(text), owner, n))
            size += len(text)
            if size > 8 << 20 or len(held) == 10_000:
                yield batch_of(held)
                held, size = [], 0
        if held:
            yield batch_of(held)

    def batch_of(held: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.binary(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array(x, k) for x, k in zip(zip(*held, strict=True), kinds, strict=True)],
            columns)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaTrie()
        for batch in slices(batches, "text"):
            for text, owner in zip(column_bytes(batch.column("text")),
                                   batch.column("id").to_pylist(), strict=True):
                trie.insert(text.lower(), owner)
            if trie.full():
                yield from rows(trie.drain())
        yield from rows(trie.drain())

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaTrie()
        for batch in batches:
            for text, owner, n in zip(*(batch.column(c).to_pylist()
                                        for c in ("text", "owner", "n")), strict=True):
                trie.insert(text, owner, n)
                if trie.full():
                    trie.spill()
        for batch in rows(trie.drain()):
            yield batch.select(["text_sha256", "owner", "n"])

    return (_normalised(docs, id_column, text_column)
            .mapInArrow(fold, "text binary, text_sha256 string, n_bytes long, owner long, n long")
            .repartition("n_bytes", "text_sha256")
            .mapInArrow(merge, "text_sha256 string, owner long, n long")
            .select("text_sha256", F.col("owner").alias("keep_id"),
                    F.col("n").alias("group_size")))


def mark_exact_duplicates(docs: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the text with A-Z in lower case.

    Of equal texts the row with the largest id is kept; null counts as the empty text.  A row
    without id is kept only if none of its copies has one.  Rows that repeat both id and text
    are marked alike.  Other columns are ignored.
    """
    return (_hashed(_normalised(docs, id_column, text_column))
            .join(text_owners(docs, id_column, text_column), "text_sha256")
            .select(F.col("id").alias("doc_id"), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that are kept, one for each distinct text, with all columns."""
    lower = F.translate(F.coalesce(F.col(text_column), F.lit("")),
                        "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    owners = text_owners(docs, id_column, text_column) \
        .select(F.col("text_sha256").alias("__key"), F.col("keep_id").alias("__id"))
    rows = docs.withColumns({"__text": F.sha2(lower, 256), "__own": F.col(id_column)})
    return (rows.join(owners, (F.col("__text") == F.col("__key"))
                      & F.col("__own").eqNullSafe(F.col("__id")))
            .dropDuplicates(["__text", "__own"]).select(*[F.col(f"`{c}`") for c in docs.columns]))
