"""Fill-in-the-middle training texts.

A text is cut in two places into prefix, middle and suffix, and written with markers so
that a model learns to produce the middle from what surrounds it.  Cuts fall on boundaries
between units (words with the white space before them).  A text's boundaries form a
compressed set of integers: positions are grouped by their upper 16 bits into containers,
each of which is a sorted array, a bitmap or a list of runs, whichever is smallest.
Cumulative sizes lead to the container of the k-th boundary, and a search inside it gives
the place to cut, so that both cuts are found without listing the boundaries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.words import column_bytes, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CONTAINER = 1 << 16
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class ArrayContainer:
    """Few positions: a sorted array of 16-bit numbers."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.low[k])


class BitmapContainer:
    """Many positions: one bit for each possible number, with the sizes of its words."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(CONTAINER, np.uint8)
        bits[low] = 1
        self.words = np.packbits(bits).reshape(-1, 8)
        self.upto = np.cumsum(np.bitwise_count(self.words).sum(axis=1))

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.upto, k, side="right"))
        before = int(self.upto[word - 1]) if word else 0
        return 64 * word + int(np.flatnonzero(np.unpackbits(self.words[word]))[k - before])


class RunContainer:
    """Positions in few unbroken runs: the start of each, and the sizes up to it."""

    def __init__(self, starts: np.ndarray, sizes: np.ndarray):
        self.starts = starts.astype(np.uint16)
        self.upto = np.cumsum(sizes)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.upto, k, side="right"))
        return int(self.starts[run]) + k - (int(self.upto[run - 1]) if run else 0)


def _container(low: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container: 2 bytes a number, 8 KB of bits, or 4 bytes a run."""
    first = np.flatnonzero(np.diff(low, prepend=-2) != 1)
    if 4 * len(first) < min(2 * len(low), CONTAINER // 8):
        return RunContainer(low[first], np.diff(first, append=len(low)))
    return ArrayContainer(low) if 2 * len(low) <= CONTAINER // 8 else BitmapContainer(low)


class BoundarySet:
    """A compressed set of positions that are given in rising order, piece by piece."""

    def __init__(self) -> None:
        self.highs: list[int] = []
        self.containers: list[ArrayContainer | BitmapContainer | RunContainer] = []
        self.upto: list[int] = []

    def add(self, high: int, low: np.ndarray) -> None:
        """Add the positions ``high * CONTAINER + low``."""
        if len(low):
            self.highs.append(high)
            self.containers.append(_container(low))
            self.upto.append(len(self) + len(low))

    def __len__(self) -> int:
        return self.upto[-1] if self.upto else 0

    def select(self, k: int) -> int:
        """The k-th smallest position, counted from 0."""
        at = int(np.searchsorted(self.upto, k, side="right"))
        before = self.upto[at - 1] if at else 0
        return self.highs[at] * CONTAINER + self.containers[at].select(k - before)


def unit_ends(text: bytes) -> BoundarySet:
    """Where the units of a UTF-8 text end, in bytes.

    A unit is a word with the white space before it; white space at the end of the text is
    a unit of its own.  White space is the space and the control characters 9 to 13.
    """
    found = BoundarySet()
    raw = np.frombuffer(text, np.uint8)
    size = len(raw)
    # Position p ends a unit if a word's last byte stands before it, or the text ends there.
    for start in range(0, size + 1, CONTAINER):
        before = ~_SPACE[raw[max(start - 1, 0):start + CONTAINER - 1]]
        after = _SPACE[raw[start:start + CONTAINER]]
        if start == 0:
            before = np.concatenate(([False], before))
        if start + CONTAINER > size:
            after = np.append(after, True)
            before[-1] = size > 0
        found.add(start // CONTAINER, np.flatnonzero(before & after))
    return found


def _characters(text: bytes) -> int:
    raw = np.frombuffer(text, np.uint8)
    return int(np.count_nonzero((raw & 0xC0) != 0x80))


def _rewrite(text: bytes, key: str, plain_percent: int, spm_percent: int) -> tuple:
    """n, form, prefix_chars, middle_chars and output of one text."""
    ends = unit_ends(text)
    n = len(ends)
    digest = hashlib.sha256(key.encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    if not text or h[2] % 100 >= 100 - plain_percent or any(m in text for m in marks):
        return n, "plain", None, None, text
    a, b = (ends.select(k - 1) if k else 0 for k in sorted((h[0] % (n + 1), h[1] % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    p, s, m = marks
    if h[3] % 100 < spm_percent:
        form, output = "spm", b"".join((s, suffix, p, prefix, m, middle))
    else:
        form, output = "psm", b"".join((p, prefix, s, suffix, m, middle))
    return n, form, _characters(prefix), _characters(middle), output


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   seed: int = 42, plain_percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """Rewrite texts so that a middle part comes last.

    Returns one row for each row of ``docs``: ``doc_id``, ``n`` (units of the text),
    ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.  The form is ``plain`` (the
    text as it is), ``psm`` (prefix, suffix, middle) or ``spm`` (suffix, prefix, middle).
    Cuts and form depend on the seed and the id alone, so that repeated runs and repeated
    rows agree.  Null and empty texts, and texts that contain a marker, stay plain; a null id
    counts as the text ``null``.  Any part may be empty.  Other columns are ignored.
    """
    kind = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()),
                      ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
                      ("output", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids = batch.column("doc_id")
            rows = [_rewrite(text, f"{seed}:{'null' if i is None else i}",
                             plain_percent, spm_percent)
                    for i, text in zip(ids.to_pylist(), column_bytes(batch.column("text")),
                                       strict=True)]
            *columns, output = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array(x, f.type) for x, f in zip(columns, list(kind)[1:-1],
                                                            strict=True)),
                 pa.array(output, pa.binary()).cast(pa.string())], schema=kind)

    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text")).mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
             "output string")


def original_text(form: str | Column = "form", output: str | Column = "output") -> Column:
    """The text from which ``fill_in_middle`` made an output."""
    form, output = (F.col(c) if isinstance(c, str) else c for c in (form, output))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    psm = F.concat(parts[1], parts[3], parts[2])
    spm = F.concat(parts[2], parts[3], parts[1])
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
