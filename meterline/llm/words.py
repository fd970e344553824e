"""Words of UTF-8 texts as 64-bit hashes, computed for whole batches at once.

A word is a run of bytes other than space and the control characters 9 to 13, which is
also how ``bytes.split`` cuts.  Equal words have equal hashes everywhere, so hashes made
by different tasks can be joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(
    1, 2**63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def _hash_piece(piece: bytes) -> np.ndarray:
    raw = np.frombuffer(piece, np.uint8)
    inside = np.concatenate(([False], ~_SPACE[raw], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def _pieces(text: bytes) -> Iterator[bytes]:
    """A long text cut between words."""
    at = 0
    while len(text) - at > PIECE_BYTES:
        raw = np.frombuffer(text, np.uint8, PIECE_BYTES, at)
        gaps = np.flatnonzero(_SPACE[raw])
        if len(gaps):
            end = at + int(gaps[-1]) + 1
        else:
            rest = np.flatnonzero(_SPACE[np.frombuffer(text, np.uint8, offset=at)])
            end = at + int(rest[0]) + 1 if len(rest) else len(text)
        yield text[at:end]
        at = end
    yield text[at:]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, text after text, and the bounds: text i has the words
    ``bounds[i]`` to ``bounds[i + 1]``.  Memory stays near the size of one piece."""
    hashes: list[np.ndarray] = []
    counts = np.zeros(len(texts) + 1, np.int64)
    waiting: list[int] = []
    size = 0

    def flush() -> None:
        if not waiting:
            return
        blob = b"\n".join([texts[i] for i in waiting])
        raw = np.frombuffer(blob, np.uint8)
        inside = ~_SPACE[raw]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        ends_at = np.cumsum([len(texts[i]) + 1 for i in waiting])
        total = np.concatenate(([0], np.cumsum(begins)))
        upto = total[np.minimum(ends_at, len(raw))]
        counts[np.array(waiting) + 1] = np.diff(upto, prepend=0)
        hashes.append(_hash_piece(blob))
        waiting.clear()

    for i, text in enumerate(texts):
        if len(text) > PIECE_BYTES:
            flush()
            size = 0
            parts = [_hash_piece(p) for p in _pieces(text)]
            counts[i + 1] = sum(map(len, parts))
            hashes += parts
            continue
        if size + len(text) > PIECE_BYTES:
            flush()
            size = 0
        waiting.append(i)
        size += len(text) + 1
    flush()
    joined = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    return joined, np.cumsum(counts)


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each ``size`` consecutive words of one text, by starting word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(_BASE) + words[k:k + n])
    return out


def column_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """A string column as UTF-8 bytes; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterable[pa.RecordBatch], column: str,
           most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``most`` bytes in each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
        group = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(a, b - a)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Like ``runs`` for long runs: a hash for each ``size`` consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _power_tables(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[:n])


def hashes_of(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """A hash for each stretch of ``lengths`` words from ``starts``, by its words alone."""
    up, down = _power_tables(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    lengths = np.asarray(lengths)
    return mix((sums[starts + lengths] - sums[starts]) * down[starts] + lengths.astype(np.uint64))
