"""Context-mixing range coder for token ids.

An id is predicted by the id that last followed the same two ids (order 2), by the one that last
followed the same id (order 1), and by how often its upper part occurred (order 0).  Weights
learnt on the way mix the three into one distribution, which drives a range coder.  Blocks start
from nothing and carry a checksum, so each can be read alone.  All blocks of a call advance
together, one id of each at a time, as columns of the same arrays.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 2048
_HEADER = struct.Struct("<4sIII")
_MAGIC = b"CMR2"
_CONTEXTS = 1024
#: The sums of the order-0 counts are renewed after so many ids.
_RENEWED = 16
_LANE = 1 << 32
_TOP, _BOTTOM = np.uint64(1 << 48), np.uint64(1 << 36)
_WORD = np.uint64(16)


class _Model:
    """Predictions for one more id in each of ``lanes`` blocks."""

    def __init__(self, lanes: int, uppers: int) -> None:
        self.uppers = uppers
        self.lanes = np.arange(lanes)
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.after_two = np.zeros(lanes * _CONTEXTS, np.int32)
        self.after_one = np.zeros(lanes * _CONTEXTS, np.int32)
        # Three weights for each lane, and other ones for where both guesses are the same.
        self.weights = np.tile(np.array([1, 1, 6]), lanes * 2)
        self.counts = np.ones((lanes, uppers), np.int64)
        self.steps = 0

    def predict(self, n: int) -> None:
        """Guesses, weights and sums of the counts for the first ``n`` lanes."""
        if self.steps % _RENEWED == 0:
            self.sums = np.zeros((len(self.lanes), self.uppers + 1), np.int64)
            np.cumsum(self.counts, axis=1, out=self.sums[:, 1:])
            self.totals = self.sums[:, -1] * 256
            # All lanes in one ascending row, to be searched at once.
            self.ladder = (self.sums[:, 1:] + self.lanes[:, None] * _LANE).ravel()
        self.rows = self.lanes[:n]
        one = self.last[:n] * 40503
        self.key_two = self.rows * _CONTEXTS + (one + self.before[:n] * 30011) % _CONTEXTS
        self.key_one = self.rows * _CONTEXTS + one % _CONTEXTS
        self.second, self.first = self.after_two[self.key_two], self.after_one[self.key_one]
        self.at = self.rows * 6 + (self.first == self.second) * 3
        self.shares = [self.weights[self.at + k] for k in range(3)]
        self.total = self.totals[:n]
        self.parts = (sum(self.shares) * self.total).astype(np.uint64)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each id's share of the distribution."""
        two, one, none = self.shares
        place = self.rows * (self.uppers + 1) + (ids >> 8)
        flat = self.sums.ravel()
        start = flat[place]
        count = flat[place + 1] - start
        is_two, is_one = ids == self.second, ids == self.first
        self.source = np.where(is_two, 0, np.where(is_one, 1, 2))
        begin = np.where(is_two, 0, np.where(
            is_one, two * self.total,
            (two + one) * self.total + none * (start * 256 + (ids & 255) * count)))
        size = np.where(is_two, two * self.total, np.where(is_one, one * self.total, none * count))
        return begin.astype(np.uint64), size.astype(np.uint64)

    def ids_at(self, value: np.ndarray) -> np.ndarray:
        """The ids whose shares hold the given points."""
        two, one, none = self.shares
        ids = np.where(value < two * self.total, self.second, self.first).astype(np.int64)
        literal = value - (two + one) * self.total
        k = np.flatnonzero(literal >= 0)
        place = np.minimum(literal[k] // none[k], self.total[k] - 1)
        upper = np.searchsorted(self.ladder, (place >> 8) + k * _LANE, "right") - k * self.uppers
        at = k * (self.uppers + 1) + upper
        flat = self.sums.ravel()
        start = flat[at]
        ids[k] = upper * 256 + (place - start * 256) // (flat[at + 1] - start)
        return ids

    def update(self, ids: np.ndarray) -> None:
        """Learn from the ids last given to ``interval``."""
        n = len(ids)
        self.after_two[self.key_two] = ids
        self.after_one[self.key_one] = ids
        self.before[:n] = self.last[:n]
        self.last[:n] = ids
        self.weights[self.at + self.source] += 8
        full = self.at[sum(self.shares) > 492]
        for k in range(3) if len(full) else ():
            self.weights[full + k] = (self.weights[full + k] + 1) >> 1
        self.counts.ravel()[self.rows * self.uppers + (ids >> 8)] += 24
        self.steps += 1
        if self.steps % 256 == 0:
            self.counts = (self.counts + 1) >> 1


def _shift(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Lanes whose upper word is settled; ranges that became too narrow are cut first."""
    settled = (low ^ (low + width)) < _TOP
    narrow = ~settled & (width < _BOTTOM)
    if narrow.any():
        width[narrow] = (~low[narrow] + np.uint64(1)) & (_BOTTOM - np.uint64(1))
    return np.flatnonzero(settled | narrow)


def encode_ids(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> list[bytes]:
    """Ids from 0 to 2**24 - 1 as blocks of ``block_ids`` ids."""
    lanes = -(-len(ids) // block_ids)
    if not lanes:
        return []
    sizes = np.full(lanes, block_ids)
    sizes[-1] = len(ids) - block_ids * (lanes - 1)
    table = np.zeros((lanes, block_ids), np.int64)
    table.ravel()[:len(ids)] = ids
    uppers = (int(table.max()) >> 8) + 1
    model = _Model(lanes, uppers)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    out, at = np.zeros((lanes, 3 * block_ids + 8), "<u2"), np.zeros(lanes, np.int64)
    for t in range(int(sizes[0])):
        n = lanes if t < sizes[-1] else lanes - 1
        now = table[:n, t]
        model.predict(n)
        start, size = model.interval(now)
        unit = width[:n] // model.parts
        low[:n] += start * unit
        width[:n] = size * unit
        while len(k := _shift(low[:n], width[:n])):
            out[k, at[k]] = low[k] >> np.uint64(48)
            at[k] += 1
            low[k] <<= _WORD
            width[k] <<= _WORD
        model.update(now)
    for k in range(4):
        out[np.arange(lanes), at + k] = (low >> np.uint64(48 - 16 * k)) & np.uint64(0xFFFF)
    raw = table.astype("<u4")
    return [_HEADER.pack(_MAGIC, int(n), uppers, zlib.crc32(raw[i, :n].tobytes()))
            + out[i, :at[i] + 4].tobytes() for i, n in enumerate(sizes)]


def decode_ids(blocks: list[bytes]) -> np.ndarray:
    """The ids of some blocks; raises ``ValueError`` if one is damaged.

    Blocks of one call to ``encode_ids`` decode together; so does any one alone.
    """
    if not blocks:
        return np.zeros(0, np.uint32)
    heads = [_HEADER.unpack_from(b) for b in blocks]
    if any(h[0] != _MAGIC for h in heads) or len({h[2] for h in heads}) > 1:
        raise ValueError("not blocks of one sequence of ids")
    sizes = np.array([h[1] for h in heads])
    if (np.diff(sizes[:-1]) != 0).any() or sizes[-1] > sizes[0]:
        raise ValueError("blocks are out of order")
    lanes = len(blocks)
    words = np.zeros((lanes, max(map(len, blocks)) // 2 + 8), np.uint64)
    for i, b in enumerate(blocks):
        row = np.frombuffer(b, "<u2", offset=_HEADER.size)
        words[i, :len(row)] = row
    code = np.zeros(lanes, np.uint64)
    for k in range(4):
        code = (code << _WORD) | words[:, k]
    at = np.full(lanes, 4)
    model = _Model(lanes, heads[0][2])
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    out = np.zeros((lanes, int(sizes[0])), np.int64)
    for t in range(int(sizes[0])):
        n = lanes if t < sizes[-1] else lanes - 1
        model.predict(n)
        unit = width[:n] // model.parts
        now = model.ids_at(((code[:n] - low[:n]) // unit).astype(np.int64))
        if int(now.max(initial=0)) >> 8 >= model.uppers or now.min(initial=0) < 0:
            raise ValueError("a block is damaged")
        start, size = model.interval(now)
        low[:n] += start * unit
        width[:n] = size * unit
        while len(k := _shift(low[:n], width[:n])):
            code[k] = (code[k] << _WORD) | words[k, np.minimum(at[k], words.shape[1] - 1)]
            at[k] += 1
            low[k] <<= _WORD
            width[k] <<= _WORD
        out[:n, t] = now
        model.update(now)
    raw = out.astype("<u4")
    for i, (_, n, _, crc) in enumerate(heads):
        if zlib.crc32(raw[i, :n].tobytes()) != crc:
            raise ValueError(f"block {i} is damaged")
    return raw.ravel()[:int(sizes.sum())]
