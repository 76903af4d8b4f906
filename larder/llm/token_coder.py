"""A lossless code for sequences of token ids.

Ids are cut into blocks that are coded on their own: every block starts with a
fresh model and carries a checksum.  Three predictions are mixed for each id: what
followed the last two ids before, what followed the last one, and how often each id, or
for rarer ones each small range of ids, occurs at all.  Each gets the share of probability that it has
earned in this block so far, counted apart for places where the first two agree.
The mixture drives a range coder.

All blocks of a record are coded in step, one id of each at a time, so the work is
done by NumPy on long rows.
"""

from __future__ import annotations

import struct
from zlib import crc32

import numpy as np

BLOCK_IDS = 4096
MAGIC = b"TIDS3\0"
_SHARE_BITS = 11
_SHARES = 1 << _SHARE_BITS
_CONTEXTS = 1 << 10
_FIRST_REFRESHES, _REFRESH = (16, 64), 256
_FLOOR = np.int64(1 << 32)

# Symbols 0 and 1 say that the order-2 or the order-1 prediction is right.  The
# others are classes of ids: the first 32 ids, which are the most frequent in a vocabulary
# built by merging, have one each; above, eight classes of equal width share the
# ids up to the next power of two.  The place in a class is coded as it is.
_CLASS_BITS = np.maximum(np.arange(128) // 8 - 3, 0)
_CLASS = np.repeat(np.arange(2, 130, dtype=np.uint8), 1 << _CLASS_BITS)
_BITS = np.concatenate(([0, 0], _CLASS_BITS))
_BASE = np.concatenate(([0, 0], np.cumsum(1 << _CLASS_BITS) - (1 << _CLASS_BITS)))
_SYMBOLS = len(_BITS)


class _Model:
    """The state of all blocks of a record, side by side."""

    def __init__(self, blocks: int, steps: int) -> None:
        self.guess = [np.zeros(blocks * _CONTEXTS, np.uint16) for _ in range(2)]
        self.base = np.arange(blocks) * _CONTEXTS
        self.table_base = np.arange(blocks) * 2
        self.counts = np.tile(np.concatenate(([8, 4], np.ones(_SYMBOLS - 2, np.int64))), (blocks * 2, 1))
        self.seen = np.zeros((steps, blocks), np.int32)
        self.last = self.before = np.zeros(blocks, np.int64)
        self.step = self.counted = 0
        self._share_out()

    def _share_out(self) -> None:
        """Set the shares of all symbols, at least one each, from their counts."""
        sums = np.cumsum(self.counts, 1)
        ends = sums * (_SHARES - _SYMBOLS) // sums[:, -1:] + np.arange(1, _SYMBOLS + 1)
        self.width = np.diff(ends, axis=1, prepend=0)
        self.start = (ends - self.width).reshape(-1)
        self.width = self.width.reshape(-1)

    def predict(self) -> bool:
        """Set both guesses; tells whether the shares have changed."""
        changed = self.step in _FIRST_REFRESHES or (self.step > 0 and self.step % _REFRESH == 0)
        if changed:
            new = self.seen[self.counted : self.step].reshape(-1)
            self.counts += np.bincount(new, minlength=self.counts.size).reshape(self.counts.shape) * 4
            self.counted = self.step
            self._share_out()
        mixed = self.last * 40503
        self.places = self.base + ((mixed + self.before * 30011) >> 3 & _CONTEXTS - 1), self.base + (mixed >> 2 & _CONTEXTS - 1)
        self.guesses = self.guess[0].take(self.places[0]), self.guess[1].take(self.places[1])
        self.table = self.table_base + (self.guesses[0] == self.guesses[1])
        return changed

    def learn(self, ids: np.ndarray, entry: np.ndarray) -> None:
        self.guess[0][self.places[0]] = ids
        self.guess[1][self.places[1]] = ids
        self.seen[self.step] = entry
        self.before, self.last = self.last, ids
        self.step += 1


def encode_ids(ids: np.ndarray) -> bytes:
    """Code ids below 65,536 as one record of independent blocks."""
    n = len(ids)
    blocks = -(-n // BLOCK_IDS)
    grid = np.zeros((blocks, min(n, BLOCK_IDS)), np.int64)
    grid.reshape(-1)[:n] = ids
    columns = np.ascontiguousarray(grid.T)
    model = _Model(blocks, len(columns))
    low, span = np.zeros(blocks, np.int64), np.full(blocks, np.int64((1 << 48) - 1))
    digits = np.zeros((2 * len(columns) + 3) * blocks, np.int32)
    place = np.arange(blocks)

    def shift_out() -> None:
        small = np.flatnonzero(span < _FLOOR)
        lows, places = low.take(small), place.take(small)
        digits[places] = lows >> 32
        place[small] = places + blocks
        low[small] = (lows & 0xFFFFFFFF) << 16
        span[small] = span.take(small) << 16

    for now in columns:
        model.predict()
        symbol = np.where(model.guesses[0] == now, np.uint8(0), np.where(model.guesses[1] == now, np.uint8(1), _CLASS.take(now)))
        entry = model.table * _SYMBOLS + symbol
        unit = span >> _SHARE_BITS
        low += model.start.take(entry) * unit
        span = model.width.take(entry) * unit
        shift_out()
        span >>= _BITS.take(symbol)
        low += np.where(symbol > 1, now - _BASE.take(symbol), 0) * span
        shift_out()
        model.learn(now, entry)
    for _ in range(3):
        digits[place] = low >> 32
        place += blocks
        low = (low & 0xFFFFFFFF) << 16
    used = place // max(blocks, 1)
    digits = digits.reshape(-1, blocks)[: used.max()] if blocks else digits.reshape(0, 0)
    while (over := digits >> 16).any():
        digits &= 0xFFFF
        digits[:-1] += over[1:]
    coded = [row[:end].tobytes() for row, end in zip(np.ascontiguousarray(digits.T.astype("<u2")), used)]
    sizes = [min(BLOCK_IDS, n - k * BLOCK_IDS) for k in range(blocks)]
    sums = [crc32(grid[k, : sizes[k]].astype("<u4").tobytes()) for k in range(blocks)]
    head = b"".join(struct.pack("<III", size, len(c), s) for size, c, s in zip(sizes, coded, sums))
    return MAGIC + struct.pack("<I", blocks) + head + b"".join(coded)


def decode_ids(record: bytes) -> np.ndarray:
    """Read a record back; a damaged block raises ValueError."""
    if record[: len(MAGIC)] != MAGIC:
        raise ValueError("not a record of token ids")
    (blocks,) = struct.unpack_from("<I", record, len(MAGIC))
    at = len(MAGIC) + 4
    heads = np.frombuffer(record, "<u4", 3 * blocks, at).reshape(blocks, 3).astype(np.int64)
    if not blocks:
        return np.zeros(0, np.uint32)
    stream = np.concatenate((np.frombuffer(record, "<u2", offset=at + 12 * blocks).astype(np.int64), np.zeros(4, np.int64)))
    next_digit = (np.cumsum(heads[:, 1]) - heads[:, 1]) // 2
    steps = int(heads[:, 0].max())
    model = _Model(blocks, steps)
    code = np.zeros(blocks, np.int64)
    for _ in range(3):
        code = code << 16 | stream[next_digit]
        next_digit += 1
    span = np.full(blocks, np.int64((1 << 48) - 1))
    columns = np.zeros((steps, blocks), np.int64)

    def shift_in() -> None:
        small = np.flatnonzero(span < _FLOOR)
        places = next_digit.take(small)
        code[small] = code.take(small) << 16 | stream.take(places, mode="clip")
        next_digit[small] = places + 1
        span[small] = span.take(small) << 16

    symbols = np.tile(np.arange(_SYMBOLS, dtype=np.uint8), blocks * 2)
    symbol_at = np.repeat(symbols, model.width)
    for step in range(steps):
        if model.predict():
            symbol_at = np.repeat(symbols, model.width)
        unit = span >> _SHARE_BITS
        # Quotients of numbers below 2**48 come out exact in floating point.
        share = np.minimum((code / unit).astype(np.int64), _SHARES - 1)
        symbol = symbol_at.take(model.table * _SHARES + share)
        entry = model.table * _SYMBOLS + symbol
        code -= model.start.take(entry) * unit
        span = model.width.take(entry) * unit
        shift_in()
        span >>= _BITS.take(symbol)
        rest = (code / span).astype(np.int64)
        code -= rest * span
        shift_in()
        now = np.where(symbol == 0, model.guesses[0], np.where(symbol == 1, model.guesses[1], _BASE.take(symbol) + rest)) & 0xFFFF
        columns[step] = now
        model.learn(now, entry)
    grid = np.ascontiguousarray(columns.T).astype("<u4")
    for k, (size, _, checksum) in enumerate(heads):
        if crc32(grid[k, :size].tobytes()) != checksum:
            raise ValueError(f"block {k} of a record of token ids is damaged")
    return grid.reshape(-1)[: int(heads[:, 0].sum())]
