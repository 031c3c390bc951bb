"""Words, shingles and windows of whole texts, cut and hashed in bulk with numpy.

Tasks receive Arrow batches of texts.  ``bounded`` slices a batch into pieces
of about a megabyte so that the arrays below stay small whatever the batch
size is (one text is never split), and ``Words`` finds the words of all texts of
a piece at once, on their UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

# ASCII letters and digits and every byte of a non-ASCII character.
ALPHANUMERIC = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
# Everything but a space, tab, line feed, vertical tab, form feed and carriage return.
NON_SPACE = np.array([b not in b" \t\n\v\f\r" for b in range(256)])

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if n <= 4 * PIECE_BYTES:
            _powers[base] = known
    return known[:n]


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A 64-bit polynomial hash of ``values[start:end]`` for each span, from running sums."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(base, len(values)), out=sums[1:])
    inverse = _power(pow(base, -1, 1 << 64), len(values) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def bounded(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts in ``column`` add up to about ``limit`` bytes."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
    for lo, hi in zip(cuts, cuts[1:]):
        yield batch.slice(lo, hi - lo)


class Words:
    """The words of several texts: ``starts`` and ``ends`` are byte places in ``data``.

    The words of text ``i`` have the numbers ``first[i]`` to ``first[i + 1] - 1``;
    a null text has none.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray, lower: bool = False):
        parts = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
        # A line feed is no word byte, so no word runs from one text into the next.
        data = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
        self.data = _LOWER[data] if lower else data
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = word_bytes[self.data]
        steps = np.diff(inside)
        self.starts = np.flatnonzero(steps == 1)
        self.ends = np.flatnonzero(steps == -1)
        self.text_starts = np.cumsum([0, *(len(p) + 1 for p in parts)])
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)
        self._hashes: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def hashes(self) -> np.ndarray:
        if self._hashes is None:
            self._hashes = _span_hashes(self.data.astype(np.uint64), self.starts, self.ends, _BYTE_BASE)
        return self._hashes

    def owner(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words inside one text."""
        at = np.arange(len(self))
        at = at[at + n <= np.repeat(self.first[1:], self.counts)]
        return at, self.span_hashes(at, at + n)

    def span_hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """A 64-bit hash of words ``first`` to ``last - 1`` for each span."""
        return _span_hashes(self.hashes, first, last, _WORD_BASE)

    def joined(self, first: int, last: int) -> bytes:
        """Words ``first`` to ``last - 1`` joined by single spaces."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[first:last], self.ends[first:last]))
