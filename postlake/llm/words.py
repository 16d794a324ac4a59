"""Words of many texts at once, found and hashed with numpy.

A block is a run of texts lying back to back in one UTF-8 buffer, as Arrow
stores a string column.  Hashes are 64-bit polynomials over the bytes: with the
running sum H of ``byte * P**position``, the bytes from s to e hash to
``(H[e] - H[s]) * P**-s``, so any span of the block costs two lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

#: Texts are taken together up to this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_ROW_BASE = np.uint64(0xD6E8FEB86659FD93)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)

WHITE_SPACE = b" \t\n\v\f\r"


def byte_set(members: bytes) -> np.ndarray:
    """A table that tells for each byte whether it is one of ``members``."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


#: Words are runs of anything but ASCII white space.
SPACED_WORDS = ~byte_set(WHITE_SPACE)


def _grown_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), BLOCK_BYTES + 1)
        made = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers, _inverse_powers = made
    return _powers, _inverse_powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a polynomial hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def runs_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive entries; empty if there are fewer."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * _ROW_BASE + hashes[k : k + n]
    return mixed(out)


def stretches_of(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of the entries from each ``first`` up to, not including, its ``last``."""
    powers, inverse = _grown_powers(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[: len(hashes)], out=sums[1:])
    return mixed((sums[last] - sums[first]) * inverse[first])


@dataclass
class Block:
    """Texts ``first`` to ``last`` of a column; ``offsets[i]`` is where text i starts in ``data``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return self.last - self.first

    @cached_property
    def _sums(self) -> np.ndarray:
        out = np.zeros(len(self.data) + 1, np.uint64)
        powers, _ = _grown_powers(len(out))
        sums = out[1:]  # filled in place, as a block takes eight times its text
        sums[:] = self.data
        sums += np.uint64(1)
        sums *= powers[: len(sums)]
        np.cumsum(sums, out=sums)
        return out

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        _, inverse = _grown_powers(len(self._sums))
        return mixed((self._sums[ends] - self._sums[starts]) * inverse[starts])

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of bytes for which ``inside`` is true; no run crosses texts."""
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Which text of the block each byte position lies in."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def totals(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of a per-byte count over each text."""
        sums = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(per_byte, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1
        to = min(max(to, at + 1), len(column))
        yield Block(at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Letters and digits; all characters beyond ASCII belong to words.
_PLAIN = np.zeros(256, bool)
_PLAIN[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def plain_words(block: Block) -> tuple[Block, np.ndarray, np.ndarray]:
    """The block with A-Z in lower case, and starts and ends of its words without punctuation."""
    folded = Block(block.first, block.last, _LOWER[block.data], block.offsets)
    return folded, *folded.spans(_PLAIN[folded.data])
