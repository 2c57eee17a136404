"""Word and word n-gram hashes of many texts at once, computed on their UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

ONE = np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: A 64-bit code for each byte.
CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
SPACES = [0x20, *range(0x09, 0x0E)]


def byte_table(separators: list[int]) -> np.ndarray:
    """Codes of bytes with A-Z lower-cased; separators are 0."""
    table = CODES.copy()
    table[65:91] = CODES[97:123]
    table[separators] = 0
    return table


#: Words end at white space only, or at any ASCII character that is no letter or digit.
BY_SPACE = byte_table(SPACES)
BY_PUNCTUATION = byte_table([b for b in range(128) if not chr(b).isalnum()])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes behind one another and each text's offset; NULL is empty."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Powers:
    """Running powers of the base and its inverse, kept between slices."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n + 1:
            self.up, self.down = (np.multiply.accumulate(np.concatenate([[ONE], np.full(n, b, np.uint64)])) for b in (BASE, INVERSE))
        return self.up[:n + 1], self.down[:n + 1]


def word_hashes(column: pa.Array, table: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the place of each text's first word (one more entry closes the last)."""
    data, offsets = text_bytes(column)
    codes = table[data]
    inside = codes != 0
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | first[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:-1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(last) + 1
    up, down = powers.upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on; the last ``size - 1`` places start none."""
    total = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for i in range(size):
        total = mixed(total * BASE + words[i:i + len(total)])
    return total
