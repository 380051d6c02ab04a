"""Words of many texts as flat numpy arrays.

A word is a run of bytes other than the six ASCII white-space characters.
Texts are cut, and words keyed by 64-bit hashes, for a whole block of texts at
once, so that operators on words and shingles run no Python code per word.
Keys are the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 22  # of text handled at once; a longer text is a block of its own
_HASH_BYTES = 1 << 18  # of text hashed at once
_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over all 64-bit integers, one to one."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_KEYS = mix(np.arange(1, 257, dtype=_U64) * _U64(_BASE))
_FOLDED_KEYS = _BYTE_KEYS.copy()
_FOLDED_KEYS[65:91] = _BYTE_KEYS[97:123]
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None:
        known = np.full(_HASH_BYTES + 1, base, _U64)
        known[0] = 1
        known = _powers[base] = np.multiply.accumulate(known)
    return known[:n]


def _long_key(table: np.ndarray, data: np.ndarray) -> np.uint64:
    """The sum that ``span_keys`` takes of a span, part by part."""
    total = 0
    for at in range(0, len(data), _HASH_BYTES):
        part = table[data[at:at + _HASH_BYTES]]
        total += int(np.sum(part * _powers_of(_BASE, len(part)), dtype=_U64)) * pow(_BASE, at, 1 << 64)
    return _U64(total % (1 << 64))


def span_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """A 64-bit key of the bytes of each span; spans are sorted and do not overlap.

    ``fold`` gives A-Z the keys of a-z.
    """
    table = _FOLDED_KEYS if fold else _BYTE_KEYS
    keys = np.empty(len(starts), _U64)
    done = 0
    while done < len(starts):
        low = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, low + _HASH_BYTES, "right")))
        n = int(ends[upto - 1] - low)
        if n > _HASH_BYTES:
            keys[done] = _long_key(table, data[low:low + n])
            done = upto
            continue
        sums = np.zeros(n + 1, _U64)
        np.cumsum(table[data[low:low + n]] * _powers_of(_BASE, n), out=sums[1:])
        a, b = starts[done:upto] - low, ends[done:upto] - low
        keys[done:upto] = (sums[b] - sums[a]) * _powers_of(_INVERSE, n + 1)[a]
        done = upto
    return mix(keys)


@dataclass
class Block:
    """Some texts in a row: their bytes, and where text ``i`` begins, ``bounds[i]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of marked bytes; runs stop at the end of a text."""
        if not len(self.data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        cut = np.zeros(len(inside) + 1, bool)
        cut[self.bounds] = True
        before = np.concatenate(([False], inside[:-1]))
        after = np.concatenate((inside[1:], [False]))
        return np.flatnonzero(inside & (~before | cut[:-1])), np.flatnonzero(inside & (~after | cut[1:])) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.spans(~IS_SPACE[self.data])

    def first_in(self, starts: np.ndarray) -> np.ndarray:
        """For each text the index of its first span, and last the number of spans."""
        return np.searchsorted(starts, self.bounds)


def blocks(texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts in order, NULL as the empty text, in blocks of bounded size."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(texts.buffers()[2], np.uint8) if len(texts) and texts.buffers()[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        upto = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Block(whole[offsets[first]:offsets[upto]], offsets[first:upto + 1] - offsets[first])
        first = upto


def utf8_texts(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts as UTF-8 bytes, NULL as the empty text."""
    return texts.cast(pa.binary() if texts.type == pa.string() else pa.large_binary()).fill_null(b"").to_pylist()


def window_keys(keys: np.ndarray, size: int) -> np.ndarray:
    """A key for each ``size`` neighbouring keys."""
    n = len(keys) - size + 1
    if n <= 0:
        return np.zeros(0, _U64)
    out = np.zeros(n, _U64)
    for i in range(size):
        out = out * _U64(_BASE) + keys[i:i + n]
    return mix(out)
