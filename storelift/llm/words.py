"""Hashes of the words of Arrow text columns, a whole batch at a time.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
Everything works on the UTF-8 buffer of a column, so no Python object is made
per word, and in spans of about a megabyte, so a very long text needs no more
memory than many short ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPAN_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Kinds of bytes: white space 0, all else 1; or letters and digits 1, other signs 2.
WORDS = np.where(_SPACE, 0, 1).astype(np.uint8)
WORDS_AND_SIGNS = WORDS * 2
WORDS_AND_SIGNS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


# The longest table of powers made so far, for each base.
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... (n numbers modulo 2^64)."""
    if base not in _POWERS or len(_POWERS[base]) < n:
        steps = np.full(1 << max(20, n.bit_length()), base, dtype=np.uint64)
        steps[0] = 1
        _POWERS[base] = np.multiply.accumulate(steps)
    return _POWERS[base][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer, a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each row (rows + 1 numbers); null rows are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def _spans(data: np.ndarray, bounds: np.ndarray):
    """Cut the buffer where no word crosses: at a row start or after white space."""
    lo = 0
    while lo < len(data):
        hi = min(lo + SPAN_BYTES, len(data))
        step = SPAN_BYTES
        while hi < len(data):
            space = np.flatnonzero(_SPACE[data[max(lo, hi - step):hi]])
            row = bounds[np.searchsorted(bounds, hi, side="right") - 1]
            cut = max(row, max(lo, hi - step) + space[-1] + 1 if len(space) else 0)
            if cut > lo:
                hi = cut
                break
            hi = min(hi + step, len(data))
        yield lo, hi
        lo = hi


def run_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each run of bytes ``data[start:end]``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * powers(BASE_INVERSE, len(data))[start])


def gather_runs(values: np.ndarray, offsets: np.ndarray, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs ``values[offsets[i]:offsets[i + 1]]`` of all picked i; returns them with their own offsets."""
    lengths = offsets[picked + 1] - offsets[picked]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.arange(ends[-1]) + np.repeat(offsets[picked] - ends[:-1], lengths)], ends


def hash_words(texts: pa.Array, lower: bool = False, kinds: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of every row, in order.

    Returns the column's bytes, the first byte and the end of each word, its
    64-bit hash, and the index of each row's first word (rows + 1 numbers).
    ``lower`` folds A-Z to a-z before hashing; ``kinds`` can split words from the
    signs beside them.
    """
    data, bounds = utf8(texts)
    starts, ends, hashes = [], [], []
    for lo, hi in _spans(data, bounds):
        part = _LOWER[data[lo:hi]] if lower else data[lo:hi]
        kind = kinds[part]
        rows = bounds[np.searchsorted(bounds, lo, side="right"):np.searchsorted(bounds, hi)] - lo
        change = np.ones(hi - lo + 1, dtype=bool)
        np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
        change[rows] = True
        first, last = (kind > 0) & change[:-1], (kind > 0) & change[1:]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        hashes.append(run_hashes(part, start, end))
        starts.append(start + lo)
        ends.append(end + lo)
    empty = np.zeros(0, dtype=np.int64)
    start = np.concatenate(starts) if starts else empty
    end = np.concatenate(ends) if ends else empty
    hashed = np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64)
    return data, start, end, hashed, np.searchsorted(start, bounds)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes (empty when there are fewer)."""
    n = len(words)
    if n < size:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words * powers(BASE, n), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * powers(BASE_INVERSE, n - size + 1))
