"""Words, their hashes and word shingles of whole text columns, as numpy arrays.

A word is a maximal run of bytes other than ASCII white space (space, tab,
newline, vertical tab, form feed, carriage return), with A-Z lower-cased.  All
functions work on whole Arrow columns at once, in pieces of bounded size, so a
task's memory doesn't depend on how long a text is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
PIECE_BYTES = 1 << 18

_CODES = np.arange(256, dtype=np.uint64) + 1
_FOLDED = _CODES.copy()
_FOLDED[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEPS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3],
                  dtype=np.uint64)
_powers: list[np.ndarray] = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64); a bijection."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's bounds in them; a null is an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, in order, and each row's bounds among them."""
    hashes, starts, bounds = located_words(*text_bytes(column))
    return hashes, np.searchsorted(starts, bounds)


def located_words(data: np.ndarray, bounds: np.ndarray, fold_case: bool = True
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first byte of every word in texts that stand one after the other, and the texts' bounds."""
    hashes, starts = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    low = 0
    while low < len(data):
        high = min(low + PIECE_BYTES, len(data))
        while high < len(data):  # end the piece at white space or where a text ends
            near = np.flatnonzero(_SPACE[data[high:high + 65536]])
            stop = min(high + (near[0] if len(near) else 65536), bounds[np.searchsorted(bounds, high)], len(data))
            found = len(near) or stop < high + 65536
            high = int(stop)
            if found:
                break
        inside = bounds[np.searchsorted(bounds, low):np.searchsorted(bounds, high)] - low
        piece_hashes, piece_starts = _piece_hashes(data[low:high], inside, _FOLDED if fold_case else _CODES)
        hashes.append(piece_hashes)
        starts.append(piece_starts + low)
        low = high
    return np.concatenate(hashes), np.concatenate(starts), bounds


def _piece_hashes(data: np.ndarray, row_starts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    word = ~_SPACE[data]
    fresh = np.ones(len(data), dtype=bool)  # nothing of the same word stands before this byte
    np.logical_not(word[:-1], out=fresh[1:])
    fresh[row_starts] = True
    last = np.ones(len(data), dtype=bool)  # nothing of the same word follows
    np.logical_not(word[1:], out=last[:-1])
    last[row_starts[row_starts > 0] - 1] = True
    starts = np.flatnonzero(word & fresh)
    return range_hashes(codes[data], starts, np.flatnonzero(word & last) + 1), starts


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of stretches of ``codes``, the same wherever equal stretches stand."""
    power, inverse = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * power[:len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def shingle_hashes(column: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, in order, and each row's bounds among them.

    A text with fewer words (but at least one) has its whole word sequence as
    its only shingle; a text without words has none.
    """
    words, bounds = word_hashes(column)
    total = len(words)
    if not total:
        return words, bounds
    count = np.diff(bounds)
    row_end = np.repeat(bounds[1:], count)
    at = np.arange(total)
    out = words * _STEPS[0]
    whole = at + size <= row_end
    short = np.zeros(total, dtype=bool)
    short[bounds[:-1][(count > 0) & (count < size)]] = True
    for k in range(1, min(size, total)):
        step = mix(np.array([k], dtype=np.uint64))[0] | np.uint64(1)
        term = words[k:] * step
        inside = at[:total - k] + k < row_end[:total - k]
        out[:total - k] += np.where(inside, term, np.uint64(0))
    keep = whole | short
    kept = np.concatenate([[0], np.cumsum(keep)])
    return mix(out[keep]), kept[bounds]
