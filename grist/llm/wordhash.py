"""Words and shingles of whole text columns as 64-bit hashes, computed on Arrow buffers.

Every function works on all bytes of a column at once, so the cost is a few
array operations per byte and no Python object is made per word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes that end a word: space and the ASCII controls from tab to carriage return.
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: The same for words of letters and digits only; bytes of non-ASCII letters never end a word.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Scripts written without spaces, and about how many of their characters make a word.
_UNSPACED = {
    2: [(0x3003, 0x3130), (0x31F0, 0x3200), (0x3400, 0xA000), (0xF900, 0xFB00), (0xFF66, 0xFF9E), (0x1B000, 0x1B170), (0x20000, 0x40000)],
    4: [(0x0E00, 0x0F00), (0x1000, 0x10A0), (0x1780, 0x1800), (0x1950, 0x1AB0), (0xA980, 0xAA00), (0xAA60, 0xAAE0)],
}
#: Unicode categories of punctuation, symbols, spaces and controls.
_ENDING = {"Pc", "Pd", "Ps", "Pe", "Pi", "Pf", "Po", "Sm", "Sc", "Sk", "So", "Zs", "Zl", "Zp", "Cc", "Cf"}

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base modulo 2**64, and their inverses."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _inverses = np.cumprod(steps, dtype=np.uint64)
    return _powers[:n], _inverses[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column (null counts as empty) and the offset of each row."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data if data is not None else b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def in_slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts take about ``most_bytes``; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def words(data: np.ndarray, offsets: np.ndarray, ends: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, ...]:
    """Hash of each word with A-Z lower-cased, its first byte, the byte after it, and each row's first word."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64)
    return _spans(data, offsets, ~ends[data], offsets)


def _spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The result of ``words`` for runs of bytes marked as ``inside``, parted at ``cuts`` as well."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = inside
    cut = np.zeros(len(data) + 1, bool)
    cut[cuts] = True
    starts = np.flatnonzero(solid[1:-1] & (~solid[:-2] | cut[:-1]))
    stops = np.flatnonzero(solid[1:-1] & (~solid[2:] | cut[1:])) + 1
    return span_hasher(data)(starts, stops), starts, stops, np.searchsorted(starts, offsets)


@cache
def _characters_per_word() -> np.ndarray:
    """For each code point: 0 if it ends a word, 1 in scripts with spaces, else how many make a word."""
    kinds = np.ones(0x110000, np.uint8)
    for n, ranges in _UNSPACED.items():
        for begin, end in ranges:
            kinds[begin:end] = n
    kinds[[c for c in range(0x80, 0x20000) if unicodedata.category(chr(c)) in _ENDING]] = 0
    return kinds


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each run of letters and digits with A-Z lower-cased, how many such make a word, and each row's first.

    In scripts written without spaces every character is a run of its own, of
    which it takes two (Chinese, Japanese) or four (Thai, Khmer) to make a word.
    """
    inside, cuts = ~NOT_ALPHANUMERIC[data], offsets
    lead = np.flatnonzero(data >= 0xC0)
    per_word = np.ones(len(data), np.uint8)
    if len(lead):
        padded = np.append(data, np.zeros(3, np.uint8))
        a, b, c, d = (padded[lead + i].astype(np.int64) for i in range(4))
        b, c, d = b & 63, c & 63, d & 63
        size = 2 + (a >= 0xE0) + (a >= 0xF0)
        code = np.choose(size - 2, [(a & 31) << 6 | b, (a & 15) << 12 | b << 6 | c, (a & 7) << 18 | b << 12 | c << 6 | d])
        kind = _characters_per_word()[np.minimum(code, 0x10FFFF)]
        stop = np.minimum(lead + size, len(data))
        for i in range(4):
            inside[np.minimum(lead + i, stop - 1)[kind == 0]] = False
        cuts = np.concatenate([offsets, lead[kind > 1], stop[kind > 1]])
        per_word[lead] = kind
    hashes, starts, _, first = _spans(data, offsets, inside, cuts) if len(data) else words(data, offsets)
    return hashes, per_word[starts], first


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes any spans of ``data`` with A-Z lower-cased."""
    powers, inverses = _tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    return lambda starts, stops: mix((sums[stops] - sums[starts]) * inverses[starts])


def chain(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of ``width`` consecutive words."""
    n = max(0, len(hashes) - width + 1)
    out = hashes[:n].copy()
    for i in range(1, width):
        out *= np.uint64(_BASE)
        out += hashes[i : i + n]
    return mix(out)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """For each row, the sorted distinct hashes of its ``width``-word shingles.

    A text of fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    hashes, _, _, first = words(*text_bytes(texts))
    runs = chain(hashes, width)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= width:
            sets.append(np.unique(runs[a : b - width + 1]))
        else:
            sets.append(chain(hashes[a:b], b - a) + np.uint64(b - a) if b > a else np.zeros(0, np.uint64))
    return sets
