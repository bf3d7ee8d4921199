"""Words of whole texts as 64-bit hashes, computed in numpy without a Python object per word.

A text is a run of UTF-8 bytes; a table of 256 flags says which bytes belong to words. Word hashes
come from prefix sums of a polynomial over the bytes, so the cost is a few nanoseconds per byte
whatever the number of words. Equal words have equal hashes everywhere, in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 22
PIECE_BYTES = 1 << 17

_random = np.random.default_rng(20_240_501)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0xD1342543DE82EF95
_POSITION_FACTORS = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Everything but space and the controls from tab to carriage return.
NOT_WHITE_SPACE = np.ones(256, bool)
NOT_WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = False
# ASCII letters and digits, and every byte of characters beyond ASCII. Upper case is folded before.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for 2**bits positions."""
    found = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        found.append(np.cumprod(steps))
    return found[0], found[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of consecutive rows, whose texts lie in ``data`` with a line break between them.

    Row ``i`` starts at byte ``text_starts[i]`` and has words ``bounds[i]`` to ``bounds[i + 1]``."""

    rows: slice
    data: bytes
    text_starts: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    prefixes: list[np.ndarray] = field(default_factory=list)


def _pieces(inside: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut positions between words, about PIECE_BYTES apart."""
    begin, size = 0, len(inside)
    while begin < size:
        end = min(begin + PIECE_BYTES, size)
        while end < size and inside[end]:
            rest = inside[end : end + PIECE_BYTES]
            end += len(rest) if rest.all() else int(rest.argmin())
        yield begin, end
        begin = end


def hashed_words(
    texts: pa.Array, word_bytes: np.ndarray, lower: bool = False, prefixes: tuple[int, ...] = ()
) -> Iterator[Words]:
    """Words of a string column, some rows at a time; a null text has none.

    ``prefixes`` asks for hashes of the words' first so many bytes as well.
    """
    values = texts.cast(pa.large_binary())
    ends = np.cumsum(pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    first = 0
    while first < len(values):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
        data = b"\n".join(x or b"" for x in values[first:last].to_pylist())
        at = np.concatenate([[0], ends[first:last] - done])
        yield _hashed(slice(first, last), data.lower() if lower else data, at, word_bytes, prefixes)
        first = last


def _hashed(rows: slice, data: bytes, at: np.ndarray, word_bytes: np.ndarray, prefixes: tuple[int, ...]) -> Words:
    codes = np.frombuffer(data, np.uint8)
    inside = word_bytes[codes]
    starts, ends, hashes, heads = [], [], [], [[] for _ in prefixes]
    for begin, end in _pieces(inside):
        flags = np.zeros(end - begin + 2, np.int8)
        flags[1:-1] = inside[begin:end]
        edges = np.flatnonzero(np.diff(flags))
        s, e = edges[0::2], edges[1::2]
        powers, inverse = _powers(max(17, int(end - begin).bit_length()))
        sums = np.zeros(end - begin + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[codes[begin:end]] * powers[: end - begin], out=sums[1:])
        base, shift = sums[s], inverse[s]
        hashes.append(mixed((sums[e] - base) * shift))
        for k, size in enumerate(prefixes):
            heads[k].append(mixed((sums[np.minimum(s + size, e)] - base) * shift + np.uint64(size)))
        starts.append(s + begin)
        ends.append(e + begin)
    start, end, whole = (np.concatenate([np.zeros(0, kind), *parts]) for parts, kind in ((starts, np.int64), (ends, np.int64), (hashes, np.uint64)))
    first_bytes = [np.concatenate([np.zeros(0, np.uint64), *parts]) for parts in heads]
    return Words(rows, data, at, np.searchsorted(start, at), start, end, whole, first_bytes)


def windows(hashes: np.ndarray, size: int, salt: int = 0) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words, which may be at most 32."""
    count = max(0, len(hashes) - size + 1)
    total = np.full(count, salt + size, np.uint64)
    for k in range(size if count else 0):
        total += hashes[k : k + count] * _POSITION_FACTORS[k + 32 * (salt > 0)]
    return mixed(total)
