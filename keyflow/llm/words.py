"""Words of whole texts, found and hashed with array operations on their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Bytes handled at a time.
SLICE = 1 << 20


def byte_table(blank: bytes) -> bytes:
    """A table for bytes.translate that lower-cases A-Z and turns the bytes of `blank` into spaces."""
    return bytes(32 if b in blank else b + 32 if 65 <= b <= 90 else b for b in range(256))


# Letters, digits and everything beyond ASCII make a word.
_ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def slices(data: bytes, size: int = SLICE) -> Iterator[bytes]:
    """`data` cut at spaces into stretches of about `size` bytes."""
    at = 0
    while at < len(data):
        end = data.find(b" ", at + size)
        end = len(data) if end < 0 else end
        yield data[at:end]
        at = end


def alphanumeric(text: str | None) -> Iterator[bytes]:
    """`text` in stretches whose words stand between spaces, A-Z in lower case.

    A word is a run of ASCII letters, digits and characters beyond ASCII.
    """
    return slices((text or "").encode("utf-8", "replace").translate(_ALPHANUMERIC))


class Words(NamedTuple):
    """Where the words of some bytes start and end, and a 64-bit hash of each, equal for equal words everywhere."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


# A word's hash is the sum over its bytes of a random value times a power of an odd factor. Sums up to
# every byte give it for any stretch; multiplying by the inverse power moves it to the word's own start.
_random = np.random.default_rng(11)
_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_FACTOR = 0x9E3779B97F4A7C15
_WIDTH = (1 << 64) - 1


def _powers(factor: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.array([1] + [factor] * (n - 1), dtype=np.uint64))


_POWERS = _powers(_FACTOR, SLICE)
_INVERSES = _powers(pow(_FACTOR, -1, 1 << 64), SLICE)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over the whole range."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def words_in(data: bytes, blanks: bytes = b" ") -> Words:
    """The words of `data`: runs of bytes other than `blanks`."""
    codes = np.frombuffer(data, dtype=np.uint8)
    is_blank = np.zeros(256, dtype=bool)
    is_blank[list(blanks)] = True
    edges = np.flatnonzero(np.diff(is_blank[codes], prepend=True, append=True))
    sums, inverses = np.empty(len(edges), dtype=np.uint64), np.empty(len(edges), dtype=np.uint64)
    total, factor, inverse = 0, 1, 1
    for at in range(0, len(codes) + 1, SLICE):
        part = codes[at : at + SLICE]
        so_far = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[part] * _POWERS[: len(part)], out=so_far[1:])
        first, behind = np.searchsorted(edges, [at, at + SLICE])
        places = edges[first:behind] - at
        sums[first:behind] = so_far[places] * np.uint64(factor) + np.uint64(total)
        inverses[first:behind] = _INVERSES[places] * np.uint64(inverse)
        total = (total + int(so_far[-1]) * factor) & _WIDTH
        factor = factor * pow(_FACTOR, SLICE, 1 << 64) & _WIDTH
        inverse = inverse * pow(_FACTOR, -SLICE, 1 << 64) & _WIDTH
    return Words(edges[::2], edges[1::2], mixed((sums[1::2] - sums[::2]) * inverses[::2]))
