"""Vectorised hashing of UTF-8 text with NumPy: words, word shingles and byte windows.

A polynomial prefix hash ``H[i] = sum((b[j] + 1) * B**j for j < i)`` modulo 2**64
gives the hash of any substring in constant time: subtract two prefixes and
multiply by the inverse power of ``B``.  All functions work on one text at a
time and go through long texts in pieces, so memory stays bounded.
"""

from __future__ import annotations

import hashlib

import numpy as np

BASE = 0x9E3779B97F4A7C15
PIECE = 1 << 20

_tables: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for ``i < n``; tables are kept and grown by doubling."""
    table = _tables.get(base)
    if table is None or len(table) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        table = np.ones(size, np.uint64)
        filled = 1
        while filled < size:
            table[filled:2 * filled] = table[:filled] * np.uint64(pow(base, filled, 1 << 64))
            filled *= 2
        _tables[base] = table
    return table[:n]


INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def prefix_hashes(symbols: np.ndarray) -> np.ndarray:
    """``len(symbols) + 1`` prefix hashes of an array of bytes or code points."""
    out = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(symbols)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``[start, end)``; equal spans hash alike wherever they stand."""
    raw = (prefix[end] - prefix[start]) * powers(INVERSE, len(prefix))[start]
    return mix(raw + (end - start).astype(np.uint64))


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of each ``width``-byte window of ``data``."""
    prefix = prefix_hashes(data)
    return mix((prefix[width:] - prefix[:-width]) * powers(INVERSE, len(prefix))[:len(prefix) - width])


def text_key(text: str) -> int:
    """64-bit key of a text."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bits of a word's shape: lower case, upper case, digit, mark, symbol, not ASCII.
_SHAPE = np.zeros(256, np.uint8)
_SHAPE[0x21:0x7F] = 8
_SHAPE[ord("a"):ord("z") + 1] = 1
_SHAPE[ord("A"):ord("Z") + 1] = 2
_SHAPE[ord("0"):ord("9") + 1] = 4
_SHAPE[[ord(c) for c in "#*$%&|<>"]] = 16
_SHAPE[0x80:] = 32


def pieces(text: bytes, size: int = PIECE):
    """Cut a text after white space into pieces of about ``size`` bytes; words stay whole."""
    at = 0
    while len(text) - at > size:
        cut = max(text.rfind(c, at, at + size) for c in (b" ", b"\n", b"\t"))
        if cut <= at:
            after = [p for c in (b" ", b"\n", b"\t") if (p := text.find(c, at + size)) >= 0]
            if not after:
                break
            cut = min(after)
        yield text[at:cut + 1]
        at = cut + 1
    yield text[at:]


def words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and shape of every word (run of bytes other than ASCII white space), in order."""
    found: list[np.ndarray] = []
    shapes: list[np.ndarray] = []
    for piece in pieces(text):
        data = np.frombuffer(piece, np.uint8)
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = ~_SPACE[data]
        edges = np.diff(inside)
        start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        if len(start):
            found.append(span_hashes(prefix_hashes(data), start, end))
            shapes.append(np.bitwise_or.reduceat(_SHAPE[data], start))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint8)
    return np.concatenate(found), np.concatenate(shapes)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of ``n`` consecutive words; a shorter sequence has none."""
    if len(hashes) < n:
        return hashes[:0]
    count = len(hashes) - n + 1
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * np.uint64(BASE) + hashes[i:i + count]
    return mix(out + np.uint64(n))


def shingles(text: bytes, n: int) -> np.ndarray:
    """Sorted distinct ``n``-word shingles; a shorter text is one shingle, a text without words has none."""
    hashes, _ = words(text)
    if not len(hashes):
        return hashes
    return np.unique(ngrams(hashes, min(n, len(hashes))))
