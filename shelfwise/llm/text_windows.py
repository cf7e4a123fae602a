"""Hashes of words and word windows, computed with numpy on Arrow text buffers.

Words are runs of bytes other than ASCII white space (0x20, 0x09-0x0D). A word's
hash is a polynomial in its bytes, a window's hash a polynomial in its word
hashes (Rabin-Karp), both modulo 2**64 and mixed, so equal words and windows
have equal hashes wherever they stand. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Text bytes worked on at once; a longer document is taken alone.
PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = U64(0xD6E8FEB86659FD93)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LETTER = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = _LETTER.copy()
_LOWER[65:91] = _LETTER[97:123]
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of some texts: their hashes, and ``first[i]:first[i + 1]`` for text i.

    ``starts`` and ``ends`` are their places in the bytes of ``text_buffers``.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n``, or more; only the table for usual pieces is remembered."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if n <= PIECE_BYTES + 1:
            _powers[base] = known
    return known


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes, offsets) of a text column; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batch: pa.RecordBatch | pa.Table, column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``most`` bytes of text (one row at least)."""
    batches = batch.to_batches() if isinstance(batch, pa.Table) else [batch]
    for b in batches:
        if not b.num_rows:
            continue
        _, offsets = text_buffers(b.column(column))
        at = 0
        while at < b.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield b.slice(at, to - at)
            at = to


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of each stretch ``data[starts[i]:ends[i]]``."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.multiply((_LOWER if lower else _LETTER)[data], _power_table(_BASE, n)[:n], out=sums[1:])
    np.cumsum(sums, out=sums)
    inverse = _power_table(pow(_BASE, -1, 1 << 64), n)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the words in ``text_buffers``; ``between`` marks the bytes that part words."""
    solid = ~between[data]
    edge = np.zeros(len(data) + 1, bool)  # a text begins here
    edge[offsets] = True
    before = np.concatenate(([False], solid[:-1])) if len(data) else solid
    after = np.concatenate((solid[1:], [False])) if len(data) else solid
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return starts, ends


def words_of(texts: pa.Array, lower: bool = False, between: np.ndarray = _SPACE) -> Words:
    """Hash every word of ``texts``; ``lower`` reads A-Z as a-z.

    ``between`` tells for each byte value whether it stands between words.
    """
    data, offsets = text_buffers(texts)
    starts, ends = word_spans(data, offsets, between)
    return Words(hash_spans(data, starts, ends, lower), np.searchsorted(starts, offsets), starts, ends)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, hash) of each window of ``size`` words within one text."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    value = words.hashes[:n].copy()
    for k in range(1, size):
        value *= _WINDOW_BASE
        value += words.hashes[k:n + k]
    last = np.repeat(words.first[1:], np.diff(words.first))[:n]
    inside = np.flatnonzero(np.arange(size, n + size) <= last)
    return inside, mix(value[inside] + U64(size))


def pack(values: np.ndarray, width: int | None = None) -> bytes:
    """Bytes of an integer array, ordered by byte position so that they compress well.

    ``width`` keeps only that many low bytes of each value.
    """
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize)
    return np.ascontiguousarray(planes[:, :width].T).tobytes()


def unpack(data: bytes, dtype: type, width: int | None = None) -> np.ndarray:
    """Inverse of ``pack``; dropped high bytes are zero."""
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(data, np.uint8).reshape(width or size, -1)
    out = np.zeros((planes.shape[1], size), np.uint8)
    out[:, :width or size] = planes.T
    return out.view(dtype).reshape(-1)


def pack_steps(values: np.ndarray) -> bytes:
    """Pack the differences of neighbouring values (small where values are sorted)."""
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_steps(data: bytes, dtype: type) -> np.ndarray:
    return np.cumsum(unpack(data, dtype), dtype=dtype)
