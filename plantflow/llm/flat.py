"""Texts as flat byte arrays, so that numpy handles whole batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RADIX = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: Bytes that words are made of: ASCII letters and digits, and all of other scripts.
WORD = np.zeros(256, bool)
WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Bytes other than the space characters U+0020 and U+0009 to U+000D.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False


def groups(texts: list[str], size: int = 500_000) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` characters; a longer text stands alone."""
    start = total = 0
    for i, t in enumerate(texts):
        if total and total + len(t) > size:
            yield start, i
            start, total = i, 0
        total += len(t)
    if start < len(texts):
        yield start, len(texts)


def small_batches(batches: Iterator[pa.RecordBatch], *columns: int, size: int = 500_000) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` bytes of text in ``columns``, so that few texts at a time become Python strings."""
    for batch in batches:
        if batch.num_rows:
            length = sum(pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy().astype(np.int64) for c in columns)
            part = np.cumsum(length) // size
            cuts = np.flatnonzero(part[1:] != part[:-1]) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                yield batch.slice(a, b - a)


def flatten(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after another, and where each starts (one more entry for the end)."""
    parts = [t.encode("utf-8", "replace") for t in texts]
    starts = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) for p in parts], out=starts[1:])
    return np.frombuffer(b"".join(parts), np.uint8), starts


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the slices ``starts[i] : starts[i] + lengths[i]``, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (in place)."""
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def _power(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_RADIX, _INVERSE)):
            p = np.full(n + n // 4, base, np.uint64)
            p[0] = 1
            _powers[k] = np.multiply.accumulate(p)
    return _powers


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of byte slices, in a time that does not depend on their lengths."""
    up, down = _power(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _BYTES)[data] * up[: len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


def words(data: np.ndarray, starts: np.ndarray, alphabet: np.ndarray = WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of bytes of ``alphabet`` within a text, and the number of words before each text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = alphabet[data]
    first = inside[1:] & ~inside[:-1]
    first[starts[:-1]] |= inside[1:][starts[:-1]]
    last = inside[:-1] & ~inside[1:]
    last[starts[1:]] |= inside[:-1][starts[1:]]
    begins, ends = np.flatnonzero(first[: len(data)]), np.flatnonzero(last)
    return begins, ends, np.searchsorted(begins, starts)


def coded_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.DictionaryArray:
    """The byte slices as numbers, the same for equal bytes only, with a dictionary of the different ones."""
    lengths = ends - starts
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[ragged(starts, lengths)])]).dictionary_encode()


def slice_ids(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The numbers and the dictionary of ``coded_slices``."""
    coded = coded_slices(data, starts, ends)
    return coded.indices.to_numpy(), coded.dictionary


def texts_of(column: pa.Array) -> list[str]:
    """Python texts; NULL becomes the empty text."""
    return [t or "" for t in column.to_pylist()]
