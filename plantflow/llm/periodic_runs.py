"""Runs of words that repeat with a period, such as looped sentences or filler.

Every word of a run occurs in it at least twice. So a text is split at words
that occur only once in their segment, and the parts again, until nothing
changes; most text without runs is gone by then. The segments left are scanned
lag by lag. A run at least twice as long as its period holds two words one lag
apart that stand at multiples of the lag, so only these are compared, and
equal ones are extended to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plantflow.llm.flat import NOT_SPACE, flatten, groups, ragged, slice_ids, texts_of, words

LEAST = 12
_ROUNDS = 100  # later rounds would only spare the scan some work
_PAIRS = 500_000  # words compared at once


def segments(ids: np.ndarray, first: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the segments in which every word occurs twice or more.

    ``ids`` are the words of all texts and ``first`` the place where each text
    starts. No run of ``least`` words or more reaches out of a segment.
    """
    at, segment = np.arange(len(ids)), np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts, lengths = [], []
    for rounds in range(_ROUNDS):
        if not len(at):
            break
        _, which, count = np.unique(segment * (int(ids.max()) + 1) + ids[at], return_inverse=True, return_counts=True)
        often = count[which] > 1
        split = np.bincount(segment[~often], minlength=segment[-1] + 1) > 0
        at, segment = at[often], segment[often]
        begin = np.flatnonzero(np.r_[True, (np.diff(at) > 1) | (np.diff(segment) > 0)][: len(at)])
        length = np.diff(np.r_[begin, len(at)])
        again = split[segment[begin]] & (rounds + 1 < _ROUNDS)
        done = ~again & (length >= least)
        starts.append(at[begin[done]])
        lengths.append(length[done])
        begin, length = begin[again & (length >= least)], length[again & (length >= least)]
        at, segment = at[ragged(begin, length)], np.repeat(np.arange(len(begin)), length)
    return np.concatenate([*starts, np.zeros(0, np.int64)]), np.concatenate([*lengths, np.zeros(0, np.int64)])


class _Windows:
    """Tells how far two places go on alike, from numbers for all windows of 1, 2, 4 ... words."""

    def __init__(self, ids: np.ndarray, longest: int):
        self.levels = [ids.astype(np.int64)]
        while 2 << len(self.levels) - 1 <= longest:
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            pairs = last[:-half] * (int(last.max()) + 1) + last[half:]
            self.levels.append(np.unique(pairs, return_inverse=True)[1])

    def alike(self, a: np.ndarray, b: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on (``step`` 1) or before them (-1), at most ``room``."""
        found = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            size, level = 1 << k, self.levels[k]
            fits = np.flatnonzero(found + size <= room)
            back = found[fits] if step > 0 else -found[fits] - size
            same = level[a[fits] + back] == level[b[fits] + back]
            found[fits[same]] += size
        return found


def find_runs(ids: np.ndarray, first: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every longest run, by start and period.

    A run has at least ``least`` words and twice its period.
    """
    begin, size = segments(ids, first, least)
    places = ragged(begin, size)
    low = np.cumsum(size) - size  # the segments, laid side by side
    near = _Windows(ids[places], int(size.max(initial=1))) if len(places) else None
    lags = ragged(np.ones(len(size), np.int64), size // 2)
    low, high = np.repeat(low, size // 2), np.repeat(low + size, size // 2)
    pairs = (high - low - 1) // lags
    found = [np.zeros((3, 0), np.int64)]
    part = np.cumsum(pairs) // _PAIRS
    for p in np.unique(part):
        own = slice(*np.searchsorted(part, [p, p + 1]))
        n = pairs[own]
        q, lo, hi = (np.repeat(x[own], n) for x in (lags, low, high))
        a = lo + ragged(np.zeros(len(n), np.int64), n) * q
        same = near.levels[0][a] == near.levels[0][a + q]
        a, q, lo, hi = a[same], q[same], lo[same], hi[same]
        ahead, back = near.alike(a, a + q, hi - a - q, 1), near.alike(a, a + q, a - lo, -1)
        length = ahead + back + q
        whole = length >= np.maximum(least, 2 * q)
        found.append(np.unique(np.stack([(a - back)[whole], length[whole], q[whole]]), axis=1))
    start, length, period = np.unique(np.concatenate(found, axis=1), axis=1)
    smallest = np.r_[True, (np.diff(start) > 0) | (np.diff(length) > 0)][: len(start)]  # multiples of a period fit as well
    start, length, period = places[start[smallest]], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapsed(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    before = np.r_[0, np.cumsum(kept)][first]
    lengths = (ends - begins)[kept] + 1  # with the character after the word
    raw = np.r_[data, np.uint8(32)][ragged(begins[kept], lengths)]
    stops = np.cumsum(lengths)
    raw[stops - 1] = 32
    last = before[1:][np.diff(before) > 0] - 1
    raw = np.delete(raw, stops[last] - 1)
    bounds = np.r_[0, stops][before] - np.cumsum(np.r_[0, np.diff(before) > 0])
    return pa.Array.from_buffers(pa.string(), len(first) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(raw)])


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST) -> DataFrame:
    """One row per document: ``key``, n_words, runs (start, length, period, in words) and collapsed.

    Words are separated by space characters. A run is a longest stretch with a
    smallest period, of at least ``least`` words and two periods; runs are
    ordered by start, then period. ``collapsed`` joins the words left by a
    space after each run is cut to its first period. A NULL text counts as
    empty and has no runs. Repeated rows each give a row. Other columns are
    neither read nor returned. A text is handled whole, with some 200 bytes
    a word in the worst case.
    """
    item = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(1))
            for a, b in groups(texts):
                data, starts = flatten(texts[a:b])
                begins, ends, first = words(data, starts, NOT_SPACE)
                start, length, period = find_runs(slice_ids(data, begins, ends)[0], first, least)
                change = np.zeros(len(begins) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                of = np.searchsorted(start, first)
                own = start - first[np.searchsorted(first, start, "right") - 1]
                runs = pa.StructArray.from_arrays([pa.array(own), pa.array(length), pa.array(period)], fields=list(item))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(a, b - a), pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(of, pa.int32()), runs),
                        _collapsed(data, begins, ends, first, np.cumsum(change)[:-1] == 0),
                    ],
                    names=[key, "n_words", "runs", "collapsed"],
                )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
