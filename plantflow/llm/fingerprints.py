"""Document fingerprints that stay comparable between very unequal texts.

A fingerprint keeps every hash of a text's twelve-byte shingles that lies
below a fixed fraction of the hash range, and at least the smallest ``LEAST``
ones, so that short texts can be compared too. It is complete up to a cut-off
that follows from the fingerprint itself. Two fingerprints are compared, or
merged by set union, up to the lower of their cut-offs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from plantflow.llm.flat import flatten, slice_hashes, texts_of

SHINGLE = 12
FRACTION = 1 / 32
LEAST = 32
_LIMIT, _VALUE = np.uint64(int(FRACTION * 2**32)), np.uint64(2**32 - 1)
_MAX_RANGES, _FAN = 4096, 64
_BATCH = 2_000_000  # characters compared at once


def fingerprints(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted 32-bit hash values of all texts with the text's number in the upper half, and where each text starts.

    A text shorter than a shingle is one shingle; a text of fewer than
    ``LEAST`` different shingles keeps all. An empty text has no hashes.
    """
    data, starts = flatten(texts)
    sizes = np.diff(starts)
    owner = np.repeat(np.arange(len(texts)), sizes)
    begins = np.arange(len(data))
    room = starts[1:][owner] - begins
    whole = (room >= SHINGLE) | (begins == starts[:-1][owner])
    begins, owner, room = begins[whole], owner[whole], room[whole]
    values = slice_hashes(data, begins, begins + np.minimum(room, SHINGLE)) >> np.uint64(32)
    low = values < _LIMIT
    values |= owner.astype(np.uint64) << np.uint64(32)
    found = np.unique(values[low])
    few = _sizes(found, len(texts)) < LEAST
    every = np.unique(values[few[owner]])
    of = (every >> np.uint64(32)).astype(np.int64)
    smallest = every[np.arange(len(every)) - np.searchsorted(of, of) < LEAST]
    found = np.sort(np.concatenate([found[~few[(found >> np.uint64(32)).astype(np.int64)]], smallest]))
    return found, np.searchsorted(found, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))


def _sizes(values: np.ndarray, n: int) -> np.ndarray:
    return np.bincount((values >> np.uint64(32)).astype(np.int64), minlength=n)


def _cut_offs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The value up to which each fingerprint has all hashes of its text."""
    size, top = np.diff(starts), np.full(len(starts) - 1, _VALUE)
    full = size >= LEAST
    top[full] = np.maximum(values[starts[1:][full] - 1] & _VALUE, _LIMIT - np.uint64(1))
    return top


def likeness(a: np.ndarray, a_starts: np.ndarray, b: np.ndarray, b_starts: np.ndarray) -> np.ndarray:
    """Share of the smaller fingerprint found in the other up to the lower cut-off, pair by pair; two empty ones are alike."""
    n = len(a_starts) - 1
    empty = (np.diff(a_starts) == 0) & (np.diff(b_starts) == 0)
    top = np.minimum(_cut_offs(a, a_starts), _cut_offs(b, b_starts))
    a, b = (v[(v & _VALUE) <= top[(v >> np.uint64(32)).astype(np.int64)]] for v in (a, b))
    smaller = np.minimum(_sizes(a, n), _sizes(b, n))
    return np.where(empty, 1.0, _sizes(np.intersect1d(a, b, assume_unique=True), n) / np.maximum(smaller, 1))


def _hex(values: np.ndarray, starts: np.ndarray) -> list[str]:
    text, at = (values & np.uint64(0xFFFFFFFF)).astype(">u4").tobytes().hex(), (starts * 8).tolist()
    return [text[a:b] for a, b in zip(at, at[1:])]


def _in_order(docs: DataFrame, key: str, text: str, rows_per_range: int) -> DataFrame:
    """Documents in sorted ranges of keys, each range followed by the document after it."""
    rows = docs.select(F.col(key).alias("k"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    ranges = min(_MAX_RANGES, max(1, docs.count() // rows_per_range))
    cuts = rows.agg(F.percentile_approx("k", [i / ranges for i in range(1, ranges)] or [0.5], 10 * ranges)).first()[0] or []
    cuts = sorted(set(cuts))
    parts = [cuts[i : i + _FAN] for i in range(0, len(cuts), _FAN)] or [[]]
    reached = lambda values: F.coalesce(F.size(F.filter(values, lambda c: c <= F.col("k"))), F.lit(0))
    kind = docs.schema[key].dataType.simpleString()
    tops = F.array(*(F.lit(p[0]) for p in parts if p)).cast(f"array<{kind}>")
    inner = F.array(*(F.array(*map(F.lit, p)).cast(f"array<{kind}>") for p in parts))
    part = F.greatest(reached(tops) - 1, F.lit(0))
    rows = rows.withColumn("part", part).withColumn("range", F.col("part") * _FAN + reached(F.get(inner, F.col("part")))).drop("part")
    heads = rows.groupBy("range").agg(F.min("k").alias("head")).orderBy("range").collect()  # at most _MAX_RANGES + 1
    if not heads:
        return rows.withColumn("after", F.lit(False))
    follows = [(h.head, heads[i - 1].range) for i, h in enumerate(heads)]
    extra = docs.sparkSession.createDataFrame(follows, f"head {kind}, before long")
    own = F.struct(F.col("range").cast("bigint").alias("range"), F.lit(False).alias("after"))
    copy = F.struct(F.col("before").alias("range"), F.lit(True).alias("after"))
    placed = rows.join(F.broadcast(extra), rows["k"].eqNullSafe(extra["head"]), "left").select(
        "k", "t", F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, copy))).alias("at")
    )
    return placed.select("k", "t", "at.*").repartition("range").sortWithinPartitions("range", "after", "k")


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text", rows_per_range: int = 500) -> DataFrame:
    """Fingerprint every document and a version of it that ends in the next document's text.

    The edited text replaces the last half (rounded down) of the code points
    by as many from the start of the next document by ``key``; the first
    follows the last. Returns ``key``, n_chars, edited_sha256, fingerprint,
    edited_fingerprint (hexadecimal, eight digits a hash), near_edited and
    near_next. A NULL text counts as empty. Other columns are not returned.
    """

    kind = docs.schema[key].dataType
    key_type = to_arrow_type(kind)

    def compare(keys: list, texts: list[str]) -> pa.RecordBatch:
        """All but the last text, which only follows."""
        edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, texts[1:])]
        own, at = fingerprints(texts)
        new, new_at = fingerprints(edited)
        following = own[at[1] :] - np.uint64(1 << 32)
        mine = own[: at[-2]]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(keys, key_type), pa.array([len(t) for t in texts[:-1]], pa.int64()),
                pa.array([hashlib.sha256(e.encode("utf-8", "replace")).hexdigest() for e in edited]),
                pa.array(_hex(mine, at[:-1])), pa.array(_hex(new, new_at)),
                pa.array(likeness(mine, at[:-1], new, new_at)), pa.array(likeness(mine, at[:-1], following, at[1:] - at[1])),
            ],
            names=[key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, size, closed = [], [], 0, None
        for batch in batches:
            for k, t, place, after in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                if place == closed:
                    continue
                if keys and (after or size > _BATCH):
                    yield compare(keys, [*texts, t])
                    keys, texts, size = [], [], 0
                if after:
                    closed = place
                else:
                    keys.append(k)
                    texts.append(t)
                    size += len(t)

    return _in_order(docs, key, text, rows_per_range).select("k", "t", "range", "after").mapInArrow(
        run,
        f"`{key}` {kind.simpleString()}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
