"""Near-duplicate documents by order MinHash and banded alignment.

A text is its sequence of five-word shingles, repeated ones told apart by
their occurrence. For each of several hash functions, the shingles with the
smallest values are kept in the order in which they stand in the text; two
texts that agree on such a tuple are candidates. Unlike plain MinHash this
asks for the same order, as edits keep it. Candidates count as duplicates if an
alignment of their words matches at least ``similarity`` of all words of both,
so a changed word counts once, though it changes five shingles.

Two texts that share four fifths of their shingles share half of all buckets.
Texts with scattered edits share fewer, but are alike enough to those in
between or to the leader of a bucket. Groups are found
without comparing all pairs: every member of a bucket is first compared with
one leader. Buckets that then still hold several classes are looked at again,
small ones pair by pair across classes. In large ones the texts often share a
long passage without being alike. These are compared through their rarest
shingles: of two texts with enough shingles in common, the rarest common one
stands near the start of both if shingles are sorted from rare to frequent.
How near follows from the similarity and both lengths, so no pair with that
share of shingles in common is lost, and passages that many texts share make no
candidates by themselves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.llm.bloom import with_possible
from plantflow.llm.common import cut_lineage
from plantflow.llm.flat import flatten, mixed, ragged, slice_hashes, small_batches, texts_of, words

SHINGLE = 5
TUPLES, KEPT = 24, 3
_SMALL = 32
_CELLS = 1 << 24  # of the table that tells rare shingles from frequent ones
_PAIRS = 500_000  # looked at together
_TOP = np.uint64(2**64 - 1)
_SEEDS = np.random.default_rng(11).integers(1, 2**63, TUPLES, dtype=np.uint64)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, ignoring case and punctuation, and where each text starts."""
    data, starts = flatten(texts)
    begins, ends, first = words(data, starts)
    return slice_hashes(data, begins, ends, fold_case=True), first


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the five-word shingles of all texts and where each text starts.

    A text of fewer words is one shingle; a text without words has none.
    """
    h, first = word_hashes(texts)
    count = np.diff(first)
    owner = np.repeat(np.arange(len(texts)), count)
    place = np.arange(len(h)) - first[:-1][owner]
    total = np.zeros(len(h), np.uint64)
    for k in range(SHINGLE):
        part = np.concatenate([h[k:], np.zeros(min(k, len(h)), np.uint64)])
        inside = place + k < count[owner]
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, part, np.uint64(k + 1))
    whole = (place + SHINGLE <= count[owner]) | (place == 0)
    return mixed(total[whole]), np.searchsorted(owner[whole], np.arange(len(texts) + 1))


def _by_occurrence(h: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Make the second, third ... occurrence of a shingle in a text a value of its own."""
    order = np.lexsort((h, owner))
    same = np.r_[False, (h[order][1:] == h[order][:-1]) & (owner[order][1:] == owner[order][:-1])]
    if not same.any():
        return h
    place = np.arange(len(h))
    nth = place - np.maximum.accumulate(np.where(same, 0, place))
    out = h.copy()
    out[order] += nth.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)
    return out


def order_sketches(texts: list[str]) -> np.ndarray:
    """Matrix of texts by hash functions: a key for the ordered tuple of smallest shingles. Texts without words have key 0."""
    h, starts = shingles(texts)
    size = np.diff(starts)
    keys = np.zeros((len(texts), TUPLES), np.int64)
    full = np.flatnonzero(size)
    if not len(full):
        return keys
    first, count = starts[:-1][full], size[full]
    h = _by_occurrence(h, np.repeat(full, count))
    for t, seed in enumerate(_SEEDS):
        x = mixed(h ^ seed)
        places = np.full((len(full), KEPT), -1)
        for k in range(KEPT):
            low = np.minimum.reduceat(x, first)
            hits = np.flatnonzero(x == np.repeat(low, count))
            row = np.searchsorted(first, hits, "right") - 1
            fresh = low[row] != _TOP  # all of a short text's shingles may be taken already
            places[row[fresh], k] = hits[fresh]
            x[hits] = _TOP
        places.sort(axis=1)
        key = np.full(len(full), seed)
        for p in places.T:
            key = key * np.uint64(0x9E3779B97F4A7C15) + np.where(p < 0, np.uint64(1), h[p])
        keys[full, t] = mixed(key).view(np.int64)
    return keys


def aligned_share(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Words matched by the best alignment over all words of both sequences; 0 if surely below ``least``.

    Matches off the band in which an alignment can still reach ``least`` are
    left out. Rows of the alignment table are bit vectors.
    """
    n, m = len(a), len(b)
    if not n or not m or min(n, m) < least * max(n, m):
        return 0.0
    short = min(n, m)
    differ = np.flatnonzero(a[:short] != b[:short])
    head = int(differ[0]) if len(differ) else short
    differ = np.flatnonzero(a[n - short + head :][::-1] != b[m - short + head :][::-1])
    tail = int(differ[0]) if len(differ) else short - head
    share = lambda found: found / (n + m - found)
    x, y = a[head : n - tail].tolist(), b[head : m - tail].tolist()
    if share(head + tail + (Counter(x) & Counter(y)).total()) < least:
        return 0.0
    band = int((n + m) * (1 - least) / (1 + least)) + 1
    at: dict[int, int] = {}
    for i, s in enumerate(x):
        at[s] = at.get(s, 0) | 1 << i
    full = (1 << len(x)) - 1
    window, free = (1 << 2 * band + 1) - 1, full
    for j, s in enumerate(y):
        if s in at:
            near = window << j - band if j >= band else window >> band - j
            hit = free & at[s] & near
            free = (free + hit | free - hit) & full
    found = share(head + tail + len(x) - free.bit_count())
    return found if found >= least else 0.0


def aligned_pairs(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """The first two columns (a, b) of the rows whose texts, the next two columns, align."""
    for batch in small_batches(batches, 2, 3):
        left, right = texts_of(batch.column(2)), texts_of(batch.column(3))
        place = {t: i for i, t in enumerate(dict.fromkeys(left + right))}  # many pairs share a text
        h, at = word_hashes(list(place))
        of = lambda t: h[at[place[t]] : at[place[t] + 1]]
        keep = [aligned_share(of(x), of(y), similarity) > 0 for x, y in zip(left, right)]
        yield batch.select([0, 1]).filter(pa.array(keep))


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts align."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("k")).distinct()
    wanted = with_possible(texts, "k", ids).where("possible").drop("possible")
    joined = pairs.join(wanted.select(F.col("k").alias("a"), F.col("t").alias("ta")), "a").join(wanted.select(F.col("k").alias("b"), F.col("t").alias("tb")), "b")

    kind = pairs.schema["a"].dataType.simpleString()
    return joined.select("a", "b", "ta", "tb").mapInArrow(lambda batches: aligned_pairs(batches, similarity), f"a {kind}, b {kind}")


def _frequencies(wanted: DataFrame) -> np.ndarray:
    """How often a shingle occurs in the texts, by its hash modulo the table's size: 0 if once, 16 more for each doubling."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0):
            h, starts = shingles(texts_of(batch.column(0)))
            h = _by_occurrence(h, np.repeat(np.arange(batch.num_rows), np.diff(starts)))
            at, n = np.unique(h % np.uint64(_CELLS), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(n)], names=["cell", "n"])

    cells = wanted.select("t").mapInArrow(count, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1")
    level = F.least(F.floor(16 * F.log2("n")), F.lit(255)) - 128  # fits a byte
    cells = cells.select("cell", level.cast("tinyint").alias("level")).toArrow()  # at most _CELLS rows
    table = np.zeros(_CELLS, np.uint8)
    table[cells["cell"].to_numpy()] = cells["level"].to_numpy().astype(np.int16) + 128
    return table


def fitting_pairs(c: np.ndarray, n: np.ndarray, top: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of different classes ``c`` in which neither length ``n`` is above the other's ``top``; ``n`` is sorted.

    Pairs inside the largest class are never looked at.
    """
    names, of = np.unique(c, return_inverse=True)
    other = of != np.bincount(of, minlength=len(names)).argmax()
    lead = top >= n  # can be the shorter one of a pair
    every, rest, main = np.arange(len(n)), np.flatnonzero(other), np.flatnonzero(lead & ~other)
    short = np.flatnonzero(lead & other)
    sides = [
        (short, every, short + 1, np.searchsorted(n, top[short], "right")),
        (rest, main, np.searchsorted(main, np.searchsorted(n, least * n[rest] - 1e-6)), np.searchsorted(main, rest)),
    ]
    for one, partners, begin, end in sides:
        size = np.maximum(end - begin, 0)
        part = np.cumsum(size) // _PAIRS
        for p in np.unique(part[size > 0]):
            at = slice(*np.searchsorted(part, [p, p + 1]))
            x, y = np.repeat(one[at], size[at]), partners[ragged(begin[at], size[at])]
            fits = (c[x] != c[y]) & (n[x] <= top[y]) & (n[y] <= top[x])
            yield x[fits], y[fits]


def _pairs_by_rare_shingles(texts: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a, b) of members (k, c) of different classes that can be similar, and some more; pairs may repeat."""
    wanted = with_possible(texts, "k", members.select("k")).where("possible").drop("possible").join(members, "k")
    table, kind = _frequencies(wanted), texts.schema["k"].dataType.simpleString()

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2):
            h, starts = shingles(texts_of(batch.column(2)))
            size = np.diff(starts)
            owner = np.repeat(np.arange(batch.num_rows), size)
            h = _by_occurrence(h, owner)
            often = table[(h % np.uint64(_CELLS)).astype(np.int64)]
            order = np.lexsort((h, often, owner))
            n = size[owner]
            left = n - (np.arange(len(h)) - starts[:-1][owner])  # this shingle and all more frequent ones
            top = np.floor((1 + similarity) / similarity * left - n + 1e-6).astype(np.int64)
            near = (top >= similarity * n - 1e-6) & (often[order] > 0)  # a shingle of one text makes no pair
            rows = pa.array(owner[near])
            yield pa.RecordBatch.from_arrays(
                [pa.array(h[order][near].view(np.int64)), batch.column(0).take(rows), batch.column(1).take(rows), pa.array(n[near]), pa.array(top[near])],
                names=["shingle", "k", "c", "n", "top"],
            )

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def across(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            keys = rows["k"].combine_chunks()
            s, c, n, top = (rows[x].to_numpy() for x in ("shingle", "c", "n", "top"))
            begin = np.flatnonzero(np.r_[True, s[1:] != s[:-1]])
            several = np.minimum.reduceat(c, begin) != np.maximum.reduceat(c, begin)
            found, size = [], 0
            for a, b in zip(begin[several].tolist(), np.r_[begin[1:], len(s)][several].tolist()):
                for x, y in fitting_pairs(c[a:b], n[a:b], top[a:b], similarity):
                    found.append(np.stack([x + a, y + a]))
                    size += len(x)
                    if size > _PAIRS:
                        yield taken(keys, found)
                        found, size = [], 0
            if found:
                yield taken(keys, found)

        def taken(keys: pa.Array, found: list[np.ndarray]) -> pa.RecordBatch:
            x, y = np.concatenate(found, axis=1)
            return pa.RecordBatch.from_arrays([keys.take(pa.array(x)), keys.take(pa.array(y))], names=["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            s = batch.column(0).to_numpy()
            last = int(np.searchsorted(s, s[-1])) if len(s) else 0  # the last shingle may go on in the next batch
            if last or held and len(s) and held[-1].column(0)[-1].as_py() != s[-1]:
                yield from across(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            if len(s):
                held.append(batch.slice(last))
        if held:
            yield from across(pa.Table.from_batches(held))

    rare = wanted.select("k", F.xxhash64("c").alias("c"), "t").mapInArrow(rarest, f"shingle bigint, k {kind}, c bigint, n bigint, top bigint")
    return rare.repartition("shingle").sortWithinPartitions("shingle", "n").mapInArrow(pair, f"a {kind}, b {kind}")


def connected(links: DataFrame) -> DataFrame:
    """Smallest member ``c`` of the connected component of every ``k`` in the links (a, b)."""
    both = links.union(links.select("b", "a")).toDF("k", "other")
    labels = cut_lineage(both.groupBy("k").agg(F.least(F.min("other"), F.col("k")).alias("c")))
    while True:
        nearest = both.join(labels.withColumnRenamed("k", "other"), "other").groupBy("k").agg(F.min("c").alias("near"))
        lower = labels.join(nearest, "k").select("k", F.least("c", "near").alias("low"), "c")
        jump = lower.select(F.col("k").alias("low"), F.col("low").alias("lowest"))
        new = cut_lineage(lower.join(jump, "low").select("k", F.col("lowest").alias("c"), (F.col("lowest") < F.col("c")).alias("moved")))
        labels = new.select("k", "c")
        if new.where("moved").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """One row per document: ``key`` and class_id, the smallest key among its duplicates.

    Classes are the connected components of equal texts and of texts with an
    aligned similarity of at least ``similarity``. Texts without words match
    equal texts only; a NULL text counts as empty. Other columns are neither
    read nor returned. Keys must be unique and not NULL.
    """
    kind = docs.schema[key].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            keys = order_sketches(texts_of(batch.column(1)))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * TUPLES, pa.int32()), pa.array(keys.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), lists], names=["k", "digest", "keys"])

    texts = docs.select(F.col(key).alias("k"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    digest = F.unhex(F.md5(F.col("t")))
    sketched = cut_lineage(texts.select("k", "t", digest.alias("digest")).mapInArrow(sketch, f"k {kind}, digest binary, keys array<bigint>"))
    distinct = cut_lineage(sketched.groupBy("digest").agg(F.min("k").alias("k"), F.first("keys").alias("keys")))
    copies = sketched.select("k", "digest").join(distinct.select("digest", F.col("k").alias("first")), "digest").select("k", "first")

    def in_mixed_buckets(entries: DataFrame, classes: DataFrame | None, order: Column) -> DataFrame:
        """Entries of the buckets that hold several classes, with the bucket's size and leader."""
        own = entries.withColumn("c", F.col("k")) if classes is None else entries.join(classes, "k", "left").withColumn("c", F.coalesce("c", "k"))
        found = own.groupBy("bucket").agg(F.count("*").alias("n"), F.min(F.struct(order.alias("order"), "k", "c")).alias("leader"), F.min("c").alias("low"), F.max("c").alias("high"))
        return cut_lineage(own.join(found.where("low < high").select("bucket", "n", "leader"), "bucket"))

    def similar(pairs: DataFrame) -> DataFrame:
        pairs = pairs.toDF("a", "b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        return cut_lineage(_verified(cut_lineage(pairs), texts, similarity))

    with_leader = lambda own: own.where(F.col("c") != F.col("leader.c")).select("leader.k", "k")
    entries = distinct.where(F.get("keys", F.lit(0)) != 0).select("k", F.explode("keys").alias("bucket"))
    own = in_mixed_buckets(entries, None, F.lit(0))  # first the same leader wherever possible, then many different ones
    classes = connected(similar(with_leader(own)))
    own = in_mixed_buckets(own.select("k", "bucket"), classes, F.xxhash64("k", "bucket"))
    few, large = own.where(F.col("n") <= _SMALL), own.where(F.col("n") > _SMALL)
    side = lambda k, c: few.select("bucket", F.col("k").alias(k), F.col("c").alias(c))
    pairs = side("a", "ca").join(side("b", "cb"), "bucket").where("ca < cb").select("a", "b")
    classes = connected(similar(pairs.union(with_leader(large))).union(classes.toDF("a", "b")))
    members = cut_lineage(in_mixed_buckets(large.select("k", "bucket"), classes, F.lit(0)).select("k", "c").distinct())
    if not members.isEmpty():
        classes = connected(similar(_pairs_by_rare_shingles(texts, members, similarity)).union(classes.toDF("a", "b")))
    joined = copies.join(classes.withColumnRenamed("k", "first"), "first", "left")
    return joined.select(F.col("k").alias(key), F.coalesce("c", "first").alias("class_id"))
