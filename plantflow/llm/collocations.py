"""Phrases whose words stand together more often than their parts suggest.

Counting follows the stripes pattern: each prefix has a stripe, the counts of
the words that follow it. Tasks build stripes for their texts; these are merged
by adding them up word by word. Merged stripes tell how often a phrase occurs
(the entry of its last word), how often a part does, and the most frequent
longer phrase. The empty prefix counts single words.

A phrase is as frequent as its rarest part at most. So longer phrases are
counted in a second reading of the texts and only where each pair of
neighbouring words may be frequent, by a filter of bounded size that lets no
frequent pair slip. Stripes of very common first words are dealt by the next
word to many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantflow.llm.common import cut_lineage
from plantflow.llm.flat import coded_slices, flatten, groups, mixed, slice_hashes, texts_of, words

MOST_WORDS = 4
_HELD = 2_000_000  # words of texts counted together
_CELLS = 1 << 25  # bits of the filter of frequent pairs, at most 4 MB
_SPREAD = 64
_BREAK = np.zeros(256, bool)
_BREAK[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True
_IN_WORD = ~_BREAK
_IN_WORD[[9, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Words:
    """The words of many texts as numbers, with the piece of text that each stands in."""

    def __init__(self) -> None:
        self.coded: list[pa.DictionaryArray] = []
        self.pieces: list[np.ndarray] = []
        self.langs: list[np.ndarray] = []
        self.size = self.n_pieces = 0

    def add(self, texts: list[str], langs: np.ndarray) -> None:
        data, starts = flatten(texts)
        data = _LOWER[data]
        begins, ends, first = words(data, starts, _IN_WORD)
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        breaks = np.r_[0, np.cumsum(_BREAK[data])]
        self.coded.append(coded_slices(data, begins, ends))
        self.pieces.append(self.n_pieces + breaks[begins] + owner)
        self.langs.append(langs[owner])
        self.size += len(begins)
        self.n_pieces += len(texts) + int(breaks[-1]) + 1

    def stripes(self, lengths: tuple[int, ...], frequent: np.ndarray | None, languages: list[str], hot: set[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
        """One row per language, prefix and part of its stripe, for phrases of the given numbers of words."""
        coded = pa.chunked_array(self.coded).unify_dictionaries()
        names = coded.chunk(0).dictionary.cast(pa.string())
        ids = np.concatenate([c.indices.to_numpy() for c in coded.chunks]).astype(np.int64)
        pieces, langs = np.concatenate(self.pieces), np.concatenate(self.langs)
        hashes = _hashes(names)
        if frequent is not None:
            h = hashes[ids]
            pair = np.zeros(len(ids), bool)
            pair[:-1] = frequent[_cells(h[:-1], h[1:])] & (pieces[:-1] == pieces[1:])
        deal = hashes % np.uint64(_SPREAD)
        for length in lengths:
            if length == 1:
                at = np.arange(len(ids))
            else:
                at = np.flatnonzero(pieces[: len(ids) - length + 1] == pieces[length - 1 :]) if len(ids) >= length else np.zeros(0, np.int64)
                for k in range(length - 1) if frequent is not None else ():
                    at = at[pair[at + k]]
            lang, steps = langs[at], []
            prefix = lang  # numbers of language and first words, one word more at each step
            for k in range(length - 1):
                codes, prefix = np.unique(prefix * len(names) + ids[at + k], return_inverse=True)
                steps.append(codes)
            codes, n = np.unique(prefix * len(names) + ids[at + length - 1], return_counts=True)
            if not len(codes):
                continue
            prefix, following = np.divmod(codes, len(names))
            parts, of = [], prefix
            for c in reversed(steps):
                of, word = np.divmod(c[of], len(names))
                parts.insert(0, word)
            part = np.zeros(len(codes), np.int64)
            spread = np.ones(len(codes), bool)
            if length > 1:
                known = [(languages.index(x), pc.index(names, w).as_py()) for x, w in hot if x in languages]
                spread = np.isin(of * len(names) + parts[0], [x * len(names) + w for x, w in known if w >= 0])
            part[spread] = deal[following[spread]].astype(np.int64)
            order = np.lexsort((part, prefix))
            prefix, part = prefix[order], part[order]
            begin = np.flatnonzero(np.r_[True, (np.diff(prefix) > 0) | (np.diff(part) > 0)])
            firsts = [names.take(pa.array(w[order][begin])) for w in parts]
            joined = pc.binary_join_element_wise(*firsts, " ") if firsts else pa.array([""] * len(begin))
            offsets = pa.array(np.r_[begin, len(codes)], pa.int32())
            table = pa.Table.from_arrays(
                [
                    pa.array(languages, pa.string()).take(pa.array(of[order][begin])), joined, pa.array(part[begin], pa.int32()),
                    pa.ListArray.from_arrays(offsets, names.take(pa.array(following[order]))), pa.ListArray.from_arrays(offsets, pa.array(n[order])),
                ],
                names=["lang", "prefix", "part", "next", "n"],
            )
            yield from table.to_batches(max_chunksize=20_000)


def _hashes(texts: pa.Array) -> np.ndarray:
    data, starts = flatten(texts.to_pylist())
    return slice_hashes(data, starts[:-1], starts[1:])


def _cells(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (mixed(first * np.uint64(0x9E3779B97F4A7C15) + second) % np.uint64(_CELLS)).astype(np.int64)


def _merged(stripes: DataFrame, least: int) -> DataFrame:
    """Add up the stripes of each prefix word by word; entries below ``least`` are left out."""
    keys = ["lang", "prefix", "part"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # entries of the last stripe, which may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            of = pc.list_parent_indices(batch.column("next"))
            table = pa.table({k: batch.column(k).take(of) for k in keys} | {k: batch.column(k).flatten() for k in ("next", "n")})
            table = pa.concat_tables([held, table]) if held else table
            table = table.group_by([*keys, "next"]).aggregate([("n", "sum")]).rename_columns([*keys, "next", "n"])
            last = [pc.equal(table[k], batch.column(k)[-1]) for k in keys]
            open_ = pc.and_(pc.and_(last[0], last[1]), last[2])
            yield from table.filter(pc.and_(pc.invert(open_), pc.greater_equal(table["n"], least))).to_batches()
            held = table.filter(open_)
        if held:
            yield from held.filter(pc.greater_equal(held["n"], least)).to_batches()

    dealt = stripes.repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(run, "lang string, prefix string, part int, next string, n bigint").drop("part")


def count_phrases(docs: DataFrame, least: int, lang: str = "lang", text: str = "text", most_words: int = MOST_WORDS) -> tuple[DataFrame, DataFrame]:
    """How often phrases occur: merged stripes (lang, prefix, next, n) with n of at least ``least``, and words (lang, n) in all."""
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("t"))

    def counted(lengths: tuple[int, ...], hot: set[tuple[str, str]], frequent: np.ndarray | None) -> DataFrame:
        bits = spark.sparkContext.broadcast(frequent)  # _CELLS bounds its size

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filled = None if bits.value is None else np.unpackbits(bits.value).view(bool)
            found, languages = _Words(), {}
            for batch in batches:
                texts = texts_of(batch.column(1))
                langs = np.array([languages.setdefault(x, len(languages)) for x in batch.column(0).to_pylist()], np.int64)
                for a, b in groups(texts):
                    found.add(texts[a:b], langs[a:b])
                    if found.size > _HELD:
                        yield from found.stripes(lengths, filled, list(languages), hot)
                        found = _Words()
            if found.size:
                yield from found.stripes(lengths, filled, list(languages), hot)

        return rows.mapInArrow(run, "lang string, prefix string, part int, next array<string>, n array<bigint>")

    single = cut_lineage(_merged(counted((1,), set(), None), 1))
    totals = cut_lineage(single.groupBy("lang").agg(F.sum("n").alias("n")))
    limit = (totals.agg(F.sum("n")).first()[0] or 0) / 500
    hot = {(r.lang, r.next) for r in single.where(F.col("n") > limit).select("lang", "next").collect()}  # fewer than 500
    single = single.where(F.col("n") >= least)
    pairs = cut_lineage(_merged(counted((2,), hot, None), least))
    longer = cut_lineage(_merged(counted(tuple(range(3, most_words + 1)), hot, _filter_of(pairs)), least))
    return single.union(pairs).union(longer), totals


def _filter_of(pairs: DataFrame) -> np.ndarray:
    """Packed bits of the cells that frequent pairs (prefix, next) fall into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(_cells(_hashes(batch.column(0)), _hashes(batch.column(1)))))], names=["cell"])

    cells = pairs.select("prefix", "next").mapInArrow(run, "cell bigint")
    octets = cells.groupBy(F.expr("cell div 8").alias("at")).agg(F.bit_or(F.expr("shiftleft(1, 7 - cast(cell % 8 as int))")).alias("bits")).toArrow()  # at most _CELLS / 8 rows
    filled = np.zeros(_CELLS // 8, np.uint8)
    filled[octets["at"].to_numpy()] = octets["bits"].to_numpy()
    return filled


def collocations(
    docs: DataFrame, lang: str = "lang", text: str = "text", least: int = 30, covered_percent: int = 80, top: int = 2000, most_words: int = MOST_WORDS,
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Texts are lower-cased (A-Z) and end phrases at ``.,;:!?`` and line breaks.
    ``a`` is how often the phrase occurs (``least`` or more), ``l`` and ``r``
    how often the parts before and after its weakest cut do, ``n`` the words of
    the language. The score is two million times a / (l + r). A phrase is left
    out if a longer one around it occurs ``covered_percent`` as often or more.
    A NULL text counts as empty, a NULL language is ``und``; repeated rows
    count again. Other columns are not read.
    """
    stripes, totals = count_phrases(docs, least, lang, text, most_words)
    joined = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    phrases = stripes.select("lang", joined.alias("phrase"), "n", "prefix", F.size(F.split(joined, " ")).alias("size"))
    # The most frequent longer phrase with one word more on either side; still longer ones occur no more often.
    rest = _words_of("1 - size")
    around = phrases.where("size > 2").select("lang", "n", F.explode(F.array("prefix", rest)).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = phrases.where("size > 1").join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("n"), F.lit(True)))

    part = lambda side: phrases.select(F.col("lang").alias(f"lang_{side}"), F.col("phrase").alias(side), F.col("n").alias(f"n_{side}"))
    same = lambda side: (F.col("lang") == F.col(f"lang_{side}")) & (F.col(f"{side}_part") == F.col(side))
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"l_part": _words_of("k"), "r_part": _words_of("k - size")})
    cuts = cuts.join(part("l"), same("l")).join(part("r"), same("r"))
    score = F.expr("(cast(a as decimal(20,0)) * 2000000) div cast(n_l + n_r as decimal(20,0))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "n_l", "n_r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", F.col("cut.n_l").alias("l"), F.col("cut.n_r").alias("r"), "n", F.col("cut.score").alias("score")
    )


def _words_of(count: str) -> Column:
    """The first ``count`` words of the phrase, or the last ones if it is negative."""
    return F.expr(f"substring_index(phrase, ' ', {count})")
