"""Counts that describe a text's form, computed with built-in Spark expressions only.

Words are runs of characters other than space and the controls U+0009 to
U+000D. A line counts if it has a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]+"
_NOT_SPACE = r"[^\x20\x09-\x0D]"
_SPACES = " \t\n\x0b\f\r"
_SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 3
_FEW = 32

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_upper", "n_distinct_words", "n_repeat_words"]

#: Size-free measures that the learned quality rules and scores look at.
FEATURES = ["n_words", "symbol_share", "dup_line_share", "repeat_share", "distinct_share", "mean_word_length", "upper_share"]


def _removed(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key`` and the columns of ``COUNTS`` (BIGINT).

    n_repeat_words counts the words inside three-word windows that occur at
    least twice in the text, the first occurrence included. Windows are
    compared by 64-bit hashes of their words. Sorting happens within a text
    and only where its windows repeat. A NULL text counts as empty.
    """
    t = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("t"))
    trimmed = F.btrim("t", F.lit(_SPACES))
    t = t.select(
        key, "t",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE)).alias("words"),
        F.filter(F.split("t", "\n"), lambda line: line.rlike(_NOT_SPACE)).alias("lines"),
    )
    t = t.select(
        key,
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        _removed(F.col("t"), _SYMBOLS).alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        _removed(F.col("t"), r"\p{Lu}+").alias("n_upper"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    window = F.transform("hashes", lambda h, i: F.xxhash64(h, *(F.get("hashes", i + k) for k in range(1, WINDOW))))
    t = t.select(
        "*", F.size(F.array_distinct("hashes")).alias("n_distinct_words"),
        F.slice(window, 1, F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0))).alias("windows"),
    ).drop("hashes")
    t = t.select("*", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array("windows")).alias("sorted"))
    again = F.filter("sorted", lambda w, i: (i > 0) & (w == F.get("sorted", F.greatest(i - 1, F.lit(0)))))
    t = t.select("*", F.array_distinct(again).alias("repeated")).drop("sorted")
    # A few repeated windows are looked up one by one; many are found by sorting windows with their places.
    few = F.filter(F.transform("windows", lambda w, i: F.when(F.array_contains("repeated", w), i)), lambda i: i.isNotNull())
    places = F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("h"), i.alias("i"))))
    t = t.select("*", F.when(F.size("repeated") > _FEW, places).alias("places"))
    many = F.transform(
        "places",
        lambda w, i: F.when((w["h"] == F.get("places", i + 1)["h"]) | (i > 0) & (w["h"] == F.get("places", F.greatest(i - 1, F.lit(0)))["h"]), w["i"]),
    )
    t = t.select("*", F.when(F.size("repeated") > _FEW, F.array_sort(F.array_compact(many))).when(F.size("repeated") > 0, few).alias("at"))
    covered = F.aggregate(
        "at",
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last")),
        lambda s: s["n"],
    )
    t = t.select("*", F.coalesce(covered, F.lit(0)).alias("n_repeat_words"))
    return t.select(key, *(F.col(c).cast("bigint").alias(c) for c in COUNTS))


def with_features(stats: DataFrame) -> DataFrame:
    """Add the columns of ``FEATURES`` to a result of ``text_statistics``."""
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return stats.withColumns({
        "symbol_share": share("n_symbols", "word_chars"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "distinct_share": share("n_distinct_words", "n_words"),
        "mean_word_length": share("word_chars", "n_words"),
        "upper_share": share("n_upper", "word_chars"),
    })
