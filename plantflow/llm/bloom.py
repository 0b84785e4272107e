"""Blocked Bloom filters as small tables of bit masks, built and probed with Spark expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = 8  # 32-bit words of a block; each member sets one bit in every word


def _masks(member: Column) -> list[Column]:
    bits = F.xxhash64(member, F.lit("bits"))
    one = F.lit(1).cast("bigint")
    return [F.call_function("shiftleft", one, F.shiftrightunsigned(bits, 5 * k).bitwiseAND(31).cast("int")) for k in range(_WORDS)]


def with_possible(rows: DataFrame, column: str, members: DataFrame, max_blocks: int = 1 << 16) -> DataFrame:
    """Add ``possible``: false only where the value of ``column`` is surely not in ``members``.

    ``members`` has one column of distinct values of the same type. The filter
    has 16 bits a member, in at most ``max_blocks`` blocks of 256 bits, and is
    broadcast; beyond that size more rows are merely possible. NULL is not.
    """
    member = F.col(members.columns[0])
    blocks = max(1, min(max_blocks, -(-members.count() * 16 // (32 * _WORDS))))
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(blocks))
    words = members.select(place(member).alias("_block"), *(m.alias(f"_w{k}") for k, m in enumerate(_masks(member))))
    words = words.groupBy("_block").agg(*(F.bit_or(f"_w{k}").alias(f"_w{k}") for k in range(_WORDS)))
    joined = rows.withColumn("_block", place(F.col(column))).join(F.broadcast(words), "_block", "left")  # max_blocks bounds its size
    inside = reduce(lambda a, b: a & b, (F.col(f"_w{k}").bitwiseAND(m) == m for k, m in enumerate(_masks(F.col(column)))))
    return joined.select(*(joined[c] for c in rows.columns), F.coalesce(inside & F.col(column).isNotNull(), F.lit(False)).alias("possible"))
