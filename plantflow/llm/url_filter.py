"""Judge URLs by host and path rules and by a list of blocked addresses.

Listed addresses are compared in canonical form. A blocked Bloom filter of the
list, bounded in size and so safe to broadcast, lets most unlisted URLs pass
without a shuffle; the possible hits are then joined with the list itself,
which removes the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.llm.bloom import with_possible

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``target`` is host and path prefix, such as ``example.com/en/``; subdomains are included."""

    target: str
    allow: bool

    def fits(self, host: Column, path: Column) -> Column:
        name, _, rest = self.target.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, ASCII lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same page.

    Drops the scheme, a leading ``www.``, default ports, the fragment,
    ``utm_`` parameters and trailing slashes. NULL stays NULL.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.startswith("utm_")), "&")
    host = F.regexp_replace(F.regexp_replace(host_of(url), r"^www\.", ""), r":(80|443)$", "")
    return F.when(url.isNotNull(), F.concat(host, F.regexp_replace(path_of(url), r"/+$", ""), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def judge_urls(
    pages: DataFrame, listed: DataFrame, rules: Sequence[UrlRule], key: str = "page_id", url: str = "url", max_blocks: int = 1 << 16,
) -> DataFrame:
    """One row per page: ``key``, host, path, rule and verdict (``allow`` or ``block``).

    The longest fitting rule decides; without one, a URL is blocked if its
    canonical form is in ``listed`` (column ``url``). The filter has 16 bits
    per listed address up to ``max_blocks`` blocks of 256 bits; a longer list
    only sends more URLs to the exact join. A NULL URL has an empty host and
    path and is allowed. Other columns are neither read nor returned.
    """
    ordered = sorted(rules, key=lambda r: len(r.target))
    host, path = F.col("host"), F.col("path")
    pick = lambda value: reduce(lambda shorter, r: F.when(r.fits(host, path), value(r)).otherwise(shorter), ordered, F.lit(None).cast("string"))
    known = listed.select(canonical_url(F.col("url")).alias("address")).where("address is not null").distinct()
    judged = (
        pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), canonical_url(F.col(url)).alias("address"))
        .select("*", pick(lambda r: r.target).alias("rule"), pick(lambda r: "allow" if r.allow else "block").alias("verdict"))
    )
    judged = with_possible(judged, "address", known, max_blocks).withColumn("maybe", F.col("verdict").isNull() & F.col("possible"))
    sure = judged.where(~F.col("maybe")).select(key, "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
    checked = judged.where("maybe").join(known.withColumn("found", F.lit(True)), "address", "left")
    return sure.unionByName(checked.select(key, "host", "path", "rule", F.when(F.col("found"), "block").otherwise("allow").alias("verdict")))
