"""Learned decision lists that tell poor documents from good ones.

Sequential covering: a rule starts empty and grows by the threshold condition
with the best information gain over labelled rows it still covers; it is then
pruned on rows it has not seen, and the rows it covers leave the training set
before the next rule is grown. The finished list is one ordered Spark
conditional expression, so applying it needs no Python on the executors.
Training reads only counts per feature and threshold, aggregated by Spark.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.llm.common import bounded_sample, cut_lineage
from plantflow.llm.text_statistics import COUNTS, FEATURES, text_statistics, with_features


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        c = F.col(self.feature)
        return c >= self.threshold if self.at_least else c < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    """True where every condition of the rule holds."""
    return reduce(lambda a, b: a & b, (c.column() for c in rule), F.lit(True))


def matched_rule(rules: list[Rule]) -> Column:
    """The text of the first rule that covers a row; NULL if none does."""
    return reduce(lambda tail, r: F.when(covers(r), " and ".join(map(str, r))).otherwise(tail), reversed(rules), F.lit(None).cast("string"))


def _thresholds(rows: DataFrame, features: list[str], bins: int) -> dict[str, list[float]]:
    """Cuts halfway between neighbouring quantiles of each feature."""
    ranks = [i / bins for i in range(bins + 1)]
    row = rows.agg(*(F.percentile_approx(F.col(f).cast("double"), ranks, 10_000).alias(f) for f in features)).first()
    found = {f: sorted(set(row[f] or [])) for f in features}
    return {f: [(a + b) / 2 for a, b in zip(v, v[1:])] for f, v in found.items()}


def _stepped(feature: str, cuts: list[float]) -> Column:
    """The highest cut that a value reaches; minus infinity below all of them."""
    return reduce(lambda low, c: F.when(F.col(feature) >= c, c).otherwise(low), cuts, F.lit(float("-inf"))).alias(feature)


def _gains(rows: DataFrame, thresholds: dict[str, list[float]]) -> dict[Condition, tuple[int, int]]:
    """Positives and negatives that each condition would cover, from one aggregation."""
    counted = (
        rows.select("positive", F.explode(F.array(*(F.struct(F.lit(f).alias("f"), F.col(f).alias("v")) for f in thresholds))).alias("x"))
        .groupBy("x.f", "x.v").agg(F.count_if("positive").alias("p"), F.count_if(~F.col("positive")).alias("n")).collect()
    )
    found = {}
    for f, cuts in thresholds.items():
        own = [(r.v, r.p, r.n) for r in counted if r.f == f]
        for cut in cuts:
            for at_least in (True, False):
                inside = [(p, n) for v, p, n in own if (v >= cut) == at_least]
                found[Condition(f, at_least, cut)] = (sum(p for p, _ in inside), sum(n for _, n in inside))
    return found


def learn_rules(
    rows: DataFrame, features: list[str], bins: int = 32, max_rules: int = 8, max_conditions: int = 3,
    min_precision: float = 0.9, min_support: int = 5,
) -> list[Rule]:
    """Rules for the rows marked ``positive`` (BOOLEAN), most general first found.

    ``rows`` also has ``prune`` (BOOLEAN): growing uses the rows where it is
    false, pruning and acceptance those where it is true. A rule is kept only
    if it is right on ``min_precision`` of at least ``min_support`` pruning
    rows. No rows, or none of one class, give no rules.
    """
    thresholds = _thresholds(rows, features, bins)
    rows = cut_lineage(rows.select("positive", "prune", *(_stepped(f, cuts) for f, cuts in thresholds.items())).coalesce(4))
    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = rows.where(~F.coalesce(reduce(lambda a, b: a | b, map(covers, rules), F.lit(False)), F.lit(False)))
        rule: Rule = ()
        while len(rule) < max_conditions:
            gains = _gains(left.where(~F.col("prune") & covers(rule)), thresholds)
            if not gains:
                break
            at = next(iter(gains))  # with its opposite it covers all rows
            other = Condition(at.feature, not at.at_least, at.threshold)
            p0, n0 = (gains[at][i] + gains[other][i] for i in (0, 1))
            if not p0 or not n0:
                break
            gain = lambda c: gains[c][0] * (log2(gains[c][0] / sum(gains[c])) - log2(p0 / (p0 + n0))) if gains[c][0] else 0.0
            best = max(gains, key=lambda c: (gain(c), str(c)))
            if gain(best) <= 1e-9:
                break
            rule += (best,)
        if not rule:
            break
        prefixes = [rule[:k] for k in range(1, len(rule) + 1)]
        seen = left.where("prune").agg(
            *(F.count_if(covers(r) & F.col("positive")).alias(f"p{k}") for k, r in enumerate(prefixes)),
            *(F.count_if(covers(r) & ~F.col("positive")).alias(f"n{k}") for k, r in enumerate(prefixes)),
        ).first()
        worth = lambda k: (seen[f"p{k}"] - seen[f"n{k}"]) / max(1, seen[f"p{k}"] + seen[f"n{k}"])
        k = max(range(len(prefixes)), key=lambda k: (worth(k), -k))
        p, n = seen[f"p{k}"], seen[f"n{k}"]
        if p < min_support or p < min_precision * (p + n):
            break
        rules.append(prefixes[k])
    return rules


def quality_rules(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample_rows: int = 20_000,
) -> DataFrame:
    """Judge every document by fixed base limits and then by learned rules.

    Rules are learned from at most about ``sample_rows`` labelled documents
    (label 0: poor, 1: good; other labels are ignored). Returns ``key``, the
    text counts, base_failed (fewer than 50 words, or more than half of the
    words in repeated three-word windows), the first matching rule and kept.
    A NULL text counts as empty and fails. Without labels only the base
    limits apply. Other columns of ``docs`` are neither read nor returned.
    """
    chosen = bounded_sample(labels.where(F.col(label).isin(0, 1)).select(key, label).dropDuplicates([key]), key, sample_rows)
    known = docs.select(key, text).join(F.broadcast(chosen), key)  # sample_rows bounds the broadcast side
    rows = with_features(text_statistics(known, key, text)).join(F.broadcast(chosen), key).select(
        *(F.col(f).cast("double").alias(f) for f in FEATURES),
        (F.col(label) == 0).alias("positive"),
        (F.pmod(F.xxhash64(F.col(key), F.lit("prune")), F.lit(3)) == 0).alias("prune"),
    )
    rules = learn_rules(cut_lineage(rows), FEATURES)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = with_features(text_statistics(docs, key, text)).withColumns({"base_failed": failed, "rule": matched_rule(rules)})
    return judged.select(key, *COUNTS, "base_failed", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")
