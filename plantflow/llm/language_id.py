"""Language identification that weighs a text's letters against what its origin says.

Four kinds of evidence are added up as log probabilities: the likelihood of the
text under byte-trigram models, the language declared in the markup, the last
part of the address, and a prior for the host. Host priors are smoothed
towards those of the parent domain, and these towards the whole corpus. What a
declaration or suffix is worth is counted on the corpus itself, against the
language that the text alone suggests. Texts that surprise even the best
model far more than its own language would are taken for another language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.llm.common import bounded_sample, cut_lineage
from plantflow.llm.flat import WORD, flatten, groups, small_batches, texts_of

LANGUAGES = ("de", "en", "es", "fr")
_BUCKETS = 1 << 15
_UNSEEN = 0.05  # share of probability kept for trigrams not seen in training, the same in every language
_SMOOTH = 20.0  # texts that a host or declaration needs before it outweighs its parent


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every byte trigram without digits or ASCII marks inside, and the text it belongs to."""
    data, starts = flatten(texts)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = np.where(WORD[data], data, 32).astype(np.int64)
    low[(low >= 65) & (low <= 90)] += 32
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    digit = (low >= 48) & (low <= 57)
    inside = (owner[2:] == owner[:-2]) & (low[1:-1] != 32) & ~(digit[2:] | digit[1:-1] | digit[:-2])
    code = (low[:-2] * 65599 + low[1:-1]) * 65599 + low[2:]
    return (code[inside] * 0x9E3779B1 >> 13) % _BUCKETS, owner[2:][inside]


def fit_trigrams(rows: DataFrame, language: str, text: str, languages: tuple[str, ...]) -> np.ndarray:
    """Log probability of every trigram bucket in each language, counted on ``rows``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(languages), _BUCKETS), np.int64)
        for batch in batches:
            own, texts = np.array([languages.index(x) for x in batch.column(0).to_pylist()], np.int64), texts_of(batch.column(1))
            for a, b in groups(texts):
                buckets, owner = trigrams(texts[a:b])
                found += np.bincount(own[a:b][owner] * _BUCKETS + buckets, minlength=found.size).reshape(found.shape)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found.reshape(-1)[at])], names=["cell", "n"])

    cells = rows.where(F.col(language).isin(*languages)).select(language, text).mapInArrow(count, "cell bigint, n bigint")
    total = np.zeros(len(languages) * _BUCKETS)
    for r in cells.groupBy("cell").agg(F.sum("n").alias("n")).collect():  # at most languages x buckets
        total[r.cell] += r.n
    total = total.reshape(len(languages), _BUCKETS)
    return np.log((1 - _UNSEEN) * total / np.maximum(total.sum(axis=1, keepdims=True), 1) + _UNSEEN / _BUCKETS)


def identify_languages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", declared: str | None = "lang", host: str | None = "source",
    languages: tuple[str, ...] = LANGUAGES, sample_rows: int = 10_000, min_confidence: float = 0.6,
    max_surprise: float = 4.0,
) -> DataFrame:
    """One row per document: ``key``, language, confidence, text_language and identified.

    ``declared`` and ``host`` name columns or are None. A host's parent is its
    last two dot-separated parts and its suffix the last part. Trigram models
    are fitted on at most about ``sample_rows`` documents by their declared
    language. ``language`` is the likeliest of ``languages``; ``identified``
    is false if its probability is below ``min_confidence``, if there is
    neither text to judge nor a known declaration, or if the text seems to be
    in none of ``languages``: 30 or more trigrams that are on average
    ``max_surprise`` nats less likely than its best language's own.
    ``text_language`` is then NULL. A NULL text counts as
    empty; NULL declarations and hosts add nothing. Other columns are neither
    read nor returned.
    """
    n = len(languages)
    column = lambda name: F.col(name).cast("string") if name else F.lit(None).cast("string")
    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("t"), F.lower(F.substring(column(declared), 1, 2)).alias("declared"), F.lower(column(host)).alias("host"))
    known = docs.select(key).where(column(declared).isNotNull() & (F.lower(F.substring(column(declared), 1, 2)).isin(*languages))) if declared else docs.select(key).limit(0)
    chosen = bounded_sample(known, key, sample_rows).select(F.col(key).alias("k"))
    model = fit_trigrams(rows.join(F.broadcast(chosen), "k", "left_semi"), "declared", "t", languages)  # sample_rows bounds the broadcast side

    usual = (np.exp(model) * model).sum(axis=1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            buckets, owner = trigrams(texts_of(batch.column(1)))
            size = np.bincount(owner, minlength=batch.num_rows)
            # Neighbouring trigrams overlap: a text counts as at most 100 independent ones.
            weight = np.minimum(size / 3, 100) / np.maximum(size, 1)
            of = np.stack([np.bincount(owner, m[buckets], minlength=batch.num_rows) * weight for m in model])
            surprise = (usual[:, None] - of / np.maximum(size * weight, 1e-9))[of.argmax(axis=0), np.arange(batch.num_rows)]
            foreign = (size >= 30) & (surprise > max_surprise)
            columns = [batch.column(c) for c in (0, 2, 3)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(size), pa.array(foreign), *map(pa.array, of)], names=["k", "declared", "host", "size", "foreign", *(f"t{i}" for i in range(n))])

    kind = docs.schema[key].dataType.simpleString()
    scored = cut_lineage(rows.mapInArrow(score, f"k {kind}, declared string, host string, size bigint, foreign boolean, {', '.join(f't{i} double' for i in range(n))}"))
    best = lambda prefix: F.array_max(F.array(*(F.struct(F.col(f"{prefix}{i}").alias("p"), F.lit(-i).alias("i")) for i in range(n))))
    dots = F.split("host", r"\.")
    parent = F.when(F.size(dots) > 1, F.array_join(F.slice(dots, -2, 2), "."))
    scored = scored.withColumns({"guess": F.when((F.col("size") >= 10) & ~F.col("foreign"), -best("t")["i"]), "parent": parent, "suffix": F.when(F.size(dots) > 1, F.element_at(dots, -1))})

    judged = scored.where("guess is not null")
    counts = [F.count_if(F.col("guess") == i).alias(f"c{i}") for i in range(n)]
    whole = judged.agg(*counts).first()
    base = [(whole[f"c{i}"] + 1) / (sum(whole) + n) for i in range(n)]

    def smoothed(name: str, towards: list[Column]) -> list[Column]:
        """Shares of the languages in a group, pulled towards ``towards`` while the group is small."""
        total = sum((F.col(f"c{i}") for i in range(n)), F.lit(0))
        return [((F.col(f"c{i}") + _SMOOTH * towards[i]) / (total + _SMOOTH)).alias(f"{name}{i}") for i in range(n)]

    flat = [F.lit(b) for b in base]
    of = lambda by: judged.where(F.col(by).isNotNull()).groupBy(by).agg(*counts)
    by_parent = of("parent").select("parent", *smoothed("pp", flat))
    hosts = judged.where("host is not null").groupBy("host", "parent").agg(*counts).join(by_parent, "parent", "left")
    by_host = hosts.select("host", *smoothed("h", [F.coalesce(F.col(f"pp{i}"), F.lit(base[i])) for i in range(n)]))
    by_suffix = of("suffix").select("suffix", *smoothed("s", flat))
    by_declared = of("declared").select("declared", *smoothed("d", flat))

    joined = scored.join(by_host, "host", "left").join(by_suffix, "suffix", "left").join(by_declared, "declared", "left")
    # A group's shares over the corpus shares are the likelihood ratio that its name adds.
    evidence = [
        F.col(f"t{i}") + F.ln(F.coalesce(f"h{i}", F.lit(base[i])))
        + F.ln(F.coalesce(f"s{i}", F.lit(base[i])) / base[i]) + F.ln(F.coalesce(f"d{i}", F.lit(base[i])) / base[i])
        for i in range(n)
    ]
    joined = joined.withColumns({f"e{i}": e for i, e in enumerate(evidence)}).withColumn("best", best("e"))
    confidence = 1 / sum((F.exp(F.col(f"e{i}") - F.col("best.p")) for i in range(n)), F.lit(0.0))
    names = F.array(*map(F.lit, languages))
    return joined.select(
        F.col("k").alias(key), F.get(names, -F.col("best.i")).alias("language"), confidence.alias("confidence"),
        F.get(names, F.col("guess")).alias("text_language"),
        (~F.col("foreign") & (confidence >= min_confidence) & (F.col("guess").isNotNull() | F.coalesce(F.col("declared").isin(*languages), F.lit(False)))).alias("identified"),
    )
