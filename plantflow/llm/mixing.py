"""Mix sources to target weights.

Each source is weighted by its share of all tokens raised to an exponent
between 0 (equal weights) and 1 (natural shares). The exponent is bisected
until the mix meets a target entropy or repeats no source too often. The
weights are then realised within a token budget: a source is passed through
whole as often as its quota allows, and the rest of the quota takes the first
documents of a fixed pseudo-random permutation. The permutation is cut into
blocks, so running totals are taken over blocks and inside one block only,
however large a source is.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantflow.llm.bloom import with_possible
from plantflow.llm.common import cut_lineage, running_total

_PLACES = 2**62
_SPACES = " \t\n\x0b\f\r"


def exponent_for(shares: DataFrame, budget_share: float | None, max_epochs: float | None, entropy_share: float | None, steps: int = 5, width: int = 16) -> float:
    """The smallest exponent in [0, 1] that keeps to the given limits.

    ``shares`` has one positive ``share`` per source. ``max_epochs`` limits
    how often a source may repeat; ``entropy_share`` is the wanted entropy as
    a part of that of equal weights, reached exactly if the natural shares
    have less. Each step evaluates ``width`` exponents in one aggregation.
    Limits that no exponent keeps to are refused with a ValueError.
    """
    low, high = 0.0, 1.0
    s = F.col("share")
    for _ in range(steps):
        grid = [low + (high - low) * i / width for i in range(width + 1)]
        row = shares.agg(
            F.count("*").alias("n"),
            *(F.sum(F.pow(s, F.lit(a))).alias(f"z{i}") for i, a in enumerate(grid)),
            *(F.sum(F.pow(s, F.lit(a)) * F.ln(s)).alias(f"l{i}") for i, a in enumerate(grid)),
            *(F.max(F.pow(s, F.lit(a - 1))).alias(f"m{i}") for i, a in enumerate(grid)),
            *(F.min(F.pow(s, F.lit(a - 1))).alias(f"f{i}") for i, a in enumerate(grid)),
        ).first()
        if not row.n:
            return 1.0

        def meets(i: int) -> bool:
            z = row[f"z{i}"]
            entropy = log(z) - grid[i] * row[f"l{i}"] / z
            most = row[f"m{i}"] / row[f"f{i}"] if budget_share is None else budget_share * row[f"m{i}"] / z
            repeats = max_epochs is None or most <= max_epochs + 1e-9
            return repeats and (entropy_share is None or entropy <= entropy_share * log(row.n) + 1e-12)

        first = next((i for i in range(width + 1) if meets(i)), None)
        if first is None:
            raise ValueError("the natural shares repeat a source more often or are more even than the limits allow")
        if first == 0:
            return grid[0]
        low, high = grid[first - 1], grid[first]
    return high


def mix_sources(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", budget_share: float | None = 1.0,
    max_epochs: float | None = 2.0, entropy_share: float | None = None, rows_per_block: int = 1000,
) -> DataFrame:
    """One row per document: ``key``, ``source``, n_tokens (words), copies and place.

    ``copies`` says how often the document is in the mix, 0 for left out;
    sorting by ``place`` gives the permutation. The budget is ``budget_share``
    of all words; with None it is as large as it must be for every document to
    pass at least once. Limits that cannot be met are refused. A NULL source is a source of its own. Documents without
    words cost nothing and follow their source; a source without any words
    passes once. Other columns are neither read nor returned.
    """
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(_SPACES))
    tokens = F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("bigint")
    name = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))  # joins on it keep NULL
    sized = cut_lineage(docs.select(F.col(key), F.col(source), name.alias("from"), tokens.alias("n_tokens"), F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit("mix")), 2).alias("place")))
    totals = sized.groupBy("from").agg(F.sum("n_tokens").alias("total"))
    rows, corpus = sized.agg(F.count("*"), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    shares = cut_lineage(totals.select("*", (F.col("total") / F.lit(max(1, corpus))).alias("share")))
    worded = shares.where("total > 0")
    exponent = exponent_for(worded, budget_share, max_epochs, entropy_share)
    norm = worded.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    if budget_share is None:  # the source with the largest share passes once, smaller ones more often
        fewest = worded.agg(F.min(F.pow("share", F.lit(exponent - 1)))).first()[0]
        budget_share = norm / fewest if fewest else 1.0
    quota = F.pow("share", F.lit(exponent)) / norm * budget_share * corpus
    epochs = F.floor(quota / F.col("total") + 1e-9)
    plan = shares.select(
        "from",
        F.when(F.col("total") > 0, epochs).otherwise(1).alias("epochs"),
        F.when(F.col("total") > 0, F.greatest(quota - epochs * F.col("total"), F.lit(0.0))).otherwise(0.0).alias("rest"),
    )

    blocks = max(1, -(-rows // rows_per_block))
    span = _PLACES // blocks + 1
    placed = sized.withColumn("block", F.expr(f"place div {span}"))
    in_blocks = placed.groupBy("from", "block").agg(F.sum("n_tokens").alias("tokens"))
    in_blocks = running_total(in_blocks, ["from"], "block", "tokens", 1000)
    edge = (  # for each source, the block in which the rest of its quota runs out
        in_blocks.join(plan, "from").where((F.col("rest") > 0) & (F.col("before") <= F.col("rest")))
        .groupBy("from").agg(F.max(F.struct("block", "before", "rest")).alias("edge")).select("from", "edge.*")
    )
    inside = placed.join(edge, ["from", "block"])
    running = F.col("before") + F.sum("n_tokens").over(Window.partitionBy("from").orderBy("place"))
    cut = inside.withColumn("running", running).groupBy("from").agg(F.max(F.when(F.col("running") <= F.col("rest"), F.col("place"))).alias("last"))
    start = edge.select("from", (F.col("block") * span).alias("start"))
    limits = cut_lineage(plan.join(start, "from", "left").join(cut, "from", "left").select("from", "epochs", "start", "last"))

    taken = F.coalesce((F.col("place") < F.col("start")) | (F.col("place") <= F.col("last")), F.lit(False))
    return sized.join(limits, "from", "left").select(
        key, source, "n_tokens", (F.col("epochs") + taken.cast("int")).cast("int").alias("copies"), "place"
    )


def repeated(docs: DataFrame, mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents as often as ``mix`` (from ``mix_sources``, with unique keys) says, with their own columns."""
    other = cut_lineage(mix.where("copies != 1").select(F.col(key).alias("k"), "copies"))
    packed = docs.select(F.struct("*").alias("row"), F.col(key).alias("k"))
    marked = with_possible(packed, "k", other.select("k"))  # only documents that may not pass once are shuffled
    hits = marked.where("possible").join(other, "k", "left").select("row", F.coalesce("copies", F.lit(1)).alias("copies"))
    several = hits.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("n")).select("row")
    return marked.where("not possible").select("row").union(several).select("row.*")
