"""Operational reports over the cleaned tables, the raw tables and the landing zone.

Reports grouped by a dimension attribute aggregate facts per key first (see
``rollup_through``); reports grouped by fact columns aggregate directly with
map-side partial aggregation. Sums of money are exact and rounded half away
from zero to 2 decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.functions.money import exact_sum, ratio, rounded, whole
from plantflow.functions.parsing import iso_date
from plantflow.functions.text import base_name
from plantflow.operators.lookup import lookup, rollup_through
from plantflow.plans.marts import maintenance_rows


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# -- referential integrity and duplicates ------------------------------------------


def _orphans(p: DataFrame, key: str, dim: DataFrame, dim_key: str, label: str) -> DataFrame:
    per_key = p.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    ids = dim.select(F.col(dim_key).alias("k")).where(F.col("k").isNotNull()).withColumn("known", F.lit(True))
    flagged = per_key.join(ids, "k", "left")
    orphan = F.col("k").isNotNull() & F.col("known").isNull()
    return flagged.agg(
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_key_facts"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_facts"),
        F.count_if(orphan).cast("bigint").alias("orphan_keys"),
    ).select(F.lit(label).alias("dimension"), "null_key_facts", "orphan_facts", "orphan_keys")


def orphan_facts_report(p: DataFrame, machines: DataFrame, operators: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per dimension: facts with a NULL key, facts and distinct keys without a match."""
    return _union_all(
        [
            _orphans(p, "machine_id", machines, "machine_id", "machine"),
            _orphans(p, "operator_id", operators, "operator_id", "operator"),
            _orphans(p, "production_status", statuses, "status_id", "status"),
        ]
    )


def _repeated_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Per non-NULL id held by 2+ rows: n_rows and n_versions (distinct whole rows).

    Grouping by every column first collapses exact copies map-side; the second
    aggregation then sees one row per distinct version.
    """
    versions = df.where(F.col(id_col).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy(id_col)
        .agg(F.sum("copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )


def duplicate_production_report(production_list: DataFrame) -> DataFrame:
    """Production ids held by 2+ raw rows, and whether their copies disagree."""
    return _repeated_ids(production_list, "production_id").select(
        "production_id", "n_rows", "n_versions", (F.col("n_versions") > 1).alias("conflicting")
    )


def dimension_conflicts(machine_list: DataFrame, operator_list: DataFrame, status_table: DataFrame) -> DataFrame:
    """Dimension ids held by 2+ raw rows, with their number of distinct versions."""
    parts = []
    for name, df, key in (
        ("machine_list", machine_list, "machine_id"),
        ("operator_list", operator_list, "operator_id"),
        ("status_table", status_table, "status_id"),
    ):
        parts.append(
            _repeated_ids(df, key).select(
                F.lit(name).alias("table_name"), F.col(key).cast("string").alias("id_value"), "n_rows", "n_versions"
            )
        )
    return _union_all(parts)


# -- production summaries -----------------------------------------------------------


def machine_monthly_summary(p: DataFrame, machines: DataFrame) -> DataFrame:
    """Per machine id and month: runs, units, value and maintenance totals."""
    m = F.col("maintenance")
    per = p.groupBy("machine_id", "year", "month").agg(
        F.count(F.lit(1)).alias("facts"),
        F.sum("units_produced").alias("units"),
        rounded(exact_sum(F.col("production_value")), 2).alias("value"),
        F.count_if(m).alias("maintenance_events"),
        rounded(exact_sum(F.when(m, F.col("maintenance_cost"))), 2).alias("maintenance_cost"),
        F.sum(F.when(m, F.col("maintenance_time"))).alias("maintenance_minutes"),
    )
    out = lookup(per, "machine_id", machines, "machine_id", ["machine_name", "factory_branch"])
    return out.select(
        "machine_id", "year", "month", "machine_name", "factory_branch", "facts", "units", "value",
        "maintenance_events", "maintenance_cost", "maintenance_minutes",
    )


def branch_daily_summary(p: DataFrame, machines: DataFrame) -> DataFrame:
    """Per cleaned branch and production date: runs, units and value."""
    return rollup_through(
        p,
        "machine_id",
        machines,
        "machine_id",
        ["factory_branch"],
        {"n": F.count(F.lit(1)), "u": F.sum("units_produced"), "v": exact_sum(F.col("production_value"))},
        {"facts": F.sum("n"), "units": F.sum("u"), "value": rounded(F.sum("v"), 2)},
        extra_keys=["production_date"],
    ).select("factory_branch", "production_date", "facts", "units", "value")


def operator_output(p: DataFrame, operators: DataFrame) -> DataFrame:
    """Per worker id: runs, units and value, with the cleaned name."""
    per = p.groupBy("operator_id").agg(
        F.count(F.lit(1)).alias("facts"),
        F.sum("units_produced").alias("units"),
        rounded(exact_sum(F.col("production_value")), 2).alias("value"),
    )
    return lookup(per, "operator_id", operators, "operator_id", ["operator_name"]).select(
        "operator_id", "operator_name", "facts", "units", "value"
    )


def operator_monthly_summary(p: DataFrame, operators: DataFrame) -> DataFrame:
    """Per worker id and month: runs, units, value and maintenance events, with the cleaned name."""
    per = p.groupBy("operator_id", "year", "month").agg(
        F.count(F.lit(1)).alias("facts"),
        F.sum("units_produced").alias("units"),
        rounded(exact_sum(F.col("production_value")), 2).alias("value"),
        F.count_if("maintenance").alias("maintenance_events"),
    )
    return lookup(per, "operator_id", operators, "operator_id", ["operator_name"]).select(
        "operator_id", "year", "month", "operator_name", "facts", "units", "value", "maintenance_events"
    )


def status_by_branch(p: DataFrame, machines: DataFrame, statuses: DataFrame) -> DataFrame:
    """Facts per cleaned branch and status description."""
    per = p.groupBy("machine_id", "production_status").agg(F.count(F.lit(1)).alias("n"))
    per = lookup(per, "machine_id", machines, "machine_id", ["factory_branch"])
    per = lookup(per, "production_status", statuses, "status_id", ["status_description"])
    return per.groupBy("factory_branch", "status_description").agg(F.sum("n").alias("facts"))


def maintenance_rate_by_machine(p: DataFrame) -> DataFrame:
    """Share of a machine's runs with maintenance, among runs with a known flag."""
    per = p.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count("maintenance").alias("known"),
        F.count_if(F.col("maintenance")).alias("maintenance_events"),
    )
    return per.select(
        "machine_id", "facts", "known", "maintenance_events",
        ratio(whole(F.col("maintenance_events")), whole(F.col("known")), 4).alias("maintenance_rate"),
    )


def efficiency_by_branch(p: DataFrame, machines: DataFrame) -> DataFrame:
    """Units per unit of value for each cleaned branch, rounded to 3 decimals."""
    return rollup_through(
        p,
        "machine_id",
        machines,
        "machine_id",
        ["factory_branch"],
        {"u": F.sum("units_produced"), "v": exact_sum(F.col("production_value"))},
        {"production_efficiency": ratio(whole(F.sum("u")), F.sum("v"), 3)},
    )


def branch_monthly_maintenance(p: DataFrame, machines: DataFrame) -> DataFrame:
    """Maintenance events and cost per cleaned branch and month."""
    return rollup_through(
        maintenance_rows(p),
        "machine_id",
        machines,
        "machine_id",
        ["factory_branch"],
        {"n": F.count(F.lit(1)), "c": exact_sum(F.col("maintenance_cost"))},
        {"maintenance_events": F.sum("n"), "maintenance_cost": rounded(F.sum("c"), 2)},
        extra_keys=["year", "month"],
    ).select("factory_branch", "year", "month", "maintenance_events", "maintenance_cost")


# -- approximate statistics ----------------------------------------------------------

# Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``),
# which count exactly while a group's sketch is still small and then switch to
# HyperLogLog with relative standard error about 1.04 / sqrt(2 ** lg_k):
# 0.8% for workers (allowed error 5%) and 0.4% for ids (allowed error 2%).
# Sketches merge map-side, so a group's rows never meet in one task.
OPERATORS_LG_K = 14
IDS_LG_K = 16
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def _hashed(name: str) -> Column:
    """Non-NULL values as hashes, since sketches leave out empty strings."""
    return F.when(F.col(name).isNotNull(), F.xxhash64(name))


def approx_distinct_operators_by_machine(p: DataFrame) -> DataFrame:
    """Per machine id: facts and an estimate of distinct workers."""
    return p.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("facts"),
        F.hll_sketch_estimate(F.hll_sketch_agg(_hashed("operator_id"), OPERATORS_LG_K)).alias("distinct_operators"),
    )


def approx_value_quantiles_by_branch(p: DataFrame, machines: DataFrame) -> DataFrame:
    """Per cleaned branch: count of values and approximate p50, p90, p99.

    Only each fact's machine id and value are joined to the machine table
    (a size-checked broadcast, or a shuffle join split by adaptive execution
    when the machine table is large); the quantile sketches of a branch are
    built per task and merged, so a branch's values never meet in one task.
    NaN ranks above every number.
    """
    facts = lookup(p.select("machine_id", "production_value"), "machine_id", machines, "machine_id", ["factory_branch"])
    q = F.percentile_approx("production_value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        facts.groupBy("factory_branch")
        .agg(F.count("production_value").alias("n_values"), q.alias("q"))
        .select(
            "factory_branch",
            "n_values",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_distinct_ids_by_day(production_list: DataFrame) -> DataFrame:
    """Per production date of the raw facts: rows and estimated distinct ids."""
    return production_list.groupBy("production_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(_hashed("production_id"), IDS_LG_K)).alias("distinct_ids"),
    )


# -- landing zone ---------------------------------------------------------------------

LATE_DAYS = 14


def late_arrivals_report(landed: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per landing date: records, unreadable dates, late and early arrivals, max lag."""
    d = iso_date(F.col("production_date"))
    lag = F.datediff(F.col("ingest_date"), d)
    return landed.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(d.isNull()).alias("bad_dates"),
        F.count_if(lag > late_days).alias("late_records"),
        F.count_if(lag < 0).alias("early_records"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def key_replacements(landed: DataFrame) -> DataFrame:
    """Message keys landed more than once: sizes of the latest and earlier landings."""
    per_landing = landed.groupBy("message_key", "kafka_offset").agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_or(base_name(F.col("file_name")).contains("processed")).alias("processed"),
    )
    per_key = per_landing.groupBy("message_key").agg(
        F.count(F.lit(1)).alias("landings"),
        F.max("kafka_offset").alias("latest_offset"),
        F.max_by("n", "kafka_offset").alias("latest_records"),
        F.sum("n").alias("all_records"),
        F.max_by("processed", "kafka_offset").alias("latest_processed"),
    )
    return per_key.where(F.col("landings") > 1).select(
        "message_key",
        "landings",
        "latest_offset",
        "latest_records",
        (F.col("all_records") - F.col("latest_records")).alias("earlier_records"),
        "latest_processed",
    )


def load_rejects_report(conformed: DataFrame) -> DataFrame:
    """Per landing date and failing column: records that cannot be typed.

    ``conformed`` is ``conform_records`` output with ``ingest_date`` kept.
    ``records`` counts the rejected rows, ``messages`` the distinct message
    keys they came in, ``sample_production_id`` the smallest affected id, so a
    producer's faulty batch can be found.
    """
    bad = conformed.where(F.col("bad_column").isNotNull())
    return bad.groupBy("ingest_date", "bad_column").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("message_key").alias("messages"),
        F.min("production_id").alias("sample_production_id"),
    )
