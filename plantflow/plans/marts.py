"""The thirteen reporting marts, built from the cleaned tables.

``p`` is the cleaned fact table and ``pm`` its rows with maintenance true
(false and NULL dropped). Marts that group by a dimension attribute group by
the cleaned *name*, so machines or workers sharing a name are merged, and
facts with a NULL or unknown key form the NULL group. Money is summed exactly
(see ``plantflow.functions.money``) and returned as DOUBLE.

Aggregations by a dimension attribute go through ``rollup_through``: facts
are first combined per key, so the join moves one row per key instead of one
per fact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.functions.money import exact_sum, ratio, rounded, whole
from plantflow.operators.lookup import lookup, rollup_through

TOP_GROUPS = 5

MART_NAMES = [
    "mart_production",
    "mart_produced_by_date",
    "mart_cost_maintenance_by_date",
    "mart_count_status",
    "mart_machine_cost",
    "mart_machine_count",
    "mart_avg_produced_by_day",
    "mart_produced_by_branch",
    "mart_produced_by_operator",
    "mart_production_efficiency",
    "mart_total_maintenance_by_machine",
    "mart_total_value_produced",
    "mart_units_produced_by_machine",
]


def maintenance_rows(p: DataFrame) -> DataFrame:
    """Facts whose maintenance flag is true; false and NULL are dropped."""
    return p.where(F.col("maintenance"))


def _top(df: DataFrame, measure: str, name: str, n: int = TOP_GROUPS) -> DataFrame:
    """Any ``n`` groups are valid; take the largest measures, ties by name."""
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(name).asc_nulls_last()).limit(n)


def mart_production(p: DataFrame, machines: DataFrame, operators: DataFrame, statuses: DataFrame) -> DataFrame:
    """One row per cleaned fact with worker name, machine name and status looked up."""
    enriched = lookup(p, "operator_id", operators, "operator_id", ["operator_name"])
    enriched = lookup(enriched, "machine_id", machines, "machine_id", ["machine_name"])
    enriched = lookup(enriched, "production_status", statuses, "status_id", ["status_description"])
    return enriched.select(
        "production_date",
        "production_value",
        "units_produced",
        "maintenance",
        "maintenance_time",
        "maintenance_cost",
        "operator_id",
        "operator_name",
        "machine_name",
        "status_description",
    )


def mart_produced_by_date(p: DataFrame) -> DataFrame:
    """Units per fact with its date; one row per fact, not aggregated."""
    return p.select("production_date", F.col("units_produced").alias("total_units_produced"))


def mart_cost_maintenance_by_date(p: DataFrame) -> DataFrame:
    """Maintenance cost per calendar month (year, month)."""
    return (
        maintenance_rows(p)
        .groupBy("year", "month")
        .agg(exact_sum(F.col("maintenance_cost")).cast("double").alias("total_maintenance_cost"))
    )


def mart_count_status(p: DataFrame, statuses: DataFrame) -> DataFrame:
    """Facts per status description; unknown and NULL statuses form the NULL group."""
    return rollup_through(
        p,
        "production_status",
        statuses,
        "status_id",
        ["status_description"],
        {"n": F.count(F.lit(1))},
        {"count": F.sum("n")},
    )


def mart_machine_cost(p: DataFrame, machines: DataFrame) -> DataFrame:
    """Maintenance cost per machine name."""
    return rollup_through(
        maintenance_rows(p),
        "machine_id",
        machines,
        "machine_id",
        ["machine_name"],
        {"cost": exact_sum(F.col("maintenance_cost"))},
        {"total_maintenance_cost": F.sum("cost").cast("double")},
    )


def _maintenance_events_by_machine_name(p: DataFrame, machines: DataFrame, column: str) -> DataFrame:
    return rollup_through(
        maintenance_rows(p),
        "machine_id",
        machines,
        "machine_id",
        ["machine_name"],
        {"n": F.count(F.lit(1))},
        {column: F.sum("n")},
    )


def mart_machine_count(p: DataFrame, machines: DataFrame) -> DataFrame:
    """Maintenance events (not machines) per machine name."""
    return _maintenance_events_by_machine_name(p, machines, "total_machines")


def mart_avg_produced_by_day(p: DataFrame) -> DataFrame:
    """Exact mean production value per date, rounded to 2 decimals."""
    return p.groupBy("production_date").agg(
        ratio(exact_sum(F.col("production_value")), whole(F.count("production_value")), 2).alias("avg_production")
    )


def mart_produced_by_branch(p: DataFrame, machines: DataFrame) -> DataFrame:
    """Production value per cleaned factory branch, rounded to 2 decimals."""
    return rollup_through(
        p,
        "machine_id",
        machines,
        "machine_id",
        ["factory_branch"],
        {"v": exact_sum(F.col("production_value"))},
        {"produced_by_branch": rounded(F.sum("v"), 2)},
    )


def mart_produced_by_operator(p: DataFrame, operators: DataFrame) -> DataFrame:
    """Production value per worker name, rounded to 2 decimals; five groups."""
    full = rollup_through(
        p,
        "operator_id",
        operators,
        "operator_id",
        ["operator_name"],
        {"v": exact_sum(F.col("production_value"))},
        {"produced_by_operator": rounded(F.sum("v"), 2)},
    )
    return _top(full, "produced_by_operator", "operator_name")


def mart_production_efficiency(p: DataFrame) -> DataFrame:
    """Total units over total value, rounded to 3 decimals; always one row."""
    return p.agg(
        ratio(whole(F.sum("units_produced")), exact_sum(F.col("production_value")), 3).alias("production_efficiency")
    )


def mart_total_maintenance_by_machine(p: DataFrame, machines: DataFrame) -> DataFrame:
    """Maintenance events per machine name; five groups."""
    full = _maintenance_events_by_machine_name(p, machines, "amount_maintenance")
    return _top(full, "amount_maintenance", "machine_name")


def mart_total_value_produced(p: DataFrame) -> DataFrame:
    """Production value per date, rounded to 2 decimals."""
    return p.groupBy("production_date").agg(
        rounded(exact_sum(F.col("production_value")), 2).alias("total_value_produced")
    )


def mart_units_produced_by_machine(p: DataFrame, machines: DataFrame) -> DataFrame:
    """Units per machine name, counting only facts that had maintenance."""
    return rollup_through(
        maintenance_rows(p),
        "machine_id",
        machines,
        "machine_id",
        ["machine_name"],
        {"u": F.sum("units_produced")},
        {"units_produced_by_machine": F.sum("u")},
    )


def build_marts(p: DataFrame, machines: DataFrame, operators: DataFrame, statuses: DataFrame) -> dict[str, DataFrame]:
    """All thirteen marts by table name, in build order."""
    return {
        "mart_production": mart_production(p, machines, operators, statuses),
        "mart_produced_by_date": mart_produced_by_date(p),
        "mart_cost_maintenance_by_date": mart_cost_maintenance_by_date(p),
        "mart_count_status": mart_count_status(p, statuses),
        "mart_machine_cost": mart_machine_cost(p, machines),
        "mart_machine_count": mart_machine_count(p, machines),
        "mart_avg_produced_by_day": mart_avg_produced_by_day(p),
        "mart_produced_by_branch": mart_produced_by_branch(p, machines),
        "mart_produced_by_operator": mart_produced_by_operator(p, operators),
        "mart_production_efficiency": mart_production_efficiency(p),
        "mart_total_maintenance_by_machine": mart_total_maintenance_by_machine(p, machines),
        "mart_total_value_produced": mart_total_value_produced(p),
        "mart_units_produced_by_machine": mart_units_produced_by_machine(p, machines),
    }
