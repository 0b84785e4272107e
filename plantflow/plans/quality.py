"""The quality report: every declared check on the cleaned tables.

Failures only warn. The report has one row per declared check with the
number of failures and ``status`` 'pass' or 'warn'. All checks of a table are
answered from one scan and one shuffle (see ``_table_failures``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.functions.text import full_match

# Accepted factory branches.
ACCEPTED_BRANCHES = ["Plant A", "Plant B", "Plant C"]
# Brazilian tax ID (CPF) shape: ddd.ddd.ddd-dd, digits 0-9 only.
CPF_PATTERN = r"^[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}$"
# E-mail shape.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"


@dataclass(frozen=True)
class Check:
    """One declared check: a table, a column, its kind and its parameters."""

    table: str
    column: str
    kind: str  # unique | not_null | accepted_values | match_regex
    scope: str | None = None  # SQL predicate restricting the checked rows
    values: tuple[str, ...] = ()
    pattern: str | None = None


DECLARED_CHECKS: list[Check] = [
    Check("clean_production", "production_id", "unique"),
    Check("clean_production", "production_id", "not_null"),
    Check("clean_production", "units_produced", "not_null", scope="units_produced > 0"),
    Check("clean_status", "status_id", "unique"),
    Check("clean_status", "status_id", "not_null"),
    Check("clean_status", "status_description", "not_null"),
    Check("clean_machines", "machine_id", "unique"),
    Check("clean_machines", "machine_id", "not_null"),
    Check("clean_machines", "factory_branch", "accepted_values", values=tuple(ACCEPTED_BRANCHES)),
    Check("clean_operators", "operator_id", "unique"),
    Check("clean_operators", "operator_id", "not_null"),
    Check("clean_operators", "operator_cpf", "unique"),
    Check("clean_operators", "operator_cpf", "not_null"),
    Check("clean_operators", "operator_cpf", "match_regex", pattern=CPF_PATTERN),
    Check("clean_operators", "operator_phone", "unique"),
    Check("clean_operators", "operator_phone", "not_null"),
    Check("clean_operators", "operator_email", "unique"),
    Check("clean_operators", "operator_email", "not_null"),
    Check("clean_operators", "operator_email", "match_regex", pattern=EMAIL_PATTERN),
]


def _lane(check: Check) -> tuple[str, str | None]:
    """The values a check reads: its column, restricted to its scope."""
    return (check.column, check.scope)


def _table_failures(table: str, df: DataFrame, checks: list[Check]) -> DataFrame:
    """Failures of all checks on one table, from one scan and one shuffle.

    Each row is exploded into one (lane, value) pair per lane whose scope it
    satisfies, and the pairs are counted per distinct value with map-side
    combining. From those counts: not-null failures are the NULL group's rows,
    unique failures the non-NULL groups with more than one row,
    accepted-values failures the non-NULL groups outside the list, and pattern
    failures the rows of non-NULL groups that do not match (so each distinct
    value is matched once).
    """
    lanes = list(dict.fromkeys(_lane(c) for c in checks))
    entries = []
    for i, (column, scope) in enumerate(lanes):
        entry = F.struct(F.lit(i).alias("lane"), F.col(column).cast("string").alias("v"))
        if scope:
            entry = F.when(F.coalesce(F.expr(scope), F.lit(False)), entry)
        entries.append(entry)
    pairs = df.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull()).select("e.*")
    counted = pairs.groupBy("lane", "v").agg(F.count(F.lit(1)).alias("n"))

    present = F.col("v").isNotNull()
    per_check = []
    for c in checks:
        if c.kind == "not_null":
            failing, measure = ~present, F.col("n")
        elif c.kind == "unique":
            failing, measure = present & (F.col("n") > 1), F.lit(1)
        elif c.kind == "accepted_values":
            failing, measure = present & ~F.col("v").isin(list(c.values)), F.lit(1)
        else:
            failing, measure = present & ~full_match(F.col("v"), c.pattern), F.col("n")
        in_lane = F.col("lane") == lanes.index(_lane(c))
        per_check.append(F.sum(F.when(in_lane & failing, measure)).alias(f"c{len(per_check)}"))
    totals = counted.agg(*per_check)
    named = F.array(
        *[
            F.struct(
                F.lit(c.column).alias("column_name"),
                F.lit(c.kind).alias("check_name"),
                F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("bigint").alias("failures"),
            )
            for i, c in enumerate(checks)
        ]
    )
    return totals.select(F.inline(named)).select(F.lit(table).alias("table_name"), "*")


def quality_report(tables: dict[str, DataFrame], checks: list[Check] = DECLARED_CHECKS) -> DataFrame:
    """One row per declared check: table_name, column_name, check_name, failures, status."""
    found = [
        _table_failures(table, tables[table], [c for c in checks if c.table == table])
        for table in dict.fromkeys(c.table for c in checks)
    ]
    failures = found[0]
    for part in found[1:]:
        failures = failures.unionByName(part)
    return failures.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("warn")))
