"""Cleaned layer: one row per key, normalised text, zeroed stray measures.

Every raw table may repeat keys, with identical or conflicting rows. Each
cleaner keeps, per key (NULL being one key), the first row in a fixed order
of the remaining raw columns, ascending with NULLs last, so the survivor does
not depend on file order or partitioning. Deduplication comes before any
filter of a downstream model.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.functions.text import clean_email, clean_title, digits_only
from plantflow.operators.dedup import first_per_key

FACT_TIEBREAK = [
    "machine_id",
    "operator_id",
    "production_date",
    "production_value",
    "production_status",
    "units_produced",
    "maintenance",
    "maintenance_time",
    "maintenance_cost",
]

CLEAN_PRODUCTION_COLUMNS = ["production_id"] + FACT_TIEBREAK + ["month", "year"]


def clean_production(production_list: DataFrame) -> DataFrame:
    """One row per production_id; time and cost are 0 when maintenance is false.

    A NULL maintenance flag keeps the measures as they are. ``month`` and
    ``year`` come from production_date.
    """
    kept = first_per_key(production_list, "production_id", FACT_TIEBREAK)
    no_maintenance = F.col("maintenance") == F.lit(False)
    return kept.select(
        "production_id",
        "machine_id",
        "operator_id",
        "production_date",
        "production_value",
        "production_status",
        "units_produced",
        "maintenance",
        F.when(no_maintenance, F.lit(0)).otherwise(F.col("maintenance_time")).alias("maintenance_time"),
        F.when(no_maintenance, F.lit(0.0)).otherwise(F.col("maintenance_cost")).alias("maintenance_cost"),
        F.month("production_date").alias("month"),
        F.year("production_date").alias("year"),
    )


def clean_machines(machine_list: DataFrame) -> DataFrame:
    """One row per machine_id with name and branch stripped and title-cased."""
    kept = first_per_key(machine_list, "machine_id", ["machine_name", "factory_branch"], "row_num")
    return kept.select(
        "machine_id",
        "row_num",
        clean_title(F.col("machine_name")).alias("machine_name"),
        clean_title(F.col("factory_branch")).alias("factory_branch"),
    )


def clean_operators(operator_list: DataFrame) -> DataFrame:
    """One row per non-NULL operator_id (a factory worker).

    The name is stripped and title-cased, the phone keeps only its digits, the
    email is stripped and lower-cased, and the tax ID (CPF) is untouched.
    """
    kept = first_per_key(
        operator_list.where(F.col("operator_id").isNotNull()),
        "operator_id",
        ["operator_name", "operator_cpf", "operator_phone", "operator_email"],
        "row_num",
    )
    return kept.select(
        "operator_id",
        "row_num",
        clean_title(F.col("operator_name")).alias("operator_name"),
        "operator_cpf",
        digits_only(F.col("operator_phone")).alias("operator_phone"),
        clean_email(F.col("operator_email")).alias("operator_email"),
    )


def clean_status(status_table: DataFrame) -> DataFrame:
    """One row per status_id with the description stripped and title-cased."""
    kept = first_per_key(status_table, "status_id", ["status_description"], "row_num")
    return kept.select(
        "status_id",
        "row_num",
        clean_title(F.col("status_description")).alias("status_description"),
    )

