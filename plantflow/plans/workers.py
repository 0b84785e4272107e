"""Workers entered more than once under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.operators.components import linked_groups

SHARED = {"same_cpf": "operator_cpf", "same_phone": "operator_phone", "same_email": "operator_email"}


def duplicate_operator_groups(operators: DataFrame) -> DataFrame:
    """Groups of worker ids that share a tax ID, phone or e-mail, directly or through others.

    Takes cleaned workers. Tax IDs are compared by their digits; missing and
    empty values link nobody. All workers with a value are linked to the one
    with the smallest id, so a value shared by very many makes no more links
    than workers.
    """
    digits = F.regexp_replace("operator_cpf", "[^0-9]", "")
    values = operators.withColumn("operator_cpf", digits).select(
        "operator_id", F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), F.col(c).alias("value")) for k, c in SHARED.items()))).alias("v")
    ).select("operator_id", "v.*").where("value != ''")
    shared = values.groupBy("kind", "value").agg(F.min("operator_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = values.join(shared, ["kind", "value"]).select("operator_id", "kind", "first")
    groups = linked_groups(links.select(F.col("operator_id").alias("a"), F.col("first").alias("b")))
    flags = links.groupBy("operator_id").agg(*(F.max(F.col("kind") == k).alias(k) for k in SHARED))
    sizes = groups.groupBy("group").agg(F.count("*").alias("group_size"))
    return flags.join(groups.withColumnRenamed("member", "operator_id"), "operator_id").join(sizes, "group").select(
        "operator_id", F.col("group").alias("group_id"), "group_size", *SHARED
    )
