"""Maintenance risk: learn which runs need maintenance, then score machines.

A logistic regression (Spark MLlib, trained with distributed tree
aggregation) predicts a run's maintenance flag from what is known about the
run: production value, units, status and season. Runs with a NULL flag are
scored but not used for training. The model is fitted on a deterministic
80% of runs (by a hash of the production id) and its area under the ROC
curve is measured on the other 20%; every run is then scored, and each
machine's risk is the mean predicted probability over its runs.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.operators.lookup import lookup

HOLDOUT_BUCKETS = 5  # one bucket in five is held out for evaluation
FEATURES = [
    "value",
    "units",
    "status_running",
    "status_stopped",
    "status_maintenance",
    "status_other",
    "month_sin",
    "month_cos",
    "weekday_sin",
    "weekday_cos",
]


def run_features(p: DataFrame) -> DataFrame:
    """Numeric features per cleaned run, with the label and a held-out flag."""
    status = F.col("production_status")
    month = F.coalesce(F.col("month"), F.lit(1)).cast("double")
    weekday = F.coalesce(F.dayofweek("production_date"), F.lit(1)).cast("double")
    return p.select(
        "machine_id",
        F.col("maintenance").cast("double").alias("label"),
        F.coalesce(F.nanvl(F.col("production_value"), F.lit(0.0)), F.lit(0.0)).alias("value"),
        F.coalesce(F.col("units_produced"), F.lit(0)).cast("double").alias("units"),
        F.coalesce(status == 1, F.lit(False)).cast("double").alias("status_running"),
        F.coalesce(status == 2, F.lit(False)).cast("double").alias("status_stopped"),
        F.coalesce(status == 3, F.lit(False)).cast("double").alias("status_maintenance"),
        F.coalesce(~status.isin(1, 2, 3), F.lit(True)).cast("double").alias("status_other"),
        F.sin(month * (2 * math.pi / 12)).alias("month_sin"),
        F.cos(month * (2 * math.pi / 12)).alias("month_cos"),
        F.sin(weekday * (2 * math.pi / 7)).alias("weekday_sin"),
        F.cos(weekday * (2 * math.pi / 7)).alias("weekday_cos"),
        (F.pmod(F.xxhash64(F.coalesce(F.col("production_id"), F.lit(""))), F.lit(HOLDOUT_BUCKETS)) == 0).alias("held_out"),
    )


def fit_risk_model(features: DataFrame, max_iter: int = 50):
    """Fit the pipeline on labelled, not held-out runs; return (model, held-out AUC)."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.01),
        ]
    )
    labelled = features.where(F.col("label").isNotNull())
    model = pipeline.fit(labelled.where(~F.col("held_out")))
    held = model.transform(labelled.where(F.col("held_out")))
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(held)
    return model, auc


def maintenance_risk_scores(p: DataFrame, machines: DataFrame) -> DataFrame:
    """Per machine id: runs, observed maintenance rate, mean predicted risk.

    Also returns the model's held-out AUC on every row, so readers can judge
    how much the scores mean.
    """
    features = run_features(p)
    model, auc = fit_risk_model(features)
    scored = model.transform(features).select(
        "machine_id", "label", vector_to_array(F.col("probability"))[1].alias("p")
    )
    per_machine = scored.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("label").alias("labelled_runs"),
        F.avg("label").alias("observed_rate"),
        F.avg("p").alias("risk_score"),
    )
    out = lookup(per_machine, "machine_id", machines, "machine_id", ["machine_name", "factory_branch"])
    return out.select(
        "machine_id",
        "machine_name",
        "factory_branch",
        "runs",
        "labelled_runs",
        F.round("observed_rate", 4).alias("observed_rate"),
        F.round("risk_score", 4).alias("risk_score"),
        F.lit(round(float(auc), 4)).alias("model_auc"),
    )
