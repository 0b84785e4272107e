"""The maintenance classifier learns a real signal (held-out accuracy)."""

from datetime import date, timedelta

from pyspark.sql import types as T

from plantflow import schemas
from plantflow.plans import risk


def test_model_separates_a_learnable_label(spark):
    # Made-up runs: maintenance happens exactly on heavy runs (many units).
    rows = [
        (f"p{i}", f"m{i % 4}", "o1", date(2025, 1, 1) + timedelta(days=i % 300), 100.0 + i % 50, 1 + i % 3,
         (i * 37) % 1000, (i * 37) % 1000 > 500, None, None, 1 + (i % 300) // 31, 2025)
        for i in range(3000)
    ]
    schema = T.StructType(
        schemas.PRODUCTION_LIST.fields + [T.StructField("month", T.IntegerType()), T.StructField("year", T.IntegerType())]
    )
    p = spark.createDataFrame(rows, schema)
    model, auc = risk.fit_risk_model(risk.run_features(p))
    assert auc > 0.95
    machines = spark.createDataFrame([(f"m{i}", f"M{i}", "Plant A") for i in range(4)], schemas.MACHINE_LIST)
    scores = risk.maintenance_risk_scores(p, machines).collect()
    assert len(scores) == 4
    assert all(0 <= r["risk_score"] <= 1 for r in scores)
    assert abs(sum(r["risk_score"] * r["runs"] for r in scores) / 3000 - 0.5) < 0.1
