"""How forests are fitted, and what their probabilities mean."""

from __future__ import annotations

from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from pulseboard.operators.ml import churn_chance, classification_report, forecast_pipeline, forest_pipeline


def test_forests_go_on_from_the_nodes_of_the_last_pass(spark):
    for pipeline in (forest_pipeline(["a"]), forecast_pipeline(["a"])):
        assert pipeline.getStages()[-1].getCacheNodeIds()


def test_a_model_that_saw_no_churn_gives_no_chance_of_it(spark):
    rows = spark.createDataFrame([(Vectors.dense([1.0]),), (Vectors.dense([0.25, 0.75]),)], ["probability"])
    assert [r[0] for r in rows.select(churn_chance()).collect()] == [0.0, 0.75]


def test_quality_figures_apply_the_model_to_each_account_once(spark):
    applied = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def chance(user_id):
        applied.add(1)
        return user_id / 10

    accounts = spark.range(10).withColumn("label", (F.col("id") >= 4).cast("int"))
    report = classification_report(accounts.select("label", chance("id").alias("churn_probability"))).collect()
    found = {r["metric"]: r["value"] for r in report if r["class_label"] == "all"}
    assert found == {"tn": 4.0, "fp": 0.0, "fn": 1.0, "tp": 5.0, "accuracy": 0.9, "roc_auc": 1.0}
    assert applied.value == 10
