"""Inputs stored as folders or changed during a session, exported spaces and the model table."""

from pyspark.sql import functions as F

from pulseboard.plans import features, io, streaming
from pulseboard.sources.io import export_csv


def _copy(spark, source: str, target: str, share: int = 1) -> None:
    for name, parts in (("accounts", 1), ("product_events", 3)):
        rows = spark.read.parquet(f"{source}/{name}.parquet").where(F.pmod("user_id", F.lit(share)) == 0)
        rows.repartition(parts).write.mode("overwrite").parquet(f"{target}/{name}.parquet")


def test_stream_reads_a_table_of_many_files(spark, sf001, tmp_path):
    _copy(spark, sf001, str(tmp_path))
    streamed = streaming.event_stream_ingest(spark, str(tmp_path))
    assert streamed.count() == spark.read.parquet(f"{sf001}/product_events.parquet").select("event_id").distinct().count()


def test_master_follows_changed_inputs(spark, sf001, tmp_path):
    _copy(spark, sf001, str(tmp_path))
    before = features.master_table(spark, str(tmp_path)).count()
    _copy(spark, sf001, str(tmp_path), share=2)
    after = features.master_table(spark, str(tmp_path)).count()
    assert 0 < after < before


def test_export_keeps_spaces(spark, tmp_path):
    path = export_csv(spark.createDataFrame([(" login ",)], "event_type string").coalesce(1), str(tmp_path / "out"))
    assert [r.value for r in spark.read.text(path).collect()] == ["Event Type", " login "]


def test_model_table_has_plan_features_and_label(spark, sf001):
    table = io.churn_training_table(spark, sf001)
    assert {"plan_type", "health_score", "engagement_declining", "churned"} <= set(table.columns)
    found = table.agg(F.min("account_age_days"), F.count("*"), F.countDistinct("user_id"), F.collect_set("churned")).first()
    assert found[0] >= 30 and found[1] == found[2] > 0 and set(found[3]) == {0, 1}


def test_files_are_named_as_source_without_a_warehouse(spark, sf001):
    assert {r.source for r in io.warehouse_input_load(spark, sf001).collect()} == {"files"}
