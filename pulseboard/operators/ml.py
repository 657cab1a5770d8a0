"""Churn models with Spark ML: features, stratified split, forest and logistic regression,
held-out evaluation, ROC curve and feature importance.

Label: churned = 1 when ``is_active`` is 0 (nulls are 0 in the master table).
The model learns the current status from current features and is evaluated on
held-out accounts only; it is a classifier of present churn, not a forecast.

Everything runs as distributed jobs: the split ranks accounts inside small hash
buckets, the ROC curve accumulates counts inside probability buckets, and only
bounded tables (bucket counts, the plan list, feature importances) ever reach
the Spark driver.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.operators.churn import MODEL_TIERS, risk_tier

# The 27 numeric features, in model order.
NUMERIC_FEATURES = (
    "account_age_days",
    "portfolio_size",
    "annual_revenue",
    "success_manager_assigned",
    "nps_score",
    "support_tickets_last_90d",
    "active_days_30d",
    "active_days_60d",
    "active_days_90d",
    "events_30d",
    "events_60d",
    "total_events",
    "days_since_last_activity",
    "logins_30d",
    "avg_session_30d",
    "property_added_count",
    "tenant_added_count",
    "lease_signed_count",
    "rent_payment_received_count",
    "report_generated_count",
    "unique_features",
    "trainings_attended",
    "usage_score",
    "business_value_score",
    "sentiment_score",
    "engagement_score",
    "health_score",
)

# The 18 numeric features of the compact feature set.
COMPACT_FEATURES = (
    "account_age_days",
    "portfolio_size",
    "annual_revenue",
    "success_manager_assigned",
    "active_days_30d",
    "active_days_60d",
    "logins_30d",
    "avg_session_30d",
    "total_events",
    "events_30d",
    "days_since_last_activity",
    "property_added_count",
    "tenant_added_count",
    "unique_features",
    "trainings_attended",
    "nps_score",
    "support_tickets_last_90d",
    "health_score",
)

SPLIT_BUCKETS = 1024
ROC_BUCKETS = 4096


def plan_values(m: DataFrame, most: int = 1_000) -> list[str]:
    """Distinct non-null plan values in ascending order.  Each becomes a model feature, so over ``most`` are an error."""
    plans = m.where(F.col("plan_type").isNotNull()).select("plan_type").distinct().orderBy("plan_type").limit(most + 1)
    found = [r[0] for r in plans.collect()]
    if len(found) > most:
        raise ValueError(f"plan_type has over {most} distinct values; clean it before fitting a model")
    return found


def feature_names(plans: list[str], feature_set: str = "full") -> list[str]:
    numerics = NUMERIC_FEATURES if feature_set == "full" else COMPACT_FEATURES
    return list(numerics) + [f"plan_{p}" for p in plans] + ["engagement_declining"]


def feature_columns(n: int) -> list[str]:
    """Column names of the assembled features; plan values may differ only in case,
    so feature columns are positional and :func:`feature_names` gives their names."""
    return [f"f{i}" for i in range(n)]


def churn_features(m: DataFrame, plans: list[str], feature_set: str = "full") -> DataFrame:
    """``user_id``, ``label`` and one double column ``f<i>`` per model feature (nulls as 0)."""
    numerics = NUMERIC_FEATURES if feature_set == "full" else COMPACT_FEATURES
    cols = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numerics}
    for p in plans:
        cols[f"plan_{p}"] = F.when(F.col("plan_type") == F.lit(p), F.lit(1.0)).otherwise(F.lit(0.0))
    cols["engagement_declining"] = F.coalesce(F.col("engagement_declining").cast("double"), F.lit(0.0))
    label = F.when(F.coalesce(F.col("is_active"), F.lit(0)) == 0, F.lit(1)).otherwise(F.lit(0))
    return m.select("user_id", label.alias("label"), *[v.alias(f"f{i}") for i, v in enumerate(cols.values())])


def model_table(master: DataFrame, labels: DataFrame, min_age_days: int = 30) -> DataFrame:
    """What a churn model outside this library trains on: plan, all numeric features, decline and label.

    ``labels`` (user_id, churned) may lack accounts, which then count as staying.  Accounts younger than
    ``min_age_days`` have too little history and are left out.
    """
    fewer = (F.col("events_30d") < F.col("events_60d")).cast("int")
    known = master.where(F.col("account_age_days") >= min_age_days)
    features = known.select("user_id", "plan_type", *NUMERIC_FEATURES, F.coalesce(fewer, F.lit(0)).alias("engagement_declining"))
    return features.join(labels.select("user_id", "churned"), "user_id", "left").fillna(0, ["churned"])


def stratified_split(df: DataFrame, label: str = "label", test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Add ``split`` (train/test) so each label's test side holds round(fraction * n) rows.

    Each row gets a seeded hash position in [0, 1).  Rows are counted per
    (label, hash bucket) -- a table of at most 2 x 1024 rows -- whose running
    totals give each bucket's offset; inside a bucket rows are ranked by hash.
    A row goes to test when offset + rank <= round(fraction * n).  Every
    window is over one bucket or the bounded count table, never over all rows.
    """
    h = F.xxhash64(F.col("user_id"), F.lit(seed))
    u = (F.abs(h.cast("double")) / F.lit(9.223372036854775807e18)).alias("_u")
    keyed = df.withColumn("_u", u).withColumn("_b", F.least(F.floor(F.col("_u") * SPLIT_BUCKETS), F.lit(SPLIT_BUCKETS - 1)))
    counts = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        label,
        "_b",
        F.coalesce(F.sum("_c").over(w), F.lit(0)).alias("_off"),
        F.floor(F.sum("_c").over(Window.partitionBy(label)) * F.lit(test_fraction) + F.lit(0.5)).alias("_k"),
    )
    ranked = keyed.withColumn("_rn", F.row_number().over(Window.partitionBy(label, "_b").orderBy("_u", "user_id")))
    # offsets has at most 2 x SPLIT_BUCKETS rows, so broadcasting it is bounded
    joined = ranked.join(F.broadcast(offsets), [label, "_b"])
    split = F.when(F.col("_off") + F.col("_rn") <= F.col("_k"), F.lit("test")).otherwise(F.lit("train"))
    return joined.withColumn("split", split).drop("_u", "_b", "_rn", "_off", "_k")


def class_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Balanced weights n / (2 n_class) as a bounded two-row table."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    total = train.agg(F.count(F.lit(1))).scalar()
    n_classes = counts.agg(F.count(F.lit(1))).scalar()
    return counts.select(label, (total / (n_classes * F.col("_nc"))).cast("double").alias("weight"))


def with_weights(train: DataFrame, label: str = "label") -> DataFrame:
    return train.join(F.broadcast(class_weights(train, label)), label)


def forest_pipeline(features: list[str], seed: int = 42) -> Pipeline:
    """100 trees, depth 10, at least 20 rows to split (10 per child), balanced weights."""
    assembler = VectorAssembler(inputCols=feature_columns(len(features)), outputCol="features")
    forest = RandomForestClassifier(
        labelCol="label",
        featuresCol="features",
        weightCol="weight",
        numTrees=100,
        maxDepth=10,
        minInstancesPerNode=10,
        featureSubsetStrategy="sqrt",
        impurity="gini",
        cacheNodeIds=True,  # each pass goes on from the rows' last nodes, not from the roots; the trees are the same
        seed=seed,
    )
    return Pipeline(stages=[assembler, forest])


def logistic_pipeline(features: list[str], n_train_weight: float) -> Pipeline:
    """Standardize on training rows, then L2 logistic regression with C = 1.

    With balanced weights the weighted loss sums to the number of training
    rows, so C = 1 corresponds to ``regParam = 1 / n_train``.
    """
    assembler = VectorAssembler(inputCols=feature_columns(len(features)), outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(
        labelCol="label",
        featuresCol="features",
        weightCol="weight",
        regParam=1.0 / max(n_train_weight, 1.0),
        elasticNetParam=0.0,
        maxIter=1000,
        standardization=False,
    )
    return Pipeline(stages=[assembler, scaler, lr])


def fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    data = with_weights(train).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(data)
    finally:
        data.unpersist()


def churn_chance() -> F.Column:
    """The probability of class 1; 0 from a model that saw no churned account, which knows class 0 only."""
    return F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))


def score(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """``user_id``, ``label``, ``split``, class-1 probability, tier and ``in_test``."""
    out = model.transform(labelled)
    p = churn_chance()
    return out.select(
        "user_id",
        "label",
        "split",
        p.alias("churn_probability"),
        risk_tier(p, MODEL_TIERS, "left").alias("churn_risk_tier"),
        F.when(F.col("split") == "test", F.lit(1)).otherwise(F.lit(0)).alias("in_test"),
    )


def save_model(model: PipelineModel, path: str, features: list[str], model_type: str, inputs: str) -> None:
    """Persist the fitted pipeline plus a one-line descriptor with its features and the version of its ``inputs``."""
    from pyspark.sql import SparkSession

    model.write().overwrite().save(f"{path}/model")
    meta = {
        "model_type": model_type,
        "features": features,
        "inputs": inputs,
        "trained_at": dt.datetime.now(dt.timezone.utc).isoformat(),
    }
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(meta),)], "descriptor string").coalesce(1).write.mode("overwrite").text(
        f"{path}/descriptor"
    )


def _quarter(day: dt.datetime) -> tuple[int, int]:
    return day.year, (day.month - 1) // 3


def load_model(path: str, max_age_hours: float = 24.0, same_quarter: bool = False) -> tuple[PipelineModel, dict] | None:
    """The model stored at ``path`` if it exists and is younger than ``max_age_hours``.

    With ``same_quarter`` it must instead come from the present calendar quarter (UTC).
    """
    from pyspark.errors import AnalysisException
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    try:
        rows = spark.read.text(f"{path}/descriptor").collect()
    except AnalysisException:
        return None
    if not rows:
        return None
    meta = json.loads(rows[0][0])
    trained = dt.datetime.fromisoformat(meta["trained_at"])
    now = dt.datetime.now(dt.timezone.utc)
    if _quarter(trained) != _quarter(now) if same_quarter else now - trained > dt.timedelta(hours=max_age_hours):
        return None
    return PipelineModel.load(f"{path}/model"), meta


# --- evaluation ---------------------------------------------------------------------


def outcomes_by_probability(scored: DataFrame) -> DataFrame:
    """Churned (``_pos``) and other accounts (``_neg``) at each distinct probability ``threshold``.

    All quality figures start from these counts, so Spark applies the model to each account only once for them.
    """
    return scored.groupBy(F.col("churn_probability").alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("_pos"), F.count_if(F.col("label") != 1).alias("_neg")
    )


def confusion_counts(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    pred = F.col("threshold") >= threshold

    def total(count: str, where: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(where, F.col(count))), F.lit(0))

    return outcomes_by_probability(scored).agg(
        total("_neg", ~pred).alias("tn"),
        total("_neg", pred).alias("fp"),
        total("_pos", ~pred).alias("fn"),
        total("_pos", pred).alias("tp"),
    )


def roc_curve(scored: DataFrame) -> DataFrame:
    """False- and true-positive rates at each distinct probability, plus (inf, 0, 0).

    Counts per distinct probability are accumulated in descending order inside
    fixed probability buckets; bucket totals (at most 4096 rows) give each
    bucket's offset.
    """
    per_p = outcomes_by_probability(scored).withColumn("_b", F.least(F.floor(F.col("threshold") * ROC_BUCKETS), F.lit(ROC_BUCKETS - 1)))
    buckets = per_p.groupBy("_b").agg(F.sum("_pos").alias("_bp"), F.sum("_neg").alias("_bn"))
    above = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(
        "_b",
        F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_on"),
    )
    totals = buckets.agg(F.struct(F.sum("_bp").alias("p"), F.sum("_bn").alias("n"))).scalar()
    inside = Window.partitionBy("_b").orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = per_p.withColumns({"_cp": F.sum("_pos").over(inside), "_cn": F.sum("_neg").over(inside)})
    # offsets has at most ROC_BUCKETS rows
    cum = cum.join(F.broadcast(offsets), "_b")
    tp = F.col("_op") + F.col("_cp")
    fp = F.col("_on") + F.col("_cn")
    rates = cum.select(
        F.col("threshold").cast("double").alias("threshold"),
        F.coalesce(F.try_divide(fp.cast("double"), totals["n"]), F.lit(0.0)).alias("fpr"),
        F.coalesce(F.try_divide(tp.cast("double"), totals["p"]), F.lit(0.0)).alias("tpr"),
        F.coalesce(F.try_divide((fp - F.col("_neg")).cast("double"), totals["n"]), F.lit(0.0)).alias("_fpr_prev"),
        F.coalesce(F.try_divide((tp - F.col("_pos")).cast("double"), totals["p"]), F.lit(0.0)).alias("_tpr_prev"),
    )
    return rates


def roc_points(rates: DataFrame) -> DataFrame:
    start = rates.sparkSession.createDataFrame([(float("inf"), 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return start.unionByName(rates.select("threshold", "fpr", "tpr")).orderBy(F.col("threshold").desc())


def roc_auc(rates: DataFrame) -> F.Column:
    """Trapezoid area under the ROC points, as a scalar column."""
    area = (F.col("fpr") - F.col("_fpr_prev")) * (F.col("tpr") + F.col("_tpr_prev")) / F.lit(2.0)
    return rates.agg(F.coalesce(F.sum(area), F.lit(0.0))).scalar()


def classification_report(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Rows (metric, class_label, value): confusion cells, per-class and averaged
    precision/recall/F1/support, accuracy and ROC AUC.  Zero denominators give 0."""
    c = confusion_counts(scored, threshold)
    auc = roc_auc(roc_curve(scored))
    tn, fp, fn, tp = (F.col(x).cast("double") for x in ("tn", "fp", "fn", "tp"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a, b), F.lit(0.0))

    def f1(p, r):
        return ratio(F.lit(2.0) * p * r, p + r)

    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    f1_1, f1_0 = f1(p1, r1), f1(p0, r0)
    rows = [
        ("tn", "all", tn),
        ("fp", "all", fp),
        ("fn", "all", fn),
        ("tp", "all", tp),
        ("precision", "0", p0),
        ("recall", "0", r0),
        ("f1", "0", f1_0),
        ("support", "0", s0),
        ("precision", "1", p1),
        ("recall", "1", r1),
        ("f1", "1", f1_1),
        ("support", "1", s1),
        ("precision", "macro avg", (p0 + p1) / 2),
        ("recall", "macro avg", (r0 + r1) / 2),
        ("f1", "macro avg", (f1_0 + f1_1) / 2),
        ("support", "macro avg", n),
        ("precision", "weighted avg", ratio(p0 * s0 + p1 * s1, n)),
        ("recall", "weighted avg", ratio(r0 * s0 + r1 * s1, n)),
        ("f1", "weighted avg", ratio(f1_0 * s0 + f1_1 * s1, n)),
        ("support", "weighted avg", n),
        ("accuracy", "all", ratio(tp + tn, n)),
        ("roc_auc", "all", auc),
    ]
    structs = [
        F.struct(F.lit(m).alias("metric"), F.lit(k).alias("class_label"), v.cast("double").alias("value")) for m, k, v in rows
    ]
    return c.select(F.inline(F.array(*structs)))


def model_quality(report: DataFrame) -> DataFrame:
    """Accuracy, the scores of class 1 and ROC AUC of a :func:`classification_report` as one row."""

    def value(metric: str, label: str) -> F.Column:
        return F.max(F.when((F.col("metric") == metric) & (F.col("class_label") == label), F.col("value"))).alias(metric)

    return report.agg(value("accuracy", "all"), *[value(m, "1") for m in ("precision", "recall", "f1")], value("roc_auc", "all"))


def forecast_pipeline(features: Sequence[str], seed: int = 42) -> Pipeline:
    """A forest whose probabilities keep the share of churn in its rows: classes are not weighted."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=100, maxDepth=6, minInstancesPerNode=20, cacheNodeIds=True, seed=seed
    )
    return Pipeline(stages=[assembler, forest])


def forecast_training_rows(table: DataFrame, day: dt.date, horizon: int = 90) -> DataFrame:
    """The rows of a churn forecast table whose outcome was known on ``day``."""
    return table.where(F.date_add("cutoff_date", horizon) <= F.lit(day)).withColumn("label", F.col(f"churned_{horizon}d"))


def forecast_rows(model: PipelineModel, table: DataFrame, day: dt.date, known_until: dt.date, horizon: int = 90) -> DataFrame:
    """The chance of each account of ``table`` to churn within ``horizon`` days from ``day``, and what happened.

    What happened is null while the log, which ends before ``known_until``, does not cover those days.
    """
    outcome = f"churned_{horizon}d"
    over = day + dt.timedelta(days=horizon) <= known_until
    scored = model.transform(table.where(F.col("cutoff_date") == F.lit(day)))
    return scored.select(
        F.col("cutoff_date").alias("forecast_date"),
        "user_id",
        churn_chance().alias("churn_probability"),
        (F.col(outcome) if over else F.lit(None)).cast("int").alias(outcome),
    )


def feature_importance(model: PipelineModel, features: list[str], n: int = 15) -> DataFrame:
    """Top ``n`` features by impurity importance (forest) or |coefficient| (logistic)."""
    last = model.stages[-1]
    if hasattr(last, "featureImportances"):
        values = last.featureImportances.toArray().tolist()
    else:
        values = [abs(v) for v in last.coefficients.toArray().tolist()]
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    table = spark.createDataFrame(list(zip(features, [float(v) for v in values])), "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    top = table.orderBy(F.col("importance").desc(), F.col("feature").asc()).limit(n)
    # the window ranks at most n rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")


def model_summary(model_type: str, features: list[str], trained: bool = True) -> DataFrame:
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(
        [(model_type, len(features), features, trained)],
        "model_type string, feature_count int, feature_names array<string>, is_trained boolean",
    )
