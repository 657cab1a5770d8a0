"""Distributed exact percentiles equal Spark's exact percentile."""

import random

import pytest
from pyspark.sql import functions as F

from pulseboard.functions import quantiles as Q


def _spark_percentiles(df, col, ps):
    row = df.agg(F.percentile(F.col(col).cast("double"), F.array(*[F.lit(p / 100) for p in ps]))).first()[0]
    return dict(zip(ps, row))


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_percentile_with_duplicates_and_skew(spark, seed):
    rng = random.Random(seed)
    # made-up values: a third are the same value, the rest spread over six orders of magnitude
    values = [0.0] * 700 + [rng.lognormvariate(8, 3) for _ in range(1400)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "x double")
    ps = [0, 10, 25, 33, 50, 75, 90, 100]
    got = Q.exact_percentiles_global(df, "x", ps)
    want = _spark_percentiles(df, "x", ps)
    for p in ps:
        assert got[p] == pytest.approx(want[p], rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("ranges", [1, 2, 40])
def test_order_statistics_do_not_depend_on_the_number_of_ranges(spark, ranges):
    df = spark.createDataFrame([(float(i * i),) for i in range(500)], "x double")
    stats = Q.exact_order_statistics(df, "x", [0, 17, 250, 499, 500], ranges=ranges)
    assert stats == {0: 0.0, 17: 289.0, 250: 62500.0, 499: 249001.0}


def test_empty_and_single(spark):
    empty = spark.createDataFrame([], "x double")
    assert Q.exact_percentiles_global(empty, "x", [50]) == {50: None}
    one = spark.createDataFrame([(3.5,)], "x double")
    assert Q.exact_median(one, "x") == 3.5


def test_metric_percentiles_match_percentile(spark, sf001):
    from pulseboard.plans import profiling
    from pulseboard.plans.tables import Tables

    m = Tables(spark, sf001).master
    got = {(r.metric, r.percentile): r.value for r in profiling.metric_percentiles(spark, sf001).collect()}
    arr = _spark_percentiles(m, "annual_revenue", [25, 50, 75, 90])
    health = _spark_percentiles(m, "health_score", [25, 50, 75])
    for p, v in arr.items():
        assert got[("annual_revenue", p)] == pytest.approx(v)
    for p, v in health.items():
        assert got[("health_score", p)] == pytest.approx(v)


def test_approx_daily_active_accounts_within_stated_error(spark, sf001):
    from pulseboard.plans import journeys
    from pulseboard.sources.inputs import read_table

    approx = journeys.approx_daily_active_accounts(spark, sf001)
    events = read_table(spark, sf001, "product_events")
    exact = events.groupBy(F.to_date("event_ts").alias("event_date")).agg(F.countDistinct("user_id").alias("exact"))
    for r in approx.join(exact, "event_date").collect():
        err = abs(r.active_accounts - r.exact)
        assert err <= 0.05 * r.exact or (r.exact < 20 and err <= 1)


def test_group_percentiles_match_percentile(spark):
    rng = random.Random(7)
    # made-up groups: one group holds most rows and many repeated values
    rows = [("a", float(rng.randint(0, 5))) for _ in range(1500)] + [("b", rng.random()) for _ in range(200)] + [(None, 1.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {(r.g, r.percentile): r.value for r in Q.exact_group_percentiles(df, "x", ["g"], [25, 50, 90]).collect()}
    want = df.where(F.col("x").isNotNull()).groupBy("g").agg(F.percentile("x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.9))).alias("q")).collect()
    for r in want:
        for p, v in zip((25.0, 50.0, 90.0), r.q):
            assert got[(r.g, p)] == pytest.approx(v, rel=1e-12, abs=1e-12)


def test_group_percentiles_over_few_and_many_ranges(spark):
    rng = random.Random(11)
    # made-up groups: one holds most rows, one has a single value, one has nulls only
    rows = [("big", rng.lognormvariate(5, 2)) for _ in range(3000)] + [("one", 4.0), ("none", None)]
    rows += [("big", 0.0)] * 500
    df = spark.createDataFrame(rows, "g string, x double")
    ps = [0, 25, 50, 75, 100]
    for ranges in (1, 30):
        got = {(r.g, r.percentile): r.value for r in Q.exact_group_percentiles(df, "x", ["g"], ps, ranges=ranges).collect()}
        want = df.where(F.col("x").isNotNull()).groupBy("g").agg(F.percentile("x", F.array(*[F.lit(p / 100) for p in ps])).alias("q")).collect()
        assert {g for g, _ in got} == {"big", "one"}
        for r in want:
            for p, v in zip(ps, r.q):
                assert got[(r.g, float(p))] == pytest.approx(v, rel=1e-12, abs=1e-12)


def test_percentiles_of_twenty_thousand_groups(spark):
    df = spark.range(60_000).select((F.col("id") % 20_000).alias("g"), F.col("id").cast("double").alias("x"))
    medians = Q.exact_group_percentiles(df, "x", ["g"], [50])
    assert medians.count() == 20_000
    # the values of group g are g, g + 20,000 and g + 40,000
    assert medians.where(F.col("value") != F.col("g") + 20_000).count() == 0


def test_segment_medians_match_median(spark, sf001):
    from pulseboard.operators.segments import MEDIAN_METRICS, segment_medians
    from pulseboard.plans.tables import Tables

    seg = Tables(spark, sf001).segments.where(F.col("portfolio_group").isNotNull() & F.col("plan_type").isNotNull())
    got = {(r.portfolio_group, r.plan_type): r for r in segment_medians(seg).collect()}
    want = seg.groupBy("portfolio_group", "plan_type").agg(
        *[F.median(F.col(c).cast("double")).alias(f"{m}_median") for m, c in MEDIAN_METRICS.items()]
    )
    for r in want.collect():
        g = got[(r.portfolio_group, r.plan_type)]
        for m in MEDIAN_METRICS:
            assert g[f"{m}_median"] == pytest.approx(r[f"{m}_median"])


def test_global_positions_follow_sort_order(spark):
    from pulseboard.functions.frames import global_positions

    rng = random.Random(3)
    # made-up ids in several scripts and cases, so code-point order matters
    ids = sorted({rng.choice(["a", "B", "é", "Z", " ", "ß"]) + str(rng.randint(0, 10**6)) for _ in range(3000)})
    df = spark.createDataFrame([(i,) for i in reversed(ids)], "k string").repartition(7)
    got = global_positions(df, [F.col("k").asc()]).collect()
    assert sorted((r.position, r.k) for r in got) == [(n + 1, k) for n, k in enumerate(ids)]


def test_approx_metric_percentiles_within_stated_rank_error(spark, sf001):
    from pulseboard.plans import profiling
    from pulseboard.plans.tables import Tables

    m = Tables(spark, sf001).master
    values = {c: sorted(r[0] for r in m.select(F.col(c).cast("double")).collect()) for c in ("annual_revenue", "health_score")}
    rows = profiling.approx_metric_percentiles(spark, sf001).collect()
    assert sorted((r.metric, r.percentile) for r in rows) == sorted(
        [("annual_revenue", p) for p in (25, 50, 75, 90)] + [("health_score", p) for p in (25, 50, 75)]
    )
    for r in rows:
        vs = values[r.metric]
        n = len(vs)
        assert r.value in vs
        # the value's ranks run from the count below it to the count up to it
        below = sum(1 for v in vs if v < r.value)
        upto = sum(1 for v in vs if v <= r.value)
        target = r.percentile * n / 100
        assert below - 0.01 * n <= target <= upto + 0.01 * n


def test_percentile_jobs_remove_their_stored_values(spark):
    import os

    from pulseboard.session import work_dir

    folder = work_dir(spark, "order-statistics").removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    # made-up groups and values
    df = spark.createDataFrame([("a", float(i)) for i in range(50)] + [("b", 2.0)], "g string, x double")
    Q.exact_group_percentiles(df, "x", ["g"], [50]).collect()
    Q.exact_percentiles_global(df, "x", [10, 90])
    # the jobs wrote below this folder, and removed what they wrote
    assert os.path.isdir(folder)
    assert set(os.listdir(folder)) <= before
