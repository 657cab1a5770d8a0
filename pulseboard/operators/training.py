"""Whether training makes accounts more active.

Trained accounts are compared with untrained ones of the same plan and signup month over the same days.  The peers'
events are added up per group and day before any comparison, so the work on them is bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import day_diff, first_of_month

GROUP = ("plan_type", "signup_month")


def training_effect(accounts: DataFrame, days: DataFrame, last: dt.date, span: int = 30) -> DataFrame:
    """Per plan, how events changed from the ``span`` days before the first training to those after it, beside peers.

    ``days`` is the result of :func:`pulseboard.operators.history.daily_activity`.  The day of the training does not
    count.  Left out are accounts trained after ``last`` or in their first ``span`` days, and those without peers.
    """
    first = days.where("trainings_attended > 0").groupBy("user_id").agg(F.min("day").alias("trained_on"))
    known = accounts.where("plan_type is not null").withColumn("signup_month", first_of_month("signup_date"))
    known = known.select("user_id", *GROUP, "signup_date").join(first, "user_id", "left")
    untrained = known.where("trained_on is null").select("user_id", *GROUP)
    peers = untrained.groupBy(*GROUP).agg(F.count("*").alias("peers"))
    usable = (F.col("trained_on") <= F.lit(last)) & (day_diff("signup_date", "trained_on") >= span)
    trained = known.where(usable).join(peers, [*GROUP])

    away = day_diff("trained_on", "day")
    change = F.sum(F.when(away > 0, F.col("events")).when(away < 0, -F.col("events")).otherwise(0))
    own = trained.join(days.select("user_id", "day", "events"), "user_id").where(F.abs(away) <= span).groupBy("user_id").agg(change.alias("own_change"))

    # The peers' events of each day, and the training days, on which a group may have none.
    of_group = days.join(untrained, "user_id").groupBy(*GROUP, "day").agg(F.sum("events").alias("events"))
    asked = trained.select(*GROUP, F.col("trained_on").alias("day"), F.lit(0).cast("long").alias("events")).distinct()
    calendar = of_group.union(asked).groupBy(*GROUP, "day").agg(F.sum("events").alias("events"))

    def within(start: int, end: int) -> Column:
        by_day = Window.partitionBy(*GROUP).orderBy(F.unix_date("day")).rangeBetween(start, end)
        return F.coalesce(F.sum("events").over(by_day), F.lit(0))

    around = calendar.select(*GROUP, F.col("day").alias("trained_on"), (within(1, span) - within(-span, -1)).alias("group_change"))
    compared = trained.join(own, "user_id", "left").join(around, [*GROUP, "trained_on"])
    means = compared.groupBy("plan_type").agg(
        F.count("*").alias("trained_accounts"),
        F.avg(F.coalesce("own_change", F.lit(0))).alias("trained_change"),
        F.avg(F.col("group_change") / F.col("peers")).alias("peer_change"),
    )
    return means.withColumn("effect", F.col("trained_change") - F.col("peer_change"))
