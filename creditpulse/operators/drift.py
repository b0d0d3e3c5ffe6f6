"""Weekly shifts in the distribution of the stored features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditpulse.config import SERVICE, FeatureService
from creditpulse.functions.timecols import utc_date
from creditpulse.operators.common import reusable
from creditpulse.operators.cumulative import running_sum
from creditpulse.operators.store import in_view

# Stretches into which a feature's values are cut, so that a week's values are summed in many tasks.
STRETCHES = 100


def feature_drift(history: DataFrame, baseline_weeks: int = 4, service: FeatureService = SERVICE) -> DataFrame:
    """Per feature and week (from Monday, UTC): rows, share of NULLs, mean, and drift from the weeks before.

    Drift is the greatest distance between the cumulative distributions of
    the week's values and those of the ``baseline_weeks`` before it.  Rows are
    counted per distinct value first.  A value's counts of all weeks are then
    brought together, and give its count in each week and in the weeks before.
    """
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("decimal(38,10)").alias("value"),
                                in_view(v).alias("counts")) for v in service.views for c in v.features])
    week = F.trunc(utc_date("feature_timestamp"), "week").alias("week_start")
    counts = reusable(history.distinct().select(week, F.explode(values).alias("v")).filter("v.counts").groupBy(
        "v.feature", "week_start", "v.value").agg(F.count(F.lit(1)).alias("n")))

    known = F.when(F.col("value").isNotNull(), F.col("n"))
    weeks = counts.groupBy("feature", "week_start").agg(
        F.sum("n").alias("vectors"), F.coalesce(F.sum(known), F.lit(0)).alias("known"),
        F.sum(F.col("value") * F.col("n")).cast("double").alias("total"))

    cuts = counts.groupBy("feature").agg(
        F.percentile_approx("value", [k / STRETCHES for k in range(1, STRETCHES)]).alias("cuts"))
    reach = F.sequence(F.lit(0), F.lit(baseline_weeks))
    served = F.array_distinct(F.flatten(F.transform("weeks", lambda w: F.transform(reach, lambda k: F.date_add(w.week_start, k * 7)))))

    def rows_in(first: int, last: int) -> Column:
        """The value's rows from ``first`` to ``last`` weeks before the week at hand."""
        used = F.filter("weeks", lambda w: w.week_start.between(F.date_sub("week_start", last * 7), F.date_sub("week_start", first * 7)))
        return F.aggregate(used, F.lit(0).cast("long"), lambda total, w: total + w.n)

    per_value = counts.filter(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        F.collect_list(F.struct("week_start", "n")).alias("weeks")).select(
        "*", F.explode(served).alias("week_start")).select(
        F.struct("feature", "week_start").alias("at"), "feature", "value", rows_in(0, 0).alias("now"),
        rows_in(1, baseline_weeks).alias("before")).join(
        cuts, "feature").withColumn("stretch", F.size(F.filter("cuts", lambda c: c < F.col("value")))).drop("cuts", "feature")
    running = running_sum(per_value, "at", "stretch", ["value"], ["now", "before"])
    sizes = per_value.groupBy("at").agg(F.sum("now").alias("all_now"), F.sum("before").alias("all_before")).filter(
        "all_now > 0 AND all_before > 0")
    distance = F.abs(F.col("running_now") / F.col("all_now") - F.col("running_before") / F.col("all_before"))
    drift = running.join(sizes, "at").groupBy("at").agg(F.max(distance).alias("drift")).select("at.*", "drift")
    return weeks.join(drift, ["feature", "week_start"], "left").select(
        "feature", "week_start", "vectors", (1 - F.col("known") / F.col("vectors")).alias("null_share"),
        F.when(F.col("known") > 0, F.col("total") / F.col("known")).alias("mean_value"), "drift")
