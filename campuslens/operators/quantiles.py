"""Exact quantiles with linear interpolation, computed from value frequencies.

Values are first counted per (group, value) with a partial aggregation, so a hot
group or a repeated value costs one row per task before the shuffle.  The
cumulative counts of the distinct values then locate, for each probability p,
the values at zero-based positions floor(p(n-1)) and ceil(p(n-1)), which are
interpolated as lo + (hi - lo) * frac.

The values of a group may be too many for one task to sort.  ``spread`` ranges them over
tasks by group and value; each task then counts on from the totals of the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuslens.session import new_run_dir, written


def _counted(freq: DataFrame, groups: list[str], value: str) -> DataFrame:
    """``freq`` with the number of values up to each (_hi), all values (_n) and their mean, per group."""
    up_to = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*groups)
    total = F.sum(F.col(value).cast("double") * F.col("_c")).over(whole)
    return (freq.withColumn("_hi", F.sum("_c").over(up_to)).withColumn("_n", F.sum("_c").over(whole))
            .withColumn("_mean", total / F.col("_n")))


def _counted_in_ranges(freq: DataFrame, groups: list[str], value: str) -> DataFrame:
    """What ``_counted`` gives, with no more than one range of a group's values in a task."""
    tasks = int(freq.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    run = new_run_dir(freq.sparkSession, "quantiles")
    ranged = written(freq.repartitionByRange(tasks, *groups, value).withColumn("_range", F.spark_partition_id()),
                     f"{run}/counts")
    ranges = ranged.groupBy(*groups, "_range").agg(
        F.sum("_c").alias("_in"), F.sum(F.col(value).cast("double") * F.col("_c")).alias("_sum"))
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.select(*groups, "_range", F.coalesce(F.sum("_in").over(earlier), F.lit(0)).alias("_before"),
                           F.sum("_in").over(whole).alias("_n"),
                           (F.sum("_sum").over(whole) / F.sum("_in").over(whole)).alias("_mean"))
    up_to = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn("_up_to", F.sum("_c").over(up_to)).join(totals, [*groups, "_range"])
            .withColumn("_hi", F.col("_before") + F.col("_up_to")))


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float],
                    spread: bool = False) -> DataFrame:
    """Per group: n, min, max, mean, std and q0..q{k-1} for ``probs`` over the non-NULL ``value``.

    ``std`` is the sample deviation, NULL for a single value.  ``groups`` are never NULL.
    """
    groups = list(groups)
    freq = (df.filter(F.col(value).isNotNull())
            .groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c")))
    count = _counted_in_ranges if spread else _counted
    cum = count(freq, groups, value).withColumn("_lo", F.col("_hi") - F.col("_c"))
    off = F.col(value).cast("double") - F.col("_mean")
    aggs = [F.first("_n").alias("n"), F.min(value).alias("min"), F.max(value).alias("max"),
            F.first("_mean").alias("mean"), F.sum(off * off * F.col("_c")).alias("_off")]
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1).cast("double")
        for side, idx in (("a", F.floor(pos)), ("b", F.ceil(pos))):
            hit = (F.col("_lo") <= idx) & (idx < F.col("_hi"))
            aggs.append(F.max(F.when(hit, F.col(value))).alias(f"_{side}{i}"))
        aggs.append(F.first(pos - F.floor(pos)).alias(f"_f{i}"))
    g = cum.groupBy(*groups).agg(*aggs)
    std = F.when(F.col("n") > 1, F.sqrt(F.col("_off") / (F.col("n") - 1)))
    out = [*groups, "n", "min", "max", "mean", std.alias("std")]
    for i in range(len(probs)):
        lo, hi, fr = F.col(f"_a{i}"), F.col(f"_b{i}"), F.col(f"_f{i}")
        out.append((lo + (hi - lo) * fr).alias(f"q{i}"))
    return g.select(*out)
