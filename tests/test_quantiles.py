"""Quantiles counted in ranges equal those of sorting each group as a whole."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from campuslens.operators.quantiles import exact_quantiles


def test_ranges_of_one_dominant_group(spark):
    r = random.Random(2)
    groups = {"big": [r.gauss(0, 50) for _ in range(3000)] + [7.0] * 1000, "one": [3.0], "two": [1.0, 2.0],
              "same": [5.0] * 9}
    rows = [(g, v) for g, values in groups.items() for v in [*values, None]]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {x.g: x for x in exact_quantiles(df, ["g"], "v", (0.25, 0.5, 0.9), spread=True).collect()}
    assert got.keys() == groups.keys()
    for g, values in groups.items():
        values.sort()
        at = lambda p: values[int(p * (len(values) - 1))] + (
            values[min(int(p * (len(values) - 1)) + 1, len(values) - 1)] - values[int(p * (len(values) - 1))]) * (
            p * (len(values) - 1) % 1)
        want = [len(values), values[0], values[-1], statistics.fmean(values), at(0.25), at(0.5), at(0.9)]
        x = got[g]
        assert all(abs(a - b) < 1e-9 for a, b in zip([x.n, x.min, x.max, x["mean"], x.q0, x.q1, x.q2], want))
        assert x.std is None if len(values) == 1 else abs(x.std - statistics.stdev(values)) < 1e-9
    ranges = df.groupBy("g", "v").count().repartitionByRange(8, "g", "v").select(
        "g", F.spark_partition_id().alias("task")).groupBy("g").agg(F.count_distinct("task").alias("tasks"))
    assert ranges.filter("g = 'big'").first().tasks > 1
