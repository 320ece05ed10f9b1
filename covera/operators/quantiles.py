"""Exact, linearly interpolated quantiles without a single-task merge.

Spark's ``percentile`` aggregate merges every distinct value of a group in one task.  Here a
group is narrowed down to the few values around its quantiles, in two scans:

1. a sketch of each group gives a range of values sure to hold each wanted rank;
2. rows are counted, by value inside these ranges and in one sum between them, so running
   counts over this small table give the exact rank of every value that matters.

A range holds a fixed share of the ranks, wherever the values lie: far outliers do not widen it,
and a value repeated in many rows is a single row of the counts.  The result equals
``percentile(x, p)``, with h = p (n - 1):
(ceil(h) - h) * x[floor(h)] + (h - floor(h)) * x[ceil(h)].
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOST_BROADCAST_GROUPS = 10_000


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], group_by: Sequence[str] = (),
                    accuracy: int = 10_000, small: int = 100_000, out: str = "q") -> DataFrame:
    """Per group: ``n`` (non-null values) and ``out``, an array of the quantiles in ``probs`` order.

    The sketch is off by at most 1 / ``accuracy`` of a group's ranks; a range spans up to six times
    that.  Groups of at most ``small`` rows, at least ten times ``accuracy`` unless they are to be
    narrowed down all the same, are counted by value throughout.  Null values do not count; a null
    group is a group; groups without values are absent.  The sketches are computed at once.
    """
    g = list(group_by)
    base = df.select(*g, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    margin = 2.0 / accuracy
    ends = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
    sketch = base.groupBy(*g).agg(F.count("_v").alias("n"), F.percentile_approx("_v", ends, accuracy).alias("_ends")).where("n > 0")
    sketch = sketch.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(g)], "n", "_ends")
    found = sketch.limit(MOST_BROADCAST_GROUPS + 1).collect()
    if len(found) <= MOST_BROADCAST_GROUPS:
        sketch = F.broadcast(df.sparkSession.createDataFrame(found, sketch.schema))
    same = F.lit(True)
    for i, c in enumerate(g):
        same = same & base[c].eqNullSafe(F.col(f"_g{i}"))
    rows = base.join(sketch, same)

    v, k = F.col("_v"), len(probs)
    ranges = [(F.col("_ends")[i], F.col("_ends")[i + k]) for i in range(k)]
    inside = F.col("n") <= small
    for low, high in ranges:
        inside = inside | v.between(low, high)
    # Rows between two ranges are counted together, right after the end of the range below them.
    below = F.greatest(F.lit(float("-inf")), F.lit(None).cast("double"), *[F.when(high < v, high) for _, high in ranges])
    counts = (rows.select(*g, "n", (~inside).alias("_between"), F.when(inside, v).otherwise(below).alias("_v"))
              .groupBy(*g, "n", "_v", "_between").agg(F.count(F.lit(1)).alias("_c")))
    upto = Window.partitionBy(*g, "n").orderBy("_v", "_between").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_last", F.sum("_c").over(upto) - 1).withColumn("_first", F.col("_last") - F.col("_c") + 1)

    known = F.when(~F.col("_between"), F.col("_v")).otherwise(F.raise_error(F.lit("a quantile lies outside the range of its sketch")).cast("double"))

    def at(rank):
        return F.max(F.when(rank.between(F.col("_first"), F.col("_last")), known))

    picks = []
    for p in probs:
        h = F.lit(float(p)) * (F.col("n") - 1)
        low, high = F.floor(h), F.ceil(h)
        picks.append(F.when(low == high, at(low)).otherwise((high - h) * at(low) + (h - low) * at(high)))
    return ranked.groupBy(*g, "n").agg(F.array(*picks).alias(out))
