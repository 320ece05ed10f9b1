"""Distributed row numbering.

``row_number()`` over a window with no partition, or partitioned by a hot key, sends every
row of that partition through one task.  ``number_rows`` numbers rows 1, 2, ... in a total
order without that bottleneck: rows are cut into ordered buckets (for example id ranges or
days), numbered inside each (partition, bucket) window, and shifted by the running count of
the earlier buckets, which is computed on a per-bucket count table that is tiny next to the
data.  The result equals ``row_number()`` over the full order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covera.session import new_run_dir


def number_rows(df: DataFrame, order: Sequence[Column], bucket: Column, bucket_desc: bool = False,
                partition_by: Sequence[str] = (), name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... within ``partition_by`` following ``order``.

    ``bucket`` must be monotone with the order: every row of an earlier bucket comes before
    every row of a later one (buckets ascending, or descending when ``bucket_desc``).
    """
    parts = list(partition_by)
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*parts, "_bucket").orderBy(*order)
    numbered = b.withColumn("_rn", F.row_number().over(inner))
    counts = b.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    border = F.col("_bucket").desc() if bucket_desc else F.col("_bucket").asc()
    w = Window.partitionBy(*parts).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    keys = parts + ["_bucket"]
    return (numbered.join(offsets, keys, "inner")
            .withColumn(name, (F.col("_off") + F.col("_rn")).cast("long"))
            .drop("_bucket", "_rn", "_off"))


def id_bucket(col: str | Column, width: int = 1 << 14) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c.cast("double") / F.lit(float(width))).cast("long")


def number_sorted(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``, whatever values the order falls on.

    Rows are sorted into ranges of about equal size and written once; a row's number is its place
    in its range plus the rows of the ranges before.  No task holds more than a range.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    path = new_run_dir(df.sparkSession, "sorted-rows")
    ranges.select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_place")).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy("_range").agg(F.count("*").alias("_n"), F.min("_place").alias("_first"))
    starts = ends.select("_range", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return rows.join(starts, "_range").withColumn(name, F.col("_before") + F.col("_place") - F.col("_first") + 1).drop("_range", "_place", "_first", "_before")


def page_rows(df: DataFrame, id_column: str, skip: int, limit: int, max_limit: int = 100, width: int = 1 << 14) -> DataFrame:
    """Rows skip + 1 to skip + limit in id order, with ``position`` (from 1) and ``total``.

    Ids are counted per range first.  Only the ranges that the page touches are then read in full and sorted.
    """
    last = skip + min(limit, max_limit)
    cut = F.coalesce(id_bucket(id_column, width), F.lit(-1 << 62)).alias("_range")
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(cut).agg(F.count("*").alias("_n")).select("*", F.sum("_n").over(everything).alias("total"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    touched = counts.where((F.col("_before") < last) & (F.col("_before") + F.col("_n") > skip)).drop("_n")
    place = F.row_number().over(Window.partitionBy("_range").orderBy(id_column))
    rows = df.select("*", cut).join(touched, "_range").withColumn("position", F.col("_before") + place)
    return rows.where((F.col("position") > skip) & (F.col("position") <= last)).drop("_range", "_before").orderBy("position")
