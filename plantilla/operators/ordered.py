"""Skew-safe running totals within groups.

A window partitioned by team alone would put a team holding a third of all
rows into one task.  Instead each group is cut into buckets of a column that
rises with the ordering (arrival buckets, or a value range), so a window only
ever sees one (group, bucket) slice.  Bucket totals are pre-aggregated, their
prefix sums taken over the small per-group table of buckets, and the result
joined back on (group, bucket), which reuses the window's partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target number of rows that share one arrival bucket.
ROWS_PER_BUCKET = 1 << 20


def arrival_splits(df: DataFrame, order: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> list[float]:
    """Bucket boundaries of ``order`` such that each bucket holds about
    ``rows_per_bucket`` rows whatever the density of the values."""
    n = df.count()
    buckets = max(1, -(-n // rows_per_bucket))
    if buckets == 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(order, probs, 1.0 / (4 * buckets))
    return sorted({float(c) for c in cuts})


def with_arrival_bucket(df: DataFrame, order: str, splits: list[float], out: str = "_bucket") -> DataFrame:
    """Add ``out``: the index of the arrival bucket of ``order``."""
    if not splits:
        return df.withColumn(out, F.lit(0))
    bucketizer = Bucketizer(
        splits=[float("-inf")] + splits + [float("inf")], inputCol="_order_as_double", outputCol=out
    )
    prepared = df.withColumn("_order_as_double", F.col(order).cast("double"))
    return bucketizer.transform(prepared).withColumn(out, F.col(out).cast("int")).drop("_order_as_double")


def value_bucket(value: Column, width: int = ROWS_PER_BUCKET) -> Column:
    """Bucket of a dense integer value: ``width`` consecutive values per bucket."""
    return F.floor(value / F.lit(width)).cast("long")


def running_total(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    weight: Column,
    out: str,
    bucket: str = "_bucket",
    carry: DataFrame | None = None,
    single_bucket: bool = False,
) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over rows of the same ``group`` that sort
    at or before the row by ``order``.

    ``bucket`` names a column of ``df`` that never decreases along ``order``
    within a group.  ``carry``, keyed by ``group``, adds per-group columns to the
    result through the small bucket table instead of a join on the large side.
    Group values must not be NULL.

    ``single_bucket`` says the caller has proven that every group fits one
    bucket (at most one bucket's worth of rows); the total is then one window
    over the group, with no bucket offsets to compute and join back.
    """
    rows = df.withColumn("_w", weight.cast("long"))
    if single_bucket:
        if carry is not None:
            # joined first, so the window reuses the join's partitioning by group
            rows = rows.join(carry, list(group), "left")
        frame = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return rows.withColumn(out, F.sum("_w").over(frame)).drop("_w")
    keys = list(group) + [bucket]
    frame = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.withColumn("_local", F.sum("_w").over(frame))
    # totals come from the windowed rows, already clustered by (group, bucket),
    # so the window's shuffle is computed once and reused
    totals = local.groupBy(*keys).agg(F.sum("_w").alias("_total"))
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0))).drop("_total")
    if carry is not None:
        offsets = offsets.join(carry, list(group), "left")
    joined = local.join(offsets, keys, "inner")
    return joined.withColumn(out, F.col("_offset") + F.col("_local")).drop("_w", "_local", "_offset")


def global_row_number(df: DataFrame, order: Sequence[str | Column], out: str) -> DataFrame:
    """Add ``out`` = 1, 2, ... following a total order over all rows, without a
    window over one partition.

    The rows are range-partitioned and sorted, each row gets its partition and
    position, and a partition's offset is the row count of the partitions
    before it (one small row per partition).
    """
    from plantilla.session import materialize

    placed = materialize(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    numbered = placed.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(out, (F.col("_offset") + F.col("_pos") + 1)).drop("_part", "_pos", "_offset")


def running_max_before(df: DataFrame, order: str, value: str, out: str, splits: list[float]) -> DataFrame:
    """Add ``out`` = greatest ``value`` among all rows with a lower ``order``
    (NULL for the first row), cut into arrival buckets like ``running_total``."""
    rows = with_arrival_bucket(df, order, splits)
    frame = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("_local_max", F.max(value).over(frame))
    tops = local.groupBy("_bucket").agg(F.max(value).alias("_top"))
    # one row per bucket: a single ordered pass over a small table
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = tops.withColumn("_prior", F.max("_top").over(before)).drop("_top")
    joined = local.join(F.broadcast(prior), "_bucket")
    return joined.withColumn(out, F.greatest("_prior", "_local_max")).drop("_bucket", "_local_max", "_prior")
