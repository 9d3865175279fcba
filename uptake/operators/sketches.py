"""Distribution operators: histograms, kernel densities and seeded samples.

None of them gathers a group into one task: densities explode a fixed grid per distinct value
and sum partial contributions; samples rank items by a seeded hash, which is independent of
partitioning and input order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators.relational import broadcast_if_small
from uptake.session import checkpoint_root


def seeded_key(seed: int, *cols) -> Column:
    """A pseudo-random 64-bit key per row that depends only on ``seed`` and the given values."""
    return F.xxhash64(F.lit(int(seed)), *cols)


def histogram(spark: SparkSession, values: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of ``column`` over [min, max]; every bin is returned.

    Bin ``b`` covers [lower, upper); the last also holds the maximum. When all values are equal
    every value is in bin 1 and all bounds equal that value.
    """
    # One row of bounds, attached through a constant key: broadcasting it is bounded.
    stats = values.agg(F.min(column).alias("__lo"), F.max(column).alias("__hi")).withColumn("__one", F.lit(1))
    width = (F.col("__hi") - F.col("__lo")) / F.lit(bins)
    raw_bin = F.floor((F.col(column) - F.col("__lo")) / width).cast("int") + 1
    b = F.when(width > 0, F.least(raw_bin, F.lit(bins))).otherwise(F.lit(1))
    counts = values.where(F.col(column).isNotNull()).withColumn("__one", F.lit(1))
    counts = counts.join(F.broadcast(stats), "__one").groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"), F.lit(1).alias("__one"))
    grid = grid.join(F.broadcast(stats), "__one")
    grid = grid.withColumn("__w", (F.col("__hi") - F.col("__lo")) / F.lit(bins))
    out = grid.join(counts, "bin", "left")
    return out.select(
        "bin",
        (F.col("__lo") + (F.col("bin") - 1) * F.col("__w")).cast("double").alias("lower"),
        (F.col("__lo") + F.col("bin") * F.col("__w")).cast("double").alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def kernel_density(values: DataFrame, value: str, keys, points: int = 512, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density per group on an equally spaced grid.

    Bandwidth is ``0.9 * min(sd, IQR / 1.34) * n^(-1/5)`` (sd with n-1 denominator, quartiles
    by linear interpolation); if that is 0, the sd, then 1. The grid runs from
    ``min - cut*h`` to ``max + cut*h``. Groups with fewer than two distinct values are skipped.
    Values are first reduced to (value, weight) pairs, then each contributes to every grid
    point through a partial aggregation.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    v = F.col(value).cast("double")
    stats = values.groupBy(*keys).agg(
        F.count(v).alias("__n"),
        F.stddev_samp(v).alias("__sd"),
        F.percentile(v, [0.25, 0.75]).alias("__q"),
        F.min(v).alias("__min"),
        F.max(v).alias("__max"),
        F.count_distinct(v).alias("__distinct"),
    ).where(F.col("__distinct") >= 2)
    iqr = (F.col("__q")[1] - F.col("__q")[0]) / 1.34
    lo = F.least(F.col("__sd"), iqr)
    lo = F.when(lo > 0, lo).when(F.col("__sd") > 0, F.col("__sd")).otherwise(F.lit(1.0))
    stats = stats.withColumn("bandwidth", 0.9 * lo * F.pow(F.col("__n").cast("double"), -0.2))
    stats = stats.withColumn("__from", F.col("__min") - cut * F.col("bandwidth"))
    stats = stats.withColumn("__step", (F.col("__max") - F.col("__min") + 2 * cut * F.col("bandwidth")) / (points - 1))
    weights = values.where(v.isNotNull()).groupBy(*keys, v.alias("__v")).agg(F.count(F.lit(1)).alias("__w"))
    # One row per group: broadcast when a count confirms it is small.
    checkpoint_root(values.sparkSession)
    stats = stats.checkpoint(eager=True)
    grid = weights.join(broadcast_if_small(stats), keys, "inner")
    grid = grid.withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points))))
    grid = grid.withColumn("x", F.col("__from") + (F.col("point") - 1) * F.col("__step"))
    z = (F.col("x") - F.col("__v")) / F.col("bandwidth")
    phi = F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    out = grid.groupBy(*keys, "point", "x", "bandwidth", "__n").agg(F.sum(F.col("__w") * phi).alias("__s"))
    return out.select(
        *keys,
        F.col("point").cast("int").alias("point"),
        "x",
        (F.col("__s") / (F.col("__n") * F.col("bandwidth"))).alias("density"),
        "bandwidth",
    )


def sample_keys(keys: DataFrame, column: str, n: int, seed: int) -> DataFrame:
    """``min(n, #distinct)`` distinct values of ``column``, every subset equally likely.

    Each distinct value gets a seeded hash key and the ``n`` smallest keys win (a top-k, not a
    global sort).
    """
    distinct = keys.select(column).where(F.col(column).isNotNull()).distinct()
    ranked = distinct.withColumn("__k", seeded_key(seed, F.col(column)))
    return ranked.orderBy("__k", column).limit(n).select(column)
