"""Relational operators with R-like semantics made explicit.

* Joins on shared columns match null keys to each other (``eqNullSafe``).
* Membership flags are never null.
* Top-one-per-key is a partial aggregation (``max`` of a struct), so it combines map-side and
  never gathers a whole key group into one task, however skewed the key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, keys) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a bounded count shows it has at most ``max_rows`` rows.

    The count stops reading after ``max_rows + 1`` rows. A larger table comes back unmarked, so
    its join shuffles both sides on the key (adaptive execution may still broadcast it when its
    measured size is small enough). Call it on tables that are cheap to count, such as
    checkpointed aggregates.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; one copy of each key column is kept.

    For full joins the key columns are coalesced from both sides.
    """
    keys = list(keys)
    l = left.alias("__l")
    r = right.alias("__r")
    cond = reduce(
        lambda a, b: a & b, [F.col(f"__l.{k}").eqNullSafe(F.col(f"__r.{k}")) for k in keys]
    )
    joined = l.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    if how in ("full", "outer", "full_outer", "fullouter"):
        key_cols = [F.coalesce(F.col(f"__l.{k}"), F.col(f"__r.{k}")).alias(k) for k in keys]
    elif how in ("right", "right_outer"):
        key_cols = [F.col(f"__r.{k}").alias(k) for k in keys]
    else:
        key_cols = [F.col(f"__l.{k}").alias(k) for k in keys]
    rest = [F.col(f"__l.{c}") for c in left.columns if c not in keys] + [
        F.col(f"__r.{c}") for c in right.columns if c not in keys
    ]
    return joined.select(*key_cols, *rest)


def natural_join(left: DataFrame, right: DataFrame, how: str = "left", ignore=()) -> DataFrame:
    """Join on every column name the two tables share (after dropping ``ignore`` from ``right``)."""
    right = right.drop(*ignore)
    keys = [c for c in left.columns if c in right.columns]
    if not keys:
        raise ValueError("the tables share no column to join on")
    return null_safe_join(left, right, keys, how)


def merge_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join on all shared columns, then distinct rows.

    Rows that differ in any shared column both survive; this is a merge of snapshots, not an
    upsert.
    """
    return natural_join(old, new, "full").distinct()


def flag_membership(df: DataFrame, other: DataFrame, keys, name: str) -> DataFrame:
    """Add a never-null boolean ``name``: whether the row's key occurs in ``other``.

    ``other`` is reduced to distinct keys first, so the join cannot add rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    marks = other.select(*keys).distinct().withColumn("__mark", F.lit(True))
    joined = null_safe_join(df, marks, keys, "left")
    return joined.withColumn(name, F.coalesce(F.col("__mark"), F.lit(False))).drop("__mark")


def semi_join(df: DataFrame, other: DataFrame, keys) -> DataFrame:
    keys = [keys] if isinstance(keys, str) else list(keys)
    return null_safe_join(df, other.select(*keys), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys) -> DataFrame:
    keys = [keys] if isinstance(keys, str) else list(keys)
    return null_safe_join(df, other.select(*keys), keys, "left_anti")


def top_per_key(df: DataFrame, keys, order) -> DataFrame:
    """Exactly one row per key: the row with the largest ``order`` tuple.

    ``order`` is a list of Columns compared left to right; a null compares below every value,
    so it ranks last. Remaining columns break any tie deterministically. Implemented as ``max``
    over a struct, a partial aggregate that combines map-side.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    payload = [c for c in df.columns if c not in keys]
    ordering = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    best = F.max(F.struct(*ordering, *[F.col(c) for c in payload])).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in payload])


def max_per_key_with_ties(df: DataFrame, keys, order_col: str) -> DataFrame:
    """All rows tied for the largest ``order_col`` per key (null keys form a group)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    best = df.groupBy(*keys).agg(F.max(order_col).alias("__best"))
    joined = null_safe_join(df, best, keys, "inner")
    return joined.where(F.col(order_col).eqNullSafe(F.col("__best"))).drop("__best")


def fill_within_group(
    df: DataFrame, keys, order: str, columns, direction: str = "updown", bucket_width: int = 4096
) -> DataFrame:
    """Fill nulls from neighbouring rows of the same group, in the numeric ``order`` column.

    ``down`` takes the previous non-null value, ``up`` the next; ``updown`` tries the next value
    first and then the previous one, ``downup`` the reverse. Rows whose group key is null are
    left as they are.

    The fill is a segmented scan, so no group is gathered into one task however large it is:
    rows are cut into buckets of ``bucket_width`` consecutive order values, filled within their
    bucket by a window, and then take values carried across buckets from a per-bucket summary
    (one row per bucket) when their own bucket has none.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    columns = list(columns)
    if direction not in ("down", "up", "updown", "downup"):
        raise ValueError(f"unknown direction {direction!r}")
    key_present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    # Rows without a group key bypass the fill, so they never pile up in one task.
    keyless = df.where(~key_present)
    rows = df.where(key_present).withColumn("__bucket", F.floor(F.col(order) / F.lit(bucket_width)))
    part = [*keys, "__bucket"]
    before = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*part).orderBy(order).rowsBetween(0, Window.unboundedFollowing)
    for c in columns:
        rows = rows.withColumn(f"__prev_{c}", F.last(c, ignorenulls=True).over(before))
        rows = rows.withColumn(f"__next_{c}", F.first(c, ignorenulls=True).over(after))
    # Per bucket: its last and first non-null value of each column (partial aggregates).
    summary = rows.groupBy(*part).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"__last_{c}") for c in columns],
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"__first_{c}") for c in columns],
    )
    earlier = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(1, Window.unboundedFollowing)
    carry = summary.select(
        *part,
        *[F.last(f"__last_{c}", ignorenulls=True).over(earlier).alias(f"__in_{c}") for c in columns],
        *[F.first(f"__first_{c}", ignorenulls=True).over(later).alias(f"__out_{c}") for c in columns],
    )
    rows = rows.join(carry, part, "left")
    out = rows
    for c in columns:
        prev = F.coalesce(F.col(f"__prev_{c}"), F.col(f"__in_{c}"))
        nxt = F.coalesce(F.col(f"__next_{c}"), F.col(f"__out_{c}"))
        filled = {"down": prev, "up": nxt, "updown": F.coalesce(nxt, prev), "downup": F.coalesce(prev, nxt)}[direction]
        out = out.withColumn(c, filled)
    helpers = [f"__{p}_{c}" for c in columns for p in ("prev", "next", "in", "out")]
    return out.drop("__bucket", *helpers).select(*df.columns).unionByName(keyless)


def add_group_totals(df: DataFrame, keys, measures: dict[str, Column]) -> DataFrame:
    """Attach per-group aggregates to every row by aggregating and joining back.

    Aggregate-and-join keeps partial aggregation, unlike a window over a hot key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    totals = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in measures.items()])
    return null_safe_join(df, totals, keys, "left")


def filter_groups(df: DataFrame, keys, condition: Column) -> DataFrame:
    """Keep whole groups whose aggregate ``condition`` holds (aggregate, then semi-join)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    passing = df.groupBy(*keys).agg(condition.alias("__keep")).where("__keep")
    return null_safe_join(df, passing.select(*keys), keys, "left_semi")


def duplicate_keys(df: DataFrame, keys, name: str = "n") -> DataFrame:
    """Rows whose key occurs more than once, with the key's row count."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)
    return null_safe_join(df, counts, keys, "inner")


def lag_difference(df: DataFrame, keys, order: str, value: str, name: str) -> DataFrame:
    """``value`` minus the previous row's ``value`` within each group."""
    w = Window.partitionBy(*([keys] if isinstance(keys, str) else keys)).orderBy(order)
    return df.withColumn(name, F.col(value) - F.lag(value).over(w))


def pivot_counts(df: DataFrame, keys, column: str, levels: dict) -> DataFrame:
    """Counts in wide form: one column per level (``{level_value: column_name}``), 0 when absent."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    aggs = [F.count_if(F.col(column).eqNullSafe(F.lit(v))).alias(n) for v, n in levels.items()]
    return df.groupBy(*keys).agg(*aggs)


def collapse_distinct(df: DataFrame, column: str, sep: str) -> DataFrame:
    """One row: the distinct non-null values of ``column`` sorted and joined by ``sep``, and n."""
    values = F.array_sort(F.collect_set(column))
    return df.agg(F.array_join(values, sep).alias("agencies"), F.size(values).cast("bigint").alias("n"))


def share_within_group(df: DataFrame, keys, category, count_name="nn", total_name="n") -> DataFrame:
    """Cell counts per (keys, category), the group total, and their ratio as ``share``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    category = [category] if isinstance(category, str) else list(category)
    cells = df.groupBy(*keys, *category).agg(F.count(F.lit(1)).alias(count_name))
    totals = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(total_name))
    out = null_safe_join(cells, totals, keys, "inner")
    return out.withColumn("share", F.col(count_name) / F.col(total_name))


def first_per_key(df: DataFrame, keys, order) -> DataFrame:
    """Exactly one row per key: the row with the smallest ``order`` tuple (a partial ``min``).

    Null order values compare below every value, so they come first.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    payload = [c for c in df.columns if c not in keys]
    ordering = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*ordering, *[F.col(c) for c in payload])).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in payload])


def add_group_distinct_count(df: DataFrame, keys, column: str, name: str) -> DataFrame:
    """Attach the number of distinct ``column`` values of each group (null counts as a value).

    Distinct (keys, value) pairs are counted per group and joined back, so no group is gathered
    into one task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    counts = df.select(*keys, column).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return null_safe_join(df, counts, keys, "left")


def union_keys(a: DataFrame, b: DataFrame, key: str, distinct: bool = False) -> DataFrame:
    """Keys of both inputs concatenated (repeats kept unless ``distinct``)."""
    out = a.select(key).unionByName(b.select(key))
    return out.distinct() if distinct else out


def intersect_keys(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Distinct keys present in both inputs."""
    return a.select(key).intersect(b.select(key))


def stack_tables(tables) -> DataFrame:
    """Stack tables with different columns; a column missing from a table is null there."""
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), list(tables))
