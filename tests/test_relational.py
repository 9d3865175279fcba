from pyspark.sql import functions as F

from uptake.operators.relational import (
    broadcast_if_small,
    fill_within_group,
    flag_membership,
    max_per_key_with_ties,
    merge_snapshots,
    top_per_key,
)


def test_merge_snapshots_null_keys_match(spark):
    old = spark.createDataFrame([(1, None)], "k int, v string")
    new = spark.createDataFrame([(1, None)], "k int, v string")
    assert merge_snapshots(old, new).count() == 1


def test_merge_snapshots_keeps_differing_rows(spark):
    old = spark.createDataFrame([(1, "a")], "k int, v string")
    new = spark.createDataFrame([(1, "b")], "k int, v string")
    assert merge_snapshots(old, new).count() == 2


def test_top_per_key_and_ties(spark):
    df = spark.createDataFrame([("d", 5, "x"), ("d", 5, "y"), ("d", 3, "z"), ("e", None, "w")], "k string, o int, p string")
    top = top_per_key(df, "k", [F.col("o")])
    assert top.count() == 2
    assert top.where("k = 'd'").first()["o"] == 5
    assert max_per_key_with_ties(df, "k", "o").where("k = 'd'").count() == 2


def test_top_per_key_null_order_ranks_last(spark):
    df = spark.createDataFrame([("d", None, "x"), ("d", 1, "y")], "k string, o int, p string")
    assert top_per_key(df, "k", [F.col("o")]).first()["p"] == "y"


def test_fill_updown_and_keyless_rows(spark):
    rows = [("c", i, v) for i, v in enumerate([None, 1.0, None, 2.0, None])] + [(None, 9, None)]
    df = spark.createDataFrame(rows, "g string, s int, v double")
    up = fill_within_group(df, "g", "s", ["v"], "updown").orderBy("s").collect()
    assert [r["v"] for r in up] == [1.0, 1.0, 2.0, 2.0, 2.0, None]
    down = fill_within_group(df, "g", "s", ["v"], "downup").orderBy("s").collect()
    assert [r["v"] for r in down] == [1.0, 1.0, 1.0, 2.0, 2.0, None]


def test_flag_membership_never_null_and_no_new_rows(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    other = spark.createDataFrame([("a",), ("a",)], "k string")
    out = flag_membership(df, other, "k", "hit").orderBy("k").collect()
    assert len(out) == 3
    assert sorted((r["k"] or "", r["hit"]) for r in out) == [("", False), ("a", True), ("b", False)]


def test_first_per_key_and_group_distinct_count(spark):
    from uptake.operators.relational import add_group_distinct_count, first_per_key

    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), ("a", 1, None), ("b", None, "z")], "k string, o int, v string")
    first = {r.k: r.o for r in first_per_key(df, "k", [F.col("o")]).collect()}
    assert first == {"a": 1, "b": None}
    counts = {(r.k, r.v): r.n for r in add_group_distinct_count(df, "k", "v", "n").collect()}
    assert counts[("a", "x")] == 3 and counts[("b", "z")] == 1


def test_key_set_operations(spark):
    from uptake.operators.relational import intersect_keys, stack_tables, union_keys

    a = spark.createDataFrame([("x",), ("y",), ("y",)], "k string")
    b = spark.createDataFrame([("y",), ("z",)], "k string")
    assert union_keys(a, b, "k").count() == 5
    assert sorted(r.k for r in union_keys(a, b, "k", distinct=True).collect()) == ["x", "y", "z"]
    assert [r.k for r in intersect_keys(a, b, "k").collect()] == ["y"]
    s = stack_tables([a.withColumn("p", F.lit(1)), b.withColumn("q", F.lit("w"))])
    assert s.count() == 5 and set(s.columns) == {"k", "p", "q"}


def test_fill_across_buckets_matches_single_window(spark):
    import random

    rng = random.Random(4)
    rows = []
    for g in ("a", "b"):
        for seq in range(0, 300, 3):
            rows.append((g, seq, rng.choice([None, None, None, float(seq)])))
    df = spark.createDataFrame(rows, "g string, s long, v double")
    small = {(r.g, r.s): r.v for r in fill_within_group(df, "g", "s", ["v"], "updown", bucket_width=16).collect()}
    whole = {(r.g, r.s): r.v for r in fill_within_group(df, "g", "s", ["v"], "updown", bucket_width=10**6).collect()}
    assert small == whole
    # brute force: next non-null value, else previous
    for (g, s), v in whole.items():
        seqs = sorted(x for (h, x) in whole if h == g)
        orig = {r[1]: r[2] for r in rows if r[0] == g}
        nxt = [orig[x] for x in seqs if x >= s and orig[x] is not None]
        prv = [orig[x] for x in seqs if x <= s and orig[x] is not None]
        assert v == (nxt[0] if nxt else (prv[-1] if prv else None))


def test_broadcast_only_after_a_size_check(spark):
    small = spark.createDataFrame([(k,) for k in range(3)], "k int")
    large = spark.range(50).withColumnRenamed("id", "k")
    assert broadcast_if_small(small, max_rows=3) is not small
    assert broadcast_if_small(large, max_rows=10) is large
    joined = large.join(broadcast_if_small(small, max_rows=3), "k")
    assert sorted(r.k for r in joined.collect()) == [0, 1, 2]
