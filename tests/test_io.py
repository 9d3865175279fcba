import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from uptake.operators.sketches import histogram, kernel_density, sample_keys
from uptake.plans.comments import extract_page_links
from uptake.sources.io import VersionedTable, export_csv, read_csv_export


def test_versioned_table_ignores_uncommitted_folder(spark, scratch):
    path = f"{scratch}/t"
    table = VersionedTable(spark, path)
    assert table.latest() is None
    table.write(spark.createDataFrame([(1,)], "x int"))
    # A folder left by an interrupted write has no commit marker and is never read.
    spark.createDataFrame([(99,)], "x int").write.parquet(f"{path}/v=2")
    assert [r.x for r in table.read().collect()] == [1]
    v = table.write(spark.createDataFrame([(2,)], "x int"))
    assert v == 3 and [r.x for r in table.read().collect()] == [2]


def test_csv_export_round_trip(spark, scratch):
    # Made-up excerpts with quotes, commas, a newline and a null.
    rows = [("d1", "a", 'he said "hi", then left'), ("d2", "b", None), ("d3", "c", "two\nlines")]
    df = spark.createDataFrame(rows, "docket_id string, id string, excerpt string")
    target = export_csv(spark, df, f"{scratch}/csv")
    back = read_csv_export(spark, target, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    header = open([p for p in __import__("glob").glob(f"{target}/*.csv")][0]).readline().strip()
    assert header == "docket_id,id,excerpt"


def test_histogram_all_equal_and_bins(spark):
    one = histogram(spark, spark.createDataFrame([(2.0,), (2.0,)], "x double"), "x", 5).orderBy("bin").collect()
    assert [r.n for r in one] == [2, 0, 0, 0, 0] and one[0].lower == one[0].upper == 2.0
    vals = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 10]], "x double")
    out = histogram(spark, vals, "x", 10).orderBy("bin").collect()
    assert sum(r.n for r in out) == 6 and out[-1].n == 1 and out[0].n == 1


def test_kernel_density_matches_formula(spark):
    values = [1.0, 2.0, 2.0, 3.5, -1.0, 0.5]
    df = spark.createDataFrame([("g", v) for v in values], "k string, v double")
    out = kernel_density(df, "v", ["k"], points=16).orderBy("point").collect()
    x = np.array(values)
    q75, q25 = np.percentile(x, [75, 25])
    h = 0.9 * min(x.std(ddof=1), (q75 - q25) / 1.34) * len(x) ** -0.2
    grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 16)
    dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(1) / (len(x) * h * np.sqrt(2 * np.pi))
    np.testing.assert_allclose([r.x for r in out], grid, rtol=1e-9, atol=1e-12)
    np.testing.assert_allclose([r.density for r in out], dens, rtol=1e-9)
    assert abs(out[0].bandwidth - h) < 1e-12


def test_sample_keys_independent_of_partitioning(spark):
    df = spark.createDataFrame([(f"k{i % 37}",) for i in range(500)], "key string")
    a = {r.key for r in sample_keys(df, "key", 10, seed=3).collect()}
    b = {r.key for r in sample_keys(df.repartition(7), "key", 10, seed=3).collect()}
    c = {r.key for r in sample_keys(df, "key", 100, seed=3).collect()}
    assert a == b and len(a) == 10 and len(c) == 37


def test_extract_page_links(spark):
    # Made-up page: mixed-case tags, both quote styles, a script holding tag-like text.
    html = (
        "<HTML><head><style>a{color:red}</style><link href='x.css'></head>"
        "<body><A HREF=\"/docket?tab=1\">Docket</a> &amp; more\n\t<p>Text</p>"
        "<script>var s = '<a href=\"no\">';</script><a class=x href='/b'>B</a></body></HTML>"
    )
    df = spark.createDataFrame([(1, "D", "u", html), (2, "D", "u", None)], "page_id long, docket_id string, url string, html string")
    out = {r.page_id: r for r in extract_page_links(df).collect()}
    assert out[1].links == ["/docket?tab=1", "/b"]
    assert out[1].text == "Docket &amp; more Text B"
    assert out[2].text is None and out[2].links == []
