"""Jobs see new exports in the same session, and separated outcomes at any number of rows."""

import os
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from uptake import jobs
from uptake.models.logit import FitError, fit_logit
from uptake.plans.comments import extract_page_links


def copy_tables(source, target):
    """Copies without the permissions of the originals, which may be read-only."""
    os.makedirs(target)
    for name in os.listdir(source):
        shutil.copyfile(f"{source}/{name}", f"{target}/{name}")


def test_new_export_in_same_folder_is_read(spark, sf001, scratch):
    folder = f"{scratch}/export"
    copy_tables(sf001, folder)
    hits = spark.read.parquet(f"{sf001}/comment_hits.parquet")
    part = pq.read_table(f"{sf001}/comment_hits.parquet").slice(0, 300)
    pq.write_table(part, f"{folder}/comment_hits.parquet")
    first = jobs.ingest_comment_hits(spark, folder).count()
    shutil.copyfile(f"{sf001}/comment_hits.parquet", f"{folder}/comment_hits.parquet")
    second = jobs.ingest_comment_hits(spark, folder)
    assert first <= 300 and second.count() == hits.select("documentId").distinct().count()


def test_exports_of_two_folders_merge_in_one_store(spark, sf001, scratch):
    halves = []
    for name, keep in (("january", lambda t: t.slice(0, t.num_rows // 2)), ("february", lambda t: t.slice(t.num_rows // 2))):
        halves.append(f"{scratch}/{name}")
        copy_tables(sf001, halves[-1])
        for table in ("comment_hits", "rule_stages", "rule_documents"):
            pq.write_table(keep(pq.read_table(f"{sf001}/{table}.parquet")), f"{halves[-1]}/{table}.parquet")
    spark.conf.set("spark.uptake.store", scratch.rsplit("/", 1)[-1])
    try:
        for folder in halves:
            comments = jobs.ingest_comment_hits(spark, folder)
            stages = jobs.refresh_documents(spark, folder)
            counts = {r.table_name: r.rows for r in jobs.refresh_raw_data(spark, folder).collect()}
    finally:
        spark.conf.unset("spark.uptake.store")
    all_comments = spark.read.parquet(f"{sf001}/comment_hits.parquet").select("documentId").distinct().count()
    assert comments.count() == counts["comments"] == all_comments
    assert stages.count() == counts["stages"]
    whole = jobs.refresh_documents(spark, sf001)
    keys = ["docket_id", "document_type", "year"]
    assert sorted(stages.select(keys).collect()) == sorted(whole.select(keys).collect())


@pytest.mark.parametrize("n", [200, 20_000])
def test_one_separated_row_is_reported(spark, n):
    pick = np.random.default_rng(0)
    rows = [(float(v), 0.0, int(pick.random() < 0.4)) for v in pick.normal(size=n - 1)] + [(0.3, 1.0, 1)]
    df = spark.createDataFrame(rows, "x double, rare double, y int")
    with pytest.raises(FitError):
        fit_logit(df, "y", ["x", "rare"])
    assert fit_logit(df, "y", ["x"]) is not None


def test_links_come_from_href_alone(spark):
    html = """a<script>x</script>b <a data-href="/wrong" href="/right">c</a>"""
    pages = spark.createDataFrame([(1, "d", "u", html)], "page_id long, docket_id string, url string, html string")
    row = extract_page_links(pages).select("text", F.col("links")).first()
    assert row["links"] == ["/right"] and row["text"].startswith("ab")
