"""The stream of comment arrivals takes many small files in one batch, with the same counts for any batch size."""

from uptake.sources.io import VersionedTable
from uptake.sources.schemas import COMMENT_HITS
from uptake.streaming.arrivals import run_comment_arrivals


def test_small_files_share_a_batch(spark, scratch):
    # Made-up comments, each in two of the files: a docket's comment i was posted on day i % 3 + 1.
    names = COMMENT_HITS.fieldNames()
    for part in range(6):
        known = [{"documentId": f"D-1-{i}", "postedDate": f"2020-01-0{i % 3 + 1}"} for i in (part, (part + 1) % 6)]
        rows = spark.createDataFrame([tuple(row.get(name) for name in names) for row in known], COMMENT_HITS)
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/hits")
    whole = run_comment_arrivals(spark, f"{scratch}/hits", f"{scratch}/whole", f"{scratch}/whole-progress")
    parts = run_comment_arrivals(spark, f"{scratch}/hits", f"{scratch}/parts", f"{scratch}/parts-progress", batch_bytes=1)
    assert VersionedTable(spark, f"{scratch}/whole").committed() == [1]
    assert VersionedTable(spark, f"{scratch}/parts").committed() == [1, 2, 3, 4, 5, 6]
    counts = [("D-1", f"2020-01-0{day}", 2) for day in (1, 2, 3)]
    for table in (whole, parts):
        assert sorted((r.docket_id, str(r.posted_date), r.n) for r in table.collect()) == counts
