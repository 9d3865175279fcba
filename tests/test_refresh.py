import datetime as dt

import pandas as pd

from uptake import jobs
from uptake.plans.corpus import Corpus


def test_load_document_export_validates_and_quarantines(spark, sf001):
    raw = pd.read_parquet(f"{sf001}/rule_documents.parquet")

    def valid(v):
        if v is None or len(v[:10]) != 10:
            return False
        try:
            dt.date.fromisoformat(v[:10])
            return True
        except ValueError:
            return False

    ok = raw[raw.postedDate.map(valid)]
    out = jobs.load_document_export(spark, sf001).toPandas()
    assert out.id.is_unique
    assert set(out.id) == set(ok.documentId)
    quarantine = Corpus.of(spark, sf001).quarantine.toPandas()
    assert set(quarantine.documentId) == set(raw[~raw.postedDate.map(valid)].documentId)
    assert quarantine.reason.notna().all()


def test_ingest_comment_hits_is_idempotent(spark, sf001):
    first = jobs.ingest_comment_hits(spark, sf001).toPandas()
    second = jobs.ingest_comment_hits(spark, sf001).toPandas()
    assert first.id.is_unique and second.id.is_unique
    assert set(first.id) == set(pd.read_parquet(f"{sf001}/comment_hits.parquet").documentId)
    cols = ["id", "docket_id", "posted_date", "number_of_comments_received"]
    def key(d):
        return d[cols].sort_values("id").reset_index(drop=True)

    pd.testing.assert_frame_equal(key(first), key(second))


def test_refresh_documents_one_row_per_docket_and_stage(spark, sf001):
    out = jobs.refresh_documents(spark, sf001).toPandas()
    assert not out.duplicated(["docket_id", "document_type"]).any()
    stages = pd.read_parquet(f"{sf001}/rule_stages.parquet")
    assert set(zip(stages.docket_id, stages.document_type)) <= set(zip(out.docket_id, out.document_type))


def test_refresh_raw_data_counts(spark, sf001):
    counts = {r.table_name: r.rows for r in jobs.refresh_raw_data(spark, sf001).collect()}
    assert counts["stages"] == jobs.refresh_documents(spark, sf001).count()
    assert counts["comments"] == jobs.ingest_comment_hits(spark, sf001).count()
    assert counts["finals_draft_had_phrase"] + counts["finals_draft_lacked_phrase"] == counts["final_hits"]
    again = {r.table_name: r.rows for r in jobs.refresh_raw_data(spark, sf001).collect()}
    assert again == counts


def test_refresh_mentions_rerun_is_stable(spark, sf001):
    a = sorted(jobs.refresh_mentions(spark, sf001).collect())
    b = sorted(jobs.refresh_mentions(spark, sf001).collect())
    assert a == b
    assert all(r.draft_hit is not None and r.final_hit is not None and r.comment_hit is not None for r in a)
