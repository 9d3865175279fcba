"""The panel after several exports equals one built from all records at once."""

import pytest
from pyspark.sql import functions as F

from uptake import jobs
from uptake.plans import upkeep as U
from uptake.sources.io import read_table


@pytest.fixture(scope="module")
def records(spark, data_dir):
    return U.Records(*(read_table(spark, f"{data_dir}/sf0.01", n) for n in ("rule_stages", "rule_documents", "document_hits", "comment_hits")))


def keyed(df):
    return {(r.docket_id, r.document_type): r for r in df.collect()}


def test_exports_in_any_parts_give_the_whole_panel(spark, records):
    part = F.pmod(F.xxhash64("documentId"), F.lit(3))
    panel = U.panel_of(records.where(part == 0)).checkpoint()
    for k in (1, 2, 2):  # the last export is loaded twice
        before = panel
        arrived = records.where(part == k).dockets()
        panel = U.updated_panel(panel, records.where(part <= k), arrived).checkpoint()
    assert U.panel_changes(before, panel).count() == 0
    assert keyed(panel) == keyed(U.panel_of(records))


def test_dockets_without_news_are_not_built_again(spark, records):
    panel = U.panel_of(records).withColumn("docket_title", F.lit("kept as it was")).checkpoint()
    one = panel.select("docket_id").orderBy("docket_id").limit(1).checkpoint()
    updated = keyed(U.updated_panel(panel, records, one))
    renewed = {key for key, row in updated.items() if row.docket_title != "kept as it was"}
    assert {docket for docket, _ in renewed} == {one.first().docket_id} and updated.keys() == keyed(panel).keys()


def test_changes_name_their_columns(spark, sf001):
    early = F.col("lastModifiedDate") < F.lit("2020-01-01").cast("timestamp")
    records = U.Records(*(read_table(spark, sf001, n) for n in ("rule_stages", "rule_documents", "document_hits", "comment_hits")))
    old, new = keyed(U.panel_of(records.where(early))), keyed(jobs.build_panel(spark, sf001))
    want = {}
    for key, row in new.items():
        names = [c for c in U.WATCHED if key in old and old[key][c] != row[c]]
        if key not in old or names:
            want[key] = (key not in old, names, *(row[c] for c in U.WATCHED))
    got = {(r.docket_id, r.document_type): tuple(r)[2:] for r in jobs.panel_changes(spark, sf001).collect()}
    assert got == want and any(names for _, names, *_ in want.values())
