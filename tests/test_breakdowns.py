"""Breakdowns of rates and shares, against pandas over the cohort and the panel."""

import pytest

from uptake import jobs


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (jobs.changed_rates_by_era, ["era", "in_comments"]),
        (jobs.changed_rates_by_agency, ["agency", "in_comments"]),
        (jobs.changed_rates_by_volume, ["many_mentions"]),
    ],
)
def test_changed_rates(spark, sf001, job, keys):
    cohort = jobs.changed_cohort(spark, sf001).toPandas()
    cohort["many_mentions"] = cohort.mention_comments >= 10
    groups = cohort.groupby(keys, dropna=False).changed.agg(["sum", "count"])
    want = {(*(key if isinstance(key, tuple) else (key,)), n - yes, yes, round(100 * yes / n)) for key, yes, n in groups.itertuples()}
    assert want == {tuple(row) for row in job(spark, sf001).collect()}


def test_changed_rate_breakdowns(spark, sf001):
    cohort = jobs.changed_cohort(spark, sf001).toPandas()
    cohort["volume"] = [None if c != c else "10 or more comments" if c >= 10 else "Fewer than 10 comments" for c in cohort.comments]
    want = set()
    for name, keys in (("era", ["era", "in_comments"]), ("agency", ["agency", "in_comments"]), ("volume", ["volume"])):
        for key, part in cohort.groupby(keys, dropna=False):
            level, *split = [None if v != v else v for v in key]
            yes, n = int(part.changed.sum()), len(part)
            want.add((name, level, split[0] if split else None, n - yes, yes, round(100 * yes / n)))
    assert want == {tuple(row) for row in jobs.changed_rate_breakdowns(spark, sf001).collect()}


def test_mention_shares_by_era(spark, sf001):
    panel = jobs.build_panel(spark, sf001).toPandas()
    panel = panel[panel.agency.isin(panel[panel.in_final].agency)]
    ends = {"Clinton": 2000, "G. W. Bush": 2008, "Obama": 2016, "Trump": 2020, "Biden": 2024}
    panel["era"] = [next((era for era, end in ends.items() if year <= end), None) for year in panel.year]
    drafts = panel[panel.document_type == "Proposed Rule"]
    rows = jobs.mention_shares_by_era(spark, sf001).collect()
    assert {row.era_by_year for row in rows} == set(panel.era)
    for row in rows:
        mine = drafts[drafts.era == row.era_by_year]
        assert row.draft_dockets == mine.docket_id.nunique()
        assert row.draft_mention_dockets == mine[mine.in_draft].docket_id.nunique()
        assert row.dockets == panel[panel.era == row.era_by_year].docket_id.nunique()


def test_routes_cover_the_cohort(spark, sf001):
    rows = {r.route: r for r in jobs.cluster_campaign_uptake(spark, sf001).collect()}
    cohort = jobs.added_cohort(spark, sf001)
    assert sum(r.added + r.not_added for r in rows.values()) == cohort.count()
    assert sum(r.added for r in rows.values()) == cohort.where("added").count()
