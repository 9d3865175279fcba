"""Jobs without reference SQL, checked against brute force on the sf0.01 tables."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from uptake import jobs


@pytest.fixture(scope="module")
def raw(sf001):
    return {t: pd.read_parquet(f"{sf001}/{t}.parquet") for t in ("comment_hits", "docket_pages", "coded_comments")}


def comments_frame(raw):
    df = raw["comment_hits"].drop_duplicates("documentId").copy()
    df["docket_id"] = df["documentId"].str.replace(r"-[0-9]+$", "", regex=True)
    return df


def test_comment_word_counts(spark, sf001, raw):
    df = comments_frame(raw)
    df["w"] = [0 if t is None else sum(1 for tok in t.split() if any(ch.isalnum() for ch in tok)) for t in df.commentText]
    want = df.groupby("docket_id").agg(comments=("w", "size"), words=("w", "sum"), max_words=("w", "max"))
    got = jobs.comment_word_counts(spark, sf001).toPandas().set_index("docket_id").sort_index()
    pd.testing.assert_frame_equal(got, want.sort_index(), check_dtype=False)


def test_approx_distinct_organizations_within_bounds(spark, sf001, raw):
    df = comments_frame(raw)
    df = df[df.organization.notna()]
    df["name"] = df.organization.str.strip().str.lower()
    exact = df.groupby("agencyId").agg(rows=("name", "size"), orgs=("name", "nunique"))
    got = jobs.approx_distinct_organizations(spark, sf001).toPandas().set_index("agency_id")
    assert set(got.index) == set(exact.index)
    for a, r in exact.iterrows():
        assert got.loc[a, "exact_rows"] == r.rows
        assert abs(got.loc[a, "organizations"] - r.orgs) <= max(0.05 * r.orgs, 2)


def test_approx_comment_quantiles_within_rank_error(spark, sf001):
    panel = jobs.build_panel(spark, sf001).toPandas()
    finals = panel[(panel.document_type == "Rule") & panel.comments.notna()]
    got = jobs.approx_comment_quantiles(spark, sf001).toPandas()
    for _, r in got.iterrows():
        vals = np.sort(finals[finals.agency.eq(r.agency) if r.agency is not None else finals.agency.isna()].comments.to_numpy())
        assert len(vals) == r.rules
        tol = max(1, math.ceil(0.01 * len(vals)))
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = q * (len(vals) - 1)
            ranks = np.nonzero(vals == v)[0]
            assert len(ranks) and min(abs(ranks - target)) <= tol + 1


def test_sample_dockets_is_whole_and_seeded(spark, sf001, raw):
    a = jobs.sample_dockets(spark, sf001, n=5, seed=11).toPandas()
    b = jobs.sample_dockets(spark, sf001, n=5, seed=11).toPandas()
    assert a.sort_values("id").equals(b.sort_values("id"))
    df = comments_frame(raw)
    chosen = set(a.docket_id)
    assert len(chosen) == 5
    assert set(a.id) == set(df[df.docket_id.isin(chosen)].documentId)
    big = jobs.sample_dockets(spark, sf001, n=10_000, seed=11).toPandas()
    assert len(big) == len(df)


def test_top_organizations_order(spark, sf001):
    board = jobs.organization_leaderboard(spark, sf001).toPandas()
    want = board.sort_values(["total_comments", "dockets", "organization"], ascending=[False, False, True]).head(20)
    got = jobs.top_organizations(spark, sf001).toPandas()
    assert list(got["rank"]) == list(range(1, len(want) + 1))
    assert list(got.organization) == list(want.organization)


def test_form_letter_clusters_match_brute_force(spark, sf001, raw):
    df = comments_frame(raw)
    sets = {}
    for i, t in zip(df.documentId, df.commentText):
        if t is None:
            continue
        words = re.sub(r"\s+", " ", t.lower()).strip().split(" ")
        if len(words) >= 10:
            sets[i] = frozenset(" ".join(words[k : k + 5]) for k in range(len(words) - 4))
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    ids = sorted(sets, key=lambda i: len(sets[i]))
    sizes = [len(sets[i]) for i in ids]
    import bisect

    for n, a in enumerate(ids):
        hi = bisect.bisect_right(sizes, sizes[n] / 0.8)
        for b in ids[n + 1 : hi]:
            inter = len(sets[a] & sets[b])
            if inter / (len(sets[a]) + len(sets[b]) - inter) >= 0.8:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for i in sets:
        members[find(i)].append(i)
    want = {i: (min(m), len(m)) for m in members.values() if len(m) > 1 for i in m}
    got = {r.id: (r.cluster_id, r.cluster_size) for r in jobs.form_letter_clusters(spark, sf001).collect()}
    agree = sum(1 for i in want if got.get(i) == want[i])
    assert agree >= 0.95 * len(want)
    sizes_found = Counter(c for c, _ in got.values())
    assert all(sizes_found[c] == s for c, s in got.values())


def test_comment_arrivals_stream_matches_batch_and_reruns(spark, sf001, raw):
    df = comments_frame(raw)
    head = df.postedDate.str.slice(0, 10)
    df["posted_date"] = pd.to_datetime(head.where(head.str.len() == 10), format="%Y-%m-%d", errors="coerce").dt.date
    want = df.dropna(subset=["posted_date"]).groupby(["docket_id", "posted_date"]).size()
    first = jobs.comment_arrivals_stream(spark, sf001).toPandas().set_index(["docket_id", "posted_date"]).n.sort_index()
    again = jobs.comment_arrivals_stream(spark, sf001).toPandas().set_index(["docket_id", "posted_date"]).n.sort_index()
    assert first.to_dict() == want.sort_index().to_dict()
    assert again.to_dict() == first.to_dict()


def test_correlation_matches_numpy(spark, sf001):
    linked = jobs.link_coded_outcomes(spark, sf001).toPandas()
    rows = linked[linked.in_draft & linked.success.notna() & linked.changed.notna()]
    got = jobs.correlation_success_change(spark, sf001).first()
    assert got.n == len(rows)
    if got.r is not None:
        r = np.corrcoef(rows.success, rows.changed.astype(float))[0, 1]
        assert abs(got.r - r) < 1e-9
        assert abs(got.ci_low - math.tanh(math.atanh(r) - 1.959964 / math.sqrt(len(rows) - 3))) < 1e-9


def test_ols_success_matches_least_squares(spark, sf001):
    fit = jobs.fit_ols_success(spark, sf001).toPandas().set_index("term")
    prepared = jobs.prepare_coded_comments(spark, sf001).toPandas()
    linked = jobs.link_coded_outcomes(spark, sf001).toPandas()[["seq", "in_draft", "added"]]
    d = prepared.merge(linked, on="seq")
    d = d[~d.in_draft].dropna(subset=["success", "added", "era", "coalition_size", "position"])
    eras = [e for e in ["Clinton", "G. W. Bush", "Obama", "Trump", "Biden", "Harris"] if e in set(d.era)]
    pos = sorted(set(d.position))
    cols = {"(Intercept)": np.ones(len(d)), "added": d.added.astype(float).to_numpy()}
    cols.update({f"era{e}": (d.era == e).astype(float).to_numpy() for e in eras[1:]})
    cols["coalition_size"] = d.coalition_size.astype(float).to_numpy()
    cols.update({f"position{p}": (d.position == p).astype(float).to_numpy() for p in pos[1:]})
    names = [n for n in cols if n in fit.index]
    X = np.column_stack([cols[n] for n in names])
    b, *_ = np.linalg.lstsq(X, d.success.to_numpy(), rcond=None)
    np.testing.assert_allclose(fit.loc[names, "estimate"].to_numpy(), b, rtol=1e-7, atol=1e-9)


def test_rate_labels(spark, sf001):
    rates = {r.in_comments: r for r in jobs.added_response_rates(spark, sf001).collect()}
    for r in jobs.rate_labels(spark, sf001).collect():
        total = rates[r.in_comments].not_added + rates[r.in_comments].added
        assert r.total == total and r.total_text == f"{total:,}"
        assert r.percent_text == f"{round(1000 * rates[r.in_comments].added / total) / 10:.1f}%"
        assert r.label.endswith(f"N = {total:,}")


def test_success_score_density_integrates_to_one(spark, sf001):
    out = jobs.success_score_density(spark, sf001).toPandas()
    for _, g in out.groupby("mentions_phrase"):
        g = g.sort_values("point")
        assert len(g) == 512
        assert abs(np.trapezoid(g.density, g.x) - 1) < 0.01


def test_normalize_column_names(spark, sf001):
    out = {(r.table_name, r.raw_name): r.name for r in jobs.normalize_column_names(spark, sf001).collect()}
    assert out[("comment_hits", "commentOnDocumentId")] == "comment_on_id"
    assert out[("rule_documents", "documentId")] == "id"
    assert out[("document_hits", "frDocNum")] == "fr_doc_num"


def test_form_letter_share_is_consistent(spark, sf001):
    share = jobs.form_letter_share(spark, sf001).toPandas()
    clusters = jobs.form_letter_clusters(spark, sf001).toPandas()
    assert share.clustered.sum() == len(clusters)
    assert (share.clustered <= share.comments).all() and (share.weighted_clustered <= share.weighted).all()
    assert ((share.share >= 0) & (share.share <= 1)).all()


def test_extract_page_links_matches_html_parser(spark, sf001, raw):
    from html.parser import HTMLParser

    class Links(HTMLParser):
        def __init__(self):
            super().__init__(convert_charrefs=False)
            self.links = []

        def handle_starttag(self, tag, attrs):
            if tag == "a":
                self.links += [v for k, v in attrs if k == "href" and v is not None]

    got = {r.page_id: r for r in jobs.extract_page_links(spark, sf001).collect()}
    for page_id, html in zip(raw["docket_pages"].page_id, raw["docket_pages"].html):
        if html is None:
            assert got[page_id].links == [] and got[page_id].text is None
            continue
        parser = Links()
        parser.feed(html)
        assert got[page_id].links == parser.links
        assert "<" not in got[page_id].text and "  " not in got[page_id].text


def test_campaign_phrase_comments_split_phrase_hits(spark, sf001):
    hits = jobs.phrase_comments(spark, sf001).toPandas()
    clustered = set(jobs.form_letter_clusters(spark, sf001).toPandas().id)
    hits = hits.assign(c=hits.id.isin(clustered))
    want = hits.groupby("docket_id").agg(phrase_comments=("c", "size"), campaign_comments=("c", "sum")).sort_index()
    got = jobs.campaign_phrase_comments(spark, sf001).toPandas().set_index("docket_id").sort_index()
    assert list(got.index) == list(want.index)
    assert list(got.phrase_comments) == list(want.phrase_comments)
    assert list(got.campaign_comments) == list(want.campaign_comments)
    assert (got.individual_comments == got.phrase_comments - got.campaign_comments).all()
    assert want.campaign_comments.sum() > 0


def test_campaign_phrase_comments_on_odd_rows(spark, data_dir):
    got = jobs.campaign_phrase_comments(spark, f"{data_dir}/odd").collect()
    assert all(r.phrase_comments == r.campaign_comments + r.individual_comments for r in got)
    assert all(0.0 <= r.campaign_share <= 1.0 for r in got)


def test_drafts_of_agencies_left_out_do_not_count(spark):
    """A final is direct when its only draft stands under an agency that never used the phrase."""
    from uptake.plans import panel as P

    def row(docket, stage, agency, final):
        return (docket, stage, agency, "Obama", 2010, 5, False, final, False, 0)

    schema = ("docket_id string, document_type string, agency string, era string, year int, comments bigint, "
              "in_draft boolean, in_final boolean, in_comments boolean, mention_comments_recoded bigint")
    panel = spark.createDataFrame([
        row("a", "Proposed Rule", "NEVER", True), row("a", "Rule", "USES", True),
        row("b", "Proposed Rule", "USES", False), row("b", "Rule", "USES", False),
    ], schema)
    kept = spark.createDataFrame([("USES",)], "agency string")
    direct = {r.docket_id: r.direct for r in P.stage_cohorts(panel, kept).where("document_type = 'Rule'").collect()}
    assert direct == {"a": True, "b": False}
