"""Contexts, claims and shared wording equal plain Python over all texts."""

import datetime as dt
from collections import defaultdict

import pytest
import regex

from uptake import jobs
from uptake.plans import wording as W
from uptake.plans.corpus import Corpus

PARTS = ["environmental", "justice"]


def words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", regex.sub(r"(?i)</?(?:mark|em)>|&(?:hellip|nbsp);", " ", text or "").lower())


def starts(ws):
    return [i for i in range(len(ws) - 1) if ws[i : i + 2] == PARTS]


def runs(ws, n=8):
    return {tuple(ws[i : i + n]) for i in range(len(ws) - n + 1)}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_dir):
    """A folder with all its texts as (source, docket, id, era, date, words)."""
    folder = f"{data_dir}/{request.param}"
    c = Corpus.of(spark, folder)
    from uptake.functions.periods import era_by_date

    texts = W.comment_texts(c.comments).unionByName(W.stage_texts(c.document_hits)).drop("plain")
    raw = c.comments.selectExpr("'comments' source", "docket_id", "id", "posted_date", "comment_text text").unionByName(
        W.counted_document_hits(c.document_hits).selectExpr(
            "if(documentType = 'Rule', 'finals', 'drafts') source", "docketId docket_id", "documentId id",
            "try_to_date(substr(postedDate, 1, 10)) posted_date", "highlightedContent text",
        )
    )
    assert texts.count() == raw.count()
    rows = raw.withColumn("era", era_by_date("posted_date")).collect()
    return folder, c, [(r.source, r.docket_id, r.id, r.era, r.posted_date, words(r.text)) for r in rows]


def test_context_words(spark, case):
    folder, _, texts = case
    found, totals = defaultdict(set), defaultdict(set)
    for source, _, id_, era, _, ws in texts:
        at = starts(ws)
        own = {i + k for i in at for k in (0, 1)}
        if at:
            totals[source, era].add(id_)
        for i in at:
            for j in (*range(max(0, i - 10), i), *range(i + 2, min(len(ws), i + 12))):
                if j not in own:
                    found[source, era, ws[j]].add(id_)
    want = {(*k, len(v), len(v) / len(totals[k[:2]])) for k, v in found.items()}
    got = [tuple(r) for r in jobs.phrase_context_words(spark, folder).collect()]
    assert len(got) == len(want) > 0
    assert set(got) == want


def test_claims(spark, case):
    folder, c, texts = case
    made = defaultdict(set)
    own = defaultdict(set)
    for source, docket, id_, _, _, ws in texts:
        for i in starts(ws):
            for side in (ws[max(0, i - 10) : i], ws[i + 2 : i + 12]):
                for claim, terms in W.CLAIMS.items():
                    if any(f" {t} " in f" {' '.join(side)} " for t in terms):
                        made[claim, source].add(docket)
                        if source == "comments":
                            own[claim].add(id_)
    finals = {t[1] for t in texts if t[0] == "finals"}
    coded = [(r.document_id, r.success) for r in c.prepared.collect() if r.mentions_phrase and r.success is not None]
    want = {}
    for claim in W.CLAIMS:
        for raised in (False, True):
            dockets = {d for d in finals - made[claim, "drafts"] if (d in made[claim, "comments"]) == raised}
            added = len(dockets & made[claim, "finals"])
            scores = [s for id_, s in coded if (id_ in own[claim]) == raised]
            percent = round(100 * added / len(dockets)) if dockets else None
            mean = pytest.approx(sum(scores) / len(scores)) if scores else None
            want[claim, raised] = (len(dockets) - added, added, percent, len(scores), mean)
    got = {(r.claim, r.raised): tuple(r)[2:] for r in jobs.claim_types(spark, folder).collect()}
    assert got == want


def test_adopted_wording(spark, case):
    folder, c, texts = case
    held = {s: defaultdict(set) for s in ("drafts", "finals")}
    for source, docket, _, _, _, ws in texts:
        if source != "comments":
            held[source][docket] |= runs(ws)
    new = {d: s - held["drafts"][d] for d, s in held["finals"].items()}
    dates = {r.docket_id: r.posted_date for r in c.panel.where("document_type = 'Rule'").collect()}
    want = set()
    for source, docket, id_, _, posted, ws in texts:
        if source == "comments" and (shared := len(runs(ws) & new.get(docket, set()))):
            before = posted < dates[docket] if posted and dates.get(docket) else None
            want.add((id_, docket, shared, len(new[docket]), shared / len(new[docket]), before))
    got = [tuple(r) for r in jobs.adopted_comment_wording(spark, folder).collect()]
    assert len(got) == len(want)
    assert set(got) == want


def test_stock_wording(spark, case):
    folder, c, texts = case
    finals, dockets = defaultdict(set), defaultdict(set)
    for source, docket, _, _, _, ws in texts:
        if source != "comments":
            for run in runs(ws):
                dockets[run].add(docket)
                if source == "finals":
                    finals[docket].add(run)
    flags = {r.docket_id: (r.cohort, r.comment_hit) for r in c.mentions.collect()}
    want = set()
    for docket, own in finals.items():
        stock = sum(len(dockets[run]) > 1 for run in own)
        want.add((docket, *flags[docket], len(own), stock, stock / len(own)))
    got = [tuple(r) for r in jobs.stock_wording(spark, folder).collect()]
    assert len(got) == len(want) > 0
    assert set(got) == want


def test_adopted_wording_of_made_up_texts(spark):
    """Texts made up for this test: a comment's sentence enters the final, whatever its case and marks."""
    day = dt.date(2015, 1, 1)
    sentence = "Monitors must stand within one mile of every affected school"
    comments = spark.createDataFrame(
        [("A-1-1", "A-1", day, f"We ask: {sentence}!"), ("A-1-2", "A-1", day, "No."), ("A-1-3", "A-1", None, None), ("B-1-1", "B-1", day, sentence)],
        "id string, docket_id string, posted_date date, comment_text string",
    )
    hits = spark.createDataFrame(
        [
            ("A-1", "A-1-9", "Rule", None, "2016-01-01", sentence.upper().replace(" ", "&nbsp;")),
            ("A-1", "A-1-8", "Proposed Rule", None, None, "Monitors must stand within one mile of every plant"),
            ("B-1", "B-1-8", "Proposed Rule", None, None, sentence),
            ("B-1", "B-1-9", "Rule", None, None, sentence),
        ],
        "docketId string, documentId string, documentType string, subtype string, postedDate string, highlightedContent string",
    )
    panel = spark.createDataFrame([("A-1", "Rule", dt.date(2016, 1, 1))], "docket_id string, document_type string, posted_date date")
    rows = W.adopted_comment_wording(comments, hits, panel).collect()
    # The draft has the first of the sentence's three runs of eight words.
    assert [tuple(r) for r in rows] == [("A-1-1", "A-1", 2, 2, 1.0, True)]
