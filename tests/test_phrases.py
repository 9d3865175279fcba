"""Many phrases in one pass give what each gives alone."""

from pyspark.sql import functions as F

from uptake import jobs
from uptake.plans import phrases as Ph
from uptake.plans.corpus import Corpus

PHRASES = ("environmental justice", "Justice", "climate change")


def test_phrases_are_found_wherever_they_overlap(spark):
    texts = ["Environmental JUSTICE now", "justice", "climate  change", None, "", "the climate changed", "injustice"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = {r.i: r.found for r in df.select("i", Ph.phrases_in(F.col("text"), PHRASES).alias("found")).collect()}
    for i, text in enumerate(texts):
        assert found[i] == sorted(p for p in PHRASES if text and p.lower() in text.lower())


def test_phrases_together_equal_phrases_apart(spark, sf001):
    c = Corpus.of(spark, sf001)
    inputs = c.stages.checkpoint(), c.document_hits, c.comment_hits

    def tables(phrases):
        panel, added = Ph.phrase_cohorts(*inputs, phrases)
        return [{tuple(r) for r in Ph.split_key(df, "docket_id", "agency").collect()} for df in (panel, added)]

    together = tables(PHRASES)
    apart = [tables([phrase]) for phrase in PHRASES]
    for k, rows in enumerate(together):
        assert rows == set().union(*(own[k] for own in apart))
    assert len({r[0] for r in together[0]}) == len(PHRASES)


def test_rates_sum_to_the_cohort(spark, sf001):
    rows = jobs.phrase_response_rates(spark, sf001, PHRASES).collect()
    c = Corpus.of(spark, sf001)
    _, added = Ph.phrase_cohorts(c.stages, c.document_hits, c.comment_hits, PHRASES)
    assert sum(r.added + r.not_added for r in rows) == added.count() > 0
