"""The panel for many phrases at once.

One pass over the texts finds every phrase, with an automaton that reads a text once however many
phrases there are. From then on the phrase is part of each docket's and agency's key, so the jobs that
build a panel and its cohorts for one phrase do so for all of them, in the same number of steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.functions.text import clean_snippet
from uptake.plans import panel as P
from uptake.plans import refresh as R
from uptake.plans import reports as Rep

#: Stands between a phrase and a key, and for a key that is null.
BREAK, NO_KEY = "\x1f", "\x1e"


def phrases_in(text: Column, phrases: Iterable[str]) -> Column:
    """The ``phrases`` that a text holds, ignoring case; also those that overlap or hold each other."""
    wanted = {phrase.lower(): phrase for phrase in phrases}
    if "" in wanted or not wanted:
        raise ValueError("phrases must have at least one letter each")

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for lower, phrase in wanted.items():
            automaton.add_word(lower, phrase)
        automaton.make_automaton()
        for batch in texts:
            yield batch.map(lambda s: sorted({phrase for _, phrase in automaton.iter(s.lower())}) if s else [])

    return find(text)


def _keyed(key: str) -> Column:
    return F.concat("phrase", F.lit(BREAK), F.coalesce(F.col(key), F.lit(NO_KEY)))


def _with_phrases(rows: DataFrame, found: Column, keys: list[str]) -> DataFrame:
    """A row for each phrase, which becomes part of the ``keys``."""
    rows = rows.withColumn("phrase", F.explode(found))
    return rows.withColumns({key: _keyed(key) for key in keys}).drop("phrase")


def split_key(df: DataFrame, *keys: str) -> DataFrame:
    """``phrase`` as a column of its own again, and the ``keys`` as they were."""
    own = {key: F.nullif(F.substring_index(key, BREAK, -1), F.lit(NO_KEY)) for key in keys}
    return df.select(F.substring_index(keys[0], BREAK, 1).alias("phrase"), *(own.get(c, F.col(c)).alias(c) for c in df.columns))


def phrase_cohorts(
    stages: DataFrame, document_hits: DataFrame, comment_hits: DataFrame, phrases: Iterable[str]
) -> tuple[DataFrame, DataFrame]:
    """The panel and the added cohort of every phrase; docket and agency keys carry the phrase.

    A phrase counts where an excerpt of a document, or a comment's text or excerpt, holds it.
    """
    phrases = list(dict.fromkeys(phrases))
    excerpt = clean_snippet("highlightedContent")
    documents = document_hits.select("docketId", "agencyId", "documentType", "subtype", phrases_in(excerpt, phrases).alias("found"))
    text = F.concat_ws("\n", "commentText", excerpt)
    comments = comment_hits.select("documentId", "agencyId", phrases_in(text, phrases).alias("found"))
    documents = _with_phrases(documents, F.col("found"), ["docketId", "agencyId"])
    comments = _with_phrases(comments, F.col("found"), ["documentId", "agencyId"]).checkpoint(eager=True)
    dockets = _with_phrases(stages, F.array(*map(F.lit, phrases)), ["docket_id", "agency"])
    panel = P.build_panel(dockets, R.refresh_mentions(documents, comments), comments).checkpoint(eager=True)
    profile = P.agency_profile(panel)
    return panel, P.added_cohort(P.stage_cohorts(panel, profile), panel, profile)


def phrase_response_rates(
    stages: DataFrame, document_hits: DataFrame, comment_hits: DataFrame, phrases: Iterable[str]
) -> DataFrame:
    """Per phrase, how often finals added it to drafts that lacked it, with and without comments on it."""
    _, added = phrase_cohorts(stages, document_hits, comment_hits, phrases)
    return Rep.added_response_rates(split_key(added, "docket_id", "agency"), ["phrase", "in_comments"])
