"""How comments, drafts and finals word the phrase: contexts, claims, and wording they share.

Texts are compared as words: runs of letters, combining marks and numbers, in lower case. Wording is
compared by sequences of consecutive words, each kept as a 64-bit hash, so that a comment meets only
the dockets and sequences it could share and no two texts are ever paired to be compared.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.functions.periods import era_by_date
from uptake.functions.text import date_prefix
from uptake.operators.relational import broadcast_if_small, null_safe_join
from uptake.plans.refresh import DRAFT, FINAL, counted_document_hits
from uptake.plans.reports import response_rates

#: Search highlights and the marks that join excerpts.
MARKUP = r"(?i)</?(?:mark|em)>|&(?:hellip|nbsp);"
WORD = r"[\p{L}\p{M}\p{N}]+"
PHRASE = "environmental justice"
#: Words before and after the phrase that count as its context.
REACH = 10
#: Consecutive words that two texts must share to share wording.
SEQUENCE_WORDS = 8

#: Kinds of claim tied to the phrase, by the terms that make them.
CLAIMS = {
    "race": ("racial", "minority"),
    "income": ("low income",),
    "age": ("children", "elderly"),
    "work": ("workers",),
    "tribes": ("tribal",),
    "cumulative": ("cumulative",),
    "climate": ("climate change", "global warming"),
    "order": ("12898",),
}


def plain_text(text: Column) -> Column:
    """Lower-case text without search markup."""
    return F.lower(F.regexp_replace(text, MARKUP, " "))


def text_words(plain: Column) -> Column:
    return F.regexp_extract_all(plain, F.lit(WORD), F.lit(0))


def stage_texts(document_hits: DataFrame) -> DataFrame:
    """Excerpts of drafts and finals: ``source``, ``docket_id``, ``id``, ``posted_date``, ``plain``."""
    return counted_document_hits(document_hits).select(
        F.when(F.col("documentType") == DRAFT, "drafts").otherwise("finals").alias("source"),
        F.col("docketId").alias("docket_id"),
        F.col("documentId").alias("id"),
        date_prefix("postedDate").alias("posted_date"),
        plain_text(F.col("highlightedContent")).alias("plain"),
    )


def comment_texts(comments: DataFrame) -> DataFrame:
    """Full texts of comments, with the columns of :func:`stage_texts`."""
    plain = plain_text(F.col("comment_text")).alias("plain")
    return comments.select(F.lit("comments").alias("source"), "docket_id", "id", "posted_date", plain)


def phrase_texts(comments: DataFrame, document_hits: DataFrame, phrase: str = PHRASE) -> DataFrame:
    """Texts in which the phrase's words follow each other, with their ``era`` and ``words``."""
    between = r"[^\p{L}\p{M}\p{N}]+"
    pattern = f"(?:^|{between}){between.join(map(re.escape, phrase_words(phrase)))}(?:$|{between})"
    texts = comment_texts(comments).unionByName(stage_texts(document_hits)).where(F.rlike("plain", F.lit(pattern)))
    return texts.withColumn("era", era_by_date("posted_date")).withColumn("words", text_words(F.col("plain"))).drop("plain")


def phrase_words(phrase: str) -> list[str]:
    """The words of a phrase, which stand apart by spaces."""
    words = phrase.lower().split()
    if not words:
        raise ValueError("the phrase has no words")
    return words


def _starts_at(words: Column, phrase: list[str], at: Column) -> Column:
    return reduce(lambda a, b: a & b, (F.get(words, at + k) == word for k, word in enumerate(phrase)))


def _around(words: Column, start: Column, length: int, reach: int) -> tuple[Column, Column]:
    """The ``reach`` words before and after an occurrence at ``start``, fewer at the text's ends."""
    first = F.greatest(start - reach, F.lit(0))
    return F.slice(words, first + 1, start - first), F.slice(words, start + length + 1, F.lit(reach))


def occurrences(words: Column, phrase: list[str]) -> Column:
    """Places, from 0, where the phrase begins."""
    return F.array_compact(F.transform(words, lambda _, i: F.when(_starts_at(words, phrase, i), i)))


def phrase_context_words(texts: DataFrame, phrase: str = PHRASE, reach: int = REACH) -> DataFrame:
    """Per source and administration, the words near the phrase and the share of texts that have them.

    ``texts`` are those of :func:`phrase_texts`. Words of the phrase itself are no context.
    """
    parts = phrase_words(phrase)

    def outside(word: Column, i: Column) -> Column:
        within = reduce(lambda a, b: a | b, (_starts_at(F.col("words"), parts, i - k) for k in range(len(parts))))
        return F.when(within, F.lit(None)).otherwise(word)

    placed = texts.select(
        "source", "era", "id", occurrences(F.col("words"), parts).alias("starts"), F.transform("words", outside).alias("words")
    )
    near = F.flatten(F.transform("starts", lambda s: F.concat(*_around(F.col("words"), s, len(parts), reach))))
    # Every text also counts once under a null word, so that one pass over the texts gives both counts.
    words = F.explode(F.array_distinct(F.concat(F.array_compact(near), F.array(F.lit(None).cast("string")))))
    counts = placed.select("source", "era", "id", words.alias("word")).groupBy("source", "era", "word")
    counts = counts.agg(F.count_distinct("id").alias("documents")).checkpoint(eager=True)
    totals = counts.where("word is null").select("source", "era", F.col("documents").alias("all_documents"))
    rows = null_safe_join(counts.where("word is not null"), F.broadcast(totals), ["source", "era"])
    return rows.select("source", "era", "word", "documents", (F.col("documents") / F.col("all_documents")).alias("share"))


def claims_made(
    texts: DataFrame, claims: Mapping[str, Sequence[str]] = CLAIMS, phrase: str = PHRASE, reach: int = REACH
) -> DataFrame:
    """``texts`` of :func:`phrase_texts` with the ``claims`` they make instead of their words.

    A text makes a claim when one of its terms stands wholly before or wholly after the phrase,
    within ``reach`` words.
    """
    parts = phrase_words(phrase)

    def sides(start: Column) -> Column:
        return F.array(*(F.concat(F.lit(" "), F.array_join(s, " "), F.lit(" ")) for s in _around(F.col("words"), start, len(parts), reach)))

    # A break between the sides keeps a term from reaching across the phrase.
    near = F.array_join(F.flatten(F.transform(occurrences(F.col("words"), parts), sides)), "|")
    placed = texts.select("source", "docket_id", "id", "era", near.alias("near"))
    made = [
        F.when(reduce(lambda a, b: a | b, (F.contains("near", F.lit(f" {term.lower()} ")) for term in terms)), F.lit(claim))
        for claim, terms in claims.items()
    ]
    return placed.withColumn("claims", F.array_compact(F.array(*made))).drop("near")


def claim_shares(made: DataFrame) -> DataFrame:
    """Per source and administration, the share of texts raising the phrase that make each claim."""
    totals = made.groupBy("source", "era").agg(F.count_distinct("id").alias("all_documents"))
    rows = made.select("source", "era", "id", F.explode("claims").alias("claim"))
    counts = rows.groupBy("source", "era", "claim").agg(F.count_distinct("id").alias("documents"))
    shares = null_safe_join(counts, F.broadcast(totals), ["source", "era"])
    return shares.withColumn("share", F.col("documents") / F.col("all_documents"))


def claim_types(
    made: DataFrame, document_hits: DataFrame, prepared: DataFrame, claims: Mapping[str, Sequence[str]] = CLAIMS
) -> DataFrame:
    """Per claim, raised by comments or not: how often finals took it up, and coded comments' success.

    Covers dockets whose final has the phrase and whose draft doesn't make the claim. ``made`` comes
    from :func:`claims_made`, ``prepared`` has the hand-coded comments.
    """
    every = F.explode(F.array(*map(F.lit, claims))).alias("claim")
    finals = counted_document_hits(document_hits).where(F.col("documentType") == FINAL)
    dockets = finals.select(F.col("docketId").alias("docket_id")).distinct().select("docket_id", every)
    by_docket = made.select("docket_id", "source", F.explode("claims").alias("claim")).groupBy("docket_id", "claim")
    found = by_docket.agg(*(F.bool_or(F.col("source") == s).alias(s) for s in ("comments", "drafts", "finals")))
    flagged = dockets.join(found, ["docket_id", "claim"], "left").fillna(False, ["comments", "drafts", "finals"])
    flagged = flagged.where(~F.col("drafts")).withColumnRenamed("comments", "raised")
    uptake = response_rates(flagged, "finals", ["claim", "raised"], "not_added", "added")

    own = made.where(F.col("source") == "comments").select(F.col("id").alias("document_id"), "claims")
    coded = prepared.where(F.col("mentions_phrase") & F.col("success").isNotNull()).select("document_id", "success")
    coded = coded.join(own, "document_id", "left").select("success", "claims", every)
    raised = F.coalesce(F.array_contains("claims", F.col("claim")), F.lit(False)).alias("raised")
    success = coded.groupBy("claim", raised).agg(F.count("*").alias("coded"), F.avg("success").alias("mean_success"))

    arms = made.sparkSession.createDataFrame([(c, r) for c in claims for r in (False, True)], "claim string, raised boolean")
    rows = arms.join(uptake, ["claim", "raised"], "left").join(success, ["claim", "raised"], "left")
    rows = rows.fillna(0, ["not_added", "added", "coded"])
    return rows.select("claim", "raised", "not_added", "added", "percent", "coded", "mean_success")


def sequences(words: Column, length: int = SEQUENCE_WORDS) -> Column:
    """Hashes of all runs of ``length`` words, each once; none in shorter texts."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (length - 1), F.lit(0)))
    runs = F.transform(starts, lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, length))))
    return F.array_distinct(runs)


def _with_sequences(texts: DataFrame, length: int, *columns: str) -> DataFrame:
    worded = texts.select(*columns, text_words(F.col("plain")).alias("words"))
    return worded.select(*columns, F.explode(sequences(F.col("words"), length)).alias("sequence"))


def adopted_comment_wording(
    comments: DataFrame, document_hits: DataFrame, panel: DataFrame, length: int = SEQUENCE_WORDS
) -> DataFrame:
    """Comments that hold wording which their docket's final has and its draft lacked."""
    stages = _with_sequences(stage_texts(document_hits), length, "docket_id", "source")
    held = stages.groupBy("docket_id", "sequence").agg(F.bool_and(F.col("source") == "finals").alias("new"))
    new = held.where("new").select("docket_id", "sequence").checkpoint(eager=True)
    totals = new.groupBy("docket_id").agg(F.count("*").alias("new_sequences"))
    # Only comments on dockets with new wording are taken apart.
    texts = comment_texts(comments).join(broadcast_if_small(totals.select("docket_id")), "docket_id", "left_semi")
    shared = (
        _with_sequences(texts, length, "id", "docket_id", "posted_date")
        .join(broadcast_if_small(new), ["docket_id", "sequence"])
        .groupBy("id", "docket_id", "posted_date")
        .agg(F.count("*").alias("shared"))
    )
    finals = panel.where(F.col("document_type") == FINAL).select("docket_id", F.col("posted_date").alias("final_date"))
    return (
        shared.join(totals, "docket_id")
        .join(finals, "docket_id", "left")
        .select(
            "id",
            "docket_id",
            "shared",
            "new_sequences",
            (F.col("shared") / F.col("new_sequences")).alias("share"),
            (F.col("posted_date") < F.col("final_date")).alias("before_final"),
        )
    )


def stock_wording(document_hits: DataFrame, mentions: DataFrame, length: int = SEQUENCE_WORDS) -> DataFrame:
    """Per docket, how much of its final's wording other dockets' drafts or finals have too."""
    stages = _with_sequences(stage_texts(document_hits), length, "docket_id", "source")
    held = stages.groupBy("docket_id", "sequence").agg(F.bool_or(F.col("source") == "finals").alias("in_final"))
    held = held.checkpoint(eager=True)
    # A sequence whose first and last docket differ stands in several; no list of dockets is needed.
    spread = held.groupBy("sequence").agg((F.min("docket_id") != F.max("docket_id")).alias("stock"))
    rows = held.where("in_final").join(spread, "sequence").groupBy("docket_id")
    counts = rows.agg(F.count("*").alias("sequences"), F.count_if("stock").alias("stock"))
    flags = mentions.select("docket_id", "cohort", F.col("comment_hit").alias("in_comments"))
    return counts.join(flags, "docket_id", "left").select(
        "docket_id", "cohort", "in_comments", "sequences", "stock", (F.col("stock") / F.col("sequences")).alias("share")
    )
