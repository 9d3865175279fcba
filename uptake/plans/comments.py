"""Comment-side jobs: phrase checks, organizations, form letters, word counts, samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uptake.functions.text import (
    clean_snippet,
    display_case,
    normalize_space,
    parent_id,
    word_count,
)
from uptake.operators.sketches import histogram, sample_keys, seeded_key
from uptake.plans.refresh import DRAFT, FINAL, counted_document_hits

DEFAULT_PHRASE = "environmental justice"

# Organization names that are placeholders rather than organizations (matched ignoring case):
# substrings anywhere, and whole names.
PLACEHOLDER_PARTS = ("unknown", "404error", "broken link", "anonymous", "knowwho", "individuals", "n/a")
PLACEHOLDER_NAMES = ("NA", "N")


def trim_space(c):
    """Strip leading and trailing Unicode white space."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def placeholder_name(c):
    """True for junk organization names (see ``PLACEHOLDER_PARTS`` and ``PLACEHOLDER_NAMES``)."""
    parts = "|".join(PLACEHOLDER_PARTS)
    names = "|".join(PLACEHOLDER_NAMES)
    return F.col(c).rlike(f"(?iu)({parts})|^({names})$")


def clean_hit_snippets(document_hits: DataFrame) -> DataFrame:
    rows = document_hits.where(F.col("highlightedContent").isNotNull())
    rows = rows.select("documentId", "highlightedContent").distinct()
    return rows.withColumn("summary", clean_snippet("highlightedContent"))


def holds(column: str, phrase: str) -> Column:
    """Whether ``column`` holds ``phrase`` literally, ignoring case; false for null."""
    return F.coalesce(F.lower(column).contains(F.lit(phrase.lower())), F.lit(False))


def has_phrase(phrase: str) -> Column:
    """Whether a comment's excerpt or full text holds ``phrase``."""
    return holds("highlighted_content", phrase) | holds("comment_text", phrase)


def phrase_comments(comments: DataFrame, phrase: str = DEFAULT_PHRASE) -> DataFrame:
    """Comments whose excerpt or full text holds ``phrase`` literally, ignoring case."""
    in_excerpt, in_text = holds("highlighted_content", phrase), holds("comment_text", phrase)
    out = comments.select("id", "docket_id", in_excerpt.alias("in_excerpt"), in_text.alias("in_text"))
    return out.where(F.col("in_excerpt") | F.col("in_text"))


def organization_leaderboard(comments: DataFrame) -> DataFrame:
    rows = comments.where(F.col("organization").isNotNull() & (F.col("organization") != "NA"))
    rows = rows.withColumn("organization", trim_space("organization"))
    rows = rows.where(~placeholder_name("organization"))
    out = rows.groupBy("organization").agg(
        F.count_distinct("docket_id").alias("dockets"),
        F.count(F.lit(1)).alias("unique_comments"),
        F.coalesce(F.sum("number_of_comments_received"), F.lit(0)).cast("bigint").alias("total_comments"),
    )
    return out.select(
        "organization", display_case("organization").alias("display_name"), "dockets", "unique_comments",
        "total_comments",
    )


def top_organizations(leaderboard: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` organizations with most weighted comments (ties: more dockets, then name).

    A top-k (per-partition take-ordered, then merge); the rank window runs over k rows only.
    """
    order = [F.col("total_comments").desc(), F.col("dockets").desc(), F.col("organization").asc()]
    top = leaderboard.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "organization", "dockets", "unique_comments", "total_comments")


def organization_dockets(comments: DataFrame, panel: DataFrame) -> DataFrame:
    finalized = panel.where(F.col("document_type") == FINAL).select("docket_id").distinct()
    rows = comments.where(F.col("organization").isNotNull() & (F.col("organization") != "NA"))
    rows = rows.join(finalized, "docket_id", "left_semi")
    cells = rows.groupBy("organization", "docket_id").agg(
        F.count(F.lit(1)).alias("unique_comments"),
        F.coalesce(F.sum("number_of_comments_received"), F.lit(0)).cast("bigint").alias("total_comments"),
    )
    per_org = cells.groupBy("organization").agg(F.count(F.lit(1)).alias("org_dockets"))
    return cells.join(per_org, "organization", "inner").select(
        "organization", "docket_id", "unique_comments", "total_comments", "org_dockets"
    )


def with_normalized_text(comments: DataFrame) -> DataFrame:
    """Comments with ``norm`` (lower-cased, white space collapsed), its word count and digest."""
    rows = comments.where(F.col("comment_text").isNotNull())
    rows = rows.withColumn("norm", normalize_space("comment_text"))
    rows = rows.withColumn("words", F.when(F.col("norm") == "", 0).otherwise(F.size(F.split("norm", " "))))
    return rows.withColumn("digest", F.sha2("norm", 256))


def select_organized_comments(comments: DataFrame, min_copies: int = 2, min_words: int = 10) -> DataFrame:
    """One row per form letter: normalized text shared by several comments, long enough.

    Grouping is on a SHA-256 digest of the normalized text, so long texts are not shuffled;
    a letter sent by a large share of all commenters still combines map-side. ``comments`` holds
    one row per comment id (as the comment table does), so copies are a plain count of ids and
    the only distinct count left (dockets) is planned as a two-level partial aggregation.
    """
    rows = with_normalized_text(comments).where(F.col("words") >= min_words)
    out = rows.groupBy("digest").agg(
        F.min(F.struct("id", "docket_id")).alias("__first"),
        F.count("id").alias("copies"),
        F.count_distinct("docket_id").alias("dockets"),
        F.sum(F.coalesce(F.col("number_of_comments_received"), F.lit(1))).cast("bigint").alias("weighted"),
        F.max("words").cast("bigint").alias("words"),
    )
    out = out.where(F.col("copies") >= min_copies)
    return out.select(
        F.col("__first.id").alias("id"), F.col("__first.docket_id").alias("docket_id"), "copies", "dockets",
        "weighted", "words",
    )


def comment_word_counts(comments: DataFrame) -> DataFrame:
    rows = comments.withColumn("__w", word_count("comment_text"))
    return rows.groupBy("docket_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.sum("__w").cast("bigint").alias("words"),
        F.max("__w").cast("bigint").alias("max_words"),
    )


def comment_volume_histogram(spark: SparkSession, comments: DataFrame, bins: int = 30) -> DataFrame:
    per_docket = comments.groupBy("docket_id").agg(F.count_distinct("id").alias("__n"))
    values = per_docket.select(F.log10(F.col("__n").cast("double")).alias("x"))
    return histogram(spark, values, "x", bins)


def sample_dockets(comments: DataFrame, n: int = 200, seed: int = 1) -> DataFrame:
    """All comments of ``min(n, #dockets)`` dockets drawn uniformly with ``seed``."""
    chosen = sample_keys(comments, "docket_id", n, seed)
    return comments.join(chosen, "docket_id", "left_semi").select("id", "docket_id")


def approx_distinct_organizations(comments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct organization names per agency, plus exact row counts."""
    rows = comments.where(F.col("organization").isNotNull())
    rows = rows.withColumn("__name", F.lower(trim_space("organization")))
    return rows.groupBy("agency_id").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct("__name", rsd).cast("bigint").alias("organizations"),
    )


def comment_excerpt_sample(comment_hits: DataFrame, seed: int = 1) -> DataFrame:
    """One distinct cleaned excerpt per docket, each distinct excerpt equally likely.

    Distinct (docket, excerpt) pairs keep their smallest comment id; each docket then keeps the
    pair with the smallest seeded hash, a partial aggregation that is skew-safe.
    """
    rows = comment_hits.select(
        parent_id("documentId").alias("docket_id"),
        F.col("documentId").alias("id"),
        clean_snippet("highlightedContent").alias("excerpt"),
    ).where(F.col("excerpt").isNotNull() & (F.col("excerpt") != ""))
    pairs = rows.groupBy("docket_id", "excerpt").agg(F.min("id").alias("id"))
    keyed = pairs.withColumn("__k", seeded_key(seed, F.col("docket_id"), F.col("excerpt")))
    best = keyed.groupBy("docket_id").agg(F.min(F.struct("__k", "excerpt", "id")).alias("__b"))
    return best.select("docket_id", F.col("__b.id").alias("id"), F.col("__b.excerpt").alias("excerpt"))


def duplicate_document_keys(rule_documents: DataFrame) -> DataFrame:
    rows = rule_documents.where(F.col("documentType").isin(DRAFT, FINAL))
    rows = rows.select("documentId", "docketId", "documentType", "subtype").distinct()
    keys = ["docketId", "documentType", "subtype"]
    groups = rows.groupBy(*keys).agg(F.count_distinct("documentId").alias("n")).where(F.col("n") > 1)
    from uptake.operators.relational import null_safe_join

    out = null_safe_join(rows, groups, keys, "inner")
    return out.select("documentId", "docketId", "documentType", "subtype", "n")


_SCRIPT_OR_STYLE = r"(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>"
_ANCHOR_HREF = r"""(?is)<a(?=\s)(?:[^>"']|"[^"]*"|'[^']*')*?\shref\s*=\s*("[^"]*"|'[^']*')"""


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Visible text and anchor link targets of stored pages (regex passes, no parser)."""
    body = F.regexp_replace("html", _SCRIPT_OR_STYLE, "")
    text = F.trim(F.regexp_replace(F.regexp_replace(body, r"<[^>]*>", " "), r"(?U)\s+", " "))
    quoted = F.regexp_extract_all(body, F.lit(_ANCHOR_HREF), 1)
    links = F.transform(quoted, lambda q: F.substring(q, F.lit(2), F.length(q) - 2))
    return pages.select(
        "page_id", "docket_id", "url", text.alias("text"),
        F.coalesce(links, F.array().cast("array<string>")).alias("links"),
    )


def phrase_agencies(document_hits: DataFrame) -> DataFrame:
    rows = counted_document_hits(document_hits).where(F.col("agencyId").isNotNull())
    values = F.array_sort(F.collect_set("agencyId"))
    return rows.agg(F.array_join(values, "', '").alias("agencies"), F.size(values).cast("bigint").alias("n"))


def example_dockets(added: DataFrame, panel: DataFrame, document_hits: DataFrame) -> DataFrame:
    """Dockets where comments and the final both use the phrase, with their final excerpts."""
    from uptake.plans.panel import excerpts

    chosen = added.where(F.col("added") & F.col("in_comments")).select("docket_id")
    finals = panel.where(F.col("document_type") == FINAL).select(
        "docket_id", "docket_title", "comments", "mention_comments"
    )
    rows = finals.join(chosen, "docket_id", "left_semi")
    texts = excerpts(document_hits, FINAL).withColumnRenamed("summary", "excerpt")
    out = rows.join(texts, "docket_id", "left")
    return out.select("docket_id", "docket_title", "comments", "mention_comments", "excerpt").orderBy(
        F.col("docket_id").desc()
    )
