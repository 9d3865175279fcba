"""Refresh: raw exports and the older snapshot to harmonized stage, hit and comment tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions.text import date_prefix, parent_id
from uptake.operators.relational import merge_snapshots, top_per_key
from uptake.sources.names import normalize_columns

DRAFT = "Proposed Rule"
FINAL = "Rule"
STAGES = (DRAFT, FINAL)

# Document subtypes that are not drafts or finals of a rule (notices, corrections, withdrawals,
# hearings, extensions...), as listed by the source project; matched exactly.
EXCLUDED_SUBTYPES = (
    "Advance Notice of Proposed Rulemaking (ANPRM)",
    "Other",
    "Request for Comment",
    "Termination",
    "Withdrawal",
    "Public Hearing",
    "Extension of Comment Period",
    "Amendment",
    "Hearings",
    "Request for Information",
    "Notice of Extension",
    "Advance Notice of Proposed Rulemaking",
    "Affirmation of an Interim Rule",
    "Reopening of Comment Period",
    "Notice of Interim Rule",
    "Confirmation of Effective Date",
    "Delay of Effective Date",
    "Public Meeting",
    "Final",
    "Corrections to a Final Rule or Final Rule with Comment Period",
    "Federal Register Correction",
    "Prepublication Display",
    "Corrections to Proposed Rules",
    "Corrections to a Proposed Rule",
    "Withdrawal of Proposed Rule",
    "ANOPR",
    "Approval",
    "Foreign Airworthiness Directive",
    "Emergency Airworthiness Directive",
    "Commissioners Decision",
    "Notice of Confirmation of Effective Date",
    "Background Material",
    "Notice of Hearing",
    "Certificate Extending Patent Term",
    "CEP-Certificate Extending Patent Term",
    "NCR-Notice of Correction",
    "NEC-Notice of Extension",
    "General Notice",
    "NAP-Advanced Notice of Proposed Rulemaking",
    "NCD-Notice of Confirmation of Effective Date",
    "SET-Settlement Agreement",
    "IDF-Initial Decision by Admin Law Judge",
    "CMD-Commissioner.s Decision",
    "CFR-Correction",
    "ND-Notice of Denial",
    "NWL-Notice of Withdrawl",
    "GDL Guidance",
    "N-Notice",
    "GDL-Guidance",
    "Notice of Availability",
    "Technical Amendment",
    "Advanced Notice",
    "Settlement Agreement",
    "Petition for Rulemaking",
    "Withdrawal of Rule",
    "Denial of PRM",
    "Resolution of PRM",
    "ANPR Withdrawal",
    "Withdrawal of PRM",
)


def is_rule_stage(document_type, subtype, excluded=EXCLUDED_SUBTYPES):
    """Drafts and finals whose subtype is null or not excluded (never null)."""
    dt = F.col(document_type) if isinstance(document_type, str) else document_type
    st = F.col(subtype) if isinstance(subtype, str) else subtype
    return dt.isin(*STAGES) & ~F.coalesce(st.isin(*excluded), F.lit(False))


DOCUMENT_COLUMNS = (
    "id",
    "agency_id",
    "docket_id",
    "document_type",
    "subtype",
    "fr_doc_num",
    "title",
    "posted_date",
    "year",
    "withdrawn",
    "last_modified_date",
)


def validate_document_export(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw document export into (valid, quarantine).

    Valid rows have normalized names, ``posted_date`` parsed from the first ten characters of
    ``postedDate`` and its ``year``; exact repeats count once and ids are unique. Quarantined
    rows carry every raw column plus ``reason``.
    """
    parsed = raw.withColumn("__posted", date_prefix("postedDate"))
    reason = (
        F.when(F.col("postedDate").isNull(), F.lit("missing posted date"))
        .when(F.col("__posted").isNull(), F.lit("unparsable posted date"))
    )
    flagged = parsed.withColumn("__reason", reason)
    quarantine = (
        flagged.where(F.col("__reason").isNotNull())
        .drop("__posted")
        .withColumnRenamed("__reason", "reason")
        .distinct()
    )
    good = normalize_columns(
        flagged.where(F.col("__reason").isNull()).drop("__reason", "posted_date_raw")
    )
    good = (
        good.withColumn("posted_date", F.col("__posted"))
        .withColumn("year", F.year("__posted"))
        .select(*DOCUMENT_COLUMNS)
    )
    # Rows equal in id are copies, so any one per id will do; dropDuplicates lets the optimizer
    # prune columns that a later job does not read.
    valid = good.dropDuplicates(["id"])
    return valid, quarantine


STAGE_COLUMNS = ("docket_id", "document_type", "agency", "docket_title", "posted_date", "year", "comments")


def refresh_documents(documents: DataFrame, stages: DataFrame, excluded=EXCLUDED_SUBTYPES) -> DataFrame:
    """Merge the newest draft and final of each docket into the older stage snapshot.

    ``documents`` is the validated export (:func:`validate_document_export`), ``stages`` the
    older snapshot. New candidates are the latest draft and final per docket; old candidates are
    the snapshot's distinct rows. Per (docket_id, document_type) the candidate with the largest
    year wins (null years last); later posted dates, then larger counts, break ties.
    """
    new = documents.where(is_rule_stage("document_type", "subtype", excluded))
    new = top_per_key(
        new.select("docket_id", "document_type", "agency_id", "title", "posted_date", "year", "id"),
        ["docket_id", "document_type"],
        [F.col("posted_date"), F.col("id")],
    )
    new = new.select(
        "docket_id",
        "document_type",
        F.col("agency_id").alias("agency"),
        F.col("title").alias("docket_title"),
        "posted_date",
        F.col("year").cast("int").alias("year"),
        F.lit(None).cast("bigint").alias("comments"),
    )
    old = stages.select(*STAGE_COLUMNS).distinct()
    candidates = old.unionByName(new)
    merged = top_per_key(
        candidates,
        ["docket_id", "document_type"],
        [F.col("year"), F.col("posted_date"), F.col("comments")],
    )
    return merged.select(*STAGE_COLUMNS)


def counted_document_hits(hits: DataFrame, excluded=EXCLUDED_SUBTYPES) -> DataFrame:
    """Document hits in drafts and finals with an admitted subtype (blank excerpts included)."""
    return hits.where(is_rule_stage("documentType", "subtype", excluded))


def comment_dockets(comment_hits: DataFrame) -> DataFrame:
    """(docket_id, documentId, agencyId) of comment hits, docket derived from the comment id."""
    return comment_hits.select(
        parent_id("documentId").alias("docket_id"), "documentId", "agencyId"
    )


def refresh_mentions(document_hits: DataFrame, comment_hits: DataFrame, excluded=EXCLUDED_SUBTYPES) -> DataFrame:
    """Per docket: whether the phrase was found in its draft, its final and its comments.

    One partial aggregation over the union of document and comment hits; a docket that holds a
    large share of all comments still combines map-side.
    """
    docs = counted_document_hits(document_hits, excluded).select(
        F.col("docketId").alias("docket_id"),
        F.col("agencyId").alias("agency"),
        (F.col("documentType") == DRAFT).alias("d"),
        (F.col("documentType") == FINAL).alias("f"),
        F.lit(False).alias("c"),
    )
    comments = comment_dockets(comment_hits).select(
        "docket_id",
        F.col("agencyId").alias("agency"),
        F.lit(False).alias("d"),
        F.lit(False).alias("f"),
        F.lit(True).alias("c"),
    )
    flags = docs.unionByName(comments).groupBy("docket_id").agg(
        F.min("agency").alias("agency"),
        F.bool_or("d").alias("draft_hit"),
        F.bool_or("f").alias("final_hit"),
        F.bool_or("c").alias("comment_hit"),
    )
    cohort = (
        F.when(F.col("final_hit") & ~F.col("draft_hit"), F.lit("draft lacked phrase"))
        .when(F.col("final_hit") & F.col("draft_hit"), F.lit("draft had phrase"))
    )
    return flags.withColumn("cohort", cohort)


HIT_COLUMNS = (
    "id",
    "agency_id",
    "docket_id",
    "document_type",
    "subtype",
    "fr_doc_num",
    "title",
    "posted_date",
    "withdrawn",
    "last_modified_date",
    "highlighted_content",
    "search_term",
)


def stage_hits(document_hits: DataFrame, stage: str, excluded=EXCLUDED_SUBTYPES) -> DataFrame:
    """Distinct counted hits of one stage, names normalized (``posted_date`` kept as text)."""
    hits = counted_document_hits(document_hits, excluded).where(F.col("documentType") == stage)
    return normalize_columns(hits).distinct()


def split_finals(final_hits: DataFrame, draft_hits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Final hits whose docket (does, does not) also have a draft hit."""
    drafted = draft_hits.select("docket_id").distinct()
    had = final_hits.join(drafted, "docket_id", "left_semi")
    lacked = final_hits.join(drafted, "docket_id", "left_anti")
    return had, lacked


def merge_hit_tables(new: DataFrame, old: DataFrame | None) -> DataFrame:
    """Merge freshly derived hits into an earlier hit table (full join on shared columns)."""
    return new if old is None else merge_snapshots(old, new)


COMMENT_COLUMNS = (
    "id",
    "docket_id",
    "agency_id",
    "title",
    "posted_date",
    "organization",
    "number_of_comments_received",
    "highlighted_content",
    "comment_text",
    "comment_on_id",
    "withdrawn",
    "last_modified_date",
)


def normalize_comment_hits(comment_hits: DataFrame) -> DataFrame:
    """Comment hits with normalized names, derived docket and parsed posting date."""
    df = normalize_columns(comment_hits)
    return df.select(
        "id",
        parent_id("id").alias("docket_id"),
        "agency_id",
        "title",
        date_prefix("posted_date").alias("posted_date"),
        "organization",
        "number_of_comments_received",
        "highlighted_content",
        "comment_text",
        "comment_on_id",
        "withdrawn",
        "last_modified_date",
    )


def latest_comments(incoming: DataFrame) -> DataFrame:
    """One row per comment id, the newest ``last_modified_date`` first (for read-only analysis).

    A row_number window over the id, unlike a struct ``max``, lets the optimizer prune columns a
    job does not read. Filtering on ``row_number() == 1`` plans a partial group limit before the
    shuffle, so each map task sends at most one row per id and a much repeated id stays cheap.
    """
    w = Window.partitionBy("id").orderBy(F.col("last_modified_date").desc_nulls_last())
    ranked = incoming.withColumn("__rn", F.row_number().over(w))
    return ranked.where(F.col("__rn") == 1).drop("__rn")


def upsert_comments(incoming: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per comment id; the newest ``last_modified_date`` wins across both inputs."""
    rows = incoming.select(*COMMENT_COLUMNS)
    if existing is not None:
        rows = existing.select(*COMMENT_COLUMNS).unionByName(rows)
    return top_per_key(rows, "id", [F.col("last_modified_date")]).select(*COMMENT_COLUMNS)
