"""The docket-by-stage panel and the two analysis cohorts (phrase added, passage changed).

All joins here are on docket keys between tables already reduced to one row per docket (or per
docket and stage), so comment volume never multiplies rows, and the per-agency tables are
bounded by the number of agencies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.functions.periods import era_by_date
from uptake.functions.text import clean_snippet, contains_ci, year_label
from uptake.operators.relational import broadcast_if_small, null_safe_join
from uptake.plans.refresh import DRAFT, FINAL, comment_dockets, counted_document_hits

# Drafts and finals posted on or before this day are outside the study period.
PERIOD_START = dt.date(1993, 1, 20)

PANEL_COLUMNS = (
    "docket_id",
    "document_type",
    "agency",
    "docket_title",
    "posted_date",
    "year",
    "year_label",
    "era",
    "comments",
    "mention_comments",
    "mention_comments_recoded",
    "in_draft",
    "in_final",
    "in_comments",
)


def mention_counts(comment_hits: DataFrame) -> DataFrame:
    """Distinct mentioning comment ids per derived docket.

    ``count_distinct`` is planned as a (docket, id) pre-aggregation followed by a count, so a
    docket holding a large share of all comments is spread over tasks by comment id.
    """
    return comment_dockets(comment_hits).groupBy("docket_id").agg(
        F.count_distinct("documentId").alias("mention_comments")
    )


def build_panel(stages: DataFrame, mentions: DataFrame, comment_hits: DataFrame, after=PERIOD_START) -> DataFrame:
    """Docket-by-stage panel: stage rows in the period with mention counts, flags, era and year.

    ``stages`` is the merged stage table (one row per docket and stage), ``mentions`` the
    per-docket flags of :func:`uptake.plans.refresh.refresh_mentions`.
    """
    rows = stages.where(F.col("document_type").isin(DRAFT, FINAL) & (F.col("posted_date") > F.lit(after)))
    counts = mention_counts(comment_hits)
    flags = mentions.select(
        "docket_id",
        F.col("draft_hit").alias("in_draft"),
        F.col("final_hit").alias("in_final"),
        F.col("comment_hit").alias("in_comments"),
    )
    panel = rows.join(counts, "docket_id", "left").join(flags, "docket_id", "left")
    mc = F.coalesce(F.col("mention_comments"), F.lit(0)).cast("bigint")
    return panel.select(
        "docket_id",
        "document_type",
        "agency",
        "docket_title",
        "posted_date",
        F.year("posted_date").alias("year"),
        year_label("posted_date").alias("year_label"),
        era_by_date("posted_date").alias("era"),
        F.col("comments").cast("bigint").alias("comments"),
        mc.alias("mention_comments"),
        F.when(mc == 1, F.lit(0)).otherwise(mc).cast("bigint").alias("mention_comments_recoded"),
        F.coalesce(F.col("in_draft"), F.lit(False)).alias("in_draft"),
        F.coalesce(F.col("in_final"), F.lit(False)).alias("in_final"),
        F.coalesce(F.col("in_comments"), F.lit(False)).alias("in_comments"),
    )


PROFILE_COLUMNS = (
    "agency",
    "final_mention_rows",
    "draft_mention_rows",
    "comment_mentions",
    "dockets",
    "final_mention_dockets",
    "final_mention_share",
)


def agency_profile(panel: DataFrame) -> DataFrame:
    """Per agency with a mentioning final: mention totals over panel rows and the final share.

    Totals count panel rows, so a docket with both stages counts twice; the share is distinct
    mentioning dockets over distinct dockets. The result has one row per agency.
    """
    prof = panel.groupBy("agency").agg(
        F.count_if("in_final").alias("final_mention_rows"),
        F.count_if("in_draft").alias("draft_mention_rows"),
        F.coalesce(F.sum("mention_comments_recoded"), F.lit(0)).cast("bigint").alias("comment_mentions"),
        F.count_distinct("docket_id").alias("dockets"),
        F.count_distinct(F.when(F.col("in_final"), F.col("docket_id"))).alias("final_mention_dockets"),
    )
    prof = prof.where(F.col("final_mention_rows") > 0)
    return prof.withColumn(
        "final_mention_share", F.col("final_mention_dockets") / F.col("dockets")
    ).select(*PROFILE_COLUMNS)


def kept_agency_rows(panel: DataFrame, profile: DataFrame) -> DataFrame:
    """Panel rows of agencies in ``profile`` (a null agency matches a null-agency profile row).

    The profile has one row per agency; it is broadcast once a count confirms it is small.
    """
    return null_safe_join(panel, broadcast_if_small(profile.select("agency")), ["agency"], "left_semi")


def panel_with_agency_totals(panel: DataFrame, profile: DataFrame) -> DataFrame:
    """Panel rows of kept agencies with that agency's totals and final share on every row."""
    totals = profile.select(
        "agency", "final_mention_rows", "draft_mention_rows", "comment_mentions", "final_mention_share"
    )
    return null_safe_join(panel, broadcast_if_small(totals), ["agency"], "inner").select(
        *PANEL_COLUMNS, "final_mention_rows", "draft_mention_rows", "comment_mentions", "final_mention_share"
    )


STAGE_COHORT_COLUMNS = (
    "docket_id",
    "document_type",
    "agency",
    "era",
    "year",
    "comments",
    "in_draft",
    "in_final",
    "in_comments",
    "direct",
)


def stage_cohorts(panel: DataFrame, profile: DataFrame) -> DataFrame:
    """Kept-agency panel rows minus finals that dropped the phrase, with ``direct`` on finals.

    ``direct`` is true for a final whose docket has no draft row under a kept agency.
    """
    rows = kept_agency_rows(panel, profile)
    drafted = rows.where(F.col("document_type") == DRAFT).select("docket_id").distinct()
    drafted = drafted.withColumn("__has_draft", F.lit(True))
    rows = rows.where(~((F.col("document_type") == FINAL) & F.col("in_draft") & ~F.col("in_final")))
    rows = rows.join(drafted, "docket_id", "left")
    direct = F.when(F.col("document_type") == FINAL, F.col("__has_draft").isNull())
    return rows.withColumn("direct", direct).select(*STAGE_COHORT_COLUMNS)


COHORT_COLUMNS = (
    "docket_id",
    "agency",
    "era",
    "year",
    "comments",
    "mention_comments",
    "mention_comments_recoded",
    "in_comments",
    "final_mention_share",
)


def _final_rows(cohorts: DataFrame, panel: DataFrame, profile: DataFrame, condition) -> DataFrame:
    chosen = cohorts.where((F.col("document_type") == FINAL) & condition).select("docket_id")
    finals = panel.where(F.col("document_type") == FINAL)
    rows = finals.join(chosen, "docket_id", "left_semi")
    share = broadcast_if_small(profile.select("agency", "final_mention_share"))
    return null_safe_join(rows, share, ["agency"], "left")


def added_cohort(cohorts: DataFrame, panel: DataFrame, profile: DataFrame) -> DataFrame:
    """Finals that had a draft without the phrase; ``added`` is whether the final has it."""
    rows = _final_rows(cohorts, panel, profile, ~F.col("direct") & ~F.col("in_draft"))
    return rows.select(*COHORT_COLUMNS, F.col("in_final").alias("added"))


def excerpts(document_hits: DataFrame, stage: str) -> DataFrame:
    """Distinct non-empty cleaned excerpts (docket_id, summary) of counted hits of one stage."""
    hits = counted_document_hits(document_hits).where(F.col("documentType") == stage)
    cleaned = hits.select(
        F.col("docketId").alias("docket_id"), clean_snippet("highlightedContent").alias("summary")
    )
    return cleaned.where(F.col("summary").isNotNull() & (F.col("summary") != "")).distinct()


def snippet_changes(document_hits: DataFrame, mentions: DataFrame) -> DataFrame:
    """Every distinct final excerpt paired with every distinct draft excerpt of its docket.

    ``changed``: the draft excerpt does not contain the final excerpt, ignoring case. Both sides
    are reduced to distinct excerpts before the many-to-many docket join.
    """
    finals = excerpts(document_hits, FINAL).withColumnRenamed("summary", "final")
    drafts = excerpts(document_hits, DRAFT).withColumnRenamed("summary", "draft")
    pairs = finals.join(drafts, "docket_id", "inner")
    commented = mentions.where("comment_hit").select("docket_id", F.lit(True).alias("__c"))
    pairs = pairs.join(commented, "docket_id", "left")
    return pairs.select(
        "docket_id",
        "final",
        "draft",
        F.coalesce(F.col("__c"), F.lit(False)).alias("in_comments"),
        (~contains_ci("draft", "final")).alias("changed"),
    )


def changed_cohort(cohorts: DataFrame, panel: DataFrame, profile: DataFrame, changes: DataFrame) -> DataFrame:
    """Finals with the phrase at both stages; ``changed`` if any excerpt pair changed.

    Dockets without a comparable excerpt pair are dropped.
    """
    rows = _final_rows(cohorts, panel, profile, F.col("in_draft") & F.col("in_final"))
    per_docket = changes.groupBy("docket_id").agg(F.bool_or("changed").alias("changed"))
    return rows.join(per_docket, "docket_id", "inner").select(*COHORT_COLUMNS, "changed")


def classify_pairs(panel: DataFrame, changed: DataFrame) -> DataFrame:
    """Label dockets that have both stages as added, changed, unchanged or no text.

    A draft dated in a later year than the docket's final is dropped first.
    """
    final_year = panel.where(F.col("document_type") == FINAL).select(
        "docket_id", F.col("year").alias("__final_year")
    )
    rows = panel.join(final_year, "docket_id", "left")
    rows = rows.where(
        ~((F.col("document_type") == DRAFT) & F.coalesce(F.col("year") > F.col("__final_year"), F.lit(False)))
    )
    both = rows.groupBy("docket_id").agg(F.count_distinct("document_type").alias("__stages"))
    rows = rows.join(both.where(F.col("__stages") == 2).select("docket_id"), "docket_id", "left_semi")
    rows = rows.join(changed.select("docket_id", "changed"), "docket_id", "left")
    d, f, c = F.col("in_draft"), F.col("in_final"), F.col("changed")
    measure = (
        F.when(f & ~d, F.lit("added"))
        .when(d & c.eqNullSafe(F.lit(True)), F.lit("changed"))
        .when(d & c.eqNullSafe(F.lit(False)), F.lit("unchanged"))
        .when(~d & ~f, F.lit("no text"))
    )
    addressed = F.when(F.col("document_type") == DRAFT, d).otherwise(f)
    return rows.select(
        "docket_id", "document_type", "in_draft", "in_final", "changed",
        measure.alias("measure"), addressed.alias("addressed"),
    )


def dropped_mentions(panel: DataFrame) -> DataFrame:
    """Finals whose draft mentioned the phrase but which do not."""
    rows = panel.where((F.col("document_type") == FINAL) & F.col("in_draft") & ~F.col("in_final"))
    return rows.select("docket_id", "agency", "year", "in_comments")
