"""Rate tables and summaries over the panel and cohorts.

Every table here is a grouped aggregation with map-side partial aggregation; grouping keys are
small (stage, year, era, agency, flags), so results have at most a few thousand rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions.periods import ERA_SLUGS, ERAS, term_by_year
from uptake.functions.text import format_count, format_percent
from uptake.plans.refresh import DRAFT, FINAL


def response_rates(cohort: DataFrame, outcome: str, keys, negative: str, positive: str) -> DataFrame:
    """False count, true count and whole percent (half to even) of ``outcome`` per group."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    counts = cohort.groupBy(*keys).agg(
        F.count_if(~F.col(outcome)).alias(negative), F.count_if(F.col(outcome)).alias(positive)
    )
    pct = F.bround(F.try_divide(100.0 * F.col(positive), F.col(negative) + F.col(positive)), 0)
    return counts.withColumn("percent", pct.cast("bigint"))


def added_response_rates(added: DataFrame, keys=("in_comments",)) -> DataFrame:
    return response_rates(added, "added", list(keys), "not_added", "added")


def changed_response_rates(changed: DataFrame, keys=("in_comments",)) -> DataFrame:
    return response_rates(changed, "changed", list(keys), "same", "changed")


def with_many_mentions(cohort: DataFrame, threshold: int = 10) -> DataFrame:
    """``cohort`` with ``many_mentions``: whether ``threshold`` comments or more raise the phrase."""
    return cohort.withColumn("many_mentions", F.col("mention_comments") >= threshold)


def response_rates_by_volume(added: DataFrame, threshold: int = 10) -> DataFrame:
    return added_response_rates(with_many_mentions(added, threshold), ["many_mentions"])


def response_rates_by_share(added: DataFrame) -> DataFrame:
    """Added-phrase rates with agencies split at the median of their final mention shares.

    The median is taken over agencies (one share each), so a large agency weighs no more than a
    small one; ``share_above_median`` is whether the row's agency lies above it. This separates
    uptake at agencies that already use the phrase in many finals from uptake elsewhere. Rows
    without a share form a null group.
    """
    shares = added.select("agency", "final_mention_share").where(F.col("final_mention_share").isNotNull())
    median = shares.distinct().agg(F.median("final_mention_share").alias("median_share"))
    # One row, attached through a constant key: broadcasting it is bounded.
    rows = added.withColumn("__one", F.lit(1)).join(F.broadcast(median.withColumn("__one", F.lit(1))), "__one")
    rows = rows.withColumn("share_above_median", F.col("final_mention_share") > F.col("median_share"))
    return added_response_rates(rows, ["share_above_median", "in_comments", "median_share"])


def agency_uptake_trend(added: DataFrame) -> DataFrame:
    """Per agency and year: finals whose draft lacked the phrase, how many added it, and the share."""
    out = added.groupBy("agency", "year").agg(
        F.count(F.lit(1)).alias("finals"), F.count_if(F.col("added")).alias("added")
    )
    return out.withColumn("share", (F.col("added") / F.col("finals")).cast("double"))


def own_stage_flag():
    """The row's own stage flag: ``in_draft`` for drafts, ``in_final`` for finals."""
    return F.when(F.col("document_type") == DRAFT, F.col("in_draft")).when(
        F.col("document_type") == FINAL, F.col("in_final")
    )


def paired_dockets(panel: DataFrame) -> DataFrame:
    stages = panel.groupBy("docket_id").agg(
        F.count_if(F.col("document_type") == DRAFT).alias("__d"),
        F.count_if(F.col("document_type") == FINAL).alias("__f"),
    )
    return stages.where((F.col("__d") > 0) & (F.col("__f") > 0)).select("docket_id")


def mention_rates_by_year(panel: DataFrame, paired_only: bool = False) -> DataFrame:
    """Mentioning and non-mentioning rows per stage and year, with the rate after any filter."""
    rows = panel.join(paired_dockets(panel), "docket_id", "left_semi") if paired_only else panel
    out = rows.groupBy("document_type", "year").agg(
        F.count_if(own_stage_flag()).alias("mentioning"),
        F.count_if(~own_stage_flag()).alias("not_mentioning"),
    )
    out = out.withColumn("total", F.col("mentioning") + F.col("not_mentioning"))
    return out.withColumn("rate", F.try_divide(F.col("mentioning"), F.col("total")).cast("double"))


def mention_rate_change(rates: DataFrame) -> DataFrame:
    """Rate minus the same stage's rate in the previous year present (window per stage)."""
    w = Window.partitionBy("document_type").orderBy("year")
    return rates.select(
        "document_type", "year", "rate", (F.col("rate") - F.lag("rate").over(w)).alias("change")
    )


def mention_rates_by_term(panel: DataFrame) -> DataFrame:
    rows = panel.withColumn("term", term_by_year("year"))
    out = rows.groupBy("document_type", "term").agg(
        F.count_if(own_stage_flag()).alias("mentioning"), F.count(F.lit(1)).alias("total")
    )
    return out.withColumn("rate", F.col("mentioning") / F.col("total"))


def mention_shares(panel: DataFrame, key: str = "agency") -> DataFrame:
    """Share of distinct draft dockets that mention the phrase, per value of ``key``."""
    is_draft = F.col("document_type") == DRAFT
    out = panel.groupBy(key).agg(
        F.count_distinct(F.when(is_draft, F.col("docket_id"))).alias("draft_dockets"),
        F.count_distinct(F.when(is_draft & F.col("in_draft"), F.col("docket_id"))).alias(
            "draft_mention_dockets"
        ),
        F.count_distinct("docket_id").alias("dockets"),
    )
    share = F.try_divide(F.col("draft_mention_dockets"), F.col("draft_dockets")).cast("double")
    return out.select(key, "draft_dockets", "draft_mention_dockets", share.alias("draft_mention_share"), "dockets")


def agency_era_share_matrix(panel: DataFrame, eras=ERAS) -> DataFrame:
    """Agency by era matrix of draft mention shares; cells without drafts are null."""
    drafts = panel.where(F.col("document_type") == DRAFT)
    cells = drafts.groupBy("agency", "era").agg(
        (F.count_distinct(F.when(F.col("in_draft"), F.col("docket_id"))) / F.count_distinct("docket_id")).alias(
            "share"
        )
    )
    wide = cells.groupBy("agency").agg(
        *[F.max(F.when(F.col("era") == e, F.col("share"))).alias(ERA_SLUGS[e]) for e in eras]
    )
    return wide


def transition_counts(panel: DataFrame) -> DataFrame:
    d, f = F.col("in_draft"), F.col("in_final")
    transition = (
        F.when(d & f, F.lit("both"))
        .when(f, F.lit("final only"))
        .when(d, F.lit("draft only"))
        .otherwise(F.lit("neither"))
    )
    finals = panel.where(F.col("document_type") == FINAL).withColumn("transition", transition)
    return finals.groupBy("in_comments", "era", "transition").agg(F.count(F.lit(1)).alias("n"))


def mention_counts_wide(panel: DataFrame) -> DataFrame:
    finals = panel.where(F.col("document_type") == FINAL)
    return finals.groupBy("year").agg(
        F.count_if(~F.col("in_final")).alias("not_mentioned"), F.count_if("in_final").alias("mentioned")
    )


def corpus_totals(panel: DataFrame, comment_hits: DataFrame) -> DataFrame:
    """One row of corpus sizes; two one-row aggregates joined side by side."""
    distinct_comments = comment_hits.groupBy("documentId").agg(
        F.max("numberOfCommentsReceived").alias("w")
    )
    comments = distinct_comments.agg(
        F.count(F.lit(1)).alias("comment_hits"),
        F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("weighted_comments"),
    )
    dockets = panel.agg(
        F.count_distinct("docket_id").alias("dockets"),
        F.count_distinct("agency").alias("agencies"),
        F.count_distinct(F.when(F.col("in_draft"), F.col("docket_id"))).alias("draft_mention_dockets"),
        F.count_distinct(F.when(F.col("in_final"), F.col("docket_id"))).alias("final_mention_dockets"),
        F.count_distinct(F.when(F.col("in_comments"), F.col("docket_id"))).alias("comment_mention_dockets"),
    )
    # Two one-row aggregates side by side.
    one = F.lit(1).alias("__one")
    return comments.select("*", one).join(dockets.select("*", one), "__one").drop("__one")


def salient_agencies(added: DataFrame, min_comments: int = 300, min_mentions: int = 3) -> DataFrame:
    out = added.where(F.col("agency").isNotNull()).groupBy("agency").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("comments"), F.lit(0)).cast("bigint").alias("total_comments"),
        F.coalesce(F.sum("mention_comments"), F.lit(0)).cast("bigint").alias("total_mentions"),
    )
    return out.where((F.col("total_comments") >= min_comments) & (F.col("total_mentions") >= min_mentions))


def typical_values(added: DataFrame, columns=("comments", "mention_comments")) -> DataFrame:
    """Exact median (mean of the middle pair when even), rounded median, mean and n per column."""
    parts = []
    for c in columns:
        agg = added.agg(
            F.count(c).alias("n"),
            F.median(F.col(c).cast("double")).alias("median"),
            F.avg(F.col(c).cast("double")).alias("mean"),
        )
        parts.append(
            agg.select(
                F.lit(c).alias("variable"),
                "n",
                "median",
                F.bround("median", 0).cast("bigint").alias("median_rounded"),
                "mean",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rate_labels(rates: DataFrame, accuracy: float = 0.1) -> DataFrame:
    total = F.col("not_added") + F.col("added")
    prefix = F.when(F.col("in_comments"), F.lit("Comments raise the phrase, N = ")).otherwise(
        F.lit("No comments raise the phrase, N = ")
    )
    return rates.select(
        "in_comments",
        total.cast("bigint").alias("total"),
        format_count(total).alias("total_text"),
        format_percent(F.col("added"), total, accuracy).alias("percent_text"),
        F.concat(prefix, format_count(total)).alias("label"),
    )


def approx_comment_quantiles(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of comments per final rule, by agency."""
    finals = panel.where((F.col("document_type") == FINAL) & F.col("comments").isNotNull())
    q = F.percentile_approx("comments", [0.5, 0.9], accuracy)
    out = finals.groupBy("agency").agg(F.count(F.lit(1)).alias("rules"), q.alias("__q"))
    return out.select(
        "agency", "rules", F.col("__q")[0].cast("bigint").alias("p50"), F.col("__q")[1].cast("bigint").alias("p90")
    )


def changed_rate_breakdowns(changed: DataFrame, threshold: int = 10) -> DataFrame:
    """How often passages changed, by era, by agency and by comments received, in one table.

    Each breakdown covers the whole cohort; that by volume is not split by comments on the phrase.
    """
    many = F.when(F.col("comments") >= threshold, F.lit(f"{threshold} or more comments"))
    volume = many.when(F.col("comments").isNotNull(), F.lit(f"Fewer than {threshold} comments"))
    views = [("era", F.col("era"), F.col("in_comments")), ("agency", F.col("agency"), F.col("in_comments"))]
    views += [("volume", volume, F.lit(None).cast("boolean"))]
    views = F.array(
        *(F.struct(F.lit(name).alias("breakdown"), level.alias("level"), split.alias("split")) for name, level, split in views)
    )
    rows = changed.select("changed", F.explode(views).alias("view")).select(
        "changed", "view.breakdown", "view.level", F.col("view.split").alias("in_comments")
    )
    return changed_response_rates(rows, ["breakdown", "level", "in_comments"])
