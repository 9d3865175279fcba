"""Design matrices: treatment-coded eras, log counts, interactions and quadratic terms."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.functions.periods import ERA_SLUGS, ERAS

# Era dummy columns with 'Clinton' as the baseline level.
ERA_DUMMIES = tuple(f"era_{ERA_SLUGS[e]}" for e in ERAS[1:])
LOG_TERMS = ("t", "log_c", "t_log_c", "log_u")
DESIGN_COLUMNS = ("docket_id", "y", *LOG_TERMS, "c_k", "sq_c", *ERA_DUMMIES)


def design_matrix(cohort: DataFrame, outcome: str, keep=()) -> DataFrame:
    """Model columns for a cohort; rows with a null model input are dropped.

    y = outcome, t = comment flag, log_c = ln(comments+1), t_log_c = t*log_c,
    log_u = ln(recoded mentioning comments+1), c_k = comments/1000, sq_c = c_k^2, and one
    0/1 column per non-baseline era.
    """
    needed = [outcome, "in_comments", "comments", "mention_comments_recoded", "era"]
    rows = cohort.dropna(subset=needed)
    t = F.col("in_comments").cast("double")
    log_c = F.log1p(F.col("comments").cast("double"))
    c_k = F.col("comments").cast("double") / 1000.0
    era_cols = [(F.col("era") == e).cast("double").alias(f"era_{ERA_SLUGS[e]}") for e in ERAS[1:]]
    return rows.select(
        "docket_id",
        *keep,
        F.col(outcome).cast("double").alias("y"),
        t.alias("t"),
        log_c.alias("log_c"),
        (t * log_c).alias("t_log_c"),
        F.log1p(F.col("mention_comments_recoded").cast("double")).alias("log_u"),
        c_k.alias("c_k"),
        (c_k * c_k).alias("sq_c"),
        *era_cols,
    )


def model_terms(cohort: DataFrame, outcome: str, more: Mapping[str, Column] | None = None) -> DataFrame:
    """All columns that models of a cohort choose from; a term is null where its input is.

    Adds to the terms of :func:`design_matrix` the agency's share of finals with the phrase and the
    comment flag times the share and times each era, and ``more`` terms by name.
    """
    t = F.col("in_comments").cast("double")
    log_c = F.log1p(F.col("comments").cast("double"))
    share = F.col("final_mention_share")
    eras = {f"era_{ERA_SLUGS[e]}": (F.col("era") == e).cast("double") for e in ERAS[1:]}
    return cohort.select(
        F.col(outcome).cast("double").alias("y"),
        "agency",
        "era",
        "comments",
        t.alias("t"),
        log_c.alias("log_c"),
        (t * log_c).alias("t_log_c"),
        F.log1p(F.col("mention_comments_recoded").cast("double")).alias("log_u"),
        share.alias("share"),
        (t * share).alias("t_share"),
        *(value.alias(name) for name, value in eras.items()),
        *((t * value).alias(f"t_{name}") for name, value in eras.items()),
        *(value.alias(name) for name, value in (more or {}).items()),
    )
