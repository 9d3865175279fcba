"""Model jobs over the cohorts and the hand-coded comments."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.functions.periods import ERAS
from uptake.models.design import DESIGN_COLUMNS, ERA_DUMMIES, LOG_TERMS, design_matrix
from uptake.models.logit import COEF_SCHEMA, FitError, LogitFit, fit_logit
from uptake.models.ols import OlsFit, fit_ols, fit_ols_absorbed
from uptake.models.scenarios import default_agencies, predict, scenario_contrast, scenario_grid
from uptake.plans import coded as C
from uptake.plans import reports as Rep

log = logging.getLogger(__name__)


def design_matrix_added(added: DataFrame) -> DataFrame:
    return design_matrix(added, "added").select(*DESIGN_COLUMNS)


def _report(name: str, fit) -> None:
    log.info(
        "%s: %d observations, deviance %s, %s iterations, dropped terms %s",
        name, fit.n_obs, getattr(fit, "deviance", None), getattr(fit, "iterations", None), fit.dropped_terms,
    )


def fit_log_model(cohort: DataFrame, outcome: str) -> LogitFit:
    """Logit of ``outcome`` on t, log_c, t_log_c, log_u and era dummies (intercept, Clinton base)."""
    d = design_matrix(cohort, outcome)
    fit = fit_logit(d, "y", [*LOG_TERMS, *ERA_DUMMIES])
    _report(f"logit {outcome}", fit)
    return fit


QUADRATIC_TERMS = ("t", "c_k", "t_c_k", "sq_c", "t_sq_c", "u_k", "sq_u")


def fit_quadratic(cohort: DataFrame, outcome: str) -> LogitFit:
    """Quadratic form: t, c, t*c, c^2, t*c^2, u, u^2 (counts in thousands, squares explicit),
    era effects absorbed and errors clustered by era."""
    d = design_matrix(cohort, outcome, keep=["era"])
    u_k = cohort_u_thousands()
    d = d.withColumn("t_c_k", F.col("t") * F.col("c_k")).withColumn("t_sq_c", F.col("t") * F.col("sq_c"))
    d = d.withColumn("u_k", u_k).withColumn("sq_u", F.col("u_k") * F.col("u_k"))
    fit = fit_logit(d, "y", list(QUADRATIC_TERMS), effects=["era"], cluster="era")
    _report(f"quadratic logit {outcome}", fit)
    return fit


def cohort_u_thousands():
    return F.expm1(F.col("log_u")) / 1000.0


def fit_agency_effects(added: DataFrame) -> LogitFit:
    """Agency fixed effects, slopes t, log_u and era dummies, errors clustered by agency."""
    d = design_matrix(added, "added", keep=["agency"]).where(F.col("agency").isNotNull())
    fit = fit_logit(d, "y", ["t", "log_u", *ERA_DUMMIES], effects=["agency"], cluster="agency")
    _report("logit added, agency effects", fit)
    return fit


def fit_twoway(added: DataFrame) -> LogitFit:
    """Era and agency effects absorbed, slopes of the log form, two-way clustered errors."""
    d = design_matrix(added, "added", keep=["agency", "era"]).where(F.col("agency").isNotNull())
    fit = fit_logit(d, "y", list(LOG_TERMS), effects=["era", "agency"], cluster=["agency", "era"])
    _report("logit added, era and agency effects", fit)
    if fit.clipped:
        log.warning("two-way covariance was not positive semi-definite; negative eigenvalues set to 0")
    return fit


SUBSET_SCHEMA = T.StructType(
    [T.StructField("subset", T.StringType())] + COEF_SCHEMA.fields + [T.StructField("n_obs", T.LongType())]
)


def fit_subsets(spark: SparkSession, added: DataFrame, agency: str | None = None) -> DataFrame:
    """The log model refitted on commented dockets, one agency, and dockets with over 99 comments.

    Era effects are absorbed in each and errors clustered by era; the 'mass' subset also absorbs
    agency effects, and its errors are clustered by both. A subset whose fit fails (separation) gives no rows and is logged.
    """
    d = design_matrix(added, "added", keep=["agency", "era", "comments"]).where(F.col("agency").isNotNull())
    d = d.checkpoint(eager=True)
    if agency is None:
        top = default_agencies(d, 1)
        agency = top[0] if top else None
    specs = [
        ("commented", d.where(F.col("t") == 1.0), ["log_c", "log_u"], ["era"]),
        ("agency", d.where(F.col("agency") == F.lit(agency)), list(LOG_TERMS), ["era"]),
        ("mass", d.where(F.col("comments") > 99), list(LOG_TERMS), ["era", "agency"]),
    ]
    rows = []
    for name, data, slopes, effects in specs:
        try:
            fit = fit_logit(data, "y", slopes, effects=effects, cluster=effects)
        except (FitError, ValueError, ZeroDivisionError) as err:
            log.warning("subset %s not estimable: %s", name, err)
            continue
        rows += [(name, *r, fit.n_obs) for r in fit.rows()]
    return spark.createDataFrame(rows, SUBSET_SCHEMA)


def _levels(df: DataFrame, column: str, limit: int = 1000) -> list:
    values = [r[0] for r in df.select(column).distinct().limit(limit + 1).collect() if r[0] is not None]
    if len(values) > limit:
        raise ValueError(f"{column} has more than {limit} levels; use it as an absorbed effect")
    return values


def _dummies(df: DataFrame, column: str, levels: list, prefix: str) -> tuple[DataFrame, list[str], list[str]]:
    cols, names = [], []
    for i, lv in enumerate(levels):
        c = f"__{column}_{i}"
        df = df.withColumn(c, (F.col(column) == F.lit(lv)).cast("double"))
        cols.append(c)
        names.append(f"{prefix}{lv}")
    return df, cols, names


def ols_success_rows(prepared: DataFrame, linked: DataFrame, outcome: str = "added") -> DataFrame:
    rows = linked.select("seq", "in_draft", outcome).join(prepared, "seq", "inner")
    rows = rows.where(F.col("in_draft") == (outcome == "changed"))
    return rows.dropna(subset=["success", outcome, "era", "coalition_size", "position"])


def fit_ols_success(spark: SparkSession, prepared: DataFrame, linked: DataFrame, outcome: str = "added") -> OlsFit:
    """Success on a text outcome (added or changed), era dummies, coalition size and position dummies."""
    rows = ols_success_rows(prepared, linked, outcome).withColumn("__outcome", F.col(outcome).cast("double"))
    rows = rows.withColumn("__size", F.col("coalition_size").cast("double"))
    present = set(_levels(rows, "era"))
    eras = [e for e in ERAS if e in present]
    positions = sorted(_levels(rows, "position"))
    rows, era_cols, era_names = _dummies(rows, "era", eras[1:], "era")
    rows, pos_cols, pos_names = _dummies(rows, "position", positions[1:], "position")
    terms = ["__outcome", *era_cols, "__size", *pos_cols]
    names = [outcome, *era_names, "coalition_size", *pos_names]
    fit = fit_ols(spark, rows, "success", terms, names)
    _report(f"ols success, {outcome}", fit)
    return fit


WITHIN_KEYS = (
    "agency", "organization", "docket_id", "success", "position", "coalition_type", "framed", "business",
    "coalition", "coalition_size", "era", "campaign_",
)


def within_organization_rows(prepared: DataFrame, adopting: DataFrame) -> DataFrame:
    from uptake.operators.relational import flag_membership

    rows = prepared.where(F.col("comment_type") == "Org")
    rows = flag_membership(rows, adopting, "docket_id", "framed")
    rows = rows.select(*WITHIN_KEYS).distinct()
    return rows.dropna(subset=["success", "campaign_", "framed", "business", "position", "organization", "agency", "era"])


def fit_ols_within_organization(spark: SparkSession, prepared: DataFrame, adopting: DataFrame) -> OlsFit:
    """Slopes of success on campaign, framed, business, framed:business and position dummies,
    absorbing organization, agency and era; errors clustered by organization."""
    rows = within_organization_rows(prepared, adopting)
    rows = rows.select(
        "organization", "agency", "era", "position",
        F.col("success").cast("double").alias("success"),
        F.col("campaign_").cast("double").alias("__campaign"),
        F.col("framed").cast("double").alias("__framed"),
        F.col("business").cast("double").alias("__business"),
        (F.col("framed").cast("double") * F.col("business").cast("double")).alias("__fb"),
    )
    positions = sorted(_levels(rows, "position"))
    rows, pos_cols, pos_names = _dummies(rows, "position", positions[1:], "position")
    slopes = ["__campaign", "__framed", "__business", "__fb", *pos_cols]
    names = ["campaign_", "framed", "business", "framed:business", *pos_names]
    rows = rows.withColumn("__cluster", F.col("organization"))
    fit = fit_ols_absorbed(spark, rows, "success", slopes, names, "organization", ["agency", "era"], "__cluster")
    _report("ols within organization", fit)
    return fit


LOBBYING_SCHEMA = (
    "business boolean, framed boolean, organization string, predicted double, std_error double, ci_low double, ci_high double"
)


def _most_frequent(rows: DataFrame, column: str):
    """The value on most rows; of equally frequent ones, the first by code point."""
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min(F.struct(-F.col("n"), F.col(column).alias("value")))["value"]).first()[0]


def predict_lobbying_success(
    spark: SparkSession, prepared: DataFrame, adopting: DataFrame, campaign: bool = False, era: str = "Obama"
) -> DataFrame:
    """Predicted success of the commonest business and other organization, by adoption of the phrase.

    Each is predicted at its own most frequent position and agency. Errors are those of the slopes.
    Where the fit's rows don't determine a prediction, it is null.
    """
    fit = fit_ols_within_organization(spark, prepared, adopting)
    model_rows = within_organization_rows(prepared, adopting)
    out = []
    for business in (True, False):
        rows = model_rows.where(F.col("business") == business)
        organization = _most_frequent(rows, "organization")
        if organization is None:
            continue
        own = rows.where(F.col("organization") == organization)
        position, agency = _most_frequent(own, "position"), _most_frequent(own, "agency")
        effects = fit.effects.sum_for(organization, {"agency": agency, "era": era})
        for framed in (False, True):
            values = {"campaign_": campaign, "framed": framed, "business": business, "framed:business": framed and business}
            x = np.array([float(values.get(term, term == f"position{position}")) for term in fit.terms])
            error = float(np.sqrt(max(x @ fit.cov @ x, 0.0)))
            numbers = (None,) * 4
            if effects is not None:
                predicted = float(x @ fit.beta + effects)
                numbers = (predicted, error, predicted - 1.96 * error, predicted + 1.96 * error)
            out.append((business, framed, organization, *numbers))
    return spark.createDataFrame(out, LOBBYING_SCHEMA)


def fit_ols_coalitions(spark: SparkSession, coalitions: DataFrame, coded: DataFrame, adopting: DataFrame) -> OlsFit:
    """Coalition success on adoption by the docket, coalition type and coalition size."""
    from uptake.operators.relational import flag_membership

    sizes = coded.where(F.col("coalition").isNotNull()).groupBy("coalition").agg(
        F.max("coalition_size").cast("double").alias("__size")
    )
    rows = coalitions.where(F.col("coalition_success").isNotNull())
    rows = flag_membership(rows, adopting, "docket_id", "framed")
    rows = rows.join(sizes, rows["coalition_id"] == sizes["coalition"], "left")
    rows = rows.withColumn("__framed", F.col("framed").cast("double"))
    # A coalition without coded comments has no known size, so it can't enter the fit.
    rows = rows.where(F.col("coalition_type").isNotNull() & F.col("__size").isNotNull())
    types = sorted(_levels(rows, "coalition_type"))
    rows, type_cols, type_names = _dummies(rows, "coalition_type", types[1:], "coalition_type")
    fit = fit_ols(
        spark, rows, "coalition_success", ["__framed", *type_cols, "__size"],
        ["framed", *type_names, "coalition_size"],
    )
    _report("ols coalitions", fit)
    return fit


def typical_comments(added: DataFrame) -> int:
    row = Rep.typical_values(added, ("comments",)).first()
    return int(row["median_rounded"]) if row and row["median_rounded"] is not None else 0


def scenarios(added: DataFrame, agencies: list[str] | None = None) -> DataFrame:
    agencies = agencies if agencies is not None else default_agencies(added, 2)
    return scenario_grid(added, typical_comments(added), agencies)


def predict_added_probability(added: DataFrame, fit: LogitFit, agencies: list[str] | None = None) -> DataFrame:
    grid = scenarios(added, agencies)
    scored = predict(fit, grid, "agency")
    arms = added.groupBy("in_comments").agg(F.count(F.lit(1)).alias("arm_size"))
    out = scored.join(arms, "in_comments", "left")
    return out.select(
        "in_comments", "era", "agency", "probability", "std_error", "ci_low", "ci_high",
        F.coalesce(F.col("arm_size"), F.lit(0)).cast("bigint").alias("arm_size"),
    )


def contrast(predictions: DataFrame) -> DataFrame:
    return scenario_contrast(predictions)


def correlation_success_change(spark: SparkSession, linked: DataFrame) -> DataFrame:
    return C.correlation_test(spark, C.success_change_rows(linked), "success", "changed")
