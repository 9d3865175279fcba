"""Entry points: one function per job, each taking a session and the folder of input tables.

Every function returns a DataFrame. Jobs whose purpose is to write tables write them as
committed versions under the session's shared checkpoint folder (see :mod:`uptake.session`)
and return what they wrote.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.functions.periods import era_by_year, era_level, term_by_year, term_level
from uptake.models.logit import FitError
from uptake.models.store import load_model, model_table as _model_table, save_model as _save_model
from uptake.plans import analysis as A
from uptake.plans import coded as C
from uptake.plans import comments as Cm
from uptake.plans import model_families as M
from uptake.plans import organizations as O
from uptake.plans import panel as P
from uptake.plans import phrases as Ph
from uptake.plans import refresh as R
from uptake.plans import reports as Rep
from uptake.plans import upkeep as U
from uptake.plans import wording as W
from uptake.plans.corpus import Corpus
from uptake.session import workspace
from uptake.sources.io import VersionedTable, check_schema, export_csv, table_path
from uptake.sources.names import normalized_names
from uptake.sources.schemas import RAW_EXPORTS
from uptake.streaming.arrivals import run_comment_arrivals

log = logging.getLogger(__name__)


def _corpus(spark: SparkSession, root: str) -> Corpus:
    return Corpus.of(spark, root)


def _commit(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    table = VersionedTable(spark, workspace(spark, root, name))
    table.write(df)
    return table.read()


def _commit_set(spark: SparkSession, root: str, name: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write several tables as one committed version (all visible together, or none)."""
    return VersionedTable(spark, workspace(spark, root, name)).write_set(tables)


# refresh -------------------------------------------------------------------------------------


def normalize_column_names(spark: SparkSession, root: str) -> DataFrame:
    """Normalized name of every column of the raw export tables (fails on a collision)."""
    rows = []
    for name in RAW_EXPORTS:
        columns = spark.read.parquet(table_path(root, name)).columns
        rows += [(name, raw, new) for raw, new in zip(columns, normalized_names(columns))]
    return spark.createDataFrame(rows, "table_name string, raw_name string, name string")


def load_document_export(spark: SparkSession, root: str) -> DataFrame:
    """Validate the raw document export, quarantine bad rows, write the document table."""
    c = _corpus(spark, root)
    written = _commit_set(spark, root, "document_export", {"documents": c.documents, "quarantine": c.quarantine})
    return written["documents"]


def refresh_documents(spark: SparkSession, root: str) -> DataFrame:
    """Merged stage table, committed in place of the previous snapshot, which it starts from."""
    table = VersionedTable(spark, workspace(spark, root, "stages"))
    return _commit(spark, root, "stages", _merged_stages(_corpus(spark, root), table.read() if table.exists() else None))


def _merged_stages(c: Corpus, earlier: DataFrame | None) -> DataFrame:
    """The export's stages and documents merged into an ``earlier`` stage table, if there is one."""
    if earlier is None:
        return c.stages
    snapshots = c.rule_stages.select(*R.STAGE_COLUMNS).unionByName(earlier)
    return R.refresh_documents(c.documents, snapshots, c.excluded)


def _hit_tables(c: Corpus) -> dict[str, DataFrame]:
    drafts = R.stage_hits(c.document_hits, R.DRAFT, c.excluded)
    finals = R.stage_hits(c.document_hits, R.FINAL, c.excluded)
    return {"draft_hits": drafts, "final_hits": finals}


def _earlier(spark: SparkSession, root: str, name: str, part: str):
    table = VersionedTable(spark, workspace(spark, root, name))
    version = table.latest()
    return None if version is None else spark.read.parquet(f"{table.version_path(version)}/{part}")


def refresh_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Per-docket draft, final and comment flags; writes the merged hit tables."""
    c = _corpus(spark, root)
    tables = dict(_hit_tables(c), comment_hits=c.comments)
    merged = {k: R.merge_hit_tables(v, _earlier(spark, root, "hits", k)) for k, v in tables.items()}
    _commit_set(spark, root, "hits", merged)
    return c.mentions


def ingest_comment_hits(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the comment hits into the comment table by id (newest modification wins)."""
    c = _corpus(spark, root)
    table = VersionedTable(spark, workspace(spark, root, "comments"))
    existing = table.read() if table.exists() else None
    table.write(R.upsert_comments(R.normalize_comment_hits(c.comment_hits), existing))
    return table.read()


def refresh_raw_data(spark: SparkSession, root: str) -> DataFrame:
    """Whole refresh: validate inputs, write the six refreshed tables together, count their rows.

    Stages and comments are merged into those of the last refresh.
    """
    for name in ("rule_documents", "rule_stages", "document_hits", "comment_hits"):
        check_schema(spark.read.parquet(table_path(root, name)), name)
    c = _corpus(spark, root)
    hits = _hit_tables(c)
    had, lacked = R.split_finals(hits["final_hits"], hits["draft_hits"])
    tables = {
        "stages": _merged_stages(c, _earlier(spark, root, "refresh", "stages")),
        "comments": R.upsert_comments(
            R.normalize_comment_hits(c.comment_hits), _earlier(spark, root, "refresh", "comments")
        ),
        "draft_hits": hits["draft_hits"],
        "final_hits": hits["final_hits"],
        "finals_draft_had_phrase": had.distinct(),
        "finals_draft_lacked_phrase": lacked.distinct(),
    }
    written = _commit_set(spark, root, "refresh", tables)
    counts = [(name, df.count()) for name, df in written.items()]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


# panel and cohorts ---------------------------------------------------------------------------


def build_panel(spark: SparkSession, root: str) -> DataFrame:
    """The docket-by-stage panel (written once per session and input, then reused)."""
    return _corpus(spark, root).panel


def panel_changes(spark: SparkSession, root: str, cutoff: str = "2020-01-01 00:00:00") -> DataFrame:
    """Bring the panel up to date with records modified since ``cutoff``, and report what changed.

    The updated panel is written as a new version; the earlier one stays readable.
    """
    c = _corpus(spark, root)
    records = U.Records(c.rule_stages, c.rule_documents, c.document_hits, c.comment_hits)
    recent = F.coalesce(F.col("lastModifiedDate") >= F.lit(cutoff).cast("timestamp"), F.lit(True))
    table = VersionedTable(spark, workspace(spark, root, "kept_panel"))
    earlier = table.read(table.write(U.panel_of(records.where(~recent))))
    arrived = records.where(recent).dockets().checkpoint(eager=True)
    later = table.read(table.write(U.updated_panel(earlier, records, arrived)))
    return U.panel_changes(earlier, later)


def agency_profile(spark: SparkSession, root: str) -> DataFrame:
    return _corpus(spark, root).profile


def panel_with_agency_totals(spark: SparkSession, root: str) -> DataFrame:
    """Whole cleaning job: kept-agency panel with agency totals, written with hit and comment tables."""
    c = _corpus(spark, root)
    panel = P.panel_with_agency_totals(c.panel, c.profile)
    hits = _hit_tables(c)
    cleaned = {k: v.withColumn("summary", Cm.clean_snippet("highlighted_content")) for k, v in hits.items()}
    written = _commit_set(spark, root, "clean", {"panel": panel, **cleaned, "comments": c.comments})
    return written["panel"]


def stage_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return _corpus(spark, root).cohorts


def added_cohort(spark: SparkSession, root: str) -> DataFrame:
    return _corpus(spark, root).added


def changed_cohort(spark: SparkSession, root: str) -> DataFrame:
    return _corpus(spark, root).changed


def snippet_changes(spark: SparkSession, root: str) -> DataFrame:
    return _corpus(spark, root).changes


def classify_pairs(spark: SparkSession, root: str) -> DataFrame:
    c = _corpus(spark, root)
    return P.classify_pairs(c.panel, c.changed)


def dropped_mentions(spark: SparkSession, root: str) -> DataFrame:
    return P.dropped_mentions(_corpus(spark, root).panel)


def docket_terms(spark: SparkSession, root: str) -> DataFrame:
    panel = _corpus(spark, root).panel
    return panel.select(
        "docket_id", "document_type", "year",
        era_by_year("year").alias("era_by_year"), era_level("year").alias("era_level"),
        term_by_year("year").alias("term"), term_level("year").alias("term_level"),
    )


# rates and summaries -------------------------------------------------------------------------


def added_response_rates(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: how often a final added the phrase its draft lacked, with and without comments.

    The table is written to the corpus's workspace and returned from there.
    """
    corpus = _corpus(spark, root)
    return corpus.written("added_response_rates", Rep.added_response_rates(corpus.added))


def changed_response_rates(spark: SparkSession, root: str) -> DataFrame:
    return Rep.changed_response_rates(_corpus(spark, root).changed)


def changed_rates_by_era(spark: SparkSession, root: str) -> DataFrame:
    """Per era, how often a final changed its draft's passage, with and without comments on it."""
    return Rep.changed_response_rates(_corpus(spark, root).changed, ["era", "in_comments"])


def changed_rates_by_agency(spark: SparkSession, root: str) -> DataFrame:
    """Per agency, how often a final changed its draft's passage, with and without comments on it."""
    return Rep.changed_response_rates(_corpus(spark, root).changed, ["agency", "in_comments"])


def changed_rates_by_volume(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    """How often a final changed its draft's passage, by whether many comments raised the phrase."""
    changed = Rep.with_many_mentions(_corpus(spark, root).changed, threshold)
    return Rep.changed_response_rates(changed, ["many_mentions"])


def phrase_response_rates(
    spark: SparkSession, root: str, phrases: tuple[str, ...] = (Cm.DEFAULT_PHRASE, "cumulative", "tribal")
) -> DataFrame:
    """For each phrase, how often finals added it, with and without comments on it; one pass for all."""
    c = _corpus(spark, root)
    return Ph.phrase_response_rates(c.stages, c.document_hits, c.comment_hits, phrases)


def changed_rate_breakdowns(spark: SparkSession, root: str) -> DataFrame:
    """How often finals changed their draft's passage, by administration, agency and comment volume."""
    return Rep.changed_rate_breakdowns(_corpus(spark, root).changed)


def cluster_campaign_uptake(spark: SparkSession, root: str) -> DataFrame:
    """Added-phrase rates by whether individuals raised the phrase or only form-letter campaigns."""
    from uptake.plans.form_letters import comment_routes

    c = _corpus(spark, root)
    rows = c.added.join(comment_routes(c.comment_versions, c.table("bulk_comments")), "docket_id", "left")
    return Rep.added_response_rates(rows.fillna("none", ["route"]), ["route"])


def response_rates_by_era(spark: SparkSession, root: str) -> DataFrame:
    return Rep.added_response_rates(_corpus(spark, root).added, ["era", "in_comments"])


def response_rates_by_agency(spark: SparkSession, root: str) -> DataFrame:
    return Rep.added_response_rates(_corpus(spark, root).added, ["agency", "in_comments"])


def response_rates_by_volume(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    return Rep.response_rates_by_volume(_corpus(spark, root).added, threshold)


def response_rates_by_share(spark: SparkSession, root: str) -> DataFrame:
    """Added-phrase rates split by whether the agency's final mention share is above the median."""
    return Rep.response_rates_by_share(_corpus(spark, root).added)


def agency_uptake_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per agency and year, the share of finals whose draft lacked the phrase that added it."""
    return Rep.agency_uptake_trend(_corpus(spark, root).added)


def mention_rates_by_year(spark: SparkSession, root: str, paired_only: bool = False) -> DataFrame:
    return Rep.mention_rates_by_year(_corpus(spark, root).panel, paired_only)


def mention_rates_paired(spark: SparkSession, root: str) -> DataFrame:
    """Mention rates per stage and year over dockets that have both a draft and a final."""
    return Rep.mention_rates_by_year(_corpus(spark, root).panel, True)


def mention_rate_change(spark: SparkSession, root: str) -> DataFrame:
    return Rep.mention_rate_change(Rep.mention_rates_by_year(_corpus(spark, root).panel, False))


def mention_rates_by_term(spark: SparkSession, root: str) -> DataFrame:
    return Rep.mention_rates_by_term(_corpus(spark, root).panel)


def mention_shares(spark: SparkSession, root: str) -> DataFrame:
    return Rep.mention_shares(_corpus(spark, root).panel)


def mention_shares_by_era(spark: SparkSession, root: str) -> DataFrame:
    """Share of each administration's draft dockets that mention the phrase.

    Covers agencies that ever used it in a final; administrations go by the year of the row.
    """
    c = _corpus(spark, root)
    rows = P.kept_agency_rows(c.panel, c.profile).withColumn("era_by_year", era_by_year("year"))
    return Rep.mention_shares(rows, "era_by_year")


def agency_era_share_matrix(spark: SparkSession, root: str) -> DataFrame:
    return Rep.agency_era_share_matrix(_corpus(spark, root).panel)


def transition_counts(spark: SparkSession, root: str) -> DataFrame:
    return Rep.transition_counts(_corpus(spark, root).panel)


def mention_counts_wide(spark: SparkSession, root: str) -> DataFrame:
    return Rep.mention_counts_wide(_corpus(spark, root).panel)


def corpus_totals(spark: SparkSession, root: str) -> DataFrame:
    c = _corpus(spark, root)
    return Rep.corpus_totals(c.panel, c.comment_hits)


def salient_agencies(spark: SparkSession, root: str, min_comments: int = 300, min_mentions: int = 3) -> DataFrame:
    return Rep.salient_agencies(_corpus(spark, root).added, min_comments, min_mentions)


def typical_values(spark: SparkSession, root: str) -> DataFrame:
    return Rep.typical_values(_corpus(spark, root).added)


def rate_labels(spark: SparkSession, root: str, accuracy: float = 0.1) -> DataFrame:
    return Rep.rate_labels(Rep.added_response_rates(_corpus(spark, root).added), accuracy)


def approx_comment_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return Rep.approx_comment_quantiles(_corpus(spark, root).panel)


def example_dockets(spark: SparkSession, root: str) -> DataFrame:
    c = _corpus(spark, root)
    return Cm.example_dockets(c.added, c.panel, c.document_hits)


def phrase_agencies(spark: SparkSession, root: str) -> DataFrame:
    return Cm.phrase_agencies(_corpus(spark, root).document_hits)


# text and comments ---------------------------------------------------------------------------


def clean_hit_snippets(spark: SparkSession, root: str) -> DataFrame:
    return Cm.clean_hit_snippets(_corpus(spark, root).document_hits)


def duplicate_document_keys(spark: SparkSession, root: str) -> DataFrame:
    return Cm.duplicate_document_keys(_corpus(spark, root).rule_documents)


def extract_page_links(spark: SparkSession, root: str) -> DataFrame:
    return Cm.extract_page_links(_corpus(spark, root).docket_pages)


def phrase_comments(spark: SparkSession, root: str, phrase: str = Cm.DEFAULT_PHRASE) -> DataFrame:
    return Cm.phrase_comments(_corpus(spark, root).comments, phrase)


def phrase_context_words(spark: SparkSession, root: str, phrase: str = W.PHRASE) -> DataFrame:
    """Words that commenters and agencies use around the phrase, in each administration."""
    c = _corpus(spark, root)
    return W.phrase_context_words(W.phrase_texts(c.comments, c.document_hits, phrase), phrase)


def claim_types(spark: SparkSession, root: str) -> DataFrame:
    """Kinds of claim tied to the phrase: whether finals take them up, and success of those who make them.

    Writes each claim's share of comments, drafts and finals by administration.
    """
    c = _corpus(spark, root)
    made = W.claims_made(W.phrase_texts(c.comments, c.document_hits)).checkpoint(eager=True)
    tables = {"claims": W.claim_types(made, c.document_hits, c.prepared), "shares": W.claim_shares(made)}
    return _commit_set(spark, root, "claims", tables)["claims"]


def adopted_comment_wording(spark: SparkSession, root: str, length: int = W.SEQUENCE_WORDS) -> DataFrame:
    """Comments whose wording turns up in their docket's final although the draft lacked it."""
    c = _corpus(spark, root)
    return W.adopted_comment_wording(c.comments, c.document_hits, c.panel, length)


def stock_wording(spark: SparkSession, root: str, length: int = W.SEQUENCE_WORDS) -> DataFrame:
    """How much of each final's passage on the phrase other dockets use too."""
    c = _corpus(spark, root)
    return W.stock_wording(c.document_hits, c.mentions, length)


def organization_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return Cm.organization_leaderboard(_corpus(spark, root).comments)


def top_organizations(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return Cm.top_organizations(Cm.organization_leaderboard(_corpus(spark, root).comments), k)


def resolved_organizations(spark: SparkSession, root: str) -> DataFrame:
    """Comments per organization, counted once however its name is spelled or abbreviated.

    Writes the table from each spelling to its organization.
    """
    named = _corpus(spark, root).named_comments
    names = _commit(spark, root, "organization_names", O.organization_names(named))
    return O.resolved_organizations(named, names)


def organization_dockets(spark: SparkSession, root: str) -> DataFrame:
    c = _corpus(spark, root)
    return Cm.organization_dockets(c.comments, c.panel)


def select_organized_comments(spark: SparkSession, root: str) -> DataFrame:
    return Cm.select_organized_comments(_corpus(spark, root).comments)


def comment_word_counts(spark: SparkSession, root: str) -> DataFrame:
    return Cm.comment_word_counts(_corpus(spark, root).comments)


def comment_volume_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    return Cm.comment_volume_histogram(spark, _corpus(spark, root).comments, bins)


def sample_dockets(spark: SparkSession, root: str, n: int = 200, seed: int = 1) -> DataFrame:
    return Cm.sample_dockets(_corpus(spark, root).comments, n, seed)


def approx_distinct_organizations(spark: SparkSession, root: str) -> DataFrame:
    return Cm.approx_distinct_organizations(_corpus(spark, root).comments)


def export_comment_excerpts(spark: SparkSession, root: str, seed: int = 1) -> DataFrame:
    """One random cleaned excerpt per docket, exported as CSV (header, NA nulls, quotes escaped)."""
    sample = Cm.comment_excerpt_sample(_corpus(spark, root).comment_hits, seed)
    export_csv(spark, sample, workspace(spark, root, "comment_excerpts"))
    return sample


def form_letter_clusters(spark: SparkSession, root: str) -> DataFrame:
    from uptake.plans.form_letters import form_letter_clusters as clusters

    return clusters(_corpus(spark, root).comment_versions)


def form_letter_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each docket's comments (plain and weighted) that belong to form-letter clusters."""
    from uptake.plans.form_letters import form_letter_clusters as clusters, form_letter_share as share

    c = _corpus(spark, root)
    return share(c.comments, clusters(c.comment_versions))


def campaign_phrase_comments(spark: SparkSession, root: str) -> DataFrame:
    """Per docket, comments raising the phrase split into form-letter campaign copies and
    individual comments."""
    from uptake.plans.form_letters import campaign_phrase_comments as split, form_letter_clusters as clusters

    versions = _corpus(spark, root).comment_versions
    return split(versions, clusters(versions))


def comment_arrivals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streamed distinct comments per docket and day, resumable from its checkpoint."""
    base = workspace(spark, root, "streams", "comment_arrivals")
    return run_comment_arrivals(spark, table_path(root, "comment_hits"), f"{base}/table", f"{base}/checkpoint")


# coded comments ------------------------------------------------------------------------------


def prepare_coded_comments(spark: SparkSession, root: str) -> DataFrame:
    return _corpus(spark, root).prepared


def success_scores_long(spark: SparkSession, root: str) -> DataFrame:
    return C.success_scores_long(_corpus(spark, root).prepared)


def success_rates_by_tag(spark: SparkSession, root: str) -> DataFrame:
    return C.success_rates_by_tag(_corpus(spark, root).prepared)


def success_rates_display(spark: SparkSession, root: str) -> DataFrame:
    """Success rates by organization type as a display table with nested type labels."""
    return C.success_rates_display(C.success_rates_by_tag(_corpus(spark, root).prepared))


def success_shares(spark: SparkSession, root: str) -> DataFrame:
    return C.success_shares(_corpus(spark, root).prepared)


def link_coded_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return _corpus(spark, root).linked


def adopting_dockets(spark: SparkSession, root: str) -> DataFrame:
    """Dockets that adopted the phrase after comments raised it; writes dockets and agencies."""
    c = _corpus(spark, root)
    agencies = C.final_mention_agencies(c.document_hits)
    rows = C.adopting_dockets(c.adopting, c.panel, agencies)
    written = _commit_set(spark, root, "adopting", {"dockets": rows, "agencies": agencies})
    return written["dockets"]


def frame_adoption(spark: SparkSession, root: str) -> DataFrame:
    c = _corpus(spark, root)
    _commit(spark, root, "adopting_dockets", c.adopting)
    return C.frame_adoption(c.coalitions_coded, c.adopting, C.final_mention_agencies(c.document_hits))


def success_score_density(spark: SparkSession, root: str) -> DataFrame:
    return C.success_score_density(_corpus(spark, root).prepared)


def correlation_success_change(spark: SparkSession, root: str) -> DataFrame:
    return A.correlation_success_change(spark, _corpus(spark, root).linked)


def validate_text_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Whole validation job: does hand-coded success agree with the phrase being added or changed?

    Writes the linked comments, fits of success on each outcome and success rates by organization
    type, and exports the comments' excerpts as CSV.
    """
    c = _corpus(spark, root)
    outcomes = C.phrase_outcomes(c.prepared, c.linked).checkpoint(eager=True)
    tables = {
        "linked_comments": outcomes,
        "outcomes": C.validate_text_outcomes(outcomes),
        "success_rates_by_tag": C.success_rates_by_tag(c.prepared),
    }
    for outcome in ("added", "changed"):
        try:
            tables[f"success_on_{outcome}"] = A.fit_ols_success(spark, c.prepared, c.linked, outcome).coefficients(spark)
        except FitError as err:
            log.warning("success on %s has no estimate: %s", outcome, err)
    excerpts = c.comments.select(F.col("id").alias("document_id"), Cm.clean_snippet("highlighted_content").alias("excerpt"))
    export_csv(spark, excerpts.join(outcomes, "document_id", "left_semi"), workspace(spark, root, "linked_excerpts"))
    return _commit_set(spark, root, "validation", tables)["outcomes"]


# models --------------------------------------------------------------------------------------

FIT_STATISTICS = (
    "model string, n_obs bigint, deviance double, log_likelihood double, iterations int, "
    "dropped_terms array<string>, dropped_levels string, clusters string, clipped boolean"
)


def _record_fit(spark: SparkSession, root: str, name: str, fit):
    """Commit one row of fit statistics for ``name`` (observations, deviance, iterations,
    dropped terms and effect levels, cluster counts, eigenvalue clipping) and return the fit."""
    dropped_levels = {k: [str(v) for v in vals] for k, vals in getattr(fit, "dropped_levels", {}).items() if vals}
    clusters = getattr(fit, "clusters", None)
    row = (
        name,
        int(fit.n_obs),
        getattr(fit, "deviance", None),
        getattr(fit, "loglik", None),
        getattr(fit, "iterations", None),
        list(fit.dropped_terms),
        repr(dropped_levels) if dropped_levels else None,
        repr(clusters) if clusters else None,
        bool(getattr(fit, "clipped", False)),
    )
    _commit(spark, root, f"models/{name}/statistics", spark.createDataFrame([row], FIT_STATISTICS))
    return fit



def design_matrix_added(spark: SparkSession, root: str) -> DataFrame:
    return A.design_matrix_added(_corpus(spark, root).added)


def fit_logit_added(spark: SparkSession, root: str) -> DataFrame:
    fit = A.fit_log_model(_corpus(spark, root).added, "added")
    return _record_fit(spark, root, "fit_logit_added", fit).coefficients(spark)


def fit_logit_changed(spark: SparkSession, root: str) -> DataFrame:
    fit = A.fit_log_model(_corpus(spark, root).changed, "changed")
    return _record_fit(spark, root, "fit_logit_changed", fit).coefficients(spark)


def fit_logit_quadratic(spark: SparkSession, root: str) -> DataFrame:
    """Quadratic-form logits of the phrase being added and of the passage changing, by outcome."""
    c = _corpus(spark, root)
    parts = []
    for name, cohort, outcome in (("added", c.added, "added"), ("changed", c.changed, "changed")):
        try:
            fit = _record_fit(spark, root, f"fit_logit_quadratic_{name}", A.fit_quadratic(cohort, outcome))
        except FitError as err:
            log.warning("quadratic %s logit not estimable: %s", name, err)
            continue
        parts += [(name, *r, fit.n_obs) for r in fit.rows()]
    schema = "outcome string, term string, estimate double, std_error double, statistic double, p_value double, n_obs bigint"
    return spark.createDataFrame(parts, schema)


def fit_logit_added_agency_fe(spark: SparkSession, root: str) -> DataFrame:
    fit = _corpus(spark, root).agency_fit
    effects = [(str(lv), float(v)) for lv, v in fit.effects["agency"].items()]
    _commit(spark, root, "models/fit_logit_added_agency_fe/effects",
            spark.createDataFrame(effects, "agency string, effect double"))
    return _record_fit(spark, root, "fit_logit_added_agency_fe", fit).coefficients(spark)


def fit_logit_twoway_clustered(spark: SparkSession, root: str) -> DataFrame:
    fit = A.fit_twoway(_corpus(spark, root).added)
    return _record_fit(spark, root, "fit_logit_twoway_clustered", fit).coefficients(spark)


def fit_logit_subsets(spark: SparkSession, root: str, agency: str | None = None) -> DataFrame:
    return A.fit_subsets(spark, _corpus(spark, root).added, agency)


def fit_logit_added_models(spark: SparkSession, root: str) -> DataFrame:
    """Logits of the phrase being added, by administration and the agency's own use of it.

    Writes a report on every model: why it has no estimate, or what it dropped.
    """
    models, report = M.fit_added_models(spark, _corpus(spark, root).added)
    return _commit_set(spark, root, "models/added_family", {"models": models, "report": report})["models"]


def fit_logit_changed_models(spark: SparkSession, root: str, agency: str | None = None) -> DataFrame:
    """Logits of the passage changing, within administrations and agencies and on subsets.

    Writes a report on every model: why it has no estimate, or what it dropped.
    """
    models, report = M.fit_changed_models(spark, _corpus(spark, root).changed, agency)
    return _commit_set(spark, root, "models/changed_family", {"models": models, "report": report})["models"]


def fit_logit_prior_use(spark: SparkSession, root: str) -> DataFrame:
    """Logits of the phrase being added on the organizations raising it and the agency's earlier drafts.

    Writes a report on every model: why it has no estimate, or what it dropped.
    """
    c = _corpus(spark, root)
    named = c.named_comments
    organizations = O.organizations_by_docket(named, O.organization_names(named))
    models, report = M.fit_prior_use(spark, c.added, c.panel, organizations)
    return _commit_set(spark, root, "models/prior_use", {"models": models, "report": report})["models"]


def predict_by_mention_count(spark: SparkSession, root: str) -> DataFrame:
    """Probability of the phrase being added after none, one, ten and a hundred comments raising it."""
    return M.predict_by_mention_count(spark, _corpus(spark, root).added)


def fit_ols_success(spark: SparkSession, root: str) -> DataFrame:
    c = _corpus(spark, root)
    return A.fit_ols_success(spark, c.prepared, c.linked).coefficients(spark)


def fit_ols_within_organization(spark: SparkSession, root: str) -> DataFrame:
    c = _corpus(spark, root)
    fit = A.fit_ols_within_organization(spark, c.prepared, c.adopting)
    return _record_fit(spark, root, "fit_ols_within_organization", fit).coefficients(spark)


def predict_lobbying_success(spark: SparkSession, root: str) -> DataFrame:
    """Predicted success of the commonest business and other organization, by adoption of the phrase."""
    c = _corpus(spark, root)
    return A.predict_lobbying_success(spark, c.prepared, c.adopting)


def fit_ols_coalitions(spark: SparkSession, root: str) -> DataFrame:
    c = _corpus(spark, root)
    return A.fit_ols_coalitions(spark, c.coalitions_coded, c.coded_comments, c.adopting).coefficients(spark)


def scenario_grid(spark: SparkSession, root: str, agencies: list[str] | None = None) -> DataFrame:
    return A.scenarios(_corpus(spark, root).added, agencies)


def predict_added_probability(spark: SparkSession, root: str, agencies: list[str] | None = None) -> DataFrame:
    c = _corpus(spark, root)
    return A.predict_added_probability(c.added, c.agency_fit, agencies)


def scenario_contrast(spark: SparkSession, root: str) -> DataFrame:
    c = _corpus(spark, root)
    return A.contrast(A.predict_added_probability(c.added, c.agency_fit))


def _fits(c: Corpus) -> dict:
    fits = {}
    for name, make in (
        ("fit_logit_added", lambda: A.fit_log_model(c.added, "added")),
        ("fit_logit_added_agency_fe", lambda: c.agency_fit),
        ("fit_logit_twoway_clustered", lambda: A.fit_twoway(c.added)),
    ):
        try:
            fits[name] = make()
        except FitError as err:
            log.warning("%s left out of the model table: %s", name, err)
    return fits


def model_table(spark: SparkSession, root: str, labels: dict[str, str] | None = None) -> DataFrame:
    fits = _fits(_corpus(spark, root))
    coefs = {name: fit.coefficients(spark) for name, fit in fits.items()}
    stats = {name: (fit.n_obs, fit.loglik) for name, fit in fits.items()}
    return _model_table(spark, coefs, stats, labels)


def save_model(spark: SparkSession, root: str) -> DataFrame:
    """Save the agency-effects logit and return its coefficient table read back from storage."""
    path = workspace(spark, root, "models", "added_agency_fe")
    _save_model(spark, _corpus(spark, root).agency_fit, path)
    return load_model(spark, path)[1]


def replication_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole analysis job: cohorts, rate tables, fits, predictions and model tables, written together.

    Returns one row per written table with its row count.
    """
    c = _corpus(spark, root)
    tables: dict[str, DataFrame] = {
        "panel": c.panel,
        "added_cohort": c.added,
        "changed_cohort": c.changed,
        "added_response_rates": Rep.added_response_rates(c.added),
        "changed_response_rates": Rep.changed_response_rates(c.changed),
        "response_rates_by_era": Rep.added_response_rates(c.added, ["era", "in_comments"]),
        "response_rates_by_agency": Rep.added_response_rates(c.added, ["agency", "in_comments"]),
        "mention_rates_by_year": Rep.mention_rates_by_year(c.panel),
        "transition_counts": Rep.transition_counts(c.panel),
    }
    fits = _fits(c)
    for name, fit in fits.items():
        tables[name] = fit.coefficients(spark)
    tables["model_table"] = _model_table(
        spark, {n: f.coefficients(spark) for n, f in fits.items()}, {n: (f.n_obs, f.loglik) for n, f in fits.items()}
    )
    try:
        predictions = A.predict_added_probability(c.added, c.agency_fit)
        tables["predictions"] = predictions
        tables["scenario_contrast"] = A.contrast(predictions)
        _save_model(spark, c.agency_fit, workspace(spark, root, "models", "added_agency_fe"))
    except FitError as err:
        log.warning("predictions skipped: %s", err)
    written = _commit_set(spark, root, "report", tables)
    counts = [(name, df.count()) for name, df in written.items()]
    return spark.createDataFrame(counts, "table_name string, rows bigint")
