"""Coded success against text outcomes, predictions with absorbed effects, and earlier use of the phrase."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from uptake import jobs
from uptake.models.ols import fit_ols_absorbed
from uptake.plans import analysis as A
from uptake.plans.corpus import Corpus


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_outcomes_against_coded_success(spark, data_dir, part):
    folder = f"{data_dir}/{part}"
    got = {r.outcome: r for r in jobs.validate_text_outcomes(spark, folder).collect()}
    c = Corpus.of(spark, folder)
    scored = c.prepared.toPandas().query("mentions_phrase and success.notna()")[["seq"]]
    rows = scored.merge(c.linked.toPandas(), on="seq")
    assert got.keys() == {"added", "changed"}
    for outcome, drafted in (("added", False), ("changed", True)):
        used = rows[(rows.in_draft == drafted) & rows[outcome].notna()]
        true = used[outcome].astype(bool)
        row = got[outcome]
        assert (row.n, row.n_true) == (len(used), true.sum())
        for mean, values in ((row.mean_true, used.success[true]), (row.mean_false, used.success[~true])):
            assert mean == (pytest.approx(values.mean()) if len(values) else None)
        if row.r is not None:
            assert row.r == pytest.approx(np.corrcoef(used.success, true)[0, 1])


def test_effects_of_an_absorbed_fit_predict_as_dummies_do(spark):
    pick = np.random.default_rng(5)
    n = 600
    pdf = pd.DataFrame({"org": pick.choice([f"o{k}" for k in range(40)], n), "agency": pick.choice(list("ABC"), n)})
    pdf["era"], pdf["x"] = pick.choice(["one", "two"], n), pick.normal(size=n)
    # This organization and agency are met only together, in one era.
    pdf = pd.concat([pdf, pd.DataFrame({"org": "apart", "agency": "D", "era": "one", "x": [0.5, 1.5, 2.0]})], ignore_index=True)
    pdf["y"] = 2 * pdf.x + pdf.org.str.len() + (pdf.agency == "B") + pick.normal(size=len(pdf))
    fit = fit_ols_absorbed(spark, spark.createDataFrame(pdf), "y", ["x"], ["x"], "org", ["agency", "era"], "org")

    dummies = pd.get_dummies(pdf[["org", "agency", "era"]], dtype=float)
    design = np.column_stack([pdf.x, dummies])
    beta = np.linalg.lstsq(design, pdf.y, rcond=None)[0]
    for org, agency, era in (("o1", "A", "one"), ("o7", "C", "two"), ("apart", "D", "one"), ("apart", "D", "two")):
        at = dummies.columns.isin([f"org_{org}", f"agency_{agency}", f"era_{era}"])
        assert fit.effects.sum_for(org, {"agency": agency, "era": era}) == pytest.approx(beta[1:][at].sum())
    assert fit.effects.sum_for("o1", {"agency": "D", "era": "one"}) is None
    assert fit.effects.sum_for("o1", {"agency": "E", "era": "one"}) is None


def test_lobbying_predictions_use_the_commonest_organizations(spark, sf001):
    c = Corpus.of(spark, sf001)
    rows = A.within_organization_rows(c.prepared, c.adopting).toPandas()
    got = jobs.predict_lobbying_success(spark, sf001).collect()
    want = {}
    for business, own in rows.groupby("business"):
        counts = own.organization.value_counts()
        want[business] = min(counts[counts == counts.max()].index)
    assert {(r.business, r.framed, r.organization) for r in got} == {(b, f, o) for b, o in want.items() for f in (False, True)}
    for r in got:
        assert r.predicted is None or r.ci_low <= r.predicted <= r.ci_high


def test_models_of_earlier_use(spark, data_dir):
    rows = jobs.fit_logit_prior_use(spark, f"{data_dir}/sf0.1").collect()
    assert {r.term for r in rows if r.model == "across"} <= {"t", "log_c", "t_log_c", "log_o", "prior_share"}
    assert "prior_share" not in {r.term for r in rows if r.model == "within"}
