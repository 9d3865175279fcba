import math

import numpy as np
import pandas as pd
import pytest

from uptake.models.distributions import normal_two_sided, student_t_two_sided
from uptake.models.logit import FitError, fit_logit
from uptake.models.ols import fit_ols, fit_ols_absorbed


def made_up_logit_rows(n=600, seed=7):
    """Synthetic rows for model checks: two slopes, an agency and an era label, a 0/1 outcome."""
    rng = np.random.default_rng(seed)
    agency = rng.choice(["A", "B", "C", "D", "E"], n)
    era = rng.choice(["e1", "e2", "e3"], n)
    x1 = rng.normal(size=n)
    x2 = rng.binomial(1, 0.4, n).astype(float)
    eff = {"A": -0.5, "B": 0.2, "C": 0.6, "D": -0.1, "E": 0.0}
    era_eff = {"e1": 0.0, "e2": 0.4, "e3": -0.3}
    eta = 0.8 * x1 - 0.6 * x2 + np.array([eff[a] for a in agency]) + np.array([era_eff[e] for e in era])
    y = rng.binomial(1, 1 / (1 + np.exp(-eta))).astype(float)
    df = pd.DataFrame({"agency": agency, "era": era, "x1": x1, "x2": x2, "y": y})
    # A group whose outcome never varies must be dropped before fitting.
    extra = pd.DataFrame({"agency": ["F"] * 5, "era": ["e1"] * 5, "x1": np.arange(5.0), "x2": 0.0, "y": 0.0})
    # A row with a missing input is ignored.
    missing = pd.DataFrame({"agency": ["A"], "era": ["e1"], "x1": [np.nan], "x2": [1.0], "y": [1.0]})
    return pd.concat([df, extra, missing], ignore_index=True)


def newton(X, y, iters=50):
    b = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ b))
        W = p * (1 - p)
        H = X.T @ (X * W[:, None])
        b = b + np.linalg.solve(H, X.T @ (y - p))
    p = 1 / (1 + np.exp(-X @ b))
    return b, p


def dummies(values):
    levels = sorted(set(values))
    return np.column_stack([(values == lv).astype(float) for lv in levels])


def spark_frame(spark, pdf):
    return spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None))


def test_plain_logit_matches_newton(spark):
    pdf = made_up_logit_rows()
    fit = fit_logit(spark_frame(spark, pdf), "y", ["x1", "x2"])
    clean = pdf.dropna()
    X = np.column_stack([np.ones(len(clean)), clean.x1, clean.x2])
    b, p = newton(X, clean.y.to_numpy())
    H = X.T @ (X * (p * (1 - p))[:, None])
    assert fit.terms == ["(Intercept)", "x1", "x2"]
    np.testing.assert_allclose(fit.beta, b, rtol=1e-7, atol=1e-9)
    np.testing.assert_allclose(fit.std_errors(), np.sqrt(np.diag(np.linalg.inv(H))), rtol=1e-6)
    assert fit.n_obs == len(clean)


def test_fixed_effect_logit_with_clustered_errors(spark):
    pdf = made_up_logit_rows()
    fit = fit_logit(spark_frame(spark, pdf), "y", ["x1", "x2"], effects=["agency"], cluster="agency")
    assert fit.dropped_levels["agency"] == ["F"]
    clean = pdf.dropna()
    clean = clean[clean.agency != "F"]
    D = dummies(clean.agency.to_numpy())
    S = clean[["x1", "x2"]].to_numpy()
    X = np.column_stack([D, S])
    y = clean.y.to_numpy()
    b, p = newton(X, y)
    np.testing.assert_allclose(fit.beta, b[-2:], rtol=1e-7, atol=1e-9)
    W = p * (1 - p)
    H = X.T @ (X * W[:, None])
    A_inv = np.linalg.inv(H)[-2:, -2:]
    gamma = np.linalg.solve(D.T @ (D * W[:, None]), D.T @ (S * W[:, None]))
    St = S - D @ gamma
    r = y - p
    groups = clean.agency.to_numpy()
    M = sum(np.outer(v, v) for v in [(St[groups == g] * r[groups == g, None]).sum(0) for g in set(groups)])
    G, n, K = len(set(groups)), len(y), 2
    V = A_inv @ M @ A_inv * G / (G - 1) * (n - 1) / (n - K)
    np.testing.assert_allclose(fit.cov, V, rtol=1e-6)


def test_two_way_effects_match_dummy_fit(spark):
    pdf = made_up_logit_rows()
    fit = fit_logit(spark_frame(spark, pdf), "y", ["x1", "x2"], effects=["era", "agency"], cluster=["agency", "era"])
    clean = pdf.dropna()
    clean = clean[clean.agency != "F"]
    X = np.column_stack([dummies(clean.agency.to_numpy()), dummies(clean.era.to_numpy())[:, 1:], clean[["x1", "x2"]]])
    b, _ = newton(X, clean.y.to_numpy())
    np.testing.assert_allclose(fit.beta, b[-2:], rtol=1e-7, atol=1e-9)
    assert np.all(np.linalg.eigvalsh(fit.cov) >= -1e-12)


def test_separation_is_reported(spark):
    pdf = pd.DataFrame({"x": [0.0, 1.0, 2.0, 3.0, 4.0, 5.0], "y": [0.0, 0.0, 0.0, 1.0, 1.0, 1.0]})
    with pytest.raises(FitError):
        fit_logit(spark.createDataFrame(pdf), "y", ["x"])


def test_collinear_term_dropped(spark):
    pdf = made_up_logit_rows().dropna()
    pdf["x3"] = 2 * pdf["x1"]
    fit = fit_logit(spark.createDataFrame(pdf), "y", ["x1", "x3", "x2"])
    assert fit.terms == ["(Intercept)", "x1", "x2"] and fit.dropped_terms == ["x3"]


def test_ols_matches_least_squares(spark):
    rng = np.random.default_rng(3)
    n = 200
    pdf = pd.DataFrame({"x": rng.normal(size=n), "z": rng.normal(size=n)})
    pdf["y"] = 1.5 + 2 * pdf.x - pdf.z + rng.normal(size=n)
    fit = fit_ols(spark, spark.createDataFrame(pdf), "y", ["x", "z"])
    X = np.column_stack([np.ones(n), pdf.x, pdf.z])
    b, *_ = np.linalg.lstsq(X, pdf.y, rcond=None)
    e = pdf.y - X @ b
    s2 = e @ e / (n - 3)
    np.testing.assert_allclose(fit.beta, b, rtol=1e-9)
    np.testing.assert_allclose(np.diag(fit.cov), s2 * np.diag(np.linalg.inv(X.T @ X)), rtol=1e-8)


def test_absorbed_ols_matches_dense_dummies(spark):
    rng = np.random.default_rng(11)
    n = 400
    org = rng.choice([f"o{i}" for i in range(40)], n)
    agency = rng.choice(["A", "B", "C", "D"], n)
    era = rng.choice(["e1", "e2", "e3"], n)
    x1 = rng.normal(size=n)
    x2 = rng.binomial(1, 0.5, n).astype(float)
    oe = {f"o{i}": rng.normal() for i in range(40)}
    y = 0.7 * x1 - 0.4 * x2 + np.array([oe[o] for o in org]) + (agency == "B") * 0.5 + rng.normal(size=n)
    pdf = pd.DataFrame({"org": org, "agency": agency, "era": era, "x1": x1, "x2": x2, "y": y})
    fit = fit_ols_absorbed(spark, spark.createDataFrame(pdf), "y", ["x1", "x2"], ["x1", "x2"], "org", ["agency", "era"], "org")
    D = np.column_stack([dummies(org), dummies(agency)[:, 1:], dummies(era)[:, 1:]])
    S = pdf[["x1", "x2"]].to_numpy()
    coef, *_ = np.linalg.lstsq(np.column_stack([D, S]), y, rcond=None)
    np.testing.assert_allclose(fit.beta, coef[-2:], rtol=1e-8)
    Sd = S - D @ np.linalg.lstsq(D, S, rcond=None)[0]
    e = y - np.column_stack([D, S]) @ coef
    inv = np.linalg.inv(Sd.T @ Sd)
    M = sum(np.outer(v, v) for v in [(Sd[org == g] * e[org == g, None]).sum(0) for g in set(org)])
    G, K = len(set(org)), 2
    V = inv @ M @ inv * G / (G - 1) * (n - 1) / (n - K)
    np.testing.assert_allclose(fit.cov, V, rtol=1e-6)
    assert fit.df_resid == G - 1


def test_tail_probabilities():
    assert abs(normal_two_sided(1.959963985) - 0.05) < 1e-8
    assert abs(student_t_two_sided(2.228138852, 10) - 0.05) < 1e-8
    assert abs(student_t_two_sided(0.0, 5) - 1.0) < 1e-12
    assert math.isclose(student_t_two_sided(1.0, 1), 0.5, rel_tol=1e-9)
