"""Logistic regression with absorbed fixed effects and cluster-robust errors.

Each Newton (IRLS) step is one Spark aggregation grouped by the fixed-effect and cluster cells:
per cell it returns counts, weighted sums and cross-products of the slope columns. The driver
assembles the information matrix of slopes plus one dummy per effect level from those cell
sums (so fixed effects cost no extra columns in the data) and solves the small system. Where there
are more than ``MAX_CELLS`` cells, the largest effect is solved on the executors instead
(:mod:`uptake.models.profiled`).

Cluster-robust covariance uses each cluster's score summed over its rows, with regressors
demeaned against the fixed effects (weighted by the IRLS weights); two-way clustering is
``V_a + V_b - V_ab`` with eigenvalues clipped at 0 when the sum is not positive semi-definite.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.models.distributions import normal_two_sided
from uptake.session import checkpoint_root

MAX_CELLS = 200_000
COEF_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("estimate", T.DoubleType()),
        T.StructField("std_error", T.DoubleType()),
        T.StructField("statistic", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
    ]
)


class FitError(RuntimeError):
    """The maximum-likelihood estimate does not exist or was not reached."""


@dataclass
class LogitFit:
    terms: list[str]
    beta: np.ndarray
    cov: np.ndarray
    effects: dict[str, dict]
    n_obs: int
    deviance: float
    loglik: float
    iterations: int
    dropped_terms: list[str] = field(default_factory=list)
    dropped_levels: dict[str, list] = field(default_factory=dict)
    clusters: dict[str, int] = field(default_factory=dict)
    clipped: bool = False
    #: Values of effects with too many levels for ``effects``: a table of level and ``value``.
    level_tables: dict[str, DataFrame] = field(default_factory=dict)

    def std_errors(self) -> np.ndarray:
        return np.sqrt(np.maximum(np.diag(self.cov), 0.0))

    def rows(self) -> list[tuple]:
        out = []
        for name, b, se in zip(self.terms, self.beta, self.std_errors()):
            if not (np.isfinite(se) and se > 0):  # a single cluster gives no error
                out.append((name, float(b), None, None, None))
                continue
            out.append((name, float(b), float(se), float(b / se), float(normal_two_sided(b / se))))
        return out

    def coefficients(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows(), COEF_SCHEMA)

    def linear_predictor(self, values: dict[str, Column]) -> Column:
        """Column expression of x'b for the slopes, with 0 for slopes absent from ``values``."""
        eta = F.lit(0.0)
        for name, b in zip(self.terms, self.beta):
            if name == "(Intercept)":
                eta = eta + F.lit(float(b))
            elif name in values:
                eta = eta + F.lit(float(b)) * values[name]
        return eta


def _pairs(k: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(k) for j in range(i, k)]


def _stat_names(k: int) -> list[str]:
    names = ["n", "sy", "sw", "sr", "ll", "max_eta"]
    names += [f"wx{i}" for i in range(k)] + [f"rx{i}" for i in range(k)]
    names += [f"wxx{i}_{j}" for i, j in _pairs(k)]
    return names


def _cell_aggregates(data: DataFrame, cells: list[str], x: list[str], beta: np.ndarray, effects: list[str], fe_values) -> list[dict]:
    """Per fixed-effect cell: counts, weighted sums and cross-products at the current estimate.

    Each partition computes its cells' statistics with NumPy over Arrow batches and emits them in
    long form (cell, statistic, value); a narrow ``groupBy(cell, statistic)`` sums them. The plan
    is the same at every iteration and the coefficients travel in the function closure.
    """
    k = len(x)
    names = _stat_names(k)
    pairs = _pairs(k)
    beta = np.asarray(beta, dtype=float).copy()
    fe = {f: dict(fe_values[f]) for f in effects}
    max_pos = names.index("max_eta")
    cell_fields = [data.schema[c] for c in cells]
    schema = T.StructType(
        [T.StructField(c.name, c.dataType) for c in cell_fields]
        + [T.StructField("__stat", T.IntegerType()), T.StructField("__value", T.DoubleType())]
    )

    def partial(batches):
        import pandas as pd

        acc: dict = {}
        for pdf in batches:
            if len(pdf) == 0:
                continue
            X = pdf[x].to_numpy(dtype=float) if k else np.zeros((len(pdf), 0))
            y = pdf["__y"].to_numpy(dtype=float)
            eta = X @ beta if k else np.zeros(len(pdf))
            for f in effects:
                eta = eta + pdf[f].map(fe[f]).fillna(0.0).to_numpy(dtype=float)
            p = 1.0 / (1.0 + np.exp(-eta))
            w = p * (1.0 - p)
            r = y - p
            ll = np.where(y > 0.5, -np.logaddexp(0.0, -eta), -np.logaddexp(0.0, eta))
            cols = [np.ones(len(pdf)), y, w, r, ll, np.abs(eta)]
            cols += [w * X[:, i] for i in range(k)] + [r * X[:, i] for i in range(k)]
            cols += [w * X[:, i] * X[:, j] for i, j in pairs]
            stats = np.column_stack(cols)
            if cells:
                keys = pd.Series(list(zip(*[pdf[c].tolist() for c in cells])), dtype=object)
                codes, uniques = pd.factorize(keys)
                sums = np.zeros((len(uniques), stats.shape[1]))
                np.add.at(sums, codes, stats)
                maxes = np.full(len(uniques), -np.inf)
                np.maximum.at(maxes, codes, stats[:, max_pos])
                groups = [(tuple(uniques[g]), sums[g], maxes[g]) for g in range(len(uniques))]
            else:
                groups = [((), stats.sum(axis=0), stats[:, max_pos].max())]
            for key, vec, mx in groups:
                vec = np.array(vec, dtype=float)
                vec[max_pos] = mx
                if key in acc:
                    old = acc[key]
                    m = max(old[max_pos], vec[max_pos])
                    old += vec
                    old[max_pos] = m
                else:
                    acc[key] = vec
        out = []
        for key, vec in acc.items():
            for i, v in enumerate(vec):
                out.append((*key, i, float(v)))
        yield pd.DataFrame(out, columns=[*cells, "__stat", "__value"])

    long = data.mapInPandas(partial, schema)
    rows = long.groupBy(*cells, "__stat").agg(F.sum("__value").alias("s"), F.max("__value").alias("m")).collect()
    merged: dict = {}
    for r in rows:
        key = tuple(r[c] for c in cells)
        d = merged.setdefault(key, {c: r[c] for c in cells})
        name = names[r["__stat"]]
        d[name] = r["m"] if name == "max_eta" else r["s"]
    return list(merged.values())


class _Layout:
    """Parameter layout: one dummy per kept effect level, then the slope columns."""

    def __init__(self, effects: list[str], levels: dict[str, list], k: int):
        self.effects = effects
        self.index = {}
        pos = 0
        for f in effects:
            for lv in levels[f]:
                self.index[(f, lv)] = pos
                pos += 1
        self.n_dummies = pos
        self.k = k
        self.size = pos + k


def _assemble(rows, cells: list[str], effects: list[str], layout: _Layout):
    k = layout.k
    size = layout.size
    H = np.zeros((size, size))
    g = np.zeros(size)
    pairs = _pairs(k)
    for row in rows:
        d = [layout.index[(f, row[f])] for f in effects]
        sw = row["sw"]
        wx = np.array([row[f"wx{i}"] for i in range(k)]) if k else np.zeros(0)
        rx = np.array([row[f"rx{i}"] for i in range(k)]) if k else np.zeros(0)
        for a in d:
            g[a] += row["sr"]
            for b in d:
                H[a, b] += sw
            H[a, layout.n_dummies :] += wx
            H[layout.n_dummies :, a] += wx
        s = layout.n_dummies
        for i, j in pairs:
            v = row[f"wxx{i}_{j}"]
            H[s + i, s + j] += v
            if i != j:
                H[s + j, s + i] += v
        g[s:] += rx
    return H, g


def _independent(H: np.ndarray, order: list[int], tol: float = 1e-9) -> list[int]:
    """Columns of ``H`` (a Gram matrix) kept in ``order``, dropping exact linear dependencies."""
    kept: list[int] = []
    for j in order:
        hjj = H[j, j]
        if hjj <= 0:
            continue
        if kept:
            sub = H[np.ix_(kept, kept)]
            v = H[kept, j]
            resid = hjj - v @ np.linalg.solve(sub, v)
        else:
            resid = hjj
        if resid > tol * hjj:
            kept.append(j)
    return kept


def _drop_constant_levels(counts, effects: list[str]):
    """Effect levels whose outcome never varies, removed repeatedly until none remain."""
    cells = [dict(r.asDict()) for r in counts]
    dropped: dict[str, list] = {f: [] for f in effects}
    changed = True
    while changed and cells:
        changed = False
        for f in effects:
            totals: dict = {}
            for c in cells:
                n, sy = totals.get(c[f], (0, 0.0))
                totals[c[f]] = (n + c["n"], sy + c["sy"])
            bad = {lv for lv, (n, sy) in totals.items() if sy <= 0 or sy >= n}
            if bad:
                dropped[f].extend(sorted(bad, key=lambda v: (v is None, v)))
                cells = [c for c in cells if c[f] not in bad]
                changed = True
    return cells, dropped


def fit_logit(
    df: DataFrame,
    y: str,
    slopes: list[str],
    effects: list[str] = (),
    cluster=None,
    intercept: bool = True,
    max_iter: int = 25,
    tol: float = 1e-8,
) -> LogitFit:
    """Maximum-likelihood logit of ``y`` (0/1) on ``slopes`` with absorbed ``effects``.

    ``cluster`` is None (model-based errors), a column name, or a pair of names (two-way).
    Groups of an effect whose outcome is constant are dropped, repeatedly. Slopes collinear with
    the effects or with earlier slopes are dropped in order. Raises :class:`FitError` when the
    fit does not converge or the data separate the outcome.
    """
    effects = list(effects)
    clusters = [] if cluster is None else ([cluster] if isinstance(cluster, str) else list(cluster))
    cells = list(dict.fromkeys(effects + clusters))
    x = (["__one"] if intercept and not effects else []) + list(slopes)
    names = ["(Intercept)" if c == "__one" else c for c in x]
    data = df.where(F.col(y).isNotNull()).withColumn("__y", F.col(y).cast("double"))
    if "__one" in x:
        data = data.withColumn("__one", F.lit(1.0))
    data = data.dropna(subset=[c for c in x if c != "__one"] + cells)

    dropped_levels: dict[str, list] = {}
    if effects:
        if data.select(*cells).distinct().limit(MAX_CELLS + 1).count() > MAX_CELLS:
            from uptake.models.profiled import fit_logit_profiled

            sizes = data.agg(*(F.count_distinct(f).alias(f) for f in effects)).first().asDict()
            largest = max(effects, key=sizes.get)
            others = [f for f in effects if f != largest]
            return fit_logit_profiled(df, y, list(slopes), largest, others, clusters or None, max_iter, tol)
        counts = data.groupBy(*effects).agg(F.count(F.lit(1)).alias("n"), F.sum("__y").alias("sy")).collect()
        kept_cells, dropped_levels = _drop_constant_levels(counts, effects)
        for f in effects:
            if dropped_levels[f]:
                data = data.where(~F.col(f).isin(*[v for v in dropped_levels[f] if v is not None]))
        if not kept_cells:
            raise FitError("every fixed-effect group has a constant outcome")
    # Iterations re-read these rows; a reliable checkpoint keeps each step's plan short.
    checkpoint_root(data.sparkSession)
    data = data.select("__y", *[c for c in x], *cells).checkpoint(eager=True)
    return _irls(data, names, x, effects, clusters, cells, dropped_levels, max_iter, tol)


def _irls(data, names, x, effects, clusters, cells, dropped_levels, max_iter, tol) -> LogitFit:
    k = len(x)
    beta = np.zeros(k)
    fe_values: dict[str, dict] = {f: {} for f in effects}
    layout = None
    kept = None
    dev_old = None
    converged = False
    rows = None
    it = 0
    for it in range(1, max_iter + 1):
        rows = _cell_aggregates(data, cells, x, beta, effects, fe_values)
        if layout is None:
            levels = {f: sorted({r[f] for r in rows}, key=lambda v: (v is None, v)) for f in effects}
            layout = _Layout(effects, levels, k)
        H, g = _assemble(rows, cells, effects, layout)
        if kept is None:
            kept = _independent(H, list(range(layout.size)))
            if not kept:
                raise FitError("no estimable parameter")
        dev = -2.0 * sum(r["ll"] for r in rows)
        step = np.linalg.solve(H[np.ix_(kept, kept)], g[kept])
        if dev_old is not None and abs(dev - dev_old) / (abs(dev) + 0.1) < tol:
            converged = True
            break
        dev_old = dev
        theta = np.concatenate([[_fe(fe_values, f, lv) for (f, lv) in layout.index], beta])
        theta[kept] += step
        for (f, lv), pos in layout.index.items():
            fe_values[f][lv] = theta[pos] if pos in kept else 0.0
        beta = theta[layout.n_dummies :]
    if not converged:
        raise FitError(f"no convergence in {max_iter} iterations (separation is likely)")
    # At a finite maximum the Newton step vanishes; when the outcome is separated the deviance
    # flattens while some coefficient keeps growing by a good share of itself, however many rows
    # there are.
    if np.any(np.abs(step) > 1e-2 * np.abs(theta[kept]) + 1e-8):
        raise FitError("a coefficient keeps growing while the fit stays the same: the outcome is separated")
    n_obs = int(sum(r["n"] for r in rows))
    dev = -2.0 * sum(r["ll"] for r in rows)
    slope_pos = [layout.n_dummies + j for j in range(k)]
    kept_slopes = [p for p in slope_pos if p in kept]
    dummy_pos = [p for p in kept if p < layout.n_dummies]
    Hk = H[np.ix_(kept, kept)]
    inv = np.linalg.inv(Hk)
    idx = {p: i for i, p in enumerate(kept)}
    si = [idx[p] for p in kept_slopes]
    model_cov = inv[np.ix_(si, si)]
    clipped = False
    cluster_sizes = {}
    if clusters:
        A = np.linalg.inv(model_cov)
        Gamma = (
            np.linalg.solve(H[np.ix_(dummy_pos, dummy_pos)], H[np.ix_(dummy_pos, kept_slopes)])
            if dummy_pos
            else np.zeros((0, len(kept_slopes)))
        )
        dpos = {p: i for i, p in enumerate(dummy_pos)}
        n_terms = len(kept_slopes)
        scale_k = n_terms

        def meat(keys):
            scores: dict = {}
            for r in rows:
                proj = np.zeros(n_terms)
                for f in effects:
                    p = layout.index[(f, r[f])]
                    if p in dpos:
                        proj += Gamma[dpos[p]]
                rx = np.array([r[f"rx{p - layout.n_dummies}"] for p in kept_slopes])
                s = rx - proj * r["sr"]
                key = tuple(r[c] for c in keys)
                scores[key] = scores.get(key, 0.0) + s
            M = sum(np.outer(s, s) for s in scores.values())
            return M, len(scores)

        Ainv = np.linalg.inv(A)
        if len(clusters) == 1:
            M, G = meat(clusters)
            cluster_sizes = {clusters[0]: G}
            scale = G / (G - 1) * (n_obs - 1) / (n_obs - scale_k) if G > 1 else float("nan")
            cov = Ainv @ M @ Ainv * scale
        else:
            Ma, Ga = meat([clusters[0]])
            Mb, Gb = meat([clusters[1]])
            Mab, _ = meat(clusters)
            cluster_sizes = {clusters[0]: Ga, clusters[1]: Gb}
            G = min(Ga, Gb)
            scale = G / (G - 1) * (n_obs - 1) / (n_obs - scale_k) if G > 1 else float("nan")
            cov = Ainv @ (Ma + Mb - Mab) @ Ainv * scale
            vals, vecs = np.linalg.eigh((cov + cov.T) / 2)
            if vals.min() < 0:
                clipped = True
                cov = vecs @ np.diag(np.maximum(vals, 0.0)) @ vecs.T
    else:
        cov = model_cov
    kept_names = [names[p - layout.n_dummies] for p in kept_slopes]
    dropped_terms = [names[p - layout.n_dummies] for p in slope_pos if p not in kept]
    effects_out = {f: {lv: float(v) for lv, v in fe_values[f].items()} for f in effects}
    for (f, lv), pos in layout.index.items():
        if pos not in kept:
            effects_out[f][lv] = 0.0
    return LogitFit(
        terms=kept_names,
        beta=np.array([beta[p - layout.n_dummies] for p in kept_slopes]),
        cov=cov,
        effects=effects_out,
        n_obs=n_obs,
        deviance=dev,
        loglik=-dev / 2.0,
        iterations=it,
        dropped_terms=dropped_terms,
        dropped_levels=dropped_levels,
        clusters=cluster_sizes,
        clipped=clipped,
    )


def _fe(values, f, lv):
    return values[f].get(lv, 0.0)
