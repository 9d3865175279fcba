"""Least squares as Spark aggregations, with absorbed fixed effects and clustered errors.

* X'X, X'y and n come from one aggregation; residual sums from a second pass.
* Fixed effects: the effect with many levels (such as organization) is absorbed exactly by
  demeaning within its groups (one aggregate-and-join pass); effects with few levels (agency,
  era) enter as dummies demeaned the same way. By the Frisch-Waugh-Lovell theorem the slopes and
  their cluster-robust covariance equal those of least squares with every effect's dummies.
  The wide Gram matrix is summed per partition with NumPy over Arrow batches and reduced in long
  form, so the plan stays narrow whatever the number of dummy columns.
* Cluster-robust errors sum each cluster's score x*e in Spark and aggregate the outer products
  there; only k-by-k matrices reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.models.distributions import student_t_two_sided
from uptake.models.logit import COEF_SCHEMA, FitError, _independent, _pairs
from uptake.session import checkpoint_root


@dataclass
class OlsFit:
    terms: list[str]
    beta: np.ndarray
    cov: np.ndarray
    n_obs: int
    df_resid: float
    rss: float
    dropped_terms: list[str] = field(default_factory=list)
    clusters: int | None = None
    effects: "AbsorbedEffects | None" = None

    def rows(self) -> list[tuple]:
        out = []
        se = np.sqrt(np.maximum(np.diag(self.cov), 0.0))
        for name, b, s in zip(self.terms, self.beta, se):
            t = b / s if s > 0 else float("nan")
            out.append((name, float(b), float(s), float(t), float(student_t_two_sided(t, self.df_resid))))
        return out

    def coefficients(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows(), COEF_SCHEMA)


@dataclass
class AbsorbedEffects:
    """What a prediction needs of the effects that a fit absorbed.

    ``means`` has a row per level of the largest effect: its number of rows, its means of the outcome
    and slopes, and how often each level of the other effects occurs. It stays a table.
    """

    means: DataFrame
    absorb: str
    y: str
    slopes: list[str]
    places: dict[str, dict]  # effect -> level -> place among the other effects' coefficients
    coefficients: np.ndarray
    slope_coefficients: np.ndarray  # 0 where dropped
    gram: np.ndarray  # of the other effects' dummies, less their means within the largest effect

    def sum_for(self, absorbed, levels: dict[str, object]) -> float | None:
        """The sum of the effects for one level of each, or None where the fit's rows don't determine it."""
        row = self.means.where(F.col(self.absorb) == F.lit(absorbed)).first()
        if row is None or any(level not in self.places[effect] for effect, level in levels.items()):
            return None
        share = np.zeros(len(self.coefficients))
        for entry in row["__shares"] or ():
            at = {str(level): place for level, place in self.places[entry["__f"]].items()}
            share[at[entry["__lv"]]] += entry["__c"] / row["__n"]
        moved = -share
        for effect, level in levels.items():
            moved[self.places[effect][level]] += 1.0
        # A difference from the group's mean is determined if it lies in the span of those seen.
        unseen = moved - self.gram @ (np.linalg.pinv(self.gram, rcond=1e-10, hermitian=True) @ moved)
        if np.abs(unseen).max(initial=0.0) > 1e-6:
            return None
        slopes = sum(b * row[f"__m_{c}"] for b, c in zip(self.slope_coefficients, self.slopes))
        return float(row[f"__m_{self.y}"] - slopes + moved @ self.coefficients)


def _gram(df: DataFrame, y: str, x: list[str]):
    k = len(x)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col(y) * F.col(y)).alias("yy")]
    aggs += [F.sum(F.col(c) * F.col(y)).alias(f"xy{i}") for i, c in enumerate(x)]
    aggs += [F.sum(F.col(x[i]) * F.col(x[j])).alias(f"xx{i}_{j}") for i, j in _pairs(k)]
    row = df.agg(*aggs).first()
    XX = np.zeros((k, k))
    for i, j in _pairs(k):
        XX[i, j] = XX[j, i] = row[f"xx{i}_{j}"] or 0.0
    Xy = np.array([row[f"xy{i}"] or 0.0 for i in range(k)])
    return int(row["n"]), XX, Xy


def _residual(df: DataFrame, y: str, x: list[str], beta: np.ndarray):
    fitted = F.lit(0.0)
    for c, b in zip(x, beta):
        fitted = fitted + F.lit(float(b)) * F.col(c)
    return df.withColumn("__e", F.col(y) - fitted)


def fit_ols(
    spark: SparkSession,
    df: DataFrame,
    y: str,
    terms: list[str],
    names: list[str] | None = None,
    intercept: bool = True,
    cluster: str | None = None,
    absorbed_df: int = 0,
) -> OlsFit:
    """OLS of ``y`` on numeric ``terms`` (rows with nulls dropped); collinear terms dropped in order.

    Without ``cluster`` the covariance is s^2 (X'X)^-1 with s^2 = RSS/(n-K-absorbed_df) and
    t tests on n-K-absorbed_df degrees of freedom. With ``cluster`` it is the sandwich
    (X'X)^-1 (sum s s') (X'X)^-1 scaled by G/(G-1) (n-1)/(n-K), with t tests on G-1 degrees.
    """
    names = list(names or terms)
    x = list(terms)
    data = df.dropna(subset=[y, *x] + ([cluster] if cluster else []))
    if intercept:
        data = data.withColumn("__one", F.lit(1.0))
        x = ["__one", *x]
        names = ["(Intercept)", *names]
    checkpoint_root(spark)
    data = data.select(y, *x, *([cluster] if cluster else [])).checkpoint(eager=True)
    n, XX, Xy = _gram(data, y, x)
    kept = _independent(XX, list(range(len(x))), tol=1e-10)
    if not kept:
        raise FitError("no estimable term")
    xs = [x[i] for i in kept]
    A = XX[np.ix_(kept, kept)]
    beta = np.linalg.solve(A, Xy[kept])
    res = _residual(data, y, xs, beta)
    K = len(kept)
    inv = np.linalg.inv(A)
    if cluster is None:
        rss = float(res.agg(F.sum(F.col("__e") * F.col("__e"))).first()[0] or 0.0)
        df_resid = n - K - absorbed_df
        cov = inv * (rss / df_resid if df_resid > 0 else float("nan"))
        G = None
    else:
        scores = res.groupBy(cluster).agg(
            *[F.sum(F.col(c) * F.col("__e")).alias(f"s{i}") for i, c in enumerate(xs)]
        )
        pairs = _pairs(K)
        outer = scores.agg(
            F.count(F.lit(1)).alias("G"),
            *[F.sum(F.col(f"s{i}") * F.col(f"s{j}")).alias(f"m{i}_{j}") for i, j in pairs],
        ).first()
        M = np.zeros((K, K))
        for i, j in pairs:
            M[i, j] = M[j, i] = outer[f"m{i}_{j}"] or 0.0
        G = int(outer["G"])
        rss = float(res.agg(F.sum(F.col("__e") * F.col("__e"))).first()[0] or 0.0)
        scale = G / (G - 1) * (n - 1) / (n - K) if G > 1 else float("nan")
        cov = inv @ M @ inv * scale
        df_resid = G - 1
    return OlsFit(
        terms=[names[i] for i in kept],
        beta=beta,
        cov=cov,
        n_obs=n,
        df_resid=df_resid,
        rss=rss,
        dropped_terms=[names[i] for i in range(len(x)) if i not in kept],
        clusters=G,
    )


def _levels_of(df: DataFrame, column: str, limit: int = 5000) -> list:
    values = [r[0] for r in df.select(column).distinct().limit(limit + 1).collect()]
    if len(values) > limit:
        raise ValueError(f"{column} has more than {limit} levels; absorb it instead")
    return sorted(values, key=lambda v: (v is None, v))


def fit_ols_absorbed(
    spark: SparkSession,
    df: DataFrame,
    y: str,
    slopes: list[str],
    names: list[str],
    absorb: str,
    dummy_effects: list[str],
    cluster: str,
) -> OlsFit:
    """Least-squares slopes with ``absorb`` and ``dummy_effects`` as fixed effects, clustered errors.

    ``absorb`` may have any number of levels; each of ``dummy_effects`` at most a few thousand.
    Errors are clustered by ``cluster`` with scale G/(G-1) (n-1)/(n-K), K the slopes kept, and
    t tests on G-1 degrees of freedom.
    """
    import pandas as pd

    checkpoint_root(spark)
    cols = [y, *slopes]
    data = df.dropna(subset=[*cols, absorb, *dummy_effects, cluster]).select(
        absorb, *dummy_effects, cluster, *[F.col(c).cast("double").alias(c) for c in cols]
    )
    data = data.checkpoint(eager=True)
    levels = {f: _levels_of(data, f) for f in dummy_effects}
    offset, index = 0, {}
    for f in dummy_effects:
        index[f] = {lv: offset + i for i, lv in enumerate(levels[f])}
        offset += len(levels[f])
    n_d = offset
    k = len(slopes)
    # Group means of the outcome and slopes, and each group's count per dummy level.
    means = data.groupBy(absorb).agg(
        F.count(F.lit(1)).alias("__n"), *[F.avg(c).alias(f"__m_{c}") for c in cols]
    )
    counts = None
    for f in dummy_effects:
        part = data.groupBy(absorb, F.col(f).cast("string").alias("__lv")).agg(F.count(F.lit(1)).alias("__c"))
        part = part.withColumn("__f", F.lit(f))
        counts = part if counts is None else counts.unionByName(part)
    if counts is not None:
        shares = counts.groupBy(absorb).agg(F.collect_list(F.struct("__f", "__lv", "__c")).alias("__shares"))
        means = means.join(shares, absorb, "left")
    else:
        means = means.withColumn("__shares", F.lit(None).cast("array<struct<__f:string,__lv:string,__c:bigint>>"))
    means = means.checkpoint(eager=True)
    rows = data.join(means, absorb, "inner").checkpoint(eager=True)
    str_index = {f: {str(lv): i for lv, i in index[f].items()} for f in dummy_effects}

    def design(pdf):
        n = len(pdf)
        Z = np.zeros((n, n_d + k))
        share = np.zeros((n, n_d))
        for r, entries in enumerate(pdf["__shares"]):
            if entries is None:
                continue
            for e in entries:
                share[r, str_index[e["__f"]][e["__lv"]]] += e["__c"]
        share /= pdf["__n"].to_numpy(dtype=float)[:, None]
        for f in dummy_effects:
            pos = pdf[f].astype(str).map(str_index[f]).to_numpy()
            Z[np.arange(n), pos] = 1.0
        Z[:, :n_d] -= share
        for j, c in enumerate(slopes):
            Z[:, n_d + j] = pdf[c].to_numpy(dtype=float) - pdf[f"__m_{c}"].to_numpy(dtype=float)
        yt = pdf[y].to_numpy(dtype=float) - pdf[f"__m_{y}"].to_numpy(dtype=float)
        return Z, yt

    size = n_d + k

    def gram(batches):
        acc = np.zeros((size + 1, size + 1))
        count = 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            Z, yt = design(pdf)
            W = np.column_stack([Z, yt])
            acc += W.T @ W
            count += len(pdf)
        ii, jj = np.triu_indices(size + 1)
        yield pd.DataFrame({"i": ii.astype("int32"), "j": jj.astype("int32"), "v": acc[ii, jj]})
        yield pd.DataFrame({"i": [-1], "j": [-1], "v": [float(count)]})

    sums = rows.mapInPandas(gram, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    full = np.zeros((size + 1, size + 1))
    n = 0
    for r in sums:
        if r["i"] < 0:
            n = int(r["v"])
        else:
            full[r["i"], r["j"]] = full[r["j"], r["i"]] = r["v"]
    G_all = full[:size, :size]
    g_y = full[:size, size]
    kept = _independent(G_all, list(range(size)), tol=1e-10)
    kept_d = [p for p in kept if p < n_d]
    kept_s = [p for p in kept if p >= n_d]
    if not kept_s:
        raise FitError("no slope is estimable once the effects are absorbed")
    theta = np.zeros(size)
    theta[kept] = np.linalg.solve(G_all[np.ix_(kept, kept)], g_y[kept])
    # Slopes residualized on the demeaned dummies: x_s - Z_d B.
    B = np.zeros((n_d, len(kept_s)))
    if kept_d:
        B[kept_d, :] = np.linalg.solve(G_all[np.ix_(kept_d, kept_d)], G_all[np.ix_(kept_d, kept_s)])
    S = G_all[np.ix_(kept_s, kept_s)] - G_all[np.ix_(kept_s, kept_d)] @ B[kept_d, :] if kept_d else G_all[np.ix_(kept_s, kept_s)]
    K = len(kept_s)

    def scores(batches):
        out = []
        for pdf in batches:
            if len(pdf) == 0:
                continue
            Z, yt = design(pdf)
            e = yt - Z @ theta
            X2 = Z[:, kept_s] - Z[:, :n_d] @ B
            frame = pd.DataFrame(X2 * e[:, None], columns=[f"s{j}" for j in range(K)])
            frame["__g"] = pdf[cluster].astype(str).to_numpy()
            frame["__ee"] = e * e
            out.append(frame.groupby("__g", sort=False).sum().reset_index())
        if out:
            yield pd.concat(out, ignore_index=True)

    score_schema = "__g string, " + ", ".join(f"s{j} double" for j in range(K)) + ", __ee double"
    per = rows.mapInPandas(scores, score_schema).groupBy("__g").agg(
        *[F.sum(f"s{j}").alias(f"s{j}") for j in range(K)], F.sum("__ee").alias("__ee")
    )
    pairs = _pairs(K)
    outer = per.agg(
        F.count(F.lit(1)).alias("G"),
        F.sum("__ee").alias("rss"),
        *[F.sum(F.col(f"s{i}") * F.col(f"s{j}")).alias(f"m{i}_{j}") for i, j in pairs],
    ).first()
    M = np.zeros((K, K))
    for i, j in pairs:
        M[i, j] = M[j, i] = outer[f"m{i}_{j}"] or 0.0
    G = int(outer["G"])
    inv = np.linalg.inv(S)
    scale = G / (G - 1) * (n - 1) / (n - K) if G > 1 and n > K else float("nan")
    cov = inv @ M @ inv * scale
    return OlsFit(
        terms=[names[p - n_d] for p in kept_s],
        beta=theta[kept_s],
        cov=cov,
        n_obs=n,
        df_resid=G - 1,
        rss=float(outer["rss"] or 0.0),
        dropped_terms=[names[j] for j in range(k) if n_d + j not in kept_s],
        clusters=G,
        effects=AbsorbedEffects(means, absorb, y, list(slopes), index, theta[:n_d], theta[n_d:], G_all[:n_d, :n_d]),
    )
