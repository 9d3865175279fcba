"""Logit with an effect of any number of levels, such as one per organization or docket.

A Newton step on slopes and intercepts together has a sparse system: each intercept meets only the
slopes. Given the slopes' step, every level's own step is a ratio of its sums. So the levels stay a
table on the executors, summed and updated by Spark, and the driver solves a system in the slopes
alone. Estimates equal those of a fit with one column per level.

Sums per level and per cluster are combined within tasks first, so a level that holds much of the
data costs no more than others.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.models.logit import FitError, LogitFit
from uptake.session import checkpoint_root

#: Steps beyond this share of a coefficient, at a flat likelihood, mean that it has no maximum.
GROWING = 1e-2


def varying_levels(data: DataFrame, effects: list[str]) -> DataFrame:
    """Combinations of ``effects`` left when levels of constant outcome are dropped, repeatedly."""
    cells = data.groupBy(*effects).agg(F.count(F.lit(1)).alias("n"), F.sum("__y").alias("sy")).checkpoint(eager=True)
    before, now = -1, cells.count()
    while now != before:
        for f in effects:
            sums = cells.groupBy(f).agg(F.sum("n").alias("n"), F.sum("sy").alias("sy"))
            cells = cells.join(sums.where("sy > 0 and sy < n").select(f), f, "left_semi")
        cells = cells.checkpoint(eager=True)
        before, now = now, cells.count()
        if len(effects) == 1:
            break
    return cells


def _sums(prefix: str, terms: list[Column]) -> list[Column]:
    return [F.sum(term).alias(f"{prefix}{i}") for i, term in enumerate(terms)]


def _products(weight: Column, a: list[Column], b: list[Column] | None = None) -> list[Column]:
    """``weight`` times every product of two of ``a``, or of one of ``a`` with each of ``b``."""
    if b is not None:
        return [weight * x * y for x in a for y in b]
    return [weight * a[i] * a[j] for i in range(len(a)) for j in range(i, len(a))]


def _symmetric(row, prefix: str, k: int) -> np.ndarray:
    out = np.zeros((k, k))
    out[np.triu_indices(k)] = [row[f"{prefix}{i}"] or 0.0 for i in range(k * (k + 1) // 2)]
    return out + np.triu(out, 1).T


def _kept(information: np.ndarray, scale: np.ndarray, tol: float = 1e-9) -> list[int]:
    """Columns that are no combination of the levels and earlier columns."""
    kept: list[int] = []
    for j in range(len(information)):
        rest = information[j, j]
        if kept:
            v = information[kept, j]
            rest -= v @ np.linalg.solve(information[np.ix_(kept, kept)], v)
        if rest > tol * scale[j]:
            kept.append(j)
    return kept


def fit_logit_profiled(
    df: DataFrame,
    y: str,
    slopes: list[str],
    effect: str,
    others: list[str] = (),
    cluster: str | list[str] | None = None,
    max_iter: int = 25,
    tol: float = 1e-8,
) -> LogitFit:
    """Maximum-likelihood logit of ``y`` (0/1) on ``slopes`` with an intercept per level of ``effect``.

    ``effect`` may have any number of levels. Those of ``others`` become columns of the driver's
    system, so they should be few. ``cluster`` is None, a column or two of them. Levels with constant
    outcome are dropped with their rows, repeatedly; slopes that the levels or earlier slopes determine
    are dropped in order. The fit's ``level_tables`` has the levels of ``effect`` with their values.
    Raises :class:`FitError` when the maximum does not exist.
    """
    others, clusters = list(others), [] if cluster is None else [cluster] if isinstance(cluster, str) else list(cluster)
    groups = list(dict.fromkeys([effect, *others, *clusters]))
    checkpoint_root(df.sparkSession)
    data = df.where(F.col(y).isNotNull()).withColumn("__y", F.col(y).cast("double")).dropna(subset=[*slopes, *groups])
    cells = varying_levels(data, [effect, *others])
    levels = {f: sorted(r[0] for r in cells.select(f).distinct().collect()) for f in others}
    columns = [((F.col(f) == F.lit(level)).cast("double"), None) for f in others for level in levels[f]]
    columns += [(F.col(s).cast("double"), s) for s in slopes]
    names = [name for _, name in columns]
    k = len(columns)
    rows = data.join(cells.select(effect, *others), [effect, *others], "left_semi").select(
        "__y", *groups, *(column.alias(f"__x{i}") for i, (column, _) in enumerate(columns))
    )
    rows = rows.checkpoint(eager=True)

    x = [F.col(f"__x{i}") for i in range(k)]
    beta = np.zeros(k)
    values = cells.select(effect).distinct().withColumn("value", F.lit(0.0))
    kept: list[int] | None = None
    last = None
    for iteration in range(1, max_iter + 1):
        eta = sum((F.lit(float(b)) * c for b, c in zip(beta, x, strict=True)), F.col("value"))
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
        # log(1 + exp(z)) without overflow, z being minus or plus the linear predictor
        z = F.when(F.col("__y") > 0.5, -eta).otherwise(eta)
        scored = rows.join(values, effect).select(
            "*", (F.col("__y") - p).alias("r"), (p * (1 - p)).alias("w"), (F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))).alias("loss")
        )
        r, w = F.col("r"), F.col("w")
        of_level = scored.groupBy(effect).agg(
            F.first("value").alias("value"), F.sum("w").alias("sw"), F.sum("r").alias("sr"), *_sums("wx", [w * c for c in x])
        )
        of_level = of_level.checkpoint(eager=True)
        total = scored.agg(
            F.count(F.lit(1)).alias("n"), F.sum("loss").alias("loss"), *_sums("rx", [r * c for c in x]), *_sums("wxx", _products(w, x))
        ).first()
        if not total["n"]:
            raise FitError("every fixed-effect group has a constant outcome")
        wx = [F.col(f"wx{i}") for i in range(k)]
        absorbed = of_level.agg(
            F.count(F.lit(1)).alias("levels"), *_sums("sx", [F.col("sr") * c / F.col("sw") for c in wx]), *_sums("xx", _products(1 / F.col("sw"), wx))
        ).first()
        full = _symmetric(total, "wxx", k)
        information = full - _symmetric(absorbed, "xx", k)
        if kept is None:
            kept = _kept(information, np.diag(full))
        gradient = np.array([total[f"rx{i}"] - absorbed[f"sx{i}"] for i in range(k)])
        step = np.zeros(k)
        step[kept] = np.linalg.solve(information[np.ix_(kept, kept)], gradient[kept])
        of_step = (F.col("sr") - sum((F.lit(float(s)) * c for s, c in zip(step, wx, strict=True)), F.lit(0.0))) / F.col("sw")
        deviance = 2.0 * total["loss"]
        if last is not None and abs(deviance - last) / (abs(deviance) + 0.1) < tol:
            break
        last, beta = deviance, beta + step
        values = of_level.select(effect, (F.col("value") + of_step).alias("value"))
    else:
        raise FitError(f"no convergence in {max_iter} iterations (separation is likely)")
    growing = of_level.where(F.abs(of_step) > GROWING * F.abs("value") + 1e-8)
    if np.any(np.abs(step) > GROWING * np.abs(beta) + 1e-8) or not growing.isEmpty():
        raise FitError("a coefficient keeps growing while the fit stays the same: the outcome is separated")

    inverse = np.linalg.inv(information[np.ix_(kept, kept)])
    own = [i for i, j in enumerate(kept) if names[j] is not None]
    covariance, sizes, clipped = inverse, {}, False
    if clusters:
        means = of_level.select(effect, *((c / F.col("sw")).alias(f"mean{j}") for j, c in enumerate(wx)))
        score = scored.join(means, effect).select(*clusters, *((r * (x[j] - F.col(f"mean{j}"))).alias(f"s{i}") for i, j in enumerate(kept)))

        def meat(keys: list[str]) -> tuple[np.ndarray, int]:
            s = [F.col(f"s{i}") for i in range(len(kept))]
            sums = score.groupBy(*keys).agg(*(F.sum(c).alias(f"s{i}") for i, c in enumerate(s)))
            row = sums.agg(F.count(F.lit(1)).alias("n"), *_sums("ss", _products(F.lit(1.0), s))).first()
            return _symmetric(row, "ss", len(kept)), row["n"]

        parts = [meat([c]) for c in clusters]
        sizes = {c: n for c, (_, n) in zip(clusters, parts, strict=True)}
        middle = sum(m for m, _ in parts) - (meat(clusters)[0] if len(clusters) == 2 else 0.0)
        g, n = min(sizes.values()), total["n"]
        scale = g / (g - 1) * (n - 1) / (n - len(own)) if g > 1 else float("nan")
        covariance = inverse @ middle @ inverse * scale
    covariance = covariance[np.ix_(own, own)]
    if len(clusters) == 2 and np.isfinite(covariance).all():
        spectrum, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
        if len(own) and spectrum.min() < 0:
            clipped, covariance = True, vectors @ np.diag(np.maximum(spectrum, 0.0)) @ vectors.T
    of_column = {(f, level): i for i, (f, level) in enumerate((f, level) for f in others for level in levels[f])}
    return LogitFit(
        terms=[names[kept[i]] for i in own],
        beta=np.array([beta[kept[i]] for i in own]),
        cov=covariance,
        effects={f: {level: float(beta[of_column[f, level]]) for level in levels[f]} for f in others},
        n_obs=int(total["n"]),
        deviance=deviance,
        loglik=-deviance / 2.0,
        iterations=iteration,
        dropped_terms=[name for j, name in enumerate(names) if name is not None and j not in kept],
        clusters=sizes,
        clipped=clipped,
        level_tables={effect: of_level.select(effect, "value")},
    )
