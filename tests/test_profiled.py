"""Fits with a large effect against fits with one column per level."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from test_models import made_up_logit_rows, spark_frame
from uptake.models import logit
from uptake.models.logit import FitError, fit_logit
from uptake.models.profiled import fit_logit_profiled


@pytest.mark.parametrize("cluster", [None, "agency", ["era", "agency"]])
def test_equals_fit_with_a_column_per_level(spark, cluster):
    df = spark_frame(spark, made_up_logit_rows()).withColumn("twice", F.col("x1") * 2)
    for effects in (["agency"], ["era", "agency"]):
        dense = fit_logit(df, "y", ["x1", "x2", "twice"], effects=effects, cluster=cluster)
        fit = fit_logit_profiled(df, "y", ["x1", "x2", "twice"], "agency", effects[:-1], cluster)
        assert fit.terms == dense.terms == ["x1", "x2"] and fit.dropped_terms == ["twice"]
        assert fit.n_obs == dense.n_obs and fit.clusters == dense.clusters and fit.clipped == dense.clipped
        np.testing.assert_allclose(fit.beta, dense.beta, rtol=1e-7)
        np.testing.assert_allclose(fit.cov, dense.cov, rtol=1e-5, atol=1e-12)
        assert abs(fit.deviance - dense.deviance) < 1e-6


def test_levels_have_their_intercepts(spark):
    df = spark_frame(spark, made_up_logit_rows())
    dense = fit_logit(df, "y", ["x1", "x2"], effects=["agency"])
    levels = fit_logit_profiled(df, "y", ["x1", "x2"], "agency").level_tables["agency"]
    found = {r["agency"]: r["value"] for r in levels.collect()}
    assert found.keys() == dense.effects["agency"].keys()
    assert all(abs(found[a] - v) < 1e-6 for a, v in dense.effects["agency"].items())


def test_many_levels_take_this_way(spark, monkeypatch):
    """No number of levels is refused; constant ones are dropped."""
    monkeypatch.setattr(logit, "MAX_CELLS", 1000)
    rows = spark.range(60_000).select(
        (F.col("id") % 3000).alias("organization"), F.randn(5).alias("x"), F.rand(6).alias("u")
    )
    shift = (F.col("organization") % 7 - 3) / 3.0
    rows = rows.withColumn("y", (F.col("u") < 1 / (1 + F.exp(-(shift - 0.5 * F.col("x"))))).cast("int")).checkpoint()
    fit = fit_logit(rows, "y", ["x"], effects=["organization"], cluster="organization")
    varied = rows.groupBy("organization").agg(F.avg("y").alias("m")).where("m > 0 and m < 1").count()
    assert fit.level_tables["organization"].count() == varied == fit.clusters["organization"]
    assert abs(fit.beta[0] + 0.5) < 0.06 and 0 < fit.std_errors()[0] < 0.02


def test_separated_slope_is_reported(spark):
    rows = [(g, float(x), int(x > 0)) for g in range(30) for x in (-2, -1, 1, 2)]
    df = spark.createDataFrame(rows, "g int, x double, y int")
    with pytest.raises(FitError):
        fit_logit_profiled(df, "y", ["x"], "g")
    with pytest.raises(FitError):
        fit_logit_profiled(df.where("x > 0"), "y", ["x"], "g")
