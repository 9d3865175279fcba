"""Each job that has reference SQL beside its code returns the same rows as that SQL run in DuckDB.

A constant ``NAME_SQL`` in ``uptake/plans/*_sql.py`` restates the job ``uptake.jobs.name``. The
comparison runs on the sf0.01 tables and on the odd tables (nulls, repeated rows and keys).
"""

import math

import duckdb
import pytest

from uptake import jobs
from uptake.plans import coded_sql, comments_sql, panel_sql, refresh_sql

TABLES = ("rule_stages", "rule_documents", "document_hits", "comment_hits", "coded_comments", "coalitions_coded",
          "docket_pages")

REFERENCE = {
    name[: -len("_SQL")].lower(): getattr(module, name)
    for module in (panel_sql, comments_sql, coded_sql, refresh_sql)
    for name in dir(module)
    if name.endswith("_SQL") and isinstance(getattr(module, name), str)
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _compare(spark, folder, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = [tuple(_norm(v) for v in r) for r in con.execute(REFERENCE[name]).fetchall()]
    got = [tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, folder).collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)


def test_every_reference_sql_names_a_job():
    assert len(REFERENCE) >= 40
    assert [n for n in REFERENCE if not callable(getattr(jobs, n, None))] == []


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, sf001, name):
    _compare(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    _compare(spark, f"{data_dir}/odd", name)
