"""Each job with reference SQL returns exactly what the SQL returns on DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.compare import diff
from tradelens.plans import build, modeling, recommending, reports
from tradelens.plans.sql import reference_sql
from tradelens.schemas import RAW_TABLES

SQL = reference_sql()
# Columns left out of the comparison, with the reason.
APPROXIMATE = {}


def job(name):
    for module in (reports, modeling, recommending, build):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, duck, name):
    df = job(name)(spark, sf001)
    cur = duck.execute(SQL[name])
    duck_cols = [d[0] for d in cur.description]
    duck_rows = cur.fetchall()
    assert df.columns == duck_cols
    problems = diff(df.collect(), duck_rows)
    assert not problems, "\n".join(problems)
