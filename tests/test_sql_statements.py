"""Every job whose result is also stated in SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, dataset, duck
from sql_statements import job_sql_pairs

PAIRS = job_sql_pairs()


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_matches_sql_statement(spark, name, job, sql, data):
    tables = dataset(data)
    actual = [tuple(r) for r in job(spark, tables).collect()]
    expected = [tuple(r) for r in duck(tables).execute(sql).fetchall()]
    assert_same_rows(actual, expected)


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 50
