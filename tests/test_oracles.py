"""Each job with a SQL statement of its result matches that statement on the sf0.01 tables."""

from __future__ import annotations

import pytest

from fuellake import queries
from fuellake.oracles import oracle_statements
from tests.compare import assert_same_rows

STATEMENTS = oracle_statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, small, name):
    job = getattr(queries, name)
    assert_same_rows(job(spark, small), small, STATEMENTS[name])
