"""Simples exclusions and openings by company size against plain SQL."""

from __future__ import annotations

import pytest

from bizreg.plans import history, history_sql, quality, quality_sql
from tests.conftest import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(("job", "sql"), [
    (history.simples_exclusions, history_sql.SIMPLES_EXCLUSIONS_SQL),
    (quality.branch_openings_by_company_size, quality_sql.BRANCH_OPENINGS_BY_COMPANY_SIZE_SQL),
])
def test_job_equals_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    result = job(spark, root)
    assert result.count() > 0
    assert_same(result, sql, root)
