"""Workload jobs against their reference SQL, on the regular tables and on the odd ones."""

import pytest

from bugsift.plans import workload_jobs as J
from bugsift.plans import workload_sql as S

from .compare import assert_matches

CASES = [(J.assignment_handoffs, S.ASSIGNMENT_HANDOFFS_SQL), (J.monthly_backlog, S.MONTHLY_BACKLOG_SQL)]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_matches(job(spark, folder), folder, sql)
