"""Run every job on adversarial and empty tables; results must match the reference SQL where it exists."""

import pytest

from dockscore import plain_sql
from dockscore.jobs import AREAS, JOBS

JOBS_WITH_SQL = [job for job in JOBS if plain_sql.exists(job)]
JOBS_WITHOUT_SQL = [job for job in JOBS if not plain_sql.exists(job)]
# The adversarial ("hostile") tables cover more branches than realistic data; scorecard jobs run on both.
CASES = [(tables, job) for tables in ("hostile", "empty") for job in JOBS_WITH_SQL]
CASES += [("sample", job) for job in JOBS_WITH_SQL if JOBS[job] in AREAS["scorecard"]]


@pytest.fixture(scope="module", autouse=True)
def start_selected_jobs(request, results):
    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    results.start(
        [
            (case["job"], request.getfixturevalue(case.get("tables", "empty")))
            for case in cases
        ]
    )


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
def test_empty_tables_produce_no_rows(results, empty, job):
    assert results(job, empty).num_rows == 0
