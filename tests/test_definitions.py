"""Compare each job's output with its reference SQL definition, where one exists."""

import pytest

from skyledger.cli import find_jobs
from skyledger.definitions import has_definition
from tests.compare import assert_matches_reference_sql

JOBS = find_jobs()


@pytest.mark.parametrize("name", [name for name in JOBS if has_definition(name)])
def test_job_matches_reference_sql(spark, awkward_dir, name):
    assert_matches_reference_sql(JOBS[name](spark, awkward_dir), awkward_dir, name)
