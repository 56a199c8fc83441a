"""Every job with an expected-result SQL statement returns exactly the statement's rows."""

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same
from vidlake.plans import runs
from vidlake.sql import oracle_queries

STATEMENTS = oracle_queries()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_expected_sql(spark, name, scale):
    data_dir = data_root().rstrip("/") + "/" + scale
    job = getattr(runs, name)
    assert_same(job(spark, data_dir), data_dir, STATEMENTS[name])
