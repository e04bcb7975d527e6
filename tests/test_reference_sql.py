"""Every job that has reference SQL returns the same rows as that SQL, on
the regular tables and on the small tables full of odd rows."""

import pytest

from stationflow.jobs import REFERENCE_JOBS
from stationflow.jobs.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows, duck_connection

CASES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    result = REFERENCE_JOBS[name](spark, data_dir)
    assert_same_rows(result, duck_connection(data_dir), REFERENCE_SQL[name])
