"""Every SQL-stated job also matches on the small copy with nulls, repeated rows and keys."""

import os

import pytest

from conftest import assert_matches_sql
from test_landing import P as LANDING
from test_reports import CASES as REPORT_CASES
from test_runs import CASES as RUN_CASES
from test_series import CASES as SERIES_CASES

CASES = REPORT_CASES + SERIES_CASES + RUN_CASES + [
    ("admit_files", LANDING.admit_files, LANDING.ADMIT_FILES_SQL),
    ("keep_first", LANDING.keep_first, LANDING.KEEP_FIRST_SQL),
    ("warehouse_quality", LANDING.warehouse_quality, LANDING.WAREHOUSE_QUALITY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_dir, name, job, sql):
    odd = os.path.join(data_dir, "odd")
    assert_matches_sql(job(spark, odd), odd, sql)
