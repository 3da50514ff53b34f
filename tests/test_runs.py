import datetime as dt

import pytest
from tillcast.plans import runs as P

from conftest import assert_matches_sql

CASES = [
    ("latest_forecast", P.latest_forecast, P.LATEST_FORECAST_SQL),
    ("forecast_trend", P.forecast_trend, P.FORECAST_TREND_SQL),
    ("ensemble_weights", P.ensemble_weights, P.ENSEMBLE_WEIGHTS_SQL),
    ("ensemble_metrics", P.ensemble_metrics, P.ENSEMBLE_METRICS_SQL),
    ("scenario_multiplier", P.scenario_multiplier, P.SCENARIO_MULTIPLIER_SQL),
    ("scenario_corridor", P.scenario_corridor, P.SCENARIO_CORRIDOR_SQL),
    ("scan_tenant", P.scan_tenant, P.SCAN_TENANT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_runs_job_matches_sql(spark, sf_mid, name, job, sql):
    assert_matches_sql(job(spark, sf_mid), sf_mid, sql)
