"""Jobs over observations shuffle their wide rows once."""

import pytest
from peerbook.plans import books, jobs, profit


def _shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange " in line and "Broadcast" not in line for line in plan.splitlines())


@pytest.mark.parametrize("job, most", [
    (jobs.silver_merge, 1),
    (jobs.bronze_load, 1),
    (lambda spark, data: profit.trades(jobs.silver_of(spark, data)), 1),
    (books.counterparty_record, 3),
])
def test_jobs_shuffle_observations_once(spark, small_dir, job, most):
    assert _shuffles(job(spark, small_dir)) <= most
