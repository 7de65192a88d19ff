"""Check that every job expressible in SQL returns the same result as its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from airtally.catalog import jobs
from airtally.definitions import has_definition
from tests.support import assert_matches_sql_definition

JOBS = jobs()
JOBS_WITH_DEFINITION = [name for name in JOBS if has_definition(name)]

# Estimates, samples and models are tested against their error bounds in other modules.
JOBS_WITHOUT_DEFINITION = {
    "approx_active_customers",
    "approx_heavy_users",
    "approx_session_quantiles",
    "behaviour_clusters",
    "billing_audit_sample",
    "churn_model",
    "revenue_at_risk",
    "revenue_forecast",
    "unusual_customers",
}


def test_every_exact_job_has_sql_definition():
    assert set(JOBS) - set(JOBS_WITH_DEFINITION) == JOBS_WITHOUT_DEFINITION


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(spark, request, data_dir):
    """Return a future of the result rows for each selected job. Small jobs mostly wait, so they run concurrently."""
    items = [
        item
        for item in request.session.items
        if item.module is request.module and "outcomes" in item.fixturenames
    ]
    job_names = [item.callspec.params["name"] for item in items]

    def run_job(name):
        return JOBS[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(run_job), name)
            for name in dict.fromkeys(job_names)
        }


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITION)
def test_job_matches_sql_definition(outcomes, data_dir, name):
    assert_matches_sql_definition(outcomes[name].result(), name, data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "delivery_gate",
        "duplicate_key_audit",
        "import_all_append",
        "linked_accounts",
        "new_customer_activation",
        "revenue_in_home_currency",
        "revenue_restatements",
        "stream_hourly_usage",
        "stream_usage_alerts",
        "top_customers_by_month",
        "upsert_billing",
    ],
)
def test_job_matches_sql_definition_above_broadcast_threshold(
    spark, nothing_is_small, awkward_dir, name
):
    assert_matches_sql_definition(JOBS[name](spark, awkward_dir), name, awkward_dir)
