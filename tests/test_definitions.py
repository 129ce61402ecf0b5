"""Compare each job with its SQL definition on regular and edge-case data, and check its physical plan."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tablegate.plans.catalog import get_jobs_by_name
from tablegate.plans.definitions import get_sql_definition
from tests.helpers import assert_matches_sql, get_physical_plan

JOBS_WITH_DEFINITIONS = {
    name: job for name, job in get_jobs_by_name().items() if get_sql_definition(job)
}
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


def compare(spark, job, data_dir):
    result_df = job(spark, data_dir)
    assert_matches_sql(result_df, get_sql_definition(job), data_dir)
    plan = get_physical_plan(result_df)
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since tables this small leave most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(
            compare,
            spark,
            JOBS_WITH_DEFINITIONS[case["name"]],
            request.getfixturevalue(case["data"]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["regular_data", "awkward_data"])
@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition(comparisons, name, data):
    comparisons[name, data].result()
