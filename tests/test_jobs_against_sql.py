"""Compare each job with its reference SQL query, where one exists, on sample and edge-case tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from hazardlake import crosscheck
from hazardlake.jobs import JOBS
from hazardlake.sources.tables import Table
from tests.support import assert_same_rows, run_reference_sql

NON_SCALABLE_OPERATORS = (
    "BatchEvalPython",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)


def assert_plan_scales(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in NON_SCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected jobs concurrently, since query planning dominates runtime on small tables.

    Also checks the physical plan of every result and table write for non-scalable operators.
    """

    def run_job(name, data_dir):
        result_df = JOBS[name](spark, data_dir)
        assert_plan_scales(result_df)
        return result_df.toArrow()

    def draft_with_plan_check(table, df, *args, **kwargs):
        assert_plan_scales(df)
        return original_draft(table, df, *args, **kwargs)

    original_draft = Table.draft
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "draft", draft_with_plan_check)
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
            if case["tables"] != "sample_dir" or "TEST_DATA_DIR" in os.environ
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if crosscheck.has_query(name)])
@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_job_matches_reference_sql(request, outcomes, name, tables):
    expected = run_reference_sql(request.getfixturevalue(tables), name)
    actual = outcomes[name, tables].result()
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
