"""Check that every job expressible in SQL exactly matches its reference query on three datasets.

The physical plan of every result and checkpoint is also checked for operators that do not scale.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tallyard.jobs import JOBS
from tests.support import REFERENCE_SQL, assert_matches_sql, get_physical_plan

CROSS_JOIN_OR_PYTHON = r"CartesianProduct|NestedLoopJoin|EvalPython"
UNPARTITIONED_WINDOW = r"Window .*\n.*Sort .*\n.*Exchange SinglePartition"


def assert_scalable_plan(df: DataFrame) -> DataFrame:
    assert not re.search(
        f"{CROSS_JOIN_OR_PYTHON}|{UNPARTITIONED_WINDOW}", get_physical_plan(df)
    )
    return df


@pytest.fixture(scope="module")
def comparisons(request, spark, cluster, sample, awkward, empty):
    """Run the selected comparisons in a thread pool, since one small job leaves most cores idle."""
    setups = {
        "sample": (spark, sample),
        "awkward": (cluster, awkward),
        "empty": (spark, empty),
    }

    def run_comparison(job: str, dataset: str) -> None:
        session, data_dir = setups[dataset]
        assert_matches_sql(
            assert_scalable_plan(JOBS[job](session, data_dir)),
            REFERENCE_SQL[job],
            data_dir,
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["job"], item.callspec.params["data"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    original_checkpoint = DataFrame.checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame,
            "checkpoint",
            lambda df: original_checkpoint(assert_scalable_plan(df)),
        )
        yield {case: pool.submit(run_comparison, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_SQL)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(comparisons, job, data):
    comparisons[job, data].result()
