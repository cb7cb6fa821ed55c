"""Check that every job with a SQL equivalent returns the same rows as its reference query.

Jobs run on the sample tables, and on the edge-case tables with a slice size that splits even short sequences.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from axlewise.operators.slices import MIN_SLICE_ROWS_SETTING
from axlewise.plans import sql
from axlewise.plans.catalog import discover_jobs
from tests.helpers import assert_matches_sql

STATEMENTS = sql.load_statements()
CASES = [(job, "sample") for job in STATEMENTS] + [
    (job, "awkward")
    for job, statement in STATEMENTS.items()
    if not re.search("sensor_readings|refund_documents", statement)
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward_dir):
    """Yield a future for each selected case. Cases run concurrently because one small job leaves most cores idle."""
    small_slice_session = spark.newSession()
    small_slice_session.conf.set(MIN_SLICE_ROWS_SETTING, "3")
    inputs = {
        "sample": (spark, data_dir),
        "awkward": (small_slice_session, awkward_dir),
    }

    def assert_job_matches_sql(job, dataset):
        session, input_dir = inputs[dataset]
        assert_matches_sql(
            discover_jobs()[job](session, input_dir), input_dir, STATEMENTS[job]
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            case: pool.submit(assert_job_matches_sql, *case) for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_reference_sql(comparisons, case):
    comparisons[case].result()
