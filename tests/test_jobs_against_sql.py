"""Test that each job with a reference SQL statement returns the same result as that statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tallygraph.plans.catalog import JOBS
from tallygraph.plans.sql import load_statement, list_statement_names
from tests.comparison import assert_same_table, run_sql
from tests.support import CLUSTER_LIKE_CONF, settings

# The edge-case dataset also uses a large UTC offset, since results must not depend on the session time zone.
SPARK_CONF_BY_DATASET = {
    "sample_dir": {},
    "empty_dir": {},
    "awkward_dir": CLUSTER_LIKE_CONF | {"spark.sql.session.timeZone": "Pacific/Apia"},
}


@pytest.fixture(scope="module", params=SPARK_CONF_BY_DATASET)
def runs(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[tuple[str, dict[str, Future]]]:
    """Yield a dataset directory and a future for each selected job. Jobs run concurrently to save time."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    job_names = [case["name"] for case in cases if case["runs"] == request.param]
    with settings(spark, SPARK_CONF_BY_DATASET[request.param]), ThreadPoolExecutor(
        6
    ) as pool:
        yield data_dir, {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_statement_names())
def test_job_matches_reference_sql(runs, name):
    data_dir, futures = runs
    assert_same_table(futures[name].result(), run_sql(data_dir, load_statement(name)))


@pytest.mark.parametrize("name", sorted(set(JOBS) - set(list_statement_names())))
def test_job_without_reference_sql_is_empty_iff_input_is_empty(runs, name, empty_dir):
    data_dir, futures = runs
    assert (futures[name].result().num_rows == 0) == (data_dir == empty_dir)
