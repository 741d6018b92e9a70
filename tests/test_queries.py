"""Check queries against their reference SQL on realistic, edge-case and empty inputs, and test idempotency."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from assayhouse import Table, Warehouse
from assayhouse.plans import expected_sql
from assayhouse.queries import discover_queries
from tests.support import bag, get_physical_plan, collect_rows, run_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if expected_sql(query)]
WAREHOUSE_QUERIES = [
    name
    for name, query in QUERIES.items()
    if "warehouse" in inspect.signature(query).parameters
]
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


def run_cases_concurrently(request, run_case):
    """Run a fixture's selected test cases in a thread pool, since query planning dominates runtime on small inputs."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_case, QUERIES[case["name"]], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def results(request, spark, awkward_inputs):
    # Force the edge-case inputs to use large-data plans: shuffle joins, with keys spread over several partitions.
    shuffle_session = spark.newSession()
    shuffle_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffle_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    shuffle_session.conf.set("spark.sql.shuffle.partitions", "3")

    def run_query(query, folder):
        result_df = query(
            shuffle_session if folder == awkward_inputs else spark, folder
        )
        return result_df.columns, collect_rows(result_df), get_physical_plan(result_df)

    yield from run_cases_concurrently(request, run_query)


@pytest.fixture(scope="module")
def stored_after_each_run(request, spark):
    def run_once(query, folder, root):
        query(spark, folder, warehouse=Warehouse(spark, root))
        table_paths = (
            versions_dir.parent for versions_dir in Path(root).glob("*/*/versions")
        )
        return {
            path: sorted(map(repr, collect_rows(Table(spark, str(path)).read())))
            for path in table_paths
        }

    def run_twice(query, folder):
        root = Warehouse.temporary(spark).root
        return [run_once(query, folder, root) for _ in range(2)]

    yield from run_cases_concurrently(request, run_twice)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("folder", ["sample_inputs", "awkward_inputs", "empty_inputs"])
def test_query_matches_reference_sql(request, results, name, folder):
    columns, rows, plan = results[name, folder].result()
    expected_columns, expected_rows = run_sql(
        request.getfixturevalue(folder), expected_sql(QUERIES[name])
    )
    assert columns == expected_columns
    assert bag(rows) == bag(expected_rows)
    assert rows or folder == "empty_inputs"
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
@pytest.mark.parametrize("folder", ["empty_inputs"])
def test_empty_inputs_return_only_seed_rows(results, name, folder):
    _, rows, _ = results[name, folder].result()
    assert len(rows) == (2 if name == "bronze_load" else 0)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in WAREHOUSE_QUERIES
        if name not in ("bronze_load", "customer_files_to_silver")
    ],
)
@pytest.mark.parametrize("folder", ["awkward_inputs"])
def test_query_is_idempotent(stored_after_each_run, name, folder):
    """The excluded queries load files into bronze, where each run is a new load that assigns new record IDs."""
    first_run, second_run = stored_after_each_run[name, folder].result()
    assert first_run == second_run
