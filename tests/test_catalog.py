"""Run every query on normal, malformed and empty tables, and compare it to its SQL spec, if any."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from airtally.catalog import PACKAGES, all_queries
from airtally.sources.tables import Tables
from airtally.specs import get_sql_spec
from airtally.workspace import materialize, materialize_as_table
from tests.comparison import assert_matches_sql
from tests.plans import (
    JIT_METHOD_SIZE_LIMIT,
    get_executed_plan,
    get_explain_output,
    watching_stored_plans,
)

QUERIES = all_queries()
DATA_DIR_FIXTURES = ("small_dir", "odd_dir", "empty_dir")


def check(spark, name, data_dir):
    result = QUERIES[name](spark, data_dir)
    if sql := get_sql_spec(QUERIES[name]):
        assert_matches_sql(result, data_dir, sql)
    else:
        result.collect()
    assert_plan_scales(get_executed_plan(result))
    assert "Exchange SinglePartition" not in get_executed_plan(result)
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_explain_output(result, "codegen")
    )
    assert max(map(int, method_sizes), default=0) <= JIT_METHOD_SIZE_LIMIT


def assert_plan_scales(plan):
    """Check the plan of a result or materialized intermediate for scalability anti-patterns."""
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InArrow|InPandas", plan
    )
    assert "Exchange SinglePartition, ENSURE_REQUIREMENTS" not in plan
    assert (
        len(
            re.findall(r"FileScan parquet \[[^]]*flight_date#.*/flights\.parquet", plan)
        )
        <= 1
    )


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected checks concurrently, since jobs on such small tables are mostly idle."""
    selected = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if getattr(item, "function", None) is test_query
    ]
    with watching_stored_plans(assert_plan_scales), ThreadPoolExecutor(6) as pool:
        yield {
            (name, folder): pool.submit(
                check, spark, name, request.getfixturevalue(folder)
            )
            for name, folder in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name, folder):
    checks[name, folder].result()


@pytest.mark.parametrize("store", [materialize, materialize_as_table])
@pytest.mark.parametrize(
    "mistake",
    [
        lambda flights: flights.select(
            F.rank().over(Window.orderBy("flight_id")).alias("place")
        ),
        lambda flights: flights.mapInArrow(lambda batches: batches, flights.schema),
        lambda flights: flights.select("origin").crossJoin(
            flights.select("destination")
        ),
        lambda flights: flights.union(flights),
    ],
    ids=["one task", "python", "all pairs", "two scans"],
)
def test_plan_check_detects_anti_patterns_in_materialized_dataframes(
    spark, small_dir, store, mistake
):
    with watching_stored_plans(assert_plan_scales), pytest.raises(AssertionError):
        store(mistake(Tables(spark, small_dir).flights))


def test_every_sql_spec_belongs_to_a_query():
    package_root = Path(str(files("airtally")))
    sql_files = (
        path
        for package in PACKAGES
        for path in package_root.glob(f"{package}/sql/*.sql")
    )
    assert sorted(path.stem for path in sql_files) == sorted(
        name for name, query in QUERIES.items() if get_sql_spec(query)
    )


def test_every_query_has_a_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
