"""Check that every query with a reference SQL statement returns the same rows as that statement."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tests.plans import get_physical_plan
from tripcast.plans.catalog import QUERIES


def get_reference_sql(name):
    module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    return getattr(module, name.upper(), None)


def check(spark, name, data_dir):
    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(result, get_reference_sql(name), data_dir)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in get_physical_plan(result)


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        case["tables"]: request.getfixturevalue(case["tables"]) for case in cases
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            (c["tables"], c["name"]): pool.submit(
                check, spark, c["name"], data_dirs[c["tables"]]
            )
            for c in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(outcomes, tables, name):
    outcomes[tables, name].result()
