"""Check that every query with reference SQL returns the same result as that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tenderhouse.catalog import QUERIES
from tests.comparison import assert_matches_sql

# These queries reject empty input.
QUERIES_REQUIRING_RECORDS = {"suite_tolerant", "suite_recent"}


def get_reference_sql(name: str) -> str | None:
    module_name = QUERIES[name].__module__.replace(".queries", ".sql")
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


CASES = [
    (name, tables)
    for tables in ("sample_dir", "awkward_dir", "empty_dir")
    for name in QUERIES
    if get_reference_sql(name)
    and not (tables == "empty_dir" and name in QUERIES_REQUIRING_RECORDS)
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""

    def run_comparison(name: str, data_dir: str) -> None:
        result_df = QUERIES[name](spark.newSession(), data_dir)
        assert_matches_sql(
            result_df, get_reference_sql(name), data_dir, json_columns=["registro"]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_comparison, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
