"""Compare each query with the reference SQL of the same name in its package's ``sql`` module, if any."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from groundtime.cli import discover_queries
from tests.compare import assert_matches_sql


def get_reference_sql(query):
    module_name = query.__module__.rpartition(".")[0] + ".sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), query.__name__.upper(), None
    )


QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield a future per selected test. Comparisons run concurrently because each leaves most cores idle."""

    def compare(query, data_dir):
        return assert_matches_sql(
            query(spark, data_dir), get_reference_sql(query), data_dir
        )

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            item.name: pool.submit(
                compare,
                QUERIES[params["name"]],
                request.getfixturevalue(params["tables"]),
            )
            for item in selected_items
            for params in [item.callspec.params]
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(request, comparisons, name, tables):
    rows_compared = comparisons[request.node.name].result()
    assert rows_compared > 0
