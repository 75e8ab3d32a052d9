"""Check each built-in query against its reference SQL or property checks on realistic, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from spendlens.queries.catalog import all_queries, get_reference_sql
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.comparison import assert_same_rows, run_sql
from tests.guarantees import PROPERTY_CHECKS, Result

QUERIES = all_queries()


@pytest.fixture(scope="module")
def outcomes(
    request, spark, large_scale_spark, data_dir, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a result future per selected test case. Small queries mostly wait on Spark, so they run concurrently."""
    datasets = {
        "realistic": (spark, data_dir),
        "awkward": (
            large_scale_spark,
            write_tables(
                str(tmp_path_factory.mktemp("awkward")), generate_edge_case_tables()
            ),
        ),
        "empty": (spark, write_tables(str(tmp_path_factory.mktemp("empty")), {})),
    }

    def run_query(tables: str, name: str) -> Result:
        session, dataset_dir = datasets[tables]
        return Result(QUERIES[name](session, dataset_dir).toArrow(), dataset_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["realistic", "awkward", "empty"])
def test_query_matches_reference_sql_or_passes_property_checks(outcomes, tables, name):
    result = outcomes[tables, name].result()
    sql = get_reference_sql(QUERIES[name])
    if sql is None:
        PROPERTY_CHECKS[name](result)
    else:
        assert_same_rows(result.rows, run_sql(result.data_dir, sql))
    assert result.rows.num_rows or tables != "realistic"
