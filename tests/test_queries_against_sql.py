"""Tests that each query with a reference SQL statement returns the same result as that statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from meterhouse.query_index import discover_queries
from meterhouse.sqltext import has_sql, load_sql
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()

# These queries use a different code path when a group or key set exceeds a size threshold.
SIZE_DEPENDENT_QUERIES = (
    "catalog.compaction_impact",
    "catalog.expire_snapshots",
    "catalog.find_restore_points",
    "catalog.snapshot_lineage",
    "catalog.storage_growth",
    "catalog.table_history",
    "catalog.version_file_changes",
    "catalog.version_files",
    "lifecycle.delete_voided_trips",
    "lifecycle.merge_upsert_trips",
    "plans.trips_by_zone_version",
    "plans.zone_history",
    "streaming.stream_dedupe_trips",
    "streaming.stream_merge_changes",
)


class QueryCase(NamedTuple):
    query: str
    dataset: str
    session: str = "usual"


CASES = [
    *(QueryCase(query, "odd", "cramped") for query in SIZE_DEPENDENT_QUERIES),
    *(
        QueryCase(query, dataset)
        for dataset in ("sample", "odd", "empty")
        for query in filter(has_sql, QUERIES)
    ),
]


@pytest.fixture(scope="module")
def comparisons(
    request, spark, cramped_spark, datasets
) -> Iterator[dict[QueryCase, Future]]:
    """Run the selected cases concurrently, since each is a sequence of Spark jobs too small to use all cores."""
    sessions = {"usual": spark, "cramped": cramped_spark}
    # Start the callback server up front so concurrent streaming queries don't race to initialize it.
    ensure_callback_server_started(spark.sparkContext._gateway)

    def run_comparison(case: QueryCase) -> None:
        data_dir = datasets[case.dataset]
        assert_matches_sql(
            QUERIES[case.query](sessions[case.session], data_dir),
            load_sql(case.query),
            data_dir,
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_comparison, case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
