"""Compare every deterministic query with its reference SQL on three datasets."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.comparison import assert_matches_sql
from tests.datasets import SESSION_SETTINGS

NONDETERMINISTIC_ORDER_ID_QUERIES = (
    "rebuild_star",
    "merge_feed_into_star",
    "stream_star_load",
)

pytestmark = pytest.mark.parametrize("dataset", SESSION_SETTINGS)


def collect_queries_with_sql(*packages: str) -> dict[str, tuple]:
    """Return {name: (query function, reference SQL)} for each `<NAME>_SQL` constant in the packages."""
    pairs = {}
    for package in packages:
        queries = import_module(f"orderstar.{package}.queries")
        for constant, sql in vars(import_module(f"orderstar.{package}.sql")).items():
            if constant.endswith("_SQL"):
                name = constant.removesuffix("_SQL").lower()
                pairs[name] = getattr(queries, name), sql
    return pairs


REPORT_QUERIES = collect_queries_with_sql("reports")
NON_REPORT_QUERIES = collect_queries_with_sql(
    "quality", "star", "plans", "streaming", "analysis"
)


@pytest.fixture(scope="module")
def runs(request, spark, dataset_dirs):
    """Map each selected test case to a future of (result, reference SQL, dataset directory).

    Queries run concurrently because they spend most of their time waiting on tables this small.
    """

    def run_query(name: str, dataset: str) -> tuple:
        session = spark.newSession()
        dataset_dir = dataset_dirs[dataset]
        for key, value in SESSION_SETTINGS[dataset].items():
            session.conf.set(key, value)
        query, sql = (REPORT_QUERIES | NON_REPORT_QUERIES)[name]
        return query(session, dataset_dir).toArrow(), sql, dataset_dir

    tests = (test for test in request.session.items if test.module is request.module)
    cases = [
        (test.callspec.params["name"], test.callspec.params["dataset"])
        for test in tests
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_report_matches_reference_sql_including_row_order(runs, name, dataset):
    assert_matches_sql(*runs[name, dataset].result(), ordered=True)


@pytest.mark.parametrize("name", NONDETERMINISTIC_ORDER_ID_QUERIES)
def test_loaded_facts_match_reference_sql_and_have_unique_ids(runs, name, dataset):
    facts, sql, dataset_dir = runs[name, dataset].result()
    assert_matches_sql(facts.drop_columns("order_id"), sql, dataset_dir)
    assert len(facts["order_id"].drop_null().unique()) == facts.num_rows


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in NON_REPORT_QUERIES
        if name not in NONDETERMINISTIC_ORDER_ID_QUERIES
    ],
)
def test_query_matches_reference_sql(runs, name, dataset):
    assert_matches_sql(*runs[name, dataset].result())
