"""Test the physical plan properties that keep the jobs fast on large tables."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from orderstar.analysis import queries as analysis
from orderstar.plans import queries as plans
from orderstar.quality import queries as quality
from orderstar.reports import queries as reports
from orderstar.reports.pack import REPORTS
from orderstar.schema import ORDER_COLUMNS
from orderstar.sources.datasets import read_stored_star
from tests.builders import settings

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "Python", "InPandas")


@pytest.fixture
def final_plan(capsys):
    """Provide a function that executes a query and returns its final physical plan."""

    def get_final_plan(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def get_scanned_columns(plan: str) -> list[list[str]]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return sorted(re.findall(r"(\w+)#", scan) for scan in scans)


@pytest.mark.parametrize("name", REPORTS)
def test_report_scans_each_table_once_and_prunes_columns(
    spark, sample_dir, final_plan, name
):
    report_df = REPORTS[name](read_stored_star(spark, sample_dir))
    plan = final_plan(report_df)
    assert len(get_scanned_columns(plan)) == len(report_df.inputFiles())
    assert max(map(len, get_scanned_columns(plan))) <= 4
    assert not any(operator in plan for operator in SLOW_OPERATORS)


def test_facts_are_aggregated_before_joining_large_dimension(
    spark, sample_dir, final_plan, as_if_large
):
    plan = final_plan(reports.top_dishes(spark, sample_dir))
    assert "Broadcast" not in plan
    assert re.search(r"SortMergeJoin.*HashAggregate\(keys=\[dish_id", plan, re.DOTALL)


def test_window_group_limit_is_applied_before_shuffle_by_city(
    spark, sample_dir, final_plan
):
    plan = final_plan(reports.top_restaurants_per_city(spark, sample_dir))
    shuffle_by_city = r"Exchange hashpartitioning\(city#\d+, \d"
    assert re.search(rf"{shuffle_by_city}.*\n.*WindowGroupLimit.*Partial", plan)


def test_canonical_spellings_uses_single_scan(spark, sample_dir, final_plan):
    assert (
        len(
            get_scanned_columns(
                final_plan(quality.canonical_spellings(spark, sample_dir))
            )
        )
        == 1
    )


def test_exact_percentiles_scan_fact_table_once(spark, sample_dir, final_plan):
    plan = final_plan(analysis.category_price_percentiles(spark, sample_dir))
    assert get_scanned_columns(plan) == [
        ["category_id", "category"],
        ["price_inr", "category_id"],
    ]


def test_import_file_audit_parses_each_line_once(spark, sample_dir, final_plan):
    assert (
        final_plan(quality.import_file_audit(spark, sample_dir)).count(
            "regexp_extract_all"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("job", "full_width", "in_all"),
    [(plans.rebuild_star, 2, 7), (plans.run_full_analysis, 3, 10)],
)
def test_load_without_broadcasts_has_fixed_raw_orders_scan_count(
    spark, sample_dir, as_if_large, monkeypatch, job, full_width, in_all
):
    scans = []

    def record_scans(write):
        def wrapper(writer, *args):
            # Count identical scans once per plan, since Spark reuses the exchange they feed.
            plan = writer._df._jdf.queryExecution().sparkPlan().toString()
            raw_scans = "\n".join(re.findall(r"FileScan.*raw_orders.*", plan))
            scans.extend(set(map(tuple, get_scanned_columns(raw_scans))))
            return write(writer, *args)

        return wrapper

    for method in ("parquet", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter, method, record_scans(getattr(DataFrameWriter, method))
        )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        job(spark, sample_dir)
    assert (scans.count(ORDER_COLUMNS), len(scans)) == (full_width, in_all)
