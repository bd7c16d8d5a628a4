import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from orderstar.operators.concurrency import run_concurrently
from orderstar.sources.scratch import materialize, scratch_path, scratch_scope
from orderstar.sources.warehouse import Warehouse
from tests.builders import Outage, fail_on_call
from tests.comparison import collect_sorted_rows


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_replace_supports_self_referencing_query(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    doubled_df = warehouse.read("numbers").selectExpr("id", "id * 2 AS twice")
    assert collect_sorted_rows(warehouse.replace("numbers", doubled_df)) == [
        (0, 0),
        (1, 2),
        (2, 4),
    ]
    assert [table.name for table in spark.catalog.listTables(warehouse.name)] == [
        "numbers"
    ]


def test_maxima_reads_only_parquet_footers(spark, tmp_path):
    warehouse = Warehouse(spark, "footers", str(tmp_path / "a 50% folder"))
    warehouse.create("numbers", "id bigint, minus bigint")
    assert warehouse.maxima("numbers", ["id", "minus"]) == (None, None)
    warehouse.append(
        "numbers", spark.range(5, 900, 1, 2).selectExpr("id", "-id AS minus")
    )
    # Deliberately corrupt the data pages so the rows are unreadable but the footers stay intact.
    for file in (tmp_path / "a 50% folder").rglob("*.parquet"):
        content = file.read_bytes()
        file.write_bytes(content[:4] + bytes(200) + content[204:])
        file.with_name(f".{file.name}.crc").unlink()
    assert warehouse.maxima("numbers", ["id", "minus"]) == (899, -5)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warehouse.read("numbers").collect()


def test_maxima_falls_back_to_scan_when_file_has_only_nulls(spark, warehouse):
    for day, value_expr in enumerate(["id", "CAST(NULL AS bigint)"]):
        df = spark.range(3, numPartitions=1).selectExpr(
            f"{value_expr} AS value", f"{day} AS day"
        )
        warehouse.overwrite_partitions("numbers", df, ["day"])
        assert warehouse.maxima("numbers", ["value"]) == (2,)


def test_failed_write_preserves_existing_rows(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    with pytest.raises(PySparkException):
        warehouse.replace(
            "numbers", spark.range(8).filter("assert_true(id < 7) IS NULL")
        )
    assert warehouse.read("numbers").count() == 1
    assert warehouse.replace("numbers", spark.range(2)).count() == 2


@pytest.mark.parametrize("rename", [1, 2])
def test_table_remains_usable_after_failed_swap(spark, warehouse, rename):
    warehouse.replace("numbers", spark.range(1))
    with fail_on_call(warehouse, "_rename", number=rename), pytest.raises(Outage):
        warehouse.replace("numbers", spark.range(100))
    warehouse.append("numbers", spark.range(1, 2))
    assert collect_sorted_rows(
        warehouse.replace("numbers", warehouse.read("numbers"))
    ) == [(0,), (1,)]


def test_overwrite_partitions_preserves_other_partitions(spark, warehouse):
    warehouse.overwrite_partitions(
        "parts", spark.range(2).selectExpr("id p", "'old' v"), ["p"]
    )
    warehouse.overwrite_partitions(
        "parts", spark.range(1, 3).selectExpr("id p", "'new' v"), ["p"]
    )
    assert collect_sorted_rows(warehouse.read("parts")) == [
        ("new", 1),
        ("new", 2),
        ("old", 0),
    ]


def test_partitioned_table_swap_handles_special_characters_in_path(spark, tmp_path):
    warehouse = Warehouse(spark, "awkward_folder", str(tmp_path / "100% my orders"))
    for size in (3, 2):
        df = spark.range(size).selectExpr("id", "id AS month")
        assert collect_sorted_rows(
            warehouse.replace("by_month", df, ["month"])
        ) == collect_sorted_rows(df)


def test_overwrite_partitions_rejects_unpartitioned_table(spark, warehouse):
    df = warehouse.replace("whole", spark.range(2).selectExpr("id p", "'old' v"))
    with pytest.raises(ValueError, match="not partitioned"):
        warehouse.overwrite_partitions("whole", df.limit(1), ["p"])


def test_tables_missing_from_catalog_are_recovered_from_storage(spark, tmp_path):
    original = Warehouse(spark, "first_opening", str(tmp_path / "first"))
    df = spark.range(2).selectExpr("id", "concat('0', id) AS month")
    original.replace("plain", df)
    original.replace("by_month", df, ["month"])
    original.replace("no_rows", df.limit(0), ["month"])
    copy_dir = shutil.copytree(tmp_path / "first", tmp_path / "second opening")
    (copy_dir / "notes").mkdir()

    recovered = Warehouse(spark, "second_opening", str(copy_dir))
    assert not recovered.has("notes")
    assert recovered.read("no_rows").dtypes == df.dtypes
    assert collect_sorted_rows(recovered.read("by_month")) == [(0, "00"), (1, "01")]
    replaced_df = recovered.replace("plain", recovered.read("plain").filter("id = 1"))
    assert collect_sorted_rows(replaced_df) == [(1, "01")]
    assert spark.read.parquet(str(copy_dir / "plain")).count() == 1


def test_existing_database_rejects_different_location(spark, warehouse, tmp_path):
    assert (
        Warehouse(spark, warehouse.name, warehouse.location + "/").location
        == warehouse.location
    )
    with pytest.raises(ValueError, match="already exists at"):
        Warehouse(spark, warehouse.name, str(tmp_path))


def test_sql_can_use_unqualified_table_names(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    warehouse.use()
    try:
        assert spark.sql("SELECT * FROM numbers").count() == 3
    finally:
        spark.catalog.setCurrentDatabase("default")


def test_identifier_validation_prevents_sql_injection(spark, warehouse):
    with pytest.raises(ValueError, match="plain name"):
        Warehouse(spark, "a; DROP DATABASE b")
    with pytest.raises(ValueError, match="plain name"):
        warehouse.drop("other.numbers")


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_files = get_input_files(materialize(spark.range(3)))
    with scratch_scope(spark):
        (scoped_files,) = run_concurrently(
            spark, lambda: get_input_files(materialize(spark.range(3)))
        )
        assert scoped_files and all(path.exists() for path in scoped_files)
    assert not any(path.exists() for path in scoped_files)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert unscoped_files and all(
        path.exists() and path.is_relative_to(checkpoint_dir) for path in unscoped_files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=mock_context), "table")


def test_warehouse_rejects_default_local_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/home/etl/spark-warehouse"},
        sparkContext=SimpleNamespace(master="yarn"),
        catalog=SimpleNamespace(databaseExists=lambda name: False),
    )
    with pytest.raises(RuntimeError, match="Executors cannot reach"):
        Warehouse(mock_spark, "orders")
