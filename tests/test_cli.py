import subprocess
import sys
from pathlib import Path

import orderstar
from orderstar.cli import main
from orderstar.schema import FACT_SCHEMA, FEED_SCHEMA, ORDER_SCHEMA
from tests.builders import fact, make_message, order, write_parquet
from tests.comparison import collect_sorted_rows


def test_cli_runs_pipeline_from_import_to_report(warehouse, tmp_path, capsys):
    write_parquet(
        tmp_path / "raw", ORDER_SCHEMA, [order(), order(), order(city="Pune")]
    )
    write_parquet(
        tmp_path / "feed",
        FEED_SCHEMA,
        [make_message(1), make_message(2, city="pune", rating=1)],
    )
    write_parquet(tmp_path / "staged", FACT_SCHEMA, [fact(1), fact(50, location_id=2)])
    commands = [
        f"import {tmp_path}/raw --format parquet",
        "validate",
        "clean",
        "rebuild",
        f"merge {tmp_path}/feed",
        f"insert {tmp_path}/staged --batch first",
        "export",
        "report top_cities",
    ]
    for command in commands:
        main(["--warehouse", warehouse.name, *command.split()])
    assert "|Pune|3|\n|Bengaluru|1|" in capsys.readouterr().out.replace(" ", "")
    exported_df = warehouse.read("flat_orders").select("order_id")
    assert collect_sorted_rows(exported_df) == [(1,), (2,), (3,), (50,)]


def test_stream_resumes_in_new_process(spark, tmp_path):
    def write_batch(batch_id: int) -> None:
        messages = [
            make_message(batch_id),
            make_message(batch_id + 10, price_inr=batch_id, city=f"City {batch_id}"),
        ]
        write_parquet(tmp_path / "feed" / f"{batch_id}.parquet", FEED_SCHEMA, messages)

    options = f"--warehouse resumed --location {tmp_path}/warehouse"
    arguments = f"{options} stream city-kpis {tmp_path}/feed".split()
    write_batch(1)
    main(arguments)
    write_batch(2)
    subprocess.run(
        [sys.executable, "-m", "orderstar", "--local", *arguments],
        cwd=Path(orderstar.__file__).parent.parent,
        check=True,
        timeout=300,
    )
    kpis_df = spark.read.parquet(f"{tmp_path}/warehouse/live_city_kpis").select(
        "city", "total_orders"
    )
    assert collect_sorted_rows(kpis_df) == [
        ("bengaluru", 1),
        ("city 1", 1),
        ("city 2", 1),
    ]
