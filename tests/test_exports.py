"""Tests for importing export files. The lines are synthetic, and many are deliberately corrupted."""

import gzip

import pytest

from orderstar.cli import main
from orderstar.plans.full_analysis import run_analysis_from_csv
from orderstar.plans.intake import BAD_LINES_TABLE, IMPORT_AUDIT_TABLE, import_exports
from orderstar.schema import RAW_TABLE
from orderstar.sources.exports import (
    EXPORT_LAYOUT,
    ExportField,
    audit_files,
    parse_lines,
    read_exports,
    read_orders,
)
from tests.builders import make_dataframe, order, orders, settings
from tests.comparison import collect_rows, collect_sorted_rows
from tests.datasets import HEADER


def line(**fields) -> str:
    return ",".join(map(str, order(**fields)))


LINES_BY_STATUS = {
    "good": [
        line(),
        ",,,,,,,,,",
        line(
            order_date='"2024-02-29"',
            price_inr="-999999999999.999999",
            rating_count="9" * 18,
        ),
        line(dish_name='"' + 'long, ""quoted"" ' * 20_000 + '"'),
    ],
    "empty": [""],
    "malformed": [
        "  ",
        "KA,Bengaluru,20",
        line() + ",",
        line(dish_name='Pizza 9"'),
        line(dish_name='"Dosa'),
        line(dish_name=' "Dosa"'),
        line(rating_count='"10"0'),
        line() + ',"',
    ],
    "mistyped": [
        HEADER,
        *(
            line(order_date=day)
            for day in ("2025-02-29", "2025-1-1", "01/02/2025", "0000-01-01")
        ),
        *(
            line(price_inr=price)
            for price in ("Rs. 249", " 1", "+1", "1.", ".5", "1e2", '""', "1" * 13)
        ),
        *(line(rating=rating) for rating in ("4.1234567", "४", "NaN")),
        *(line(rating_count=count) for count in ("1.2K", "1.0", "1" * 19, "1 ")),
    ],
}


def test_parse_lines_assigns_expected_status(spark):
    cases = [
        (text, status) for status, lines in LINES_BY_STATUS.items() for text in lines
    ]
    parsed_df = parse_lines(
        make_dataframe(spark, "line string, expected string", cases)
    )
    assert collect_rows(parsed_df.filter("verdict != expected")) == []


def test_parse_lines_preserves_text_values(spark):
    cases = {
        "": None,
        "\\N": None,
        '""': "",
        '"\\N"': "\\N",
        '""""': '"',
        '"Pizza, 9"""': 'Pizza, 9"',
        " CAFÉ\t ": " CAFÉ\t ",
        "a\\": "a\\",
    }
    lines_df = make_dataframe(
        spark, "line string", [(line(dish_name=field),) for field in cases]
    )
    assert collect_rows(parse_lines(lines_df).select("dish_name")) == [
        (text,) for text in cases.values()
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    for name, line_count in (("a.csv", 300), ("b.csv", 3), ("c.csv", 40)):
        (tmp_path / name).write_text(
            "\r\n".join(line(rating_count=i + 1) for i in range(line_count))
        )
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(spark, split_conf):
        parsed_df = read_exports(spark, str(tmp_path), by_header=False)
    assert (
        parsed_df.filter("line_no = rating_count").count() == parsed_df.count() == 343
    )


def test_import_quarantines_bad_lines_and_is_idempotent(spark, warehouse, tmp_path):
    (tmp_path / "late").mkdir()
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, line(), 'KA,"cut', "", line(), HEADER, ""])
    )
    (tmp_path / "header_only.csv").write_text(HEADER)
    csv_text = f"{HEADER}\n{line(dish_name='Crêpe')}"
    (tmp_path / "late" / "b.csv.gz").write_bytes(gzip.compress(csv_text.encode()))
    expected_df = orders(spark, order(), order(), order(dish_name="Crêpe"))
    basename_expr = "substring_index(file_name, '/', -1)"
    for _ in range(2):
        assert collect_sorted_rows(
            import_exports(warehouse, str(tmp_path))
        ) == collect_sorted_rows(expected_df)
        bad_lines_df = warehouse.read(BAD_LINES_TABLE).selectExpr(
            basename_expr, "line_no", "verdict", "line"
        )
        assert collect_sorted_rows(bad_lines_df) == [
            ("a.csv", 3, "malformed", 'KA,"cut'),
            ("a.csv", 6, "mistyped", HEADER),
        ]
        audit_df = warehouse.read(IMPORT_AUDIT_TABLE).selectExpr(
            basename_expr, "data_lines"
        )
        assert collect_sorted_rows(audit_df) == [
            ("a.csv", 4),
            ("b.csv.gz", 1),
            ("header_only.csv", 0),
        ]


def test_audit_detects_missing_or_mismatched_header(spark, tmp_path):
    first_lines = {
        "a": "\ufeff" + HEADER,
        "b": line(),
        "c": HEADER.replace("State,City", "City,State"),
    }
    for name, first_line in first_lines.items():
        (tmp_path / name).write_text(f"{first_line}\n{line()}", encoding="utf-8")
    for by_header in (False, True):
        audit_df = audit_files(read_exports(spark, str(tmp_path), by_header=by_header))
        header_flags = [
            flag
            for _, flag in collect_sorted_rows(
                audit_df.select("file_name", "has_header")
            )
        ]
        assert header_flags == [True, False, by_header]


def test_maps_reordered_columns_and_rejects_unknown_headers(spark, warehouse, tmp_path):
    def reverse_fields(text: str) -> str:
        return ",".join(text.split(",")[::-1])

    reordered_header = reverse_fields(HEADER).upper().replace("CITY", '" city "')
    (tmp_path / "a.csv").write_text(
        f"{reordered_header}\n{reverse_fields(line(city='Pune'))}\n{line()}"
    )
    expected_rows = collect_rows(orders(spark, order(city="Pune")))
    assert collect_rows(read_orders(spark, str(tmp_path))) == expected_rows

    (tmp_path / "b.csv").write_text(f"{HEADER.replace('City', 'State')}\n{line()}")
    with pytest.raises(ValueError, match="header of .*b.csv"):
        read_orders(spark, str(tmp_path))
    main(["--warehouse", warehouse.name, "import", str(tmp_path)])
    assert collect_rows(warehouse.read(RAW_TABLE)) == expected_rows
    bad_lines_df = warehouse.read(BAD_LINES_TABLE).selectExpr(
        "right(file_name, 5)", "line_no", "verdict"
    )
    assert collect_sorted_rows(bad_lines_df) == [
        ("a.csv", 3, "mistyped"),
        ("b.csv", 1, "bad_header"),
        ("b.csv", 2, "bad_header"),
    ]


def test_zero_padded_numbers_are_included_in_kpis_but_fail_strict_import(
    warehouse, tmp_path
):
    padded_line = line(price_inr="0000000000249", rating_count="0" * 40 + "7")
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{padded_line}")
    assert import_exports(warehouse, str(tmp_path)).count() == 0
    assert run_analysis_from_csv(warehouse, str(tmp_path)).first()[:2] == (1, 249)


def test_reads_csv_with_custom_layout(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "header\n" + ",".join(["cash", *line().split(",")[::-1]])
    )
    layout = [ExportField("Paid By", "paid_by"), *EXPORT_LAYOUT[::-1]]
    result_df = read_orders(spark, str(tmp_path), layout=layout, by_header=False)
    assert collect_rows(result_df) == collect_rows(orders(spark, order()))


def test_computes_kpis_from_csv(warehouse, tmp_path):
    lines = [
        line(),
        line(city="BENGALURU "),
        line(price_inr="50.005", rating=""),
        line(rating=450),
    ]
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *lines, line(state=""), "cut"]))
    kpis = run_analysis_from_csv(warehouse, str(tmp_path)).first()
    assert [str(value) for value in kpis] == ["2", "150.01", "75.005", "4.0"]


def test_maps_parquet_columns_by_name(spark, tmp_path):
    expected_df = orders(spark, order(), order(dish_name="", rating=None))
    source_df = expected_df.toDF(*(field.header for field in EXPORT_LAYOUT))
    source_df = source_df.select(source_df.columns[::-1]).withColumnRenamed(
        "City", "Town"
    )
    source_df.write.parquet(str(tmp_path / "orders"))
    layout = [EXPORT_LAYOUT[0], ExportField("Town", "city"), *EXPORT_LAYOUT[2:]]
    result_df = read_orders(spark, str(tmp_path / "orders"), "parquet", layout)
    assert result_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)
