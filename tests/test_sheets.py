"""Test sheet-to-table conversion and the four workbook sources, including their problem reports."""

from datetime import date

import pytest

from tests.support import assert_rows_equal, workbooks
from tidewell.operators import grid
from tidewell.sources.earnings import collect_index_earnings
from tidewell.sources.farm import collect_farm_income
from tidewell.sources.margin import collect_margin_statistics
from tidewell.sources.rig_counts import collect_rig_counts


def assert_problems(result, expected):
    assert_rows_equal(
        result.problems,
        [("workbook", str(file_id), problem) for file_id, problem in expected],
    )


def test_reads_records_by_sheet_name_or_position_with_optional_header(spark):
    sheet_rows = [
        ["Title", None, None, "note"],
        ["a", None, "c"],
        [None, "2"],
        [None],
        ["4", None, "6"],
    ]
    sheets_df, cells_df = workbooks(
        spark, "any", (1, "Cover", [["x"]]), (1, "Data", sheet_rows)
    )
    columns = ["a", "Unnamed: 1", "c", "Unnamed: 3"]
    records_df = grid.to_records(
        cells_df, grid.select_sheets(sheets_df, "Data"), skip_rows=1
    )
    assert_rows_equal(
        records_df,
        [
            (1, 2, columns, [None, "2", None, None]),
            (1, 4, columns, ["4", None, "6", None]),
        ],
    )
    assert_rows_equal(
        grid.to_records(cells_df, grid.select_sheets(sheets_df, 0), header=False),
        [(0, 0, ["0"], ["x"])],
    )

    assert grid.to_table(records_df).columns == ["sheet_id", "row_no", *columns]
    assert_rows_equal(
        grid.to_table(records_df, "wxyz").select("row_no", "y"), [(2, None), (4, "6")]
    )
    with pytest.raises(ValueError, match="Expected"):
        grid.to_table(records_df, "xyz")
    with pytest.raises(ValueError, match="same columns"):
        grid.to_table(grid.to_records(cells_df, sheets_df, header=False))


def test_rig_counts(spark):
    title_rows = [["title"]] * 6
    weekly_rows = [
        ["45292.75", "5", "50", "x"],
        ["1/8/2024", " 6 ", "60", "1"],
        ["Total", "11"],
    ]
    result = collect_rig_counts(
        workbooks(
            spark,
            "baker",
            (
                1,
                "US Oil & Gas Split",
                [*title_rows, ["Date", "Oil", "% Oil", "Gas"], *weekly_rows],
            ),
            (2, "US Oil & Gas Split", [*title_rows, ["Week", "Oil"], *weekly_rows]),
            (3, "Renamed", [*title_rows, ["Date", "Oil"], *weekly_rows]),
        )
    )
    counts = [
        (date(2024, 1, 1), "Oil", 5.0),
        (date(2024, 1, 8), "Oil", 6.0),
        (date(2024, 1, 8), "Gas", 1.0),
        (None, "Oil", 11.0),
    ]
    assert_rows_equal(
        result.rows,
        [(1, day, f"BKR_{name}", "rig_count", value) for day, name, value in counts],
    )
    assert_problems(result, [(2, "no_date_column"), (3, "no_sheet")])


def test_margin_statistics(spark):
    result = collect_margin_statistics(
        workbooks(
            spark,
            "finra",
            (
                1,
                "Balances",
                [
                    ["a", "Year-Month", None, "c"],
                    ["1", "2024-02", "n/a", "3"],
                    [None, "footer", "2"],
                ],
            ),
            (
                2,
                "Balances",
                [["Year-Month", "a", "b", "c"], ["2024-02", "1", "2", "3", "4"]],
            ),
            (3, "Balances", [["Month", "a", "b", "c"], ["2024-02", "1", "2", "3"]]),
            (4, "Balances", []),
        )
    )
    leap_day = date(2024, 2, 29)
    balances = [
        (leap_day, "Margin_Debt", 1.0),
        (leap_day, "Free_Credit_Margin", 3.0),
        (None, "Free_Credit_Cash", 2.0),
    ]
    assert_rows_equal(
        result.rows,
        [(1, day, f"FINRA_{name}", "value", value) for day, name, value in balances],
    )
    assert_problems(
        result, [(2, "wrong_width"), (3, "wrong_header"), (4, "wrong_width")]
    )


def test_invalid_earnings_sheet_does_not_block_valid_sheet(spark):
    quarterly_rows = [["title"]] * 6 + [
        ["Q1", "1", None, None, None, None, None, "4000", "8500"]
    ]
    estimate_rows = [
        ["ACTUALS"],
        ["3/31/2030", "1", "1"],
        ["ACTUALS"],
        ["3/31/2024", "4000", None, "2"],
        ["remark", None, "9"],
    ]
    result = collect_index_earnings(
        workbooks(
            spark,
            "sp500",
            (1, "QUARTERLY DATA", quarterly_rows),
            (1, "ESTIMATES&PEs", estimate_rows[:2]),
            (2, "QUARTERLY DATA", [row[:8] for row in quarterly_rows]),
            (2, "ESTIMATES&PEs", estimate_rows),
            (3, "ESTIMATES&PEs", [*estimate_rows, ["6/30/2024", *"12345678"]]),
        )
    )
    series_key = ("SP500_op_earnings_per_share", "op_earnings_per_share")
    assert_rows_equal(
        result.rows,
        [
            (1, "QUARTERLY DATA", None, *series_key, 1.0),
            (2, "ESTIMATES&PEs", date(2024, 3, 31), *series_key, 2.0),
        ],
    )
    assert_problems(
        result,
        [
            (1, "estimates_no_anchor"),
            (2, "quarterly_wrong_width"),
            (3, "estimates_too_wide"),
            (3, "no_quarterly_sheet"),
        ],
    )


def test_farm_income_and_other_indicators(spark):
    false_header = ["", "2001", "2002", "2003"]
    header = [
        "Item",
        "1999.0",
        "2020",
        "2021",
        "2022",
        "2023F",
        "2024.0",
        "Change 2023-24",
    ]
    metric_rows = [
        ["Net cash farm income", "0", "9"],
        ["NET  FARM INCOME", "0", "1", "n/a", None, "4", "5", "6"],
    ]
    usda_workbooks = workbooks(
        spark,
        "usda",
        (1, "Sheet1", [false_header, header, *metric_rows]),
        (2, "Sheet1", [false_header, *metric_rows]),
        (3, "Sheet1", [header]),
    )
    result = collect_farm_income(usda_workbooks)
    income_by_year = {2020: 1.0, 2023: 4.0, 2024: 5.0}
    assert_rows_equal(
        result.rows,
        [
            (1, date(year, 1, 1), "USDA_NET_FARM_INCOME", "value", value)
            for year, value in income_by_year.items()
        ],
    )
    assert_problems(result, [(2, "no_year_header"), (3, "no_metric_row")])
    assert_rows_equal(
        collect_farm_income(usda_workbooks, 0, "income", "CASH").rows,
        [(1, date(2020, 1, 1), "CASH", "value", 9.0)],
    )
    assert collect_farm_income(
        usda_workbooks, pattern="income", exclude="cash"
    ).rows.count() == len(income_by_year)
