"""Tests for built-in queries against hand-computed results on small landed tables, covering ties, nulls and boundaries."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    make_html_tables,
    write_landed_table,
    make_sheet_records,
)
from tidewell.queries.index import all_queries

QUERIES = all_queries()

JAN, FEB = date(2025, 1, 31), date(2025, 2, 1)
OLD = datetime(2025, 4, 1)
MID = datetime(2025, 5, 1)
NEW = datetime(2025, 5, 1, 0, 0, 0, 1)


def june(day):
    return date(2025, 6, day)


def make_snapshot_row(symbol, day, value, snapshot_at, source="fred", metric="value"):
    return symbol, source, metric, day, value, None, None, None, None, snapshot_at


def entry(symbol, source, start, end=None, expense_ratio=None):
    return symbol, source, None, None, expense_ratio, start, end


def make_bar_row(symbol, day, close, fetched_at=OLD, hour=0):
    return (
        symbol,
        datetime(2025, 6, 1, hour) + timedelta(day - 1),
        None,
        close,
        NAN,
        close,
        10,
        None,
        fetched_at,
    )


def make_request_row(request_id, identifier, attempt, offset_seconds, message):
    return (
        request_id,
        1,
        "yahoo",
        identifier,
        attempt,
        MID + timedelta(seconds=offset_seconds),
        message,
    )


SHEETS, CELLS = make_sheet_records(
    "other",
    (
        1,
        "Data",
        [
            ["date", "Gas (%)", "Week"],
            ["1/2/2024", "0.5", "45292.75"],
            ["soon", "2", None],
        ],
    ),
)
TABLES = {
    "snapshot_rows": [
        make_snapshot_row("A", JAN, 9.0, OLD),
        make_snapshot_row("A", FEB, 7.0, OLD),
        make_snapshot_row("A", FEB, 5.0, MID),
        make_snapshot_row("A", FEB, 1.0, NEW),
        make_snapshot_row("A", FEB, 2.0, NEW),
        make_snapshot_row("A", june(1), NAN, NEW),
        make_snapshot_row("B", JAN, 3.0, OLD),
        make_snapshot_row("B", JAN, 3.0, MID),
        make_snapshot_row("A", None, 4.0, OLD, "yahoo", "close"),
    ],
    "symbol_catalog": [
        entry("A", "FRED", "2025-1-31", "03/04/2025"),
        entry("F", "Yahoo", "2025-06-02", "1900-01-01", 0.5),
        entry("F", "yahoo ", None, None, 0.9),
        entry(None, "FRED", "2025-01-01"),
    ],
    "econ_observations": [
        ("S", date(2024, 5, 2), -4.0, OLD),
        ("S", date(2025, 5, 1), 8.0, NEW),
        ("S", date(2025, 5, 30), 1.0, MID),
        ("S", date(2025, 5, 30), 2.0, NEW),
        ("S", date(2025, 5, 31), INF, NEW),
        ("POLRATE1D", june(3), 1.0, OLD),
        ("POLRATE1D", june(7), 2.0, OLD),
        ("POLRATE1D", date(9999, 12, 1), 3.0, OLD),
    ],
    "price_bars": [
        make_bar_row("F", 2, 8.0),
        make_bar_row("F", 3, 99.0, MID, hour=16),
        make_bar_row("F", 3, 8.0, NEW),
        make_bar_row("F", 4, 4.0),
        make_bar_row("F", 5, NAN),
        make_bar_row("F", 10, 1.0),
        make_bar_row("F", 10, 4.0, hour=16),
        make_bar_row("F", 11, 8.0),
        make_bar_row("UP", 30, 1.0),
        make_bar_row("UP", 31, 0.5),
    ],
    "fetch_log": [
        make_request_row(1, "A", 0, -60, "Bad Request: RATE LIMIT"),
        make_request_row(1, "A", 0, -60, "Bad Request: RATE LIMIT"),
        make_request_row(2, "A", 1, -59, ""),
        make_request_row(3, "A", 2, 0, None),
        make_request_row(4, "B", 0, 0, "took 14000 ms"),
        make_request_row(5, "B", 2, 100, "429"),
    ],
    "stored_files": [
        (1, "baker", "a.XLS", 1 << 19, datetime(2025, 6, 27), OLD),
        (2, "baker", "b.xlsb", None, datetime(2025, 6, 27), OLD),
        (3, "baker", "c.xlsx.tmp", 7, datetime(2025, 6, 26, 0, 0, 1), OLD),
        (4, "sp500", ".d.parquet", 5, OLD, NEW),
    ],
    "landed_csv": [
        (1, "FRED", "a.csv", OLD, 'value,date,series_id\r\n\r\n,1/2/2024,"a,""b"'),
        (2, "fred", "b.csv", OLD, "date,series_id,value\nsoon,A,NaN"),
        (3, "occ", "c.csv", OLD, "date,symbol,metric,value\n2023-02-29,A,m,x"),
        (4, "fred", "d.csv", OLD, "Date,series_id,value\n1"),
        (5, "other", "e.csv", OLD, "a\n1"),
        (6, "other", "f.csv", OLD, None),
    ],
    "workbook_sheets": SHEETS,
    "sheet_cells": CELLS,
    "volume_pages": [
        (
            1,
            2025,
            6,
            OLD,
            make_html_tables(
                [["6/2", "1,000", "x"], ["6/31", "1"], ["Total", "1,001", "5"]]
            ),
        ),
        (2, 2025, 6, NEW, None),
    ],
}

# Expected rows for each query. An optional " where ..." suffix on the key filters the result before comparison.
EXPECTED = {
    "latest_value_per_symbol": [("A", FEB, 2.0), ("B", JAN, 3.0)],
    "series_coverage": [("A", JAN, june(1), 7), ("B", JAN, JAN, 2)],
    "symbols_per_source": [("fred", 2, 8), ("yahoo", 1, 1)],
    "source_date_bounds": [("fred", 8, JAN, june(1)), ("yahoo", 1, None, None)],
    "distinct_series": [
        ("fred", "A", ["value"], 1),
        ("fred", "B", ["value"], 1),
        ("yahoo", "A", ["close"], 1),
    ],
    "monthly_record_counts": [
        ("fred", date(2025, 1, 1), 3),
        ("fred", FEB, 4),
        ("fred", june(1), 1),
    ],
    "newest_rows_preview where place in (1, 3, 5, 8)": [
        ("fred", 1, FEB, NEW, "A", "value", 1.0),
        ("fred", 3, FEB, MID, "A", "value", 5.0),
        ("fred", 5, JAN, MID, "B", "value", 3.0),
    ],
    "latest_snapshot_read": [*TABLES["snapshot_rows"][3:6], TABLES["snapshot_rows"][8]],
    "snapshot_diff": [
        ("fred", "A", "value", FEB, "revised", 5.0, 2.0),
        ("fred", "B", "value", JAN, "removed", 3.0, None),
    ],
    "revision_history": [
        ("fred", "A", "value", JAN, 1, 9.0, OLD, None),
        ("fred", "A", "value", FEB, 1, 7.0, OLD, MID),
        ("fred", "A", "value", FEB, 2, 5.0, MID, NEW),
        ("fred", "A", "value", FEB, 3, 2.0, NEW, None),
        ("fred", "B", "value", JAN, 1, 3.0, OLD, None),
    ],
    "lake_as_known_at where symbol = 'A'": [
        ("fred", "A", "value", JAN, 9.0, OLD),
        ("fred", "A", "value", FEB, 5.0, MID),
    ],
    "duplicate_key_report": [("fred", NEW, "A", "value", FEB, 2, 1.0, 2.0, True)],
    "fetch_plan": [
        ("fred", "A", "planned", JAN, june(30)),
        ("yahoo", "F", "planned", june(2), june(30)),
        ("yahoo ", "F", "unknown_source", None, None),
        ("fred", None, "no_symbol", None, None),
    ],
    "catalog_statistics where entries > 1": [
        ("FRED", 2, 4, "date_series_start,date_series_end")
    ],
    "catalog_range_check where source <> 'yahoo '": [
        ("A", "FRED", JAN, date(2025, 3, 4), "ok", "2025-01-31 to 2025-03-04"),
        (
            "F",
            "Yahoo",
            june(2),
            date(1900, 1, 1),
            "reversed",
            "2025-06-02 to 1900-01-01",
        ),
        (None, "FRED", date(2025, 1, 1), None, "unreadable", "2025-01-01 to Unknown"),
    ],
    "series_calendar": [("A", "M", JAN), ("A", "M", date(2025, 2, 28))],
    "series_without_data": [("fred", "A", JAN)],
    "catalog_lake_reconciliation where source <> 'yahoo'": [
        ("fred", "A", "both", 6, JAN, june(1)),
        ("fred", "B", "lake_only", 2, JAN, JAN),
        ("yahoo ", "F", "catalog_only", 0, None, None),
    ],
    "business_day_offsets where date between '2025-05-30' and '2025-05-31'": [
        ("S", date(2025, 5, 30), date(2025, 5, 30), june(2), june(13)),
        ("S", date(2025, 5, 31), june(2), june(3), june(16)),
    ],
    "trailing_month_summary where series_id = 'S'": [
        ("S", "previous_month", 2, 2.0, 8.0, 5.0),
        ("S", "last_1_month", 1, 2.0, 2.0, 2.0),
        ("S", "last_3_months", 2, 2.0, 8.0, 5.0),
    ],
    "stale_series": [
        ("S", date(2025, 5, 30), 31, 29, False),
        ("POLRATE1D", june(7), 23, 4, True),
    ],
    "month_end_panel where month_end >= '2025-04-30'": [
        ("S", date(2025, 4, 30), date(2024, 5, 2), -4.0),
        ("S", date(2025, 5, 31), date(2025, 5, 30), 2.0),
        ("S", june(30), date(2025, 5, 30), 2.0),
        ("POLRATE1D", june(30), june(7), 2.0),
    ],
    "quarter_end_values where series_id = 'S' and quarter_end between '2025-06-30' and '2025-09-30'": [
        ("S", june(30), 2, 2.0, 2.0, 8.0),
        ("S", date(2025, 9, 30), 0, None, None, None),
    ],
    "year_over_year_change where series_id = 'S'": [
        ("S", date(2024, 5, 1), -4.0, None, None),
        ("S", date(2025, 5, 1), 2.0, -4.0, 150.0),
    ],
    "missing_business_days": [("F", june(5), june(9), 3)],
    "monthly_price_bars where symbol = 'F'": [
        ("F", june(30), None, 8.0, None, 8.0, 50, 5)
    ],
    "bars_with_rate_as_of where symbol = 'F' and day(date) in (2, 3, 10)": [
        ("F", june(2), 8.0, None, None),
        ("F", june(3), 8.0, june(3), 1.0),
        ("F", june(10), 4.0, june(7), 2.0),
    ],
    "fund_drawdown_report": [
        ("F", june(2), june(11), 0.0, 0.5, june(3), june(4), june(11), 0.5),
        ("UP", june(30), june(30), 0.0, 0.0, None, None, None, None),
    ],
    "fetch_error_triage": [
        (1, "rate_limit", True, 30),
        (2, "other", True, 60),
        (4, "client_error", False, None),
        (5, "rate_limit", False, None),
    ],
    "fetch_run_outcomes": [
        (
            1,
            "yahoo",
            5,
            3,
            1,
            1,
            MID - timedelta(seconds=60),
            MID + timedelta(seconds=100),
        )
    ],
    "rate_limit_audit": [
        ("yahoo", date(2025, 4, 30), 2, 2, 0),
        ("yahoo", date(2025, 5, 1), 3, 3, 0),
    ],
    "newest_workbook_per_source": [("baker", 2, "b.xlsb", datetime(2025, 6, 27))],
    "workbook_file_inventory": [
        (1, "baker", "a.XLS", ".xls", 1 << 19, 0.5, datetime(2025, 6, 27), OLD),
        (2, "baker", "b.xlsb", ".xlsb", None, None, datetime(2025, 6, 27), OLD),
    ],
    "snapshot_file_counts": [("baker", 3, 0, 0), ("sp500", 1, 1, 5)],
    "expired_files": [(3, "baker", "c.xlsx.tmp", ".tmp", 7, 7)],
    "source_schema_validation": [
        (1, "ok", 1, 1),
        (2, "not_numeric", 1, 0),
        (3, "bad_dates", 1, 0),
        (4, "missing_columns", 1, None),
        (5, "unknown_source", 1, None),
        (6, "empty", 0, None),
    ],
    "csv_to_cells where drop_id = 1 and row_no > 0": [
        (1, 2, 1, "1/2/2024"),
        (1, 2, 2, 'a,"b'),
    ],
    "sheet_standardize": [
        (0, 1, 0, "date", "2024-01-02"),
        (0, 1, 1, "WB_Gas_pct", "0.5"),
        (0, 1, 2, "WB_Week", "2024-01-01"),
        (0, 2, 0, "date", "soon"),
        (0, 2, 1, "WB_Gas_pct", "2"),
    ],
    "sheet_column_detection": [
        (0, 0, "date", False, None, None, "name"),
        (0, 1, "Gas (%)", True, 0.5, 2.0, None),
        (0, 2, "Week", True, 45292.75, 45292.75, "range"),
    ],
    "sheet_dates_standardize where row_no > 0": [
        (0, 1, date(2024, 1, 2), "text"),
        (0, 2, None, "unreadable"),
    ],
    "options_volume_totals_check where col_no <= 3": [
        (1, 1, 1001, 1001, True),
        (1, 2, 0, 5, False),
        (1, 3, 0, None, False),
    ],
    "month_fetch_plan where report_year = 2025 and report_month >= 5": [
        (2025, 5, "2025/2025_05.csv", 0, None),
        (2025, 6, "2025/2025_06.csv", 1, OLD),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("hand-worked")
    for name, records in TABLES.items():
        write_landed_table(landing_dir, name, records)
    return str(landing_dir)


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case.split()[0])
def test_query_returns_expected_rows(spark, folder, case):
    name, _, condition = case.partition(" where ")
    assert_rows_equal(
        QUERIES[name](spark, folder).filter(condition or "true"), EXPECTED[case]
    )


def test_trend_fit_requires_twelve_points_and_nonzero_variance(spark, tmp_path):
    days = [june(30) - timedelta(offset) for offset in range(12)]
    linear_rows = [("LINE", day, float(day.day), OLD) for day in days] + [
        ("LINE", date(2025, 7, 1), 0.0, OLD)
    ]
    ineligible_rows = [("FLAT", day, 1.0, OLD) for day in days] + [
        ("SHORT", day, float(day.day), OLD) for day in days[1:]
    ]
    write_landed_table(tmp_path, "econ_observations", linear_rows + ineligible_rows)
    assert_rows_equal(
        QUERIES["series_trend_fit"](spark, str(tmp_path)),
        [("LINE", 12, 365.25, 30.0, 1.0)],
    )
