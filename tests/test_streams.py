"""Tests that streaming output is unaffected by batch boundaries, late data, restarts and replays."""

from datetime import date, datetime

import pytest

from tests.support import (
    NAN,
    assert_rows_equal,
    make_html_tables,
    write_landed_table,
    make_sheet_records,
    stream_failing_before_commit,
    table,
)
from tidewell.plans.months import month_store
from tidewell.sources.tables import stream_table
from tidewell.streaming import arrivals, monitor, upserts

DAY = date(2024, 1, 2)


def june(day, hour=0, minute=0):
    return datetime(2025, 6, day, hour, minute)


def remove_last_checkpoint_commit(output):
    """Delete the last checkpoint commit to simulate a crash after the write, so the last batch is replayed."""
    commits_dir = output / "_progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_stream_table_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="fetch_log"):
        stream_table(spark, str(tmp_path), "fetch_log")


def test_files_are_ingested_exactly_once(spark, tmp_path):
    output = tmp_path / "out"

    def run_stream():
        arrivals.ingest_files(
            stream_table(spark, str(tmp_path), "landed_csv", files_per_batch=1),
            str(output),
        )

    body = "close,date,series_id\r\n\r\n5,1/2/2024,A\r\n5,soon,A\r\n5,1/2/2024,\r\nn/a,1/2/2024,A"
    file_names = ["a.CSV", ".a.csv", "a.csv.tmp", "a.csv.crdownload"]
    write_landed_table(
        tmp_path,
        "landed_csv",
        [
            (drop_id, "Yahoo", name, june(1), body)
            for drop_id, name in enumerate(file_names)
        ],
    )
    run_stream()
    remove_last_checkpoint_commit(output)
    write_landed_table(
        tmp_path,
        "landed_csv",
        [
            (
                7,
                "occ",
                "b.csv",
                june(2),
                "date,symbol,metric,value\n2024-01-02,B,total,6",
            )
        ],
    )
    run_stream()
    run_stream()
    expected_ingested = [
        (0, 1, "yahoo", DAY, "A", "close", 5.0),
        (7, 1, "occ", DAY, "B", "total", 6.0),
    ]
    assert_rows_equal(
        arrivals.read_ingested_lines(spark, str(output)), expected_ingested
    )
    expected_quarantined = [
        ("5,soon,A", "bad_date"),
        ("5,1/2/2024,", "no_symbol"),
        ("n/a,1/2/2024,A", "bad_value"),
    ]
    assert_rows_equal(
        arrivals.read_quarantined_lines(spark, str(output)).select("line", "problem"),
        expected_quarantined,
    )


def test_workbooks_are_registered_exactly_once(spark, tmp_path):
    output = tmp_path / "out"
    sheets, cells = make_sheet_records(
        "baker", (1, "Data", [["a", None, "c"]]), (1, "Blank", [])
    )
    write_landed_table(tmp_path, "workbook_sheets", sheets)
    write_landed_table(tmp_path, "sheet_cells", cells)
    for file_id, name in enumerate(["a.XLSX", "b.xls", "c.xlsx.tmp"], 1):
        write_landed_table(
            tmp_path,
            "stored_files",
            [(file_id, "baker", name, 1, june(9 - file_id), june(1))],
        )
        arrivals.register_workbooks(
            stream_table(spark, str(tmp_path), "stored_files"),
            str(tmp_path),
            str(output),
        )
        remove_last_checkpoint_commit(output)
    registered_df = arrivals.read_registered_workbooks(spark, str(output))
    assert_rows_equal(
        registered_df.select("file_id", "sheets", "filled_cells"),
        [(1, 2, 2), (2, 0, 0)],
    )


def test_workbook_arriving_mid_stream_has_correct_counts(spark, tmp_path):
    output = str(tmp_path / "out")
    for name in ("workbook_sheets", "sheet_cells", "stored_files"):
        write_landed_table(tmp_path, name, [])
    files_df = stream_table(spark, str(tmp_path), "stored_files")
    query = arrivals.register_workbooks(
        files_df, str(tmp_path), output, every="1 second"
    )
    try:
        query.processAllAvailable()
        write_landed_table(tmp_path, "workbook_sheets", [(5, 1, "baker", 0, "Data")])
        write_landed_table(tmp_path, "sheet_cells", [(5, 0, 0, "x")])
        write_landed_table(
            tmp_path, "stored_files", [(1, "baker", "late.xlsx", 1, june(9), june(9))]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        arrivals.read_registered_workbooks(spark, output).select(
            "sheets", "filled_cells"
        ),
        [(1, 1)],
    )


def test_late_observations_insert_new_dates_without_overwriting(spark, tmp_path):
    output = tmp_path / "out"

    def run_stream():
        upserts.upsert_observations(
            stream_table(spark, str(tmp_path), "econ_observations", files_per_batch=1),
            str(output),
        )

    earlier_date = date(2024, 1, 1)
    write_landed_table(
        tmp_path,
        "econ_observations",
        [("A", DAY, 2.0, june(5)), ("B", DAY, 1.0, june(5))],
    )
    run_stream()
    write_landed_table(
        tmp_path,
        "econ_observations",
        [("A", DAY, 1.0, june(1)), ("A", earlier_date, 0.5, june(1))],
    )
    with stream_failing_before_commit():
        run_stream()
    write_landed_table(
        tmp_path,
        "econ_observations",
        [("A", DAY, NAN, june(9)), ("B", DAY, 3.0, june(9))],
    )
    run_stream()
    remove_last_checkpoint_commit(output)
    run_stream()
    expected = [
        ("A", DAY, 2.0, june(5)),
        ("A", earlier_date, 0.5, june(1)),
        ("B", DAY, 3.0, june(9)),
    ]
    assert_rows_equal(
        upserts.get_current_values_table(spark, str(output)).read(), expected
    )


def test_late_page_does_not_overwrite_newer_monthly_data(spark, tmp_path):
    output = tmp_path / "out"
    for page_id, month, fetched_day in [(1, 1, 5), (2, 2, 5), (3, 1, 4), (4, 2, 6)]:
        page = make_html_tables([[f"{month}/2", "1"]], [])
        write_landed_table(
            tmp_path, "volume_pages", [(page_id, 2024, month, june(fetched_day), page)]
        )
        upserts.stream_monthly_volumes(
            stream_table(spark, str(tmp_path), "volume_pages"),
            str(output),
            date(2025, 6, 30),
        )
        remove_last_checkpoint_commit(output)
    store = month_store(spark, str(output))
    assert_rows_equal(
        store.read().groupBy("report_month", "page_id").count(), [(1, 1, 7), (2, 4, 7)]
    )
    assert sorted(file.name for file in (output / "months").rglob("*.*")) == [
        "2024_01.csv",
        "2024_02.csv",
    ]


def test_requests_are_deduplicated_across_batches_and_restarts(spark, tmp_path):
    output = tmp_path / "out"

    def run_stream():
        monitor.monitor_requests(
            stream_table(spark, str(tmp_path), "fetch_log", files_per_batch=1),
            str(output),
        )

    def make_request(request_id, requested_at, message=None):
        return request_id, 1, "fred", "A", 0, requested_at, message

    first_request = make_request(1, june(2, 23, 59), "HTTP 429")
    write_landed_table(
        tmp_path, "fetch_log", [first_request, first_request, make_request(2, june(9))]
    )
    run_stream()
    write_landed_table(
        tmp_path,
        "fetch_log",
        [
            first_request,
            make_request(3, june(2, 23), ""),
            make_request(4, june(2, 23, 30)),
        ],
    )
    with stream_failing_before_commit():
        run_stream()
    run_stream()
    remove_last_checkpoint_commit(output)
    run_stream()
    assert_rows_equal(
        monitor.read_hourly_counts(spark, str(output)),
        [("fred", june(2, 23), 3, 2, 1), ("fred", june(9), 1, 0, 0)],
    )


def test_request_ledger_prunes_by_hour_after_compaction(spark, tmp_path):
    for hour in range(6):
        log_records = [
            (i, 1, "fred", "A", 0, june(2, i), None)
            for i in range(max(hour - 1, 0), hour + 1)
        ]
        monitor.record_requests(table(spark, "fetch_log", log_records), str(tmp_path))
    ledger = monitor.get_request_ledger(spark, str(tmp_path))
    assert (
        len(ledger.layers()) < 6
        and len(ledger.stored(["20250602_030000"]).inputFiles()) == 1
    )
    assert_rows_equal(
        monitor.read_hourly_counts(spark, str(tmp_path)),
        [("fred", june(2, hour), 1, 0, 0) for hour in range(6)],
    )


def test_stream_with_trigger_interval_stays_active(spark, tmp_path):
    output = str(tmp_path / "out")
    write_landed_table(tmp_path, "econ_observations", [("A", DAY, 1.0, june(1))])
    observations_df = stream_table(spark, str(tmp_path), "econ_observations")
    query = upserts.upsert_observations(observations_df, output, every="1 second")
    try:
        query.processAllAvailable()
        write_landed_table(tmp_path, "econ_observations", [("A", DAY, 2.0, june(2))])
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_rows_equal(
        upserts.get_current_values_table(spark, output).read(),
        [("A", DAY, 2.0, june(2))],
    )
