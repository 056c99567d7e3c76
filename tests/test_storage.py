"""Test that stores retain committed data, hide uncommitted writes and support safe retries."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    NAN,
    assert_rows_equal,
    make_html_tables,
    stopped_before_commit,
    table,
)
from tidewell.plans.merging import upsert_points, open_point_table
from tidewell.plans.months import month_store, refresh_months
from tidewell.session import literal_table
from tidewell.storage.snapshots import SnapshotStore

DAY = date(2024, 1, 2)
AS_OF = date(2025, 6, 30)


def values(spark, *numbers):
    return literal_table(
        spark, [(DAY, number) for number in numbers], "date date, value int"
    )


def list_data_files(folder, pattern="part-*"):
    return set(Path(folder).rglob(pattern))


def test_snapshots_are_retained_and_read_defaults_to_latest(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.save("fred", "20250102_000000", values(spark, 2))
    store.save("fred", "20250101_000000", values(spark, 1))
    store.save("fred", "20250102_000000", values(spark, 3))
    assert store.save("eia", "20250101_000000", values(spark)) is None

    assert_rows_equal(store.read("fred"), [(DAY, 2)])
    assert_rows_equal(store.read("fred", "20250101_000000"), [(DAY, 1)])
    assert {
        pq.ParquetFile(file).metadata.row_group(0).column(0).compression
        for file in list_data_files(tmp_path)
    } == {"SNAPPY"}
    assert not list_data_files(tmp_path / "source=eia")
    with pytest.raises(FileNotFoundError):
        store.read("eia")
    with pytest.raises(ValueError, match="cannot name a folder"):
        store.save("../elsewhere", "20250101_000000", values(spark, 1))


def test_uncommitted_snapshot_is_not_visible(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.save("fred", "20250101_000000", values(spark, 1))
    with stopped_before_commit():
        store.save("fred", "20250102_000000", values(spark, 2))
    assert_rows_equal(store.read("fred"), [(DAY, 1)])
    store.save("fred", "20250102_000000", values(spark, 2))
    assert_rows_equal(store.read("fred"), [(DAY, 2)])
    assert (len(store.folders.abandoned()), store.folders.superseded()) == (1, [])


def test_archive_rerun_adds_only_new_snapshots(spark, tmp_path):
    def make_row(source, day):
        return (
            "A",
            source,
            "value",
            None,
            NAN,
            None,
            None,
            None,
            None,
            datetime(2025, 5, day, 6),
        )

    archive = SnapshotStore(spark, str(tmp_path))
    initial_rows = [
        make_row("fred", 1),
        make_row("", 1),
        make_row("007", 1),
        make_row("a/{b} *", 1),
    ]
    archive.save_all(table(spark, "snapshot_rows", initial_rows))
    initial_files = list_data_files(tmp_path)
    assert archive.save_all(table(spark, "snapshot_rows", initial_rows)) == []
    archive.save_all(
        table(
            spark,
            "snapshot_rows",
            [*initial_rows, make_row("fred", 2), make_row("fred", 2)],
        )
    )
    assert len(list_data_files(tmp_path) ^ initial_files) == 1
    expected = [
        (source, "20250501_060000", 1, "Unknown", source != "fred")
        for _, source, *_ in initial_rows
    ]
    assert_rows_equal(
        archive.versions(), [*expected, ("fred", "20250502_060000", 2, "Unknown", True)]
    )


def test_upserts_are_atomic_idempotent_and_write_only_incoming_points(spark, tmp_path):
    def make_points_df(**values_by_symbol):
        return literal_table(
            spark,
            [(symbol, DAY, value) for symbol, value in values_by_symbol.items()],
            "symbol string, date date, value double",
        )

    point_table = open_point_table(spark, str(tmp_path))
    upsert_points(point_table, make_points_df(a=1.0, b=2.0, c=3.0))
    updates_df = make_points_df(a=1.0, b=9.0, d=4.0)
    with stopped_before_commit():
        upsert_points(point_table, updates_df)
    assert_rows_equal(
        point_table.read().select("symbol", "value"),
        [("a", 1.0), ("b", 2.0), ("c", 3.0)],
    )

    merged_df = upsert_points(point_table, updates_df).drop("date")
    assert_rows_equal(
        merged_df,
        [
            ("a", 1.0, 1.0, "unchanged"),
            ("b", 9.0, 2.0, "updated"),
            ("c", 3.0, 3.0, "kept"),
            ("d", 4.0, None, "inserted"),
        ],
    )
    rerun_df = upsert_points(point_table, updates_df).select(
        "symbol", "value", "action"
    )
    assert_rows_equal(
        rerun_df,
        [
            ("a", 1.0, "unchanged"),
            ("b", 9.0, "unchanged"),
            ("c", 3.0, "kept"),
            ("d", 4.0, "unchanged"),
        ],
    )
    assert_rows_equal(
        point_table.read().select("symbol", "value"),
        [("a", 1.0), ("b", 9.0), ("c", 3.0), ("d", 4.0)],
    )
    assert (
        list(point_table.layers().values()) == [3, 3, 3]
        and len(point_table.unused()) == 1
    )


def test_small_appends_are_compacted_without_rewriting_base_layer(spark, tmp_path):
    def make_points_df(start_id, count, value):
        columns = (
            "string(id) as symbol",
            f"date'{DAY}' as date",
            f"{value}d as value",
            f"{value}L as revision",
        )
        return spark.range(start_id, start_id + count, numPartitions=1).selectExpr(
            *columns
        )

    point_table = open_point_table(spark, str(tmp_path))
    point_table.append(make_points_df(0, 100_000, 0))
    (base_layer,) = point_table.layers()
    for batch in range(1, 51):
        point_table.append(make_points_df(30 * batch, 60, batch))
        assert base_layer in point_table.layers() and len(point_table.layers()) <= 10
    rows_written = sum(
        pq.ParquetFile(file).metadata.num_rows for file in list_data_files(tmp_path)
    )
    assert rows_written - 100_000 < 4 * 50 * 60
    expected_updates = [(str(i), float(min(i // 30, 50))) for i in range(30, 1560)]
    assert_rows_equal(
        point_table.read().filter("value > 0").select("symbol", "value"),
        expected_updates,
    )


def test_month_partitions_are_overwritten_by_newer_valid_pages(spark, tmp_path):
    def make_page(page_id, month, fetched_day, *days):
        html = make_html_tables([[f"{month}/{day}", str(page_id)] for day in days], [])
        return page_id, 2024, month, datetime(2025, 6, fetched_day, 0, 0, 0, 7), html

    def refresh(*pages, stamp=None):
        return refresh_months(
            table(spark, "volume_pages", pages), str(tmp_path), AS_OF, stamp=stamp
        )

    def count_stored_rows():
        return (
            month_store(spark, str(tmp_path))
            .read()
            .groupBy("report_month", "page_id")
            .agg({"*": "count"})
        )

    assert refresh(
        make_page(1, 1, 2, 2, 3), make_page(2, 2, 2, 5), stamp=datetime(2025, 6, 3)
    ) == [(2024, 1), (2024, 2)]
    february_path = tmp_path / "months/2024/02/2024_02.csv"
    initial_mtime_ns = february_path.stat().st_mtime_ns
    second_batch = [
        make_page(3, 1, 4, 9),
        make_page(4, 1, 4, 2),
        make_page(5, 1, 9),
        make_page(6, 2, 1, 5, 6),
        make_page(7, 3, 9),
    ]
    with stopped_before_commit():
        refresh(*second_batch)
    assert_rows_equal(count_stored_rows(), [(1, 1, 14), (2, 2, 7)])

    assert refresh(*second_batch) == [(2024, 1)]
    assert refresh(*second_batch) == []
    assert_rows_equal(count_stored_rows(), [(1, 4, 7), (2, 2, 7)])
    assert february_path.stat().st_mtime_ns == initial_mtime_ns
    assert february_path.read_text().startswith(
        "report_year,report_month,page_id,fetched_at,date,symbol,metric,value\n"
    )
    csv_df = spark.read.csv(
        str(tmp_path / "months"), header=True, recursiveFileLookup=True
    )
    assert_rows_equal(
        csv_df.groupBy("report_month", "page_id").count(),
        [("1", "4", 7), ("2", "2", 7)],
    )
    assert (
        month_store(spark, str(tmp_path)).read().filter("value is null").count() == 12
    )
    assert SnapshotStore(spark, f"{tmp_path}/passes").read("occ").count() == 21
