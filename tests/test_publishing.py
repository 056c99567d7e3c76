"""Test the clean and feature layers and the plain CSV export."""

import csv
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    write_landed_table,
    stopped_before_commit,
    table,
)
from tidewell.cli import main
from tidewell.plans.export import export_months, quarantine_store, read_export
from tidewell.plans.refining import (
    clean_table,
    feature_table,
    quarantine_table,
    refine_lake,
)

DAY = date(2024, 1, 2)


def make_snapshot_row(symbol, day, value, snapshot_day=1, source="fred"):
    return (
        symbol,
        source,
        "value",
        day,
        value,
        None,
        None,
        None,
        None,
        datetime(2025, 5, snapshot_day),
    )


def reference_features(symbol, values, average_points, smoothing_points):
    for i, value in enumerate(values):
        start = min(max(i - smoothing_points // 2, 0), len(values) - smoothing_points)
        coeffs = (
            np.polyfit(
                range(smoothing_points), values[start : start + smoothing_points], 2
            )
            if start >= 0
            else None
        )
        yield (
            *("fred", symbol, "value", DAY + timedelta(i * i), value),
            value - values[i - 1] if i else None,
            (
                float(np.mean(values[i + 1 - average_points : i + 1]))
                if i + 1 >= average_points
                else None
            ),
            None if coeffs is None else float(np.polyval(coeffs, i - start)),
        )


def test_refined_layers_match_reference_after_reruns_and_interrupted_write(
    spark, tmp_path
):
    series = {
        f"S{size}": np.random.default_rng(size).normal(size=size).tolist()
        for size in (1, 4, 5, 6, 20)
    }
    raw_rows = [
        make_snapshot_row(name, DAY + timedelta(i * i), values[i], 2)
        for name, values in series.items()
        for i in range(len(values))
    ]
    raw_rows += [
        make_snapshot_row("S1", DAY, 99.0, 1),
        make_snapshot_row("S1", DAY, -99.0, 2),
    ]
    invalid_rows = [
        make_snapshot_row("S1", DAY, value, 3) for value in (None, NAN, INF)
    ] + [make_snapshot_row("S1", None, 1.0)]
    write_landed_table(tmp_path, "snapshot_rows", raw_rows + invalid_rows)
    clean_path = str(tmp_path / "clean")
    features_path = str(tmp_path / "features")
    command = [
        "refine",
        "--lake",
        str(tmp_path),
        "--clean",
        clean_path,
        "--features",
        features_path,
    ]

    assert main(command) == 0
    assert main([*command, "--average-points", "3", "--smoothing-points", "5"]) == 0
    assert main([*command, "--smoothing-points", "4"]) == 1
    with stopped_before_commit():
        refine_lake(
            table(spark, "snapshot_rows", raw_rows[:1]), clean_path, features_path
        )
    expected = [
        row
        for name, values in series.items()
        for row in reference_features(name, values, 3, 5)
    ]
    assert_rows_equal(feature_table(spark, features_path).read(), expected)
    assert_rows_equal(
        clean_table(spark, clean_path).read(), [row[:5] for row in expected]
    )
    assert_rows_equal(
        quarantine_table(spark, clean_path).read().drop("problem"), invalid_rows
    )


def read_exported_csvs(folder):
    def read_csv_rows(file):
        with file.open(encoding="utf-8", newline="") as handle:
            return list(csv.reader(handle))

    return {
        str(file.relative_to(folder)): read_csv_rows(file)
        for file in folder.rglob("*.csv")
    }


@pytest.mark.parametrize("symbol", [' é, "b" \\', "two\nlines"])
def test_csv_export_is_idempotent_and_overwrites_month_partitions(
    spark, tmp_path, symbol
):
    header = ["date", "symbol", "metric", "value"]
    march = date(2024, 3, 1)
    initial_rows = [
        make_snapshot_row(symbol, DAY, NAN),
        make_snapshot_row("A", march, 1.5),
        make_snapshot_row("A", None, 2.0),
        make_snapshot_row("E", DAY, 3.0, 1, "../eia"),
    ]
    expected = {
        "fred/2024/2024_01.csv": [header, ["2024-01-02", symbol, "value", ""]],
        "fred/2024/2024_03.csv": [header, ["2024-03-01", "A", "value", "1.5"]],
        "0x2E2E2F656961/2024/2024_01.csv": [
            header,
            ["2024-01-02", "E", "value", "3.0"],
        ],
    }
    updated_df = table(
        spark,
        "snapshot_rows",
        [
            *initial_rows,
            make_snapshot_row("A", march, 4.0, 2),
            make_snapshot_row("E", DAY, 5.0, 2, "../eia"),
        ],
    )
    for _ in range(2):
        export_months(table(spark, "snapshot_rows", initial_rows), str(tmp_path))
    with stopped_before_commit():
        export_months(updated_df, str(tmp_path))
    assert read_exported_csvs(tmp_path) == expected and not list(
        tmp_path.glob("_drafts*")
    )
    assert_rows_equal(
        read_export(spark, str(tmp_path)).filter("value is null").select("symbol"),
        [(symbol,)],
    )
    assert_rows_equal(
        quarantine_store(spark, str(tmp_path)).read("fred").select("value"), [(2.0,)]
    )

    assert export_months(updated_df, str(tmp_path), sources="FRED") == [
        "fred/2024/2024_03.csv"
    ]
    expected["fred/2024/2024_01.csv"] = [header]
    expected["fred/2024/2024_03.csv"] = [header, ["2024-03-01", "A", "value", "4.0"]]
    assert read_exported_csvs(tmp_path) == expected
