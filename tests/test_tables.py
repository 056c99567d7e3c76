"""Tests for the column, reshape and profile operators on wide and long tables."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import NAN, assert_rows_equal, rows
from tidewell.operators import columns, profiles, reshape
from tidewell.operators.joins import merge_on_date
from tidewell.session import literal_table
from tidewell.sources.prices import standardize_bars
from tidewell.sources.validation import validate_table

DAY = date(2024, 1, 2)


@pytest.fixture
def wide(spark):
    schema = "date string, `U.S. oil` int, `% oil` double, gas double"
    return literal_table(
        spark, [("1/2/2024", 7, 0.7, NAN), ("soon", None, None, 3.0)], schema
    )


def test_columns_are_ordered_prefixed_and_dropped(wide):
    assert columns.order_columns(wide, ["gas", "absent", "date"]).columns == [
        "gas",
        "date",
        "U.S. oil",
        "% oil",
    ]
    prefixed_df = columns.prefix_columns(wide, "X_")
    assert prefixed_df.columns == ["date", "X_U.S. oil", "X_% oil", "X_gas"]
    assert (
        columns.prefix_columns(prefixed_df, "X_", skip_prefixed=True).columns
        == prefixed_df.columns
    )
    assert columns.drop_percent_columns(wide).columns == ["date", "U.S. oil", "gas"]
    assert columns.select_numeric(wide, exclude=["gas"]).columns == [
        "U.S. oil",
        "% oil",
    ]
    assert columns.take_columns(wide, 2).columns == ["date", "U.S. oil"]


def test_clean_column_names_rejects_collisions(spark):
    assert columns.clean_column_names(
        literal_table(spark, [], "` Gas (%) ` int, `a-b [c]` int")
    ).columns == ["Gas_pct", "a_b_c"]
    with pytest.raises(ValueError, match="a_b"):
        columns.clean_column_names(literal_table(spark, [], "`a b` int, `a-b` int"))


def test_rename_positional_validates_column_count(wide):
    assert columns.rename_positional(wide, "abcd").columns == list("abcd")
    assert columns.rename_positional(
        wide, "abcde", allow_narrower=True
    ).columns == list("abcd")
    for names in ("abc", "abcde"):
        with pytest.raises(ValueError, match="found 4"):
            columns.rename_positional(wide, names)


def test_numeric_and_date_casts_return_null_for_invalid_values(spark):
    raw_df = literal_table(
        spark,
        [(" 6 ", NAN, "45293", 45293.5), ("12d", 1.0, "x", 0.0)],
        "value string, b double, date string, d double",
    )
    typed_df = columns.to_dates(
        columns.to_numeric(raw_df, ["value", "b", "absent"]),
        ["date", "d"],
        serials=True,
    )
    assert rows(typed_df) == [(6.0, None, DAY, DAY), (None, 1.0, None, None)]


def test_detects_date_columns_and_drops_empty_columns(spark):
    schema = "Month string, serial double, large int, blank double"
    sheet_df = literal_table(
        spark, [("Jan", 45000.0, 5, NAN), (None, NAN, 50001, None)], schema
    )
    assert columns.detect_date_columns(sheet_df) == ["Month", "serial"]
    assert columns.drop_empty_columns(sheet_df).columns == ["Month", "serial", "large"]


def test_melt_long_preserves_nulls_and_adds_symbol(wide):
    long_df = reshape.melt_long(wide, ["date"], ["U.S. oil", "absent"])
    assert_rows_equal(
        long_df,
        [
            ("1/2/2024", "U.S. oil", 7.0, "U.S. oil"),
            ("soon", "U.S. oil", None, "U.S. oil"),
        ],
    )
    assert reshape.melt_long(wide, ["date"]).count() == 6
    assert dict(reshape.melt_long(wide, ["gas"]).dtypes)["value"] == "string"
    assert reshape.melt_long(wide, ["date"], ["absent"]) is wide


def test_converts_to_standard_long_format(wide):
    long_df = reshape.to_standard_long(wide, prefix="X_")
    assert_rows_equal(
        long_df, [(DAY, "X_U.S. oil", "X_U.S. oil", 7.0), (None, "X_gas", "X_gas", 3.0)]
    )
    assert reshape.to_standard_long(wide.drop("date")).isEmpty()
    renamed_df = reshape.name_series(
        reshape.keep_metrics(long_df, ["X_gas"]), F.lower("metric"), "rig_count"
    )
    assert_rows_equal(renamed_df, [(None, "x_gas", "rig_count", 3.0)])


def test_vendor_tables_are_standardized(spark):
    noon = datetime(2024, 1, 2, 12)
    series_df = literal_table(
        spark,
        [("x", 1.0, noon), ("y", NAN, noon)],
        "extra string, value double, date timestamp_ntz",
    )
    assert_rows_equal(reshape.standardize_series(series_df, "GDP"), [(DAY, "GDP", 1.0)])
    vendor_records = [(NAN, noon, None), (NAN, noon, 2.0), (5.0, noon, None)]
    bars_df = standardize_bars(
        literal_table(
            spark,
            vendor_records,
            "Close double, Date timestamp_ntz, `Stock Splits` double",
        ),
        "ABC",
    )
    assert bars_df.columns == ["date", "symbol", "close", "Stock Splits"]
    assert_rows_equal(bars_df, [(DAY, "ABC", None, 2.0), (DAY, "ABC", 5.0, None)])


def test_combine_sources_unions_by_column_name(spark):
    yahoo_df = literal_table(
        spark,
        [(9.0, 1.0, "A", DAY)] * 2,
        "open double, value double, symbol string, date date",
    )
    fred_df = literal_table(
        spark,
        [(DAY, "B", 2.0, "own")],
        "date date, symbol string, value double, source string",
    )
    combined_df = reshape.combine_sources({"yahoo": yahoo_df, "fred": fred_df})
    assert combined_df.columns == ["date", "symbol", "value", "source", "open"]
    assert_rows_equal(
        combined_df,
        [(DAY, "A", 1.0, "yahoo", 9.0)] * 2 + [(DAY, "B", 2.0, "own", None)],
    )


def test_merge_on_date_is_full_outer_join(spark):
    options_df = literal_table(
        spark, [("1/2", 1), ("1/3", 2)], "date string, options int"
    )
    futures_df = literal_table(
        spark, [("1/3", 3), ("1/4", 4)], "date string, futures int"
    )
    assert_rows_equal(
        merge_on_date(options_df, futures_df),
        [("1/2", 1, None), ("1/3", 2, 3), ("1/4", None, 4)],
    )


def test_table_level_profiles(spark):
    later_date = date(2024, 2, 1)
    long_df = literal_table(
        spark, [(DAY, 1.0), (None, NAN), (later_date, 2.0)], "date date, value double"
    )
    assert_rows_equal(profiles.date_bounds(long_df), [(3, DAY, later_date)])
    assert_rows_equal(
        profiles.value_statistics(long_df), [(2, 3.0, 1.5, 1.0, 2.0, 1.5)]
    )
    assert_rows_equal(
        profiles.null_profile(long_df),
        [("date", 3, 1, 100 / 3), ("value", 3, 1, 100 / 3)],
    )
    assert_rows_equal(
        profiles.null_profile(long_df.limit(0), ["date"]), [("date", 0, 0, None)]
    )
    assert [row[0] for row in rows(profiles.sort_by_date_desc(long_df))] == [
        later_date,
        DAY,
        None,
    ]


@pytest.mark.parametrize(
    ("source", "schema", "records", "expected"),
    [
        (
            "FRED",
            "date date, series_id string, value double",
            [(DAY, "A", NAN), (None, "A", 1.0)],
            ("ok", 2, 2),
        ),
        ("fred", "date date, series_id string, value double", [], ("empty", 0, None)),
        ("nosuch", "date date", [(DAY,)], ("unknown_source", 1, None)),
        (
            "yahoo",
            "date date, symbol string",
            [(DAY, "A")],
            ("missing_columns", 1, None),
        ),
        (
            "eia",
            "date date, series_id string, value string",
            [(DAY, "A", "1")],
            ("not_numeric", 1, 0),
        ),
        (
            "occ",
            "date string, symbol string, metric string, value string",
            [("soon", "A", "m", "x")],
            ("bad_dates", 1, 0),
        ),
    ],
)
def test_typed_tables_are_validated(spark, source, schema, records, expected):
    unparseable_counts = 0, int(expected[0] == "bad_dates")
    assert_rows_equal(
        validate_table(literal_table(spark, records, schema), source),
        [(source, *expected, *unparseable_counts)],
    )
