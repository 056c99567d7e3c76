"""Tests for reading and preparing the symbol catalog and planning fetches from it."""

import random
from datetime import date, datetime

import pytest

from tests.support import INF, NAN, assert_rows_equal, table
from tidewell.session import literal_table
from tidewell.sources import catalog
from tidewell.sources.economic import collect_economic_series, slice_series
from tidewell.sources.names import ALL_SOURCES, filter_sources, parse_sources

AS_OF = date(2025, 6, 30)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(1)

    def random_text():
        return "".join(
            rng.choices(
                ['"', ",", "\n", "\r", "\r\n", "\\", " ", "\t", "#", "é", "😀", "a"],
                k=rng.randint(0, 5),
            )
        )

    entries = [
        (
            random_text(),
            random_text(),
            random_text(),
            random_text(),
            rng.choice([None, NAN, INF, -1.0, 1e-9]),
            random_text(),
            random_text(),
        )
        for _ in range(500)
    ]
    entries.append((None,) * 7)
    catalog.write_catalog_csv(
        table(spark, "symbol_catalog", entries), str(tmp_path / "csv")
    )
    expected = [
        [None if value == "" or value is NAN else value for value in entry]
        for entry in entries
    ]
    assert_rows_equal(catalog.read_catalog(spark, str(tmp_path / "csv")), expected)


def test_accepts_csv_with_reordered_columns_and_aliases(spark, tmp_path):
    path = tmp_path / "symbols.csv"
    path.write_bytes(
        b'float_expense_ratio,data_source,symbol,description\r\n-1,BKR,RIGS,"two\r\nlines"\r\n'
    )
    catalog_df = catalog.read_catalog(spark, str(path))
    assert_rows_equal(
        catalog.with_expense_ratio(catalog_df),
        [(-1.0, "BKR", "RIGS", "two\nlines", None)],
    )
    assert_rows_equal(
        catalog.prepare_catalog(catalog_df),
        [("RIGS", "baker", "2000-01-01", "default")],
    )


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (None, "no symbol catalog"),
        ("", "no entries"),
        ("symbol,source\n", "no entries"),
    ],
)
def test_missing_or_empty_catalog_raises(spark, tmp_path, content, message):
    path = tmp_path / "symbols.csv"
    if content is not None:
        path.write_text(content)
    with pytest.raises(catalog.CatalogError, match=message):
        catalog.read_catalog(spark, str(path))


def test_prepares_catalog_for_single_source(spark):
    schema = "symbol string, string_source string, data_source string, date_series_start string"
    entries = [
        ("A", "Fred", "x", "3/4/2020"),
        ("B", "FRED", "x", "soon"),
        ("C", "fred", "x", None),
        ("D", "BKR", "fred", None),
    ]
    catalog_df = literal_table(spark, entries + [(None, "fred", "x", None)], schema)
    assert_rows_equal(
        catalog.prepare_catalog(catalog_df, "FRED", default_start=date(1950, 1, 1)),
        [
            ("A", "fred", "2020-03-04", "parsed"),
            ("B", "fred", "soon", "unreadable"),
            ("C", "fred", "1950-01-01", "default"),
        ],
    )
    assert [
        catalog.prepare_catalog(catalog_df, name).count() for name in ("bkr", "Baker")
    ] == [1, 1]
    assert catalog.prepare_catalog(catalog_df.drop("symbol")).isEmpty()
    assert catalog.prepare_catalog(
        catalog_df.drop("string_source", "data_source")
    ).isEmpty()


def test_parses_and_filters_sources(spark):
    assert parse_sources(" Yahoo,FRED , nosuch,fred") == ["yahoo", "fred"]
    assert parse_sources(None) == parse_sources("ALL") == list(ALL_SOURCES)
    assert parse_sources("nosuch") == []
    with pytest.raises(ValueError, match="nosuch"):
        parse_sources("fred,nosuch", strict=True)
    sources_df = literal_table(spark, [("FRED",), ("eia",), (None,)], "source string")
    assert_rows_equal(filter_sources(sources_df, "fred"), [("FRED",)])
    assert filter_sources(sources_df, None).count() == 3


def test_applies_date_range_per_entry_and_reports_invalid_start_dates(spark):
    fetched_at = datetime(2025, 7, 1)
    days = [date(2019, 12, 31), date(2020, 1, 1), AS_OF, date(2025, 7, 1)]
    observations_df = table(
        spark,
        "econ_observations",
        [("A", day, 1.0, fetched_at) for day in days] + [("A", AS_OF, NAN, fetched_at)],
    )
    catalog_df = catalog.build_catalog(spark, "FRED", ["A", None], date(2020, 1, 1))
    catalog_df = catalog_df.union(
        literal_table(
            spark,
            [("A", "fred", "2025-6-30"), ("A", "fred", " 2020-01-01")],
            catalog_df.schema,
        )
    )
    result = collect_economic_series(
        catalog.plan_fetches(catalog_df, AS_OF), observations_df
    )
    assert_rows_equal(
        result.rows, [(day, "A", 1.0, fetched_at) for day in (days[1], AS_OF, AS_OF)]
    )
    entry_without_symbol = '{"source":"FRED","date_series_start":"2020-01-01"}'
    assert_rows_equal(
        result.problems,
        [
            ("catalog_entry", entry_without_symbol, "no_symbol"),
            ("catalog_entry", "A", "bad_start"),
        ],
    )
    with pytest.raises(ValueError, match="after"):
        slice_series(observations_df, "A", AS_OF, days[0])
