"""Tests for column functions against hand-computed results and Python's standard library."""

import csv
import html
import io
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import INF, NAN, evaluate_column_function, settings
from tidewell.functions import dates, delimited, markup, numbers


def check(spark, function, cases, schema="text string"):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, schema)))
        == cases
    )


def test_to_number_accepts_only_decimal_strings(spark):
    valid_cases = {
        "6": 6.0,
        " 6\t\r\n": 6.0,
        "+.5": 0.5,
        "5.": 5.0,
        "-1e3": -1000.0,
        "1E-2": 0.01,
    }
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            " ",
            "1,234",
            "12d",
            "1f",
            "0x1F",
            "NaN",
            "inf",
            "Infinity",
            "１２",
            ".",
            "1e",
            "1 2",
            " 6",
        ]
    )
    check(spark, numbers.to_number, valid_cases | invalid_cases)


def test_missing_and_infinite_values(spark):
    values = [1.0, NAN, INF, -INF, None]
    assert evaluate_column_function(
        spark, numbers.is_present, values, "value double"
    ) == [True, False, True, True, False]
    assert evaluate_column_function(
        spark, numbers.is_finite, values, "value double"
    ) == [True, False, False, False, None]
    assert evaluate_column_function(
        spark, numbers.nan_to_null, values, "value double"
    ) == [1.0, None, INF, -INF, None]


def test_parse_date_uses_first_matching_format(spark):
    def parse_with_strptime(text):
        for date_format in (
            "%Y-%m-%d",
            "%Y/%m/%d",
            "%m/%d/%Y",
            "%d/%m/%Y",
            "%Y-%m-%d %H:%M:%S",
        ):
            try:
                return datetime.strptime(text.strip(), date_format).date()
            except ValueError:
                continue
        return None

    parts = ["0", "00", "1", "02", "4", "12", "13", "28", "29", "30", "31", "32", "001"]
    templates = [
        "{y}-{a}-{b}",
        " {y}/{a}/{b}\n",
        "{a}/{b}/{y}",
        "{a}-{b}-{y}",
        "{y}-1-2 {a}:{b}:59",
        "{y}/{a}/{b} 1:2:3",
    ]
    texts = [
        template.format(y=y, a=a, b=b)
        for template in templates
        for y in ("2024", "1900", "0000", "24")
        for a in parts
        for b in parts
    ]
    texts += [
        "2020-01-02 00:60:00",
        "2020-01-02 (prelim.)",
        "2020-01-02T00:00:00",
        "2020-01",
        "5",
        "",
    ]
    check(spark, dates.parse_date, {text: parse_with_strptime(text) for text in texts})
    check(spark, dates.is_date, {None: False, "5": False, " 1/2/2020 ": True})


def test_specialized_date_parsers_and_period_boundaries(spark):
    check(
        spark,
        dates.iso_date,
        {
            "2020-1-2": date(2020, 1, 2),
            " 2020-01-02": None,
            "2020-01-02\n": None,
            "2021-02-29": None,
        },
    )
    serial_date_cases = {
        "45292.75": date(2024, 1, 1),
        "1": date(1899, 12, 31),
        "2958465": date.max,
        "1/2/2020": date(2020, 1, 2),
    }
    check(
        spark,
        dates.sheet_date,
        serial_date_cases | dict.fromkeys(["0.9", "2958465.5", "1e300", "-4"]),
    )
    check(
        spark,
        dates.period_start,
        {
            " 2020 ": date(2020, 1, 1),
            "2020-7": date(2020, 7, 1),
            "2020-13": None,
            "20200": None,
        },
    )
    check(
        spark,
        dates.month_end,
        {
            "2024-2 ": date(2024, 2, 29),
            "2023-02": date(2023, 2, 28),
            "2023-02-01": None,
        },
    )
    check(
        spark,
        dates.month_end_of,
        {(2024, 2): date(2024, 2, 29), (2024, 13): None},
        "year int, month int",
    )
    month_day_cases = {
        ("2/29", 2024): date(2024, 2, 29),
        ("02/29", 2023): None,
        ("Total", 2024): None,
        ("1/2", None): None,
    }
    check(spark, dates.month_day, month_day_cases, "text string, year int")
    quarter_ends = [
        date(2024, 3, 31),
        date(2024, 6, 30),
        date(2024, 9, 30),
        date(2024, 12, 31),
    ]
    check(spark, dates.quarter_ends, {2024: quarter_ends}, "year int")
    check(
        spark,
        dates.previous_month_start,
        {date(2024, 1, 31): date(2023, 12, 1)},
        "day date",
    )


@pytest.mark.parametrize("frequency", ["D", "M", "Y"])
def test_date_range_does_not_exceed_end_date(spark, frequency):
    def is_period_end(day):
        next_day = day + timedelta(1)
        return frequency == "D" or (
            next_day.day == 1 and (frequency == "M" or next_day.month == 1)
        )

    days = [
        date(2023, 1, 31),
        date(2023, 12, 30),
        date(2023, 12, 31),
        date(2024, 2, 28),
        date(2024, 2, 29),
        date(2025, 1, 1),
    ]
    expected = {
        (start, end): [
            day
            for offset in range((end - start).days + 1)
            if is_period_end(day := start + timedelta(offset))
        ]
        for start in days
        for end in days
    }
    check(
        spark,
        lambda start, end: dates.date_range(start, end, frequency),
        expected,
        "start date, finish date",
    )


def test_add_business_days_matches_naive_implementation(spark):
    def add_business_days_naive(day, num_days):
        return [
            candidate
            for offset in range(40)
            if (candidate := day + timedelta(offset)).weekday() < 5
        ][num_days]

    days = [
        start + timedelta(offset)
        for start in (date(1969, 12, 25), date(2025, 6, 1))
        for offset in range(15)
    ]
    expected = {
        (day, num_days): add_business_days_naive(day, num_days)
        for day in days
        for num_days in range(16)
    }
    check(
        spark,
        dates.add_business_days,
        expected | {(days[0], -1): None},
        "day date, ahead int",
    )


def test_timestamp_functions_ignore_session_time_zone(spark):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30, 5, 999999)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        check(
            spark,
            dates.snapshot_id,
            {dst_gap_timestamp: "20250309_023005"},
            "moment timestamp_ntz",
        )
        check(
            spark,
            dates.hour_start,
            {dst_gap_timestamp: datetime(2025, 3, 9, 2)},
            "moment timestamp_ntz",
        )
        check(
            spark,
            dates.format_timestamp,
            {dst_gap_timestamp: "2025-03-09 02:30:05", None: "Unknown"},
            "moment timestamp_ntz",
        )
    assert dates.format_snapshot_id(dst_gap_timestamp) == "20250309_023005"


def test_validates_and_formats_date_ranges(spark):
    earlier = date(2020, 1, 2)
    later = date(2021, 3, 4)
    schema = "start date, finish date"
    check(
        spark,
        dates.range_status,
        {
            (earlier, earlier): "ok",
            (later, earlier): "reversed",
            (earlier, None): "unreadable",
        },
        schema,
    )
    check(spark, dates.format_range, {(None, later): "Unknown to 2021-03-04"}, schema)
    check(
        spark,
        lambda day: dates.format_date(day, "dd.MM.yyyy"),
        {earlier: "02.01.2020"},
        "day date",
    )
    with pytest.raises(ValueError, match="after"):
        dates.validate_date_range(later, earlier)


def test_entities_are_decoded_once(spark):
    texts = [
        "a &amp;lt; b",
        "&eacute;&euro;&apos;&quot;&nbsp;",
        "&#65;&#x1F600;&#X41;",
        "R&D && more &",
        "&nosuch; #65;",
        "",
    ]
    texts += ["&lpar;&AMP;&NotEqualTilde;&comma;&colon;&NewLine;", "&#150;&#x80;&#129;"]
    check(spark, markup.decode_entities, {text: html.unescape(text) for text in texts})
    check(
        spark,
        markup.decode_entities,
        {
            text: text
            for text in ["&#0;&#xD800;&#99999999;&#xFFFFFFFF;", "?a=1&copy=2", None]
        },
    )


def test_extracts_visible_text_and_attributes(spark):
    check(
        spark,
        markup.visible_text,
        {
            ' <b title="a > b">Rig</b>&nbsp;\n Count &lt;i&gt; 1 < 2 ': "Rig Count <i> 1 < 2"
        },
    )
    links = {
        '<a data-href="no" href="a&amp;b">': "a&b",
        '<a title="x href=" href="yes">': "yes",
        '<a\nhref="">': "",
        '<a hreflang="en"><img href="no"></a>': None,
        '<a>see href="no"</a>': None,
    }
    check(spark, lambda link: markup.extract_attribute(link, "href"), links)


def test_ignores_elements_inside_comments_and_scripts(spark):
    pages = {
        "<!-- <a>1</a> --><script>'<a>2</a> <!--'</script><abbr>3</abbr><a>4</a><!-- <script> --><a>5</a>": [
            "4",
            "5",
        ],
        "<a>1</a><!-- never closed <a>2</a>": ["1"],
    }
    check(
        spark,
        lambda page: markup.contents(markup.strip_comments_and_scripts(page), "a"),
        pages,
    )


def test_fields_round_trip_through_csv(spark):
    rng = random.Random(1)
    cases = {}
    for _ in range(400):
        fields = [
            "".join(rng.choices('a", \\é', k=rng.randint(0, 4)))
            for _ in range(rng.randint(1, 4))
        ]
        line = io.StringIO()
        csv.writer(
            line,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerow(fields)
        cases[line.getvalue()] = [field or None for field in fields]
    check(
        spark,
        lambda line: F.transform(
            delimited.split_raw_fields(line), delimited.field_text
        ),
        cases,
    )
