"""Generators for small landed tables dominated by edge cases. All data, including the malformed text, is synthetic."""

import random
from datetime import date, datetime, timedelta

from tests.support import INF, NAN, make_html_tables, write_landed_table

EDGE_CASE_SYMBOLS = [
    "POLRATE1D",
    "^BROADMKT",
    "A",
    "a",
    "A ",
    "",
    "É",
    "😀",
    "￮",
    "B=F",
]
EDGE_CASE_VALUES = [None, NAN, INF, -INF, 0.0, -0.0, 1.0, 1.0, 2.5, -3.0, 7.25, 1e6]
NUMERIC_STRINGS = [
    "6",
    " 6 ",
    "\t7\n",
    "+.5",
    "5.",
    "1e3",
    "-2E-2",
    "45292.75",
    "0",
    "50000",
    "50001",
    "2958465",
    "2958466",
    "2020",
]
INVALID_NUMERIC_STRINGS = [
    None,
    None,
    "",
    " ",
    "1,234",
    "12d",
    "0x1F",
    "NaN",
    "inf",
    "１２",
    ".",
    "1e",
    "- 1",
    "n/a",
]
DATE_STRINGS = [
    "2024-02-29",
    "2025-6-1",
    " 2020-01-02\n",
    "2020/3/4",
    "03/04/2020",
    "13/4/2020",
    "2025-06-30 23:59:59",
    "2025-07-01",
]
INVALID_DATE_STRINGS = [
    "2023-02-29",
    "2020-01-02 24:00:00",
    "2020-01-02T01:00:00",
    "13/13/2020",
    "20-01-02",
    "2020-01/02",
    "0000-01-01",
]
TIMESTAMPS = [
    datetime(2025, 6, 19, 23, 59, 59, 999999),
    datetime(2025, 6, 20),
    datetime(2025, 6, 27),
    datetime(2025, 3, 9, 2, 30),
]


def write_dirty_tables(output_dir, seed):
    """Write all landed tables to ``output_dir``."""
    rng = random.Random(seed)
    sheets, cells = _generate_workbooks(rng)
    tables = {
        "symbol_catalog": _generate_catalog(rng),
        "econ_observations": _generate_observations(rng),
        "price_bars": _generate_bars(rng),
        "energy_responses": _generate_responses(rng),
        "workbook_sheets": sheets,
        "sheet_cells": cells,
        "volume_pages": _generate_volume_pages(rng),
        "download_pages": _generate_download_pages(rng),
        "landed_csv": _generate_landed_files(rng),
        "stored_files": _generate_stored_files(rng),
        "fetch_log": _generate_requests(rng),
        "snapshot_rows": _generate_lake_rows(rng),
    }
    for name, records in tables.items():
        write_landed_table(output_dir, name, rng.sample(records, len(records)))


def _rows(rng, count, *column_choices):
    return [
        tuple(rng.choice(choices) for choices in column_choices) for _ in range(count)
    ]


def _add_row_ids(records):
    return [(row_id, *record) for row_id, record in enumerate(records)]


def _add_duplicates(rng, records, key=tuple):
    distinct = list({key(record): record for record in records}.values())
    return distinct + rng.choices(distinct, k=len(distinct) // 4)


def _generate_catalog(rng):
    sources = [
        None,
        "",
        "FRED",
        "fred",
        "FRED ",
        "Yahoo",
        "yahoo",
        "EIA",
        "eia",
        "BKR",
        "baker",
        "SP500",
        "FINRA",
        "other",
    ]
    texts = [None, "", " x ", 'say "hi", twice', "line\nbreak\r\n", "back\\slash\\"]
    dates = (
        DATE_STRINGS
        + ["2019-01-01", "2025-06-30"] * 3
        + INVALID_DATE_STRINGS
        + [None, None, ""]
    )
    entries = _rows(
        rng,
        120,
        EDGE_CASE_SYMBOLS + [None, "UNSEEN"],
        sources,
        texts,
        texts,
        [None, NAN, -1.0, 0.03],
        dates,
        dates,
    )
    return _add_duplicates(rng, entries)


def _generate_observations(rng):
    dates = [date(2025, 7, 3) - timedelta(days_ago) for days_ago in range(110)] + [
        date(2023 + n // 12, n % 12 + 1, 1) for n in range(40)
    ]
    observations = _rows(
        rng, 1500, EDGE_CASE_SYMBOLS, dates, EDGE_CASE_VALUES, TIMESTAMPS
    ) + [("LONE", date(1948, 2, 29), 1.0, TIMESTAMPS[0])]
    return _add_duplicates(rng, observations, key=lambda row: (row[0], row[1], row[3]))


def _generate_bars(rng):
    times = [
        datetime(2025, 7, 2, hour) - timedelta(days_ago)
        for days_ago in range(70)
        for hour in (0, 16)
    ]
    prices = [None, NAN, 0.0, INF, -1.0] + [10 + step / 8 for step in range(20)]
    bars = _rows(
        rng,
        1500,
        EDGE_CASE_SYMBOLS[1:6],
        times,
        prices,
        prices,
        prices,
        prices,
        [None, 0, 5],
        [None, NAN, 0.5],
        TIMESTAMPS,
    )
    missing = [None, NAN]
    bars += _rows(
        rng,
        100,
        EDGE_CASE_SYMBOLS,
        times,
        missing,
        missing,
        missing,
        missing,
        [None, None, 1],
        missing + [0.5],
        TIMESTAMPS,
    )
    return _add_duplicates(rng, bars, key=lambda bar: (bar[0], bar[1], bar[-1]))


def _generate_responses(rng):
    column_names = [
        "Date",
        "date",
        "PERIOD",
        "update time",
        "Value",
        "series_id",
        "rank",
        "Output",
        None,
    ]
    cell_values = (
        NUMERIC_STRINGS
        + INVALID_NUMERIC_STRINGS[:6]
        + ["2024", "2025-6", " 2025-06-30 ", "2025-07", "2024-13", "2024-1-5"] * 3
    )

    def make_response():
        header = [
            {"name": name, "dtype": dtype}
            for name, dtype in _rows(
                rng, rng.randint(0, 4), column_names, ["float", "int", "text", None]
            )
        ]
        records = [rng.choices(cell_values, k=rng.randint(0, 5)) for _ in range(25)] + [
            None
        ]
        return (
            rng.choice(EDGE_CASE_SYMBOLS),
            TIMESTAMPS[0],
            rng.choice([header] * 9 + [None]),
            rng.choice([records] * 8 + [None, []]),
        )

    return _add_row_ids(make_response() for _ in range(120))


def _generate_workbooks(rng):
    years = [
        "2019",
        "2020",
        " 2021F ",
        "2022E",
        "2020",
        "2023",
        "2020.0",
        "FY2020",
        "Change 2021-22",
        "in 1999, 2000",
        "2100",
        None,
    ]
    headers = [
        "Date",
        "date",
        " date ",
        "Oil",
        "Oil",
        "% Oil",
        "Gas (%)",
        "WB_x",
        "Da(te)",
        "Week-Ending [x]",
        "",
        None,
    ]
    labels = [
        "Net farm income",
        "NET\n farm  INCOME 1/",
        "Net cash farm income",
        " Crops ",
        "",
        None,
    ]
    values = NUMERIC_STRINGS * 3 + INVALID_NUMERIC_STRINGS
    dates = DATE_STRINGS * 2 + INVALID_DATE_STRINGS + NUMERIC_STRINGS + [None]

    def make_grid(n_rows, first_col_values, other_values, n_cols):
        return [
            [rng.choice(first_col_values), *rng.choices(other_values, k=n_cols - 1)]
            for _ in range(n_rows)
        ]

    def make_sheet(source):
        if source == "baker":
            return (
                "US Oil & Gas Split",
                make_grid(7, headers[:2], headers, 5)
                + make_grid(rng.choice([0, 2, 8]), dates, values, 6),
            )
        if source == "finra":
            months = ["2024-02", " 2023-2 ", "2023-13", "2023-02-01", None, "5"]
            header = rng.sample(
                [
                    "Year-Month",
                    "Debt",
                    None,
                    rng.choice(["Cash", "Cash", "Year-Month"]),
                ],
                4,
            )
            return "Balances", [header] + make_grid(
                6, months, values + months * 3, rng.choice([3, 4, 4, 5])
            )
        if source == "usda":
            return "Sheet1", make_grid(3, labels, years, 8) + make_grid(
                5, labels, values, 9
            )
        if rng.random() < 0.4:
            return "QUARTERLY DATA", make_grid(
                12, dates, values, rng.choice([8, 9, 9, 10])
            )
        rows_with_spacer = [
            row[:2] + [None] + row[2:]
            for row in make_grid(14, dates + ["ACTUALS"] * 5, values, rng.randint(2, 9))
        ]
        return "ESTIMATES&PEs", rows_with_spacer

    sheets, cells = [], []
    for sheet_id in range(160):
        source = ["baker", "finra", "usda", "sp500"][sheet_id // 2 % 4]
        name, content = (
            make_sheet(source) if sheet_id % 17 else (make_sheet(source)[0], [])
        )
        sheets.append(
            (
                sheet_id,
                sheet_id // 2,
                source,
                sheet_id % 2,
                rng.choice([name] * 6 + ["Notes"]),
            )
        )
        cells += [
            (sheet_id, row_no, col_no, val)
            for row_no, row in enumerate(content)
            for col_no, val in enumerate(row)
        ]
    return sheets, cells + [(999, 0, 0, "2020-01-01")]


def _generate_volume_pages(rng):
    labels = [
        "2/29",
        "2/28",
        "02/28",
        " <b>2/28</b>\n",
        "6/1",
        "6/31",
        "13/1",
        "Total",
        "Total",
        "total",
        "",
        "1/2/3",
    ]
    values = [
        "1,234",
        "5",
        " <span>7</span> ",
        "",
        "&nbsp;",
        "N/A",
        "-3",
        "1.5",
        "9" * 16,
        "a &amp;lt; b",
    ]

    def make_page():
        grids = [
            [
                [rng.choice(labels), *rng.choices(values, k=rng.randint(0, 6))]
                for _ in range(rng.randint(0, 5))
            ]
            + [[]]
            for _ in range(rng.choice([0, 1, 2, 2, 2, 3]))
        ]
        prefix_template = rng.choice(
            ["", "<!-- {} -->", "<script>x = '{}'</script>", "<h1>403 FORBIDDEN</h1>"]
        )
        return rng.choice(
            [
                prefix_template.format(make_html_tables([["6/2", "1"]]))
                + make_html_tables(*grids)
            ]
            * 9
            + [None]
        )

    return _add_row_ids(
        (*metadata, make_page())
        for metadata in _rows(
            rng, 120, [2007, 2008, 2024, 2025], [1, 2, 6, 7, 13], TIMESTAMPS
        )
    )


def _generate_download_pages(rng):
    hrefs = [
        "a.xlsx",
        "../b%20c.xls?x=1&amp;y=2",
        "/d/",
        "//cdn.example/r%C3%A9.XLSX#top",
        "100%_a+b%2Fc.pdf",
        "",
        "?q=a/b.c",
    ]
    texts = [
        "Rig Count",
        "rig&nbsp;\n COUNT",
        "<b>Rig</b> Count &amp; more",
        "Rig<br>Count",
        "Download the Data",
        "",
    ]
    templates = [
        '<a href="{}">{}</a>',
        '<a class="x &amp; y" data-href="z" href="{}">{}</a>',
        '<a data-href="{}">{}</a>',
    ]
    templates += ['<!-- <a href="{}">{}</a> -->', '<abbr title="{}">{}</abbr>']

    def make_page():
        links = "".join(
            template.format(href, text)
            for template, href, text in _rows(
                rng, rng.randint(0, 6), templates, hrefs, texts
            )
        )
        return rng.choice(
            [links] * 5
            + [
                None,
                links + "Access Denied",
                links + "You don't have permission to access",
            ]
        )

    return _add_row_ids(
        (
            rng.choice(["baker", "finra", "usda"]),
            "https://h.example/x/y",
            TIMESTAMPS[0],
            make_page(),
        )
        for _ in range(60)
    )


def _generate_landed_files(rng):
    headers = [
        "date,series_id,value",
        "date,symbol,metric,value",
        "date,symbol,open,high,low,close,volume",
    ]
    headers += [
        'value,"date",series_id,symbol,metric,value',
        "Date,series_id,value",
        "date,series_id",
    ]

    def make_field(name, is_dirty):
        valid_values = (
            DATE_STRINGS[:2] + DATE_STRINGS[3:]
            if "date" in name
            else ["6", " 7.5 ", '"1e3"', "", '""']
        )
        return rng.choice(
            valid_values
            + (INVALID_DATE_STRINGS[:2] + ['"a,""b"""', " ", "NaN"] if is_dirty else [])
        )

    def make_csv_body():
        header = rng.choice(headers)
        is_dirty = rng.random() < 0.5
        columns = header.split(",")
        lines = [
            ",".join(
                make_field(name, is_dirty)
                for name in rng.choice([columns, columns, columns[:2], columns * 2, []])
            )
            for _ in range(4)
        ]
        text = rng.choice(["\n", "\r\n"]).join(
            [rng.choice([header, "\n" + header]), *lines]
        )
        return rng.choice([text] * 9 + [None, "", header + "\r\n"])

    sources = ["yahoo", "FRED", "eia", "occ", "usda", "other"]
    file_names = ["a.csv", "a.csv", "b.CSV", ".c.csv", "d.csv.tmp"]
    return _add_row_ids(
        (*metadata, make_csv_body())
        for metadata in _rows(rng, 200, sources, file_names, TIMESTAMPS)
    )


def _generate_stored_files(rng):
    file_names = [
        "a.xlsx",
        "b.XLSX",
        "c.xls",
        "d.xlsb",
        ".e.xlsx",
        ".xlsx",
        ".tmp",
        "f.xlsx.tmp",
        "g.CRDOWNLOAD",
        "h",
        "i.",
        "j.xlsx ",
    ]
    file_names += ["k.parquet", ".l.parquet", "m.PARQUET", "~$n.xlsx"]
    return _add_row_ids(
        _rows(
            rng,
            70,
            ["baker", "sp500", "usda", "fred"],
            file_names,
            [None, 0, 5 << 30],
            TIMESTAMPS,
            TIMESTAMPS,
        )
    )


def _generate_requests(rng):
    offset_seconds = [
        -3600,
        -3599.999999,
        -61,
        -60,
        -59.999999,
        -30,
        -5,
        -0.000001,
        0,
        0,
        0.000001,
        5,
        30,
        59.999999,
        60,
        3599,
        3600,
    ]
    times = [
        datetime(2025, 6, 3) + timedelta(seconds=offset) for offset in offset_seconds
    ]
    messages = [
        None,
        None,
        "",
        "HTTP 429",
        "RATE LIMIT; bad request",
        "took 14000 ms",
        "Not Found",
        "boom",
    ]
    log_rows = _rows(
        rng,
        900,
        [1, 2],
        ["fred", "eia", "yahoo"],
        EDGE_CASE_SYMBOLS,
        [0, 0, 1, 2, 40],
        times,
        messages,
    )
    return _add_duplicates(rng, _add_row_ids(log_rows))


def _generate_lake_rows(rng):
    dates = [
        None,
        date(2025, 1, 31),
        date(2025, 2, 1),
        date(2028, 1, 1),
        date(1948, 1, 1),
    ]
    snapshot_times = [
        TIMESTAMPS[3],
        datetime(2025, 4, 30, 23, 59, 59, 5),
        datetime(2025, 5, 1),
        datetime(2025, 5, 1, 0, 0, 0, 7),
    ]
    column_choices = (
        EDGE_CASE_SYMBOLS,
        ["fred", "yahoo", "baker", "odd/na=me %41"],
        ["value", "É", "Z"],
        dates,
        *[EDGE_CASE_VALUES] * 5,
        snapshot_times,
    )
    return _add_duplicates(rng, _rows(rng, 1500, *column_choices)) + [
        ("X", "usda", "value", None, NAN, None, None, None, None, snapshot_times[0])
    ]
