"""Test parsing of captured HTML pages and energy API responses."""

import posixpath
from datetime import date, datetime
from html.parser import HTMLParser
from urllib.parse import unquote, urljoin, urlsplit

from tests.support import assert_rows_equal, make_html_tables, rows, table
from tidewell.sources import links, volume
from tidewell.sources.catalog import build_catalog, plan_fetches
from tidewell.sources.energy import collect_energy_series
from tidewell.sources.tables import read_table

AS_OF = date(2025, 6, 30)
FETCHED = datetime(2025, 6, 2)


def test_options_and_futures_rows_join_many_to_many_by_date(spark):
    options = [
        ["Day"],
        ["2/1", "1,000"],
        ["2/1", "2"],
        ["02/02", "N/A"],
        ["2/30", "5"],
        ["Total", "1,002"],
    ]
    futures = [["2/1", "7"], ["2/1", "8"], ["2/2", "9"]]
    pages = [
        make_html_tables(options, futures),
        make_html_tables(options),
        None,
        make_html_tables([["2/30", "1"]], []),
    ]
    pages_df = table(
        spark,
        "volume_pages",
        [(page_id, 2024, 2, FETCHED, page) for page_id, page in enumerate(pages)],
    )
    result = volume.collect_options_volume(pages_df, AS_OF)
    feb_1, feb_2 = date(2024, 2, 1), date(2024, 2, 2)

    def select_metric(metric):
        return result.rows.filter(result.rows.metric == metric).select("date", "value")

    assert result.rows.count() == 6 * 7
    assert_rows_equal(
        select_metric("OCC_Options_Equity_Volume"),
        [(feb_1, 1000.0), (feb_1, 2.0), (feb_2, None)] * 2,
    )
    assert_rows_equal(
        select_metric("OCC_Futures_Equity_Volume"),
        [(feb_1, 7.0), (feb_1, 8.0)] * 2 + [(feb_2, None), (feb_2, 9.0)],
    )
    assert_rows_equal(
        result.problems,
        [
            ("page", "1", "too_few_tables"),
            ("page", "2", "no_html"),
            ("page", "3", "no_daily_rows"),
        ],
    )
    assert volume.collect_options_volume(
        pages_df, AS_OF, first_month=date(2024, 3, 1)
    ).rows.isEmpty()


def test_cell_positions_are_unaffected_by_surrounding_markup(spark):
    page = (
        '<p>Intro</p><table title="a > b"><caption>Volume</caption><thead><tr></tr></thead>\n'
        '<tbody><tr class="x"><th>A&nbsp;b</th> <td colspan="2"></td><td><i>1</i>,000</td></tr></tbody></table>'
        "<p>Between</p><table><tr><td>cut short"
    )
    cells_df = volume.table_cells(
        table(spark, "volume_pages", [(1, 2024, 2, FETCHED, page)])
    ).drop("page_id")
    assert_rows_equal(
        cells_df,
        [(0, 1, 0, "A b"), (0, 1, 1, None), (0, 1, 2, "1,000"), (1, 0, 0, "cut short")],
    )


class ReferenceTableParser(HTMLParser):
    """Extract cell text by table and row using the standard library HTML parser."""

    def __init__(self, page):
        super().__init__()
        self.tables, self.inside = [], False
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append([])
        elif tag in ("td", "th"):
            self.tables[-1][-1].append("")
            self.inside = True

    def handle_endtag(self, tag):
        self.inside &= tag not in ("td", "th")

    def handle_data(self, data):
        if self.inside:
            self.tables[-1][-1][-1] += data


def test_table_cells_match_reference_parser(spark, sample_folder):
    table_html = make_html_tables([["2/1", "1"]])
    edge_cases = [
        f"{table_html}<table-note>Revised</table-note>",
        f'<p title="<!--">{table_html}<script-note></script-note>{table_html}<!-- {table_html} -->',
        "<table><tr><td>&lpar;1&#150;2&rpar; 1 < 2</td></tr><track></table><script>a < b</script>",
    ]
    edge_cases_df = table(
        spark,
        "volume_pages",
        [(-i, 2024, 2, FETCHED, page) for i, page in enumerate(edge_cases, 1)],
    )
    pages_df = read_table(spark, sample_folder, "volume_pages").union(edge_cases_df)
    expected = [
        (page_id, table_no, row_no, col_no, " ".join(text.split()) or None)
        for page_id, *_, page in rows(pages_df)
        for table_no, table_rows in enumerate(
            ReferenceTableParser(page or "").tables[:2]
        )
        for row_no, row in enumerate(table_rows)
        for col_no, text in enumerate(row)
    ]
    assert_rows_equal(volume.table_cells(pages_df), expected)
    assert_rows_equal(
        volume.parse_daily_volumes(edge_cases_df).select("page_id"), [(-2,)] * 7
    )


class ReferenceLinkParser(HTMLParser):
    """Extract ``[href, text]`` for each link using the standard library HTML parser."""

    def __init__(self, page):
        super().__init__()
        self.links, self.inside = [], False
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.links.append([dict(attrs).get("href"), ""])
            self.inside = True

    def handle_endtag(self, tag):
        self.inside &= tag != "a"

    def handle_data(self, data):
        if self.inside:
            self.links[-1][1] += data


def reference_resolve_link(source, url, page):
    if page and ("Access Denied" in page or "Forbidden" in page):
        return "denied", None, None
    for href, text in ReferenceLinkParser(page or "").links:
        text = " ".join(text.split())
        is_match = href is not None and {
            "baker": "North America Rotary Rig Count (" in text,
            "finra": "download the data" in text.lower(),
            "usda": "u.s. farm sector financial indicators" in text.lower()
            and href.endswith((".xlsx", ".xls")),
        }.get(source)
        if is_match:
            download_url = urljoin(url, href)
            path = urlsplit(download_url).path
            filename = posixpath.basename(unquote(path) if source == "usda" else path)
            default = {
                "finra": "margin-statistics.xlsx",
                "usda": "usda_downloaded_data.xlsx",
            }.get(source)
            return (
                "found",
                download_url,
                (
                    filename
                    if default and filename.endswith((".xlsx", ".xls"))
                    else default
                ),
            )
    return "no_link", None, None


def test_download_links_match_reference_parser(spark, sample_folder):
    usda_text = "U.S. Farm&nbsp;Sector <b>Financial</b> Indicators"
    edge_cases = [
        (
            "usda",
            f'<a>{usda_text}</a><a href="a.XLSX">{usda_text}</a><a title="a > b" href="../x/a%2Fb+c%.xls">{usda_text}</a>',
        ),
        (
            "finra",
            '<!-- <a href="old.xlsx">Download the data</a> --><a href="?v=1&amp;w=2">download THE data</a>',
        ),
        ("finra", '<a href="">Download the data</a>'),
        (
            "finra",
            '<p title="<!--" class="<script>"><a href="new.xlsx">Download the data</a><!-- end -->',
        ),
        ("baker", '<a href="a.xlsb">north america rotary rig count (2024)</a>'),
        ("baker", None),
        ("other", '<a href="a.xlsx">Download the data</a>'),
        ("other", "Forbidden"),
    ]
    edge_case_rows = [
        (-i, source, "https://h.example/a/b?c", FETCHED, page)
        for i, (source, page) in enumerate(edge_cases, 1)
    ]
    pages_df = read_table(spark, sample_folder, "download_pages").union(
        table(spark, "download_pages", edge_case_rows)
    )
    expected = [
        (page_id, source, *reference_resolve_link(source, url, page))
        for page_id, source, url, _, page in rows(pages_df)
    ]
    assert {row[2] for row in expected} == {"denied", "found", "no_link"}
    assert_rows_equal(links.resolve_downloads(pages_df), expected)


def test_link_matching_respects_case_and_file_extension(spark):
    page = '<a href="a.pdf">Rig Count</a><a href="b.xls">rig count</a><a href="c.xls">Rig Count</a>'
    pages_df = table(
        spark, "download_pages", [(1, "baker", "https://h.example/", FETCHED, page)]
    )
    rule = links.LinkRule("Rig Count", match_case=True, endings=(".xls",))
    assert_rows_equal(
        links.find_links(pages_df, rule).select("link_no", "href"), [(2, "c.xls")]
    )
    assert_rows_equal(
        links.flag_access_denied(pages_df.select("html"), ["captcha", "RIG"]),
        [(True, "RIG", False)],
    )


def test_energy_columns_are_detected_and_invalid_responses_reported(spark):
    def make_header(**columns):
        return [{"name": name, "dtype": dtype} for name, dtype in columns.items()]

    payloads = [
        (
            make_header(
                updated="text", series_id="int", DATE="datetime", output="float"
            ),
            [["2001", "7", "2024", "1.5"], ["2001"], None],
        ),
        (
            make_header(rank="int", Period="text", VALUE="text"),
            [["1", " 2024-2 ", "2"], ["1", "2026", "3"], ["1", "2024", "n/a"]],
        ),
        (make_header(note="text", time="text"), [["3", "2024-03-04"]]),
        (make_header(value="float"), [["1"]]),
        (make_header(date="text"), [["2024"]]),
        (None, [["2024", "1"]]),
        (make_header(date="text", value="float"), None),
    ]
    responses_df = table(
        spark,
        "energy_responses",
        [(i, "E", FETCHED, *payload) for i, payload in enumerate(payloads)],
    )
    result = collect_energy_series(
        plan_fetches(build_catalog(spark, "EIA", ["E"], date(2020, 1, 1)), AS_OF),
        responses_df,
    )
    assert_rows_equal(
        result.rows,
        [
            (0, date(2024, 1, 1), "E", 1.5),
            (1, date(2024, 2, 1), "E", 2.0),
            (2, date(2024, 3, 4), "E", 3.0),
        ],
    )
    problems = ["no_date_column", "no_value_column", "no_header", "no_records"]
    assert_rows_equal(
        result.problems,
        [("response", str(i), problem) for i, problem in enumerate(problems, 3)],
    )
