"""Cleared options and futures volume (``occ``), parsed from monthly pages with an options and a futures table.

Each page is parsed, joined and reshaped within its own row, so these steps need no shuffle.
"""

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.dates import month_day
from tidewell.functions.markup import (
    contents,
    plain_text,
    split_after_elements,
    visible_text,
    strip_comments_and_scripts,
)
from tidewell.functions.text import (
    empty_to_null,
    evaluate_once,
    full_match,
    full_match_trimmed,
    trim_whitespace,
)
from tidewell.operators.columns import with_costly
from tidewell.operators.joins import repartition_if_small
from tidewell.operators.reshape import LONG_COLUMNS
from tidewell.sources.collected import (
    CollectionResult,
    select_valid_rows,
    parse_numeric_values,
    build_problem_rows,
)

SOURCE = "occ"
SYMBOL = "OCC"
FIRST_MONTH = date(2008, 1, 1)

# Metrics for the columns after the day label in the first and second tables, followed by the row label formats.
OPTIONS_METRICS = (
    "OCC_Options_Equity_Volume",
    "OCC_Options_Index_Volume",
    "OCC_Options_Debt_Volume",
    "OCC_Futures_Total_Volume",
    "OCC_Total_Volume",
)
FUTURES_METRICS = ("OCC_Futures_Equity_Volume", "OCC_Futures_Index_Volume")
DAY_LABEL = "[0-9]{1,2}/[0-9]{1,2}"
TOTAL_LABEL = "Total"

MONTH = ("report_year", "report_month")
PAGE = (*MONTH, "page_id", "fetched_at")


class Capture(NamedTuple):
    """A single fetch of a monthly page. Captures are ordered by fetch time, with page ID as the tiebreaker."""

    fetched_at: datetime
    page_id: int


def _extract_tables(max_tables: int) -> Column:
    return F.slice(
        split_after_elements(strip_comments_and_scripts(F.col("html")), "table"),
        1,
        max_tables,
    )


def _extract_cell_texts(row: Column, max_cells: int) -> Column:
    return F.transform(F.slice(contents(row, "t[dh]"), 1, max_cells), plain_text)


def _extract_labelled_rows(table: Column) -> Column:
    """Parse an HTML table's rows into structs of ``label`` (the trimmed first cell) and untrimmed ``cells``."""
    rows = F.transform(
        split_after_elements(table, "tr"),
        lambda row: _extract_cell_texts(row, 1 + len(OPTIONS_METRICS)),
    )
    return F.transform(
        rows,
        lambda cells: F.struct(
            trim_whitespace(F.get(cells, 0)).alias("label"), cells.alias("cells")
        ),
    )


def _month_index(day: date) -> int:
    return day.year * 12 + day.month - 1


def filter_pages_by_month_range(
    pages: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return the pages from ``first_month`` to ``last_month`` inclusive, ignoring the day of the month."""
    year = F.col("report_year")
    month = F.col("report_month")
    in_year_range = year.between(first_month.year, last_month.year) & month.between(
        1, 12
    )
    month_index = year.cast("bigint") * 12 + month - 1
    return pages.filter(
        in_year_range
        & month_index.between(_month_index(first_month), _month_index(last_month))
    )


def table_cells(pages: DataFrame, max_tables: int = 2) -> DataFrame:
    """Return each cell's position and visible text (null if empty) for the first ``max_tables`` tables per page."""
    return (
        repartition_if_small(pages, "page_id")
        .select(
            "page_id",
            F.posexplode(_extract_tables(max_tables)).alias("table_no", "table"),
        )
        .select(
            "page_id",
            "table_no",
            F.posexplode(split_after_elements(F.col("table"), "tr")).alias(
                "row_no", "row"
            ),
        )
        .select(
            "page_id",
            "table_no",
            "row_no",
            F.posexplode(contents(F.col("row"), "t[dh]")).alias("col_no", "val"),
        )
        .withColumn("val", empty_to_null(visible_text(F.col("val"))))
    )


def parse_daily_volumes(pages: DataFrame) -> DataFrame:
    """Parse pages with two tables into seven long-format rows per day, with the page's month, ID and fetch time.

    The tables are outer joined on the day label, so a day found in only one table has nulls for the other table's
    metrics. Unparseable values are also null.
    """
    return select_valid_rows(_parse_daily_rows(pages))


def _parse_daily_rows(pages: DataFrame) -> DataFrame:
    def match_rows_by_label(label: Column) -> Column:
        options, futures = (
            F.filter(F.get("tables", table_no), lambda row: row["label"] == label)
            for table_no in (0, 1)
        )
        return F.struct(
            label.alias("label"), options.alias("options"), futures.alias("futures")
        )

    labels = F.array_distinct(
        F.transform(F.flatten("tables"), lambda row: row["label"])
    )
    daily_rows = F.transform(
        F.filter(labels, lambda label: full_match(label, DAY_LABEL)),
        match_rows_by_label,
    )
    metric_exprs = [
        f"get(options.cells, {col_no}) as {metric}"
        for col_no, metric in enumerate(OPTIONS_METRICS, 1)
    ]
    metric_exprs += [
        f"get(futures.cells, {col_no}) as {metric}"
        for col_no, metric in enumerate(FUTURES_METRICS, 1)
    ]
    cells = (
        repartition_if_small(pages, "page_id")
        .select(
            *PAGE,
            F.transform(_extract_tables(2), _extract_labelled_rows).alias("tables"),
        )
        .select(*PAGE, F.inline(F.when(F.size("tables") == 2, daily_rows)))
        .transform(with_costly, "date", month_day(F.col("label"), F.col("report_year")))
        .withColumn("options", F.explode_outer("options"))
        .withColumn("futures", F.explode_outer("futures"))
        .selectExpr(*PAGE, "date", *metric_exprs)
        .unpivot([*PAGE, "date"], None, "metric", "figure")
        .withColumns(
            {"symbol": F.lit(SYMBOL), "figure": F.replace("figure", F.lit(","))}
        )
    )
    return parse_numeric_values(
        cells, F.col("figure"), [*PAGE, *LONG_COLUMNS], required=["date"]
    )


def page_rejection_reason() -> Column:
    """Return the reason a page yields no rows, or null if it is usable. Parsing stops at the first valid date."""

    def is_daily_row(row: Column) -> Column:
        return F.exists(
            _extract_cell_texts(row, 1),
            lambda cell: month_day(
                trim_whitespace(cell), F.col("report_year")
            ).isNotNull(),
        )

    def get_rejection_reason(tables: Column) -> Column:
        return (
            F.when(tables.isNull(), "no_html")
            .when(F.size(tables) < 2, "too_few_tables")
            .when(
                ~F.exists(
                    tables,
                    lambda table: F.exists(
                        split_after_elements(table, "tr"), is_daily_row
                    ),
                ),
                "no_daily_rows",
            )
        )

    return evaluate_once(_extract_tables(2), get_rejection_reason)


def collect_options_volume(
    pages: DataFrame, last_month: date, first_month: date = FIRST_MONTH
) -> CollectionResult:
    """Parse all pages in a month range as in :func:`parse_daily_volumes`, without deduplicating captures."""
    pages_in_range = filter_pages_by_month_range(pages, first_month, last_month)
    problems = build_problem_rows(
        repartition_if_small(pages_in_range, "page_id"),
        "page",
        "page_id",
        page_rejection_reason(),
    )
    return CollectionResult(
        _parse_daily_rows(pages_in_range).drop(*MONTH, "fetched_at"), problems
    )


def get_latest_captures(
    table: DataFrame, is_usable: Column | bool = True
) -> dict[tuple[int, int], Capture | None]:
    """Return each month's latest capture that satisfies ``is_usable``. Collects one row per month to the driver."""
    latest_capture = F.max(F.when(F.lit(is_usable), F.struct("fetched_at", "page_id")))
    monthly_rows = table.groupBy(*MONTH).agg(latest_capture).collect()
    return {
        (year, month): capture and Capture(*capture)
        for year, month, capture in monthly_rows
    }


def filter_by_captures(table: DataFrame, captures: list[Capture]) -> DataFrame:
    """Return the rows for the given captures. The page ID predicate is pushed down to the scan."""
    return table.filter(
        f"page_id in ({', '.join(f'{capture.page_id}L' for capture in captures) or 'null'})"
    )


def get_latest_usable_captures(pages: DataFrame) -> dict[tuple[int, int], Capture]:
    """Return each month's latest capture that yields at least one row.

    This is almost always the latest capture, which can be identified without reading any HTML. A month's other pages
    are checked only if that capture is unusable.
    """
    is_usable = page_rejection_reason().isNull()
    captures = get_latest_captures(
        filter_by_captures(pages, list(get_latest_captures(pages).values())), is_usable
    )
    fallback_months = [
        year * 100 + month
        for (year, month), capture in captures.items()
        if capture is None
    ]
    if fallback_months:
        captures |= get_latest_captures(
            pages.filter(
                F.expr("report_year * 100 + report_month").isin(fallback_months)
            ),
            is_usable,
        )
    return {month: capture for month, capture in captures.items() if capture}


def check_totals(pages: DataFrame) -> DataFrame:
    """Reconcile daily sums with the stated total for each metric column in each page's first table.

    Pages without a total row are skipped.
    """

    def parse_volume(row: Column) -> Column:
        cell = F.get(row["cells"], "col_no")
        return F.when(
            full_match_trimmed(cell, "(?:,*+[0-9]){1,15},*+"),
            F.replace(cell, F.lit(",")).try_cast("bigint"),
        )

    total_row = F.get(F.filter("rows", lambda row: row["label"] == TOTAL_LABEL), 0)
    daily_rows = F.filter("rows", lambda row: full_match(row["label"], DAY_LABEL))
    col_nos = F.when(
        F.isnotnull("total"), F.sequence(F.lit(1), F.lit(len(OPTIONS_METRICS)))
    )
    daily_sum = F.aggregate(
        "days",
        F.lit(0).cast("bigint"),
        lambda acc, row: acc + F.zeroifnull(parse_volume(row)),
    )
    return (
        repartition_if_small(pages, "page_id")
        .select(
            "page_id",
            _extract_labelled_rows(F.get(_extract_tables(1), 0)).alias("rows"),
        )
        .select("page_id", total_row.alias("total"), daily_rows.alias("days"))
        .withColumn("col_no", F.explode(col_nos))
        .select(
            "page_id",
            "col_no",
            daily_sum.alias("daily_sum"),
            parse_volume(F.col("total")).alias("stated_total"),
        )
        .withColumn("agrees", F.equal_null("daily_sum", "stated_total"))
    )


def plan_months(pages: DataFrame, start: date, end: date, as_of: date) -> DataFrame:
    """List each month from ``start`` to the earlier of ``end`` and ``as_of``, with its file name and capture stats."""
    effective_end = min(end, as_of)
    months = pages.sparkSession.range(
        _month_index(start), _month_index(effective_end) + 1, numPartitions=1
    ).selectExpr("int(id div 12) as report_year", "int(id % 12 + 1) as report_month")
    capture_stats = (
        filter_pages_by_month_range(pages, start, effective_end)
        .filter("html is not null")
        .groupBy(*MONTH)
        .agg(
            F.count("*").alias("captures"), F.max("fetched_at").alias("last_fetched_at")
        )
    )
    return (
        months.withColumn(
            "month_file", F.format_string("%1$04d/%1$04d_%2$02d.csv", *MONTH)
        )
        .join(capture_stats, list(MONTH), "left")
        .fillna({"captures": 0})
    )
