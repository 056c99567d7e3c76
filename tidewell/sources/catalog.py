"""Read and normalize the symbol catalog, and build fetch plans from it."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewell.functions.dates import (
    date_range,
    format_range,
    iso_date,
    parse_date,
    range_status,
)
from tidewell.functions.numbers import is_finite, nan_to_null
from tidewell.functions.text import lookup_value
from tidewell.operators.columns import column
from tidewell.operators.joins import join_lookup
from tidewell.session import literal_table
from tidewell.sources.collected import KEPT, build_problem_rows
from tidewell.sources.names import (
    CATALOG_ALIASES,
    CATALOG_SOURCES,
    DIRECT_SOURCES,
    lake_source,
)
from tidewell.sources.tables import SCHEMAS, read_merged_schema, with_declared_types
from tidewell.storage.folders import Folders

TABLE = "symbol_catalog"

# Accepted names for the catalog's source column, in order of precedence.
SOURCE_COLUMNS = ("source", "string_source", "data_source")

# Default start date per source, for entries that do not specify one.
DEFAULT_STARTS = {
    "yahoo": "1990-01-01",
    "baker": "2000-01-01",
    "finra": "2010-01-01",
    "sp500": "2000-01-01",
    "usda": "2000-01-01",
}
EARLIEST_START = "1900-01-01"

# Calendar frequencies: daily for prices, month-end for economic and energy series, year-end otherwise.
FREQUENCIES = {"yahoo": "D", "fred": "M", "eia": "M"}

NOT_APPLICABLE = -1.0

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class CatalogError(ValueError):
    """Raised when the catalog is missing or empty."""


def read_catalog(
    spark: SparkSession, path: str, allow_empty: bool = False
) -> DataFrame:
    """Read the catalog from Parquet (if the path ends in ``.parquet``) or CSV.

    The catalog is maintained manually, so its columns come from the file and declared types are applied by name.
    Raises :class:`CatalogError` if the catalog is missing, or if it is empty and ``allow_empty`` is false.
    """
    if not Folders(spark, path).exists(path):
        raise CatalogError(f"There is no symbol catalog at {path}")
    if path.rstrip("/").endswith(".parquet"):
        catalog = spark.read.schema(
            with_declared_types(read_merged_schema(spark, path), TABLE)
        ).parquet(path)
    else:
        catalog = _read_csv(spark, path)
    if not allow_empty:
        require_entries(catalog, path)
    return catalog


def require_entries(catalog: DataFrame, path: str) -> None:
    """Raise :class:`CatalogError` if the catalog read from ``path`` is empty."""
    if catalog.isEmpty():
        raise CatalogError(f"The symbol catalog at {path} has no entries")


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV catalog with multiline quoted fields. In CRLF files, embedded line breaks are read as LF."""
    header = (
        spark.read.csv(path, multiLine=True, **_CSV_OPTIONS).columns
        or StructType.fromDDL(SCHEMAS[TABLE]).names
    )
    schema = with_declared_types(
        (StructField(name, StringType()) for name in header), TABLE
    )
    catalog = spark.read.csv(
        path, schema, multiLine=True, enforceSchema=False, **_CSV_OPTIONS
    )
    if "float_expense_ratio" not in header:
        return catalog
    return catalog.withColumn(
        "float_expense_ratio", nan_to_null(F.col("float_expense_ratio"))
    )


def write_catalog_csv(catalog: DataFrame, path: str) -> None:
    """Write the catalog to a new directory as standard CSV that round-trips through :func:`read_catalog`."""
    catalog.write.csv(path, **_CSV_OPTIONS)


def with_expense_ratio(catalog: DataFrame) -> DataFrame:
    """Add ``expense_ratio``, replacing the "not applicable" sentinel with null."""
    return catalog.withColumn(
        "expense_ratio", F.nullif("float_expense_ratio", F.lit(NOT_APPLICABLE))
    )


def expense_ratios(catalog: DataFrame, source: str) -> DataFrame:
    """Return the maximum finite, non-negative ``expense_ratio`` per symbol for one source."""
    ratio = (
        F.col("float_expense_ratio")
        if "float_expense_ratio" in catalog.columns
        else F.lit(None).cast("double")
    )
    valid_entries = catalog_for_source(catalog, source).filter(
        is_finite(ratio) & (ratio >= 0)
    )
    return valid_entries.groupBy("symbol").agg(F.max(ratio).alias("expense_ratio"))


def build_catalog(
    spark: SparkSession, source: str, symbols: Iterable[str], start: date
) -> DataFrame:
    """Build a catalog from a list of symbols with the same source and start date."""
    entries = [(symbol, source, start.isoformat()) for symbol in symbols]
    return literal_table(
        spark, entries, "symbol string, source string, date_series_start string"
    )


def with_standard_columns(catalog: DataFrame) -> DataFrame:
    """The catalog with text columns for symbol, source, description and both dates; null where it lacks one."""
    existing_cols = catalog.columns

    def resolve_column(*names: str) -> Column:
        return next(
            (F.col(name) for name in names if name in existing_cols), F.lit(None)
        ).cast("string")

    standard_cols = {
        name: resolve_column(name)
        for name in ("symbol", "description", "date_series_start", "date_series_end")
    }
    return catalog.withColumns(
        standard_cols | {"source": resolve_column(*SOURCE_COLUMNS)}
    )


def catalog_for_source(catalog: DataFrame, source: str) -> DataFrame:
    """Filter the catalog to one source, matching its catalog or data lake name case-insensitively."""
    return with_standard_columns(catalog).filter(
        lake_source(F.col("source")) == lake_source(F.lit(source))
    )


def filter_symbol_driven_entries(catalog: DataFrame) -> DataFrame:
    """Drop direct-source entries, which are informational only. Entries with a null source are retained."""
    catalog_names = {lake_name: name for name, lake_name in CATALOG_ALIASES.items()}
    direct_sources = [catalog_names.get(source, source) for source in DIRECT_SOURCES]
    return with_standard_columns(catalog).filter(
        F.isnull("source") | ~F.lower("source").isin(direct_sources)
    )


def prepare_catalog(
    catalog: DataFrame, source: str | None = None, default_start: date | None = None
) -> DataFrame:
    """Prepare entries for fetching: drop those missing a symbol or source, and normalize start dates.

    A null start falls back to ``default_start``, then to the source's default. Unparseable values are left unchanged.
    ``start_origin`` records which case applied: ``default``, ``parsed`` or ``unreadable``.
    """
    entries = (
        catalog_for_source(catalog, source)
        if source
        else with_standard_columns(catalog)
    )
    raw_start = F.col("date_series_start")
    fallback_start = (
        F.lit(str(default_start))
        if default_start
        else lookup_value(F.col("source"), DEFAULT_STARTS, EARLIEST_START)
    )
    origin = (
        F.when(raw_start.isNull(), "default")
        .when(F.isnull("parsed"), "unreadable")
        .otherwise("parsed")
    )
    return (
        entries.dropna(subset=["symbol", "source"])
        .withColumns(
            {
                "source": lake_source(F.col("source")),
                "parsed": parse_date(raw_start).cast("string"),
            }
        )
        .select(
            "symbol",
            "source",
            F.coalesce("parsed", raw_start, fallback_start).alias("date_series_start"),
            origin.alias("start_origin"),
        )
    )


def plan_fetches(
    catalog: DataFrame, as_of: date, start: date | None = None
) -> DataFrame:
    """Return the date range to fetch for each symbol-driven entry, or a ``status`` explaining why it is skipped.

    Start dates must be in plain ``Y-M-D`` format; ``start``, if given, overrides them all. ``entry`` is a
    human-readable identifier: the symbol, falling back to the description and then to the full row as JSON.
    """
    start_date = F.lit(start) if start else iso_date(F.col("date_series_start"))
    status = (
        F.when(
            F.isnull("source") | ~F.col("source").isin(*CATALOG_SOURCES),
            "unknown_source",
        )
        .when(F.isnull("symbol"), "no_symbol")
        .when(F.isnull("start_date"), "bad_start")
        .otherwise("planned")
    )
    is_planned = F.col("status") == "planned"
    entry_label = F.coalesce("symbol", "description", F.to_json(F.struct("*"))).alias(
        "entry"
    )
    return (
        filter_symbol_driven_entries(catalog)
        .select(
            F.lower("source").alias("source"),
            "symbol",
            start_date.alias("start_date"),
            entry_label,
        )
        .select("entry", "source", "symbol", status.alias("status"), "start_date")
        .withColumns(
            {
                "start_date": F.when(is_planned, F.col("start_date")),
                "end_date": F.when(is_planned, F.lit(as_of)),
            }
        )
    )


def planned_entries(plan: DataFrame, source: str) -> DataFrame:
    """Return ``symbol, start_date, end_date`` for one source's planned entries."""
    return (
        plan.filter(F.col("source") == source)
        .filter("status = 'planned'")
        .select("symbol", "start_date", "end_date")
    )


def skipped_entries(plan: DataFrame, source: str) -> DataFrame:
    """Return problem rows for one source's entries that cannot be fetched."""
    skipped = plan.filter(F.col("source") == source).filter("status <> 'planned'")
    return build_problem_rows(skipped, "catalog_entry", "entry", F.col("status"))


def unknown_source_entries(plan: DataFrame) -> DataFrame:
    """Return problem rows for entries with an unknown (e.g. misspelled) source."""
    return build_problem_rows(
        plan.filter("status = 'unknown_source'"),
        "catalog_entry",
        "entry",
        F.col("status"),
    )


def select_planned(
    observations: DataFrame, plan: DataFrame, source: str, join_key: str
) -> DataFrame:
    """Filter observations to the planned symbols and date ranges, returning one copy per matching entry.

    Parsed rows with a null date match no range, but are retained so that validation can count them.
    """
    entries = planned_entries(plan, source).withColumnRenamed("symbol", join_key)
    joined = join_lookup(
        observations,
        entries,
        [join_key],
        spread_by=[column(name) for name in observations.columns],
    )
    is_undated = F.isnull("date") if KEPT in observations.columns else F.lit(False)
    return joined.filter(
        F.expr("date between start_date and end_date") | is_undated
    ).select(observations["*"])


def check_ranges(catalog: DataFrame) -> DataFrame:
    """Parse each entry's start and end dates, and add the range's validation status and display text."""
    start = F.col("start_date")
    end = F.col("end_date")
    return (
        with_standard_columns(catalog)
        .select(
            "symbol",
            "source",
            parse_date(F.col("date_series_start")).alias("start_date"),
            parse_date(F.col("date_series_end")).alias("end_date"),
        )
        .withColumns(
            {"status": range_status(start, end), "range_text": format_range(start, end)}
        )
    )


def count_entries(catalog: DataFrame) -> DataFrame:
    """Count entries per raw source value, and add the catalog's total row count and date column names."""
    date_columns = ",".join(name for name in catalog.columns if "date" in name.lower())
    return (
        with_standard_columns(catalog)
        .filter("source is not null")
        .groupBy("source")
        .agg(F.count("*").alias("entries"))
        .withColumns(
            {
                "total_entries": catalog.agg(F.count("*")).scalar(),
                "date_columns": F.lit(date_columns),
            }
        )
    )


def expand_calendars(catalog: DataFrame) -> DataFrame:
    """Generate the distinct expected dates for each symbol at its source's frequency.

    Overlapping entries are trimmed to disjoint ranges before exploding. This avoids shuffling the dates, which
    outnumber the entries by hundreds to one. Each window partition has at most one range per start date.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    frequency = F.col("frequency")
    preceding_window = (
        Window.partitionBy("symbol", "frequency")
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    dates = lookup_value(
        frequency, {code: date_range(start, end, code) for code in "DMY"}
    )
    return (
        check_ranges(catalog.filter("symbol is not null"))
        .groupBy(
            "symbol",
            lookup_value(F.lower("source"), FREQUENCIES, "Y").alias("frequency"),
            start,
        )
        .agg(F.max(end).alias("end_date"))
        .filter(start <= end)
        .withColumn(
            "start_date",
            F.greatest(start, F.date_add(F.max(end).over(preceding_window), 1)),
        )
        .select("symbol", "frequency", F.explode(dates).alias("date"))
    )
