"""Names of the eight data sources, and helpers for normalizing and filtering them."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.text import lookup_value

# Catalog sources are fetched once per catalog entry. Direct sources publish all series in one workbook or page.
CATALOG_SOURCES = ("yahoo", "fred", "eia")
DIRECT_SOURCES = ("baker", "finra", "sp500", "usda", "occ")
ALL_SOURCES = CATALOG_SOURCES + DIRECT_SOURCES

# Maps catalog source names to data lake names where they differ.
CATALOG_ALIASES = {"bkr": "baker"}


def lake_source(
    catalog_source: Column, aliases: dict[str, str] = CATALOG_ALIASES
) -> Column:
    """Normalize a catalog source name to the name used in the data lake."""
    name = F.lower(catalog_source)
    return lookup_value(name, aliases, default=name)


def parse_sources(
    sources: str | Iterable[str] | None, strict: bool = False
) -> list[str]:
    """Parse source names from a comma-separated string or iterable, ignoring case and surrounding whitespace.

    None, empty input or ``all`` selects every source. Unknown names are ignored, or raise ``ValueError`` if ``strict``.
    """
    parts = sources.split(",") if isinstance(sources, str) else sources or ()
    names = {part.strip().lower() for part in parts} - {""}
    if not names or names == {"all"}:
        return list(ALL_SOURCES)
    unknown = sorted(names.difference(ALL_SOURCES))
    if unknown and strict:
        raise ValueError(
            f"Unknown sources: {', '.join(unknown)}. Choose from {', '.join(ALL_SOURCES)}"
        )
    return [source for source in ALL_SOURCES if source in names]


def filter_sources(df: DataFrame, sources: str | Iterable[str] | None) -> DataFrame:
    """Filter rows to the given sources, or return all rows if ``sources`` is None."""
    return (
        df
        if sources is None
        else df.filter(F.lower("source").isin(parse_sources(sources)))
    )
