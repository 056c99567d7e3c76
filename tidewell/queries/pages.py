"""Queries over scraped web pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators.reshape import union_tables
from tidewell.queries.settings import AS_OF
from tidewell.sources import links, volume
from tidewell.sources.tables import read_table


def html_table_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the first two HTML tables of each volume page into cells with row and column indexes."""
    return volume.table_cells(read_table(spark, folder, "volume_pages"))


def options_volume_totals_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the sum of each page's daily volumes against its total row."""
    return volume.check_totals(read_table(spark, folder, "volume_pages"))


def month_fetch_plan(
    spark: SparkSession,
    folder: str,
    start: date = volume.FIRST_MONTH,
    end: date = date(2025, 12, 31),
    as_of: date = AS_OF,
) -> DataFrame:
    """List each month of volume data due by ``as_of`` and the number of times it has been fetched."""
    return volume.plan_months(
        read_table(spark, folder, "volume_pages"), start, end, as_of
    )


def links_by_text(
    spark: SparkSession, folder: str, phrase: str = "Rig Count"
) -> DataFrame:
    """Find links whose visible text contains ``phrase`` (case-insensitive)."""
    return links.find_links(
        read_table(spark, folder, "download_pages"), links.LinkRule(phrase)
    )


def link_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the download file name for each linked URL."""
    return links.name_linked_files(read_table(spark, folder, "download_pages"))


def download_link_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the workbook link and target file name for each download page."""
    return links.resolve_downloads(read_table(spark, folder, "download_pages"))


def access_denied_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return all download and volume pages, flagging access-denied responses."""
    page_dfs = (
        read_table(spark, folder, f"{kind}_pages").select(
            F.lit(kind).alias("page_kind"), "page_id", "html"
        )
        for kind in ("download", "volume")
    )
    return links.flag_access_denied(union_tables(page_dfs))
