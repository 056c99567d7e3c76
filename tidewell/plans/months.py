"""Refresh the monthly partitions of volume data from captured pages."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidewell.functions.dates import format_snapshot_id
from tidewell.session import run_concurrently
from tidewell.sources import volume
from tidewell.storage.months import MonthStore
from tidewell.storage.snapshots import SnapshotStore


def month_store(spark: SparkSession, output_folder: str) -> MonthStore:
    """Return the store of monthly partitions under ``output_folder``."""
    return MonthStore(spark, f"{output_folder}/months")


def refresh_months(
    pages: DataFrame,
    output_folder: str,
    last_month: date,
    first_month: date = volume.FIRST_MONTH,
    stamp: datetime | None = None,
) -> list[tuple[int, int]]:
    """Overwrite each month that has a usable capture in ``pages`` newer than the stored one, and return those months.

    Refreshes are therefore idempotent and order-independent. If ``stamp`` is given, the rows of this run's latest
    captures are also saved as one Parquet snapshot under ``<output_folder>/passes``.
    """
    spark = pages.sparkSession
    store = month_store(spark, output_folder)
    incoming = volume.get_latest_usable_captures(
        volume.filter_pages_by_month_range(pages, first_month, last_month)
    )
    stored = volume.get_latest_captures(store.read(incoming))
    updates = {
        month: capture
        for month, capture in incoming.items()
        if month not in stored or capture > stored[month]
    }

    write_tasks = []
    if incoming:
        volumes_df = volume.parse_daily_volumes(
            volume.filter_by_captures(pages, list(incoming.values()))
        )
        if updates:
            write_tasks.append(
                partial(
                    store.replace,
                    volume.filter_by_captures(volumes_df, list(updates.values())),
                )
            )
        if stamp:
            snapshot_store = SnapshotStore(spark, f"{output_folder}/passes")
            write_tasks.append(
                partial(
                    snapshot_store.save,
                    volume.SOURCE,
                    format_snapshot_id(stamp),
                    volumes_df,
                )
            )
    run_concurrently(spark, *write_tasks)
    return sorted(updates)
