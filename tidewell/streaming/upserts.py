"""Streaming upserts. The latest version of each record is kept, so late and replayed batches are safe to process."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewell.plans.months import refresh_months
from tidewell.sources.economic import newest_pulls, drop_missing_observations
from tidewell.sources.tables import SCHEMAS
from tidewell.sources.volume import FIRST_MONTH
from tidewell.storage.layers import LayeredTable
from tidewell.streaming.triggers import start


def get_current_values_table(spark: SparkSession, output_folder: str) -> LayeredTable:
    """Return the target table of :func:`upsert_observations`: the latest value and timestamp per series and date."""
    return LayeredTable(
        spark, f"{output_folder}/current", SCHEMAS["econ_observations"], newest_pulls
    )


def upsert_observations(
    observations: DataFrame, output_folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of observations into the table returned by :func:`get_current_values_table`.

    Each micro-batch is appended as a layer. A missing value never overwrites a stored one.
    """

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        get_current_values_table(batch.sparkSession, output_folder).append(batch)

    return start(
        drop_missing_observations(observations).writeStream.foreachBatch(upsert_batch),
        output_folder,
        every,
    )


def stream_monthly_volumes(
    pages: DataFrame,
    output_folder: str,
    last_month: date,
    first_month: date = FIRST_MONTH,
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite a month of volume data whenever a newer valid snapshot of that month arrives."""

    def refresh_batch(batch: DataFrame, _batch_id: int) -> None:
        refresh_months(batch, output_folder, last_month, first_month)

    return start(pages.writeStream.foreachBatch(refresh_batch), output_folder, every)
