"""Streaming query startup. Checkpoints are stored with the output, so a restart resumes where the last run stopped."""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(
    writer: DataStreamWriter, output_folder: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query that runs at ``trigger_interval``, e.g. ``"1 minute"``.

    Without an interval, process all available data and block until the query terminates.
    """
    writer = writer.option("checkpointLocation", f"{output_folder}/_progress")
    if trigger_interval:
        return writer.trigger(processingTime=trigger_interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
