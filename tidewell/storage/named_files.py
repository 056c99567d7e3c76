"""Write plain CSV files with caller-defined names, for consumers that do not use Spark or this library."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.storage.folders import Folders

# Standard CSV with a header, preserving surrounding whitespace, quotes and fractional seconds.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def publish_csv(
    rows: DataFrame, folders: Folders, file: Column, columns: Sequence[str]
) -> list[str]:
    """Write each row to its ``file`` under the root, selecting and sorting by ``columns``. Return the file names.

    Each file is streamed by a single task to a hidden staging path without a ``.csv`` extension. Files are renamed only
    after all are complete, so each is replaced atomically. Files that receive no rows are left unchanged.
    """
    spark = rows.sparkSession
    # Set the partition count explicitly, because sizing by bytes ignores the overhead of opening many small files.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    output_df = rows.select(F.hex(file).alias("file"), *columns)
    partitioned_df = output_df.repartition(num_partitions, "file").sortWithinPartitions(
        output_df.columns
    )
    with folders.drafts() as staging_dir:
        partitioned_df.write.options(
            **CSV_OPTIONS, extension="tmp", maxRecordsPerFile=0
        ).partitionBy("file").csv(staging_dir)
        staged_paths = folders.glob(f"{staging_dir}/file=*/part-*")
        file_names = [
            bytes.fromhex(staged_path.split("/")[-2].removeprefix("file=")).decode()
            for staged_path in staged_paths
        ]
        for staged_path, file_name in zip(staged_paths, file_names):
            folders.publish(staged_path, f"{folders.root}/{file_name}")
    return file_names
