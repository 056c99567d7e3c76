"""Store volume data as one plain CSV file per month. Each file contains the rows of exactly one page."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewell.session import literal_table
from tidewell.storage.folders import Folders
from tidewell.storage.named_files import CSV_OPTIONS, publish_csv

SCHEMA = (
    "report_year int, report_month int, page_id bigint, fetched_at timestamp_ntz, "
    "date date, symbol string, metric string, value double"
)


class MonthStore:
    """Monthly files stored at ``root/<year>/<month>/<year>_<month>.csv``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folders = Folders(spark, root)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the file for each month present in ``df``, leaving other months unchanged."""
        relative_path = F.format_string(
            "%1$04d/%2$02d/%1$04d_%2$02d.csv", "report_year", "report_month"
        )
        publish_csv(df, self.folders, relative_path, StructType.fromDDL(SCHEMA).names)

    def read(self, months: Collection[tuple[int, int]] | None = None) -> DataFrame:
        """Read all stored months, or only the given ``(year, month)`` pairs."""
        all_paths = self.folders.glob(f"{self.folders.root}/[0-9]*/[0-9]*/*.csv")
        paths = [
            path
            for path in all_paths
            if months is None or tuple(map(int, path.split("/")[-3:-1])) in months
        ]
        if not paths:
            return literal_table(self.spark, [], SCHEMA)
        return self.spark.read.options(**CSV_OPTIONS).csv(paths, SCHEMA)
