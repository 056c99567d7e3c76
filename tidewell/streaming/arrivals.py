"""Streaming file ingestion with exactly-once semantics across restarts and replays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewell.operators.grid import drop_null_cells, join_sheet_metadata
from tidewell.session import materialize
from tidewell.sources.files import is_finished
from tidewell.sources.landed import long_lines
from tidewell.sources.workbooks import Workbooks
from tidewell.storage.layers import LayeredTable
from tidewell.streaming.triggers import start

LINE_SCHEMA = (
    "drop_id bigint, line_no int, source string, date date, symbol string, metric string, value double, "
    "line string, problem string, outcome string"
)
REGISTRY_SCHEMA = "file_id bigint, source string, file_name string, created_at timestamp_ntz, sheets bigint, filled_cells bigint"

_FILE_LISTING_COLUMNS = ("file_id", "source", "file_name", "created_at")


def ingest_files(
    files: DataFrame, output_folder: str, every: str | None = None
) -> StreamingQuery:
    """Parse a stream of landed CSV files and append their lines to ``<output_folder>/lines``.

    Valid lines go to the ``outcome=ingested`` partition. Invalid lines keep their raw text and go to
    ``outcome=quarantined``. Both partitions are written in one pass and committed atomically.
    """
    is_invalid = F.isnotnull("problem")
    lines = long_lines(files).withColumns(
        {
            "line": F.when(is_invalid, F.col("line")),
            "outcome": F.when(is_invalid, "quarantined").otherwise("ingested"),
        }
    )
    writer = (
        lines.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", f"{output_folder}/lines")
    )
    return start(writer, output_folder, every)


def _read_lines(spark: SparkSession, output_folder: str) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA).parquet(f"{output_folder}/lines")


def read_ingested_lines(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the valid lines written by :func:`ingest_files`, in long format."""
    return (
        _read_lines(spark, output_folder)
        .filter("outcome = 'ingested'")
        .drop("line", "problem", "outcome")
    )


def read_quarantined_lines(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the lines quarantined by :func:`ingest_files`, with their rejection reasons."""
    quarantined = _read_lines(spark, output_folder).filter("outcome = 'quarantined'")
    return quarantined.select("drop_id", "line_no", "source", "line", "problem")


def register_workbooks(
    files: DataFrame, input_folder: str, output_folder: str, every: str | None = None
) -> StreamingQuery:
    """Register each finished workbook from a stream of file listings, with its sheet and non-null cell counts.

    Each micro-batch re-reads the sheet and cell tables in ``input_folder`` and computes counts only for its own
    workbooks, so a workbook's content must arrive no later than its listing.
    """

    def register_batch(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        counts = _count_sheets_and_cells(batch, Workbooks.read(spark, input_folder))
        _get_registry_table(spark, output_folder).append(
            batch.join(counts, "file_id", "left")
        )

    finished_files = files.filter(is_finished(F.col("file_name"))).select(
        *_FILE_LISTING_COLUMNS
    )
    return start(
        finished_files.writeStream.foreachBatch(register_batch), output_folder, every
    )


def read_registered_workbooks(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the workbook registry written by :func:`register_workbooks`."""
    return _get_registry_table(spark, output_folder).read()


def _count_sheets_and_cells(files: DataFrame, workbooks: Workbooks) -> DataFrame:
    """Count ``sheets`` and ``filled_cells`` per file. The sheet ID range filter is pushed down to the cell scan."""
    sheets = materialize(
        workbooks.sheets.join(files, "file_id", "left_semi").select(
            "sheet_id", "file_id"
        ),
        "sheets",
    )
    min_id, max_id = sheets.agg(F.min("sheet_id"), F.max("sheet_id")).first()
    cells = join_sheet_metadata(
        drop_null_cells(workbooks.cells).filter(
            F.col("sheet_id").between(min_id, max_id)
        ),
        sheets,
    )
    sheets_and_cells = sheets.selectExpr("file_id", "true as is_sheet").union(
        cells.selectExpr("file_id", "false")
    )
    return sheets_and_cells.groupBy("file_id").agg(
        F.expr("count_if(is_sheet) as sheets"),
        F.expr("count_if(not is_sheet) as filled_cells"),
    )


def _get_registry_table(spark: SparkSession, output_folder: str) -> LayeredTable:
    def deduplicate_files(df: DataFrame) -> DataFrame:
        count_exprs = (
            F.zeroifnull(F.max(name)).alias(name) for name in ("sheets", "filled_cells")
        )
        return df.groupBy(*_FILE_LISTING_COLUMNS).agg(*count_exprs)

    return LayeredTable(
        spark, f"{output_folder}/register", REGISTRY_SCHEMA, deduplicate_files
    )
