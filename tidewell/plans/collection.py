"""The collection job: read the catalog, normalise each source, save one snapshot per source, and report."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewell.analytics.entries import compute_entry_outcomes, count_outcomes_by_source
from tidewell.functions.dates import validate_date_range, format_snapshot_id
from tidewell.session import literal_table, run_concurrently
from tidewell.sources import volume
from tidewell.sources.catalog import (
    plan_fetches,
    read_catalog,
    require_entries,
    unknown_source_entries,
    with_standard_columns,
)
from tidewell.sources.collected import CollectionResult, select_valid_rows
from tidewell.sources.earnings import collect_index_earnings
from tidewell.sources.economic import collect_economic_series
from tidewell.sources.energy import collect_energy_series
from tidewell.sources.farm import collect_farm_income
from tidewell.sources.margin import collect_margin_statistics
from tidewell.sources.names import (
    ALL_SOURCES,
    CATALOG_SOURCES,
    DIRECT_SOURCES,
    lake_source,
)
from tidewell.sources.prices import collect_price_bars
from tidewell.sources.rig_counts import collect_rig_counts
from tidewell.sources.tables import read_table, read_vendor_table, table_path
from tidewell.sources.validation import validation_aggregates, validate_from_counts
from tidewell.sources.workbooks import SheetRows, Workbooks
from tidewell.storage.committed import PartitionWrite
from tidewell.storage.folders import Folders
from tidewell.storage.snapshots import SnapshotStore

log = logging.getLogger(__name__)

# Catalog entries with an unknown source are reported under this name.
CATALOG = "catalog"
SUMMARY_SCHEMA = "source string, status string, snapshot_id string, row_count bigint, first_date date, last_date date"

# Maps each catalog source to the (reader, collector) pair for its landed responses.
CATALOG_COLLECTORS = {
    "yahoo": (partial(read_vendor_table, name="price_bars"), collect_price_bars),
    "fred": (partial(read_table, name="econ_observations"), collect_economic_series),
    "eia": (partial(read_table, name="energy_responses"), collect_energy_series),
}
WORKBOOK_COLLECTORS = {
    "baker": collect_rig_counts,
    "finra": collect_margin_statistics,
    "sp500": collect_index_earnings,
    "usda": collect_farm_income,
}


@dataclass(frozen=True)
class SourceOutcome:
    """The result of collecting one source: ``ok`` with its snapshot, ``empty`` or ``failed``."""

    status: str
    snapshot: PartitionWrite | None = None


@dataclass(frozen=True)
class CollectionRun:
    """One run over landed inputs. All outputs are keyed by ``stamp``, so reruns are idempotent.

    Under ``output_folder``, snapshots go to ``raw``, validation results to ``validation`` and reports of unusable
    inputs to ``problems``. ``start`` overrides the start of every catalog entry and the first month of volume data;
    workbooks are always loaded in full. The catalog is read from the landed table unless ``catalog_path`` is set.
    """

    spark: SparkSession
    input_folder: str
    output_folder: str
    as_of: date
    stamp: datetime
    sources: list[str] = field(default_factory=lambda: list(ALL_SOURCES))
    start: date | None = None
    catalog_path: str | None = None

    def __post_init__(self):
        if self.start:
            validate_date_range(self.start, self.as_of)
        if unknown := set(self.sources).difference(ALL_SOURCES):
            raise ValueError(f"Unknown sources: {', '.join(sorted(unknown))}")

    @property
    def snapshot_id(self) -> str:
        return format_snapshot_id(self.stamp)

    @property
    def _catalog_path(self) -> str:
        return self.catalog_path or table_path(self.input_folder, "symbol_catalog")

    @cached_property
    def catalog(self) -> DataFrame:
        return read_catalog(self.spark, self._catalog_path, allow_empty=True)

    @cached_property
    def plan(self) -> DataFrame:
        return plan_fetches(self.catalog, self.as_of, self.start)

    @cached_property
    def snapshots(self) -> SnapshotStore:
        return SnapshotStore(self.spark, f"{self.output_folder}/raw")

    @cached_property
    def problems(self) -> SnapshotStore:
        return SnapshotStore(self.spark, f"{self.output_folder}/problems")

    def collect(
        self, source: str, workbooks: "_SharedWorkbooks | None" = None
    ) -> CollectionResult:
        """Return one source's rows and problems, reading only that source's inputs."""
        if source in CATALOG_COLLECTORS:
            reader, collector = CATALOG_COLLECTORS[source]
            landed = reader(self.spark, self.input_folder)
            # The run's date range covers every entry's range, and a literal predicate is pushed down to the scan.
            in_range = F.expr(
                f"date(date) between date'{self.start or date.min}' and date'{self.as_of}'"
            )
            return collector(
                self.plan,
                landed.filter(in_range) if "date" in landed.columns else landed,
            )
        if source in WORKBOOK_COLLECTORS:
            return WORKBOOK_COLLECTORS[source](
                (workbooks or _SharedWorkbooks(self, [source])).rows()
            )
        pages = read_table(self.spark, self.input_folder, "volume_pages")
        return volume.collect_options_volume(
            pages, self.as_of, self.start or volume.FIRST_MONTH
        )

    def collect_all(self) -> dict[str, CollectionResult]:
        """Run :meth:`collect` concurrently for every selected source."""
        workbooks = _SharedWorkbooks(self, self.sources)
        results = run_concurrently(
            self.spark,
            *(partial(self.collect, source, workbooks) for source in self.sources),
        )
        return dict(zip(self.sources, results))

    def report(self, source: str, problems: DataFrame) -> None:
        """Save a source's unusable inputs, if it has any, and log where to find them."""
        if saved := self.problems.save(source, self.snapshot_id, problems):
            log.warning(
                "Some inputs of %s could not be used; they are listed in %s",
                source,
                saved.path,
            )

    def save_sources(self) -> dict[str, SourceOutcome]:
        """Save a snapshot of each selected source, skipping those that already have one for this ``stamp``.

        The inputs of skipped sources are not read. A missing or empty catalog fails the run before any write.
        """
        require_entries(self.catalog, self._catalog_path)
        report_unknown_sources = partial(
            self.report, CATALOG, unknown_source_entries(self.plan)
        )
        existing = {
            source: self.snapshots.find(source, self.snapshot_id)
            for source in self.sources
        }
        pending = [source for source, snapshot in existing.items() if not snapshot]
        workbooks = _SharedWorkbooks(self, pending)
        save_tasks = (
            partial(self._save_source, source, workbooks) for source in pending
        )
        outcomes = dict(
            zip(
                pending,
                run_concurrently(self.spark, *save_tasks, report_unknown_sources),
            )
        )
        return {
            source: outcomes.get(source, SourceOutcome("ok", snapshot))
            for source, snapshot in existing.items()
        }

    def _save_source(self, source: str, workbooks: "_SharedWorkbooks") -> SourceOutcome:
        try:
            result = self.collect(source, workbooks)
            observation = Observation()
            # Commit the snapshot last, so that a source reported as failed never publishes a new latest snapshot.
            self.report(source, result.problems)
            rows = select_valid_rows(
                result.parsed.observe(
                    observation, *validation_aggregates(result.parsed, source)
                )
            )
            validate = partial(self._record_verdict, source, result.parsed, observation)
            snapshot = self.snapshots.write(
                source, self.snapshot_id, rows, before_commit=validate
            )
        except Exception:
            log.exception("Source %s failed; the others go on", source)
            return SourceOutcome("failed")
        return SourceOutcome("ok" if snapshot else "empty", snapshot)

    def _record_verdict(
        self, source: str, parsed: DataFrame, observation: Observation
    ) -> None:
        """Validate a source using the counts observed during its write, and save the result.

        Invalid rows are reported but do not block the commit.
        """
        counts = observation.get
        schema = ", ".join(f"{name} bigint" for name in counts)
        result = (
            validate_from_counts(
                literal_table(self.spark, [counts.values()], schema), parsed, source
            )
            .first()
            .asDict()
        )
        path = f"{self.output_folder}/validation/{source}/{self.snapshot_id}.json"
        Folders(self.spark, path).write_text(path, json.dumps(result))
        if result["verdict"] != "ok":
            log.warning("Validation of %s found faults: %s", source, result)


class _SharedWorkbooks:
    """A thread-safe cache of several sources' sheet rows, loaded in a single scan on first access."""

    def __init__(self, run: CollectionRun, sources: Sequence[str]):
        self._run = run
        self._sources = [source for source in sources if source in WORKBOOK_COLLECTORS]
        self._lock = Lock()
        self._rows = None

    def rows(self) -> SheetRows:
        with self._lock:
            if self._rows is None:
                self._rows = Workbooks.read(
                    self._run.spark, self._run.input_folder
                ).gathered(self._sources)
            return self._rows


def run_collection(run: CollectionRun) -> DataFrame:
    """Run the collection and return one summary row per selected source, computed by reading back its snapshot."""
    outcomes = run.save_sources()
    saved = [outcome.snapshot for outcome in outcomes.values() if outcome.snapshot]
    source_stats = {
        source: stats for source, *stats in run.snapshots.bounds(saved).collect()
    }
    total_rows = sum(row_count for _, row_count, *_ in source_stats.values())
    log.info(
        "%d of %d sources had data: %d rows in %d snapshots",
        len(saved),
        len(outcomes),
        total_rows,
        len(saved),
    )
    defaults = None, 0, None, None
    summary = [
        (source, outcome.status, *source_stats.get(source, defaults))
        for source, outcome in outcomes.items()
    ]
    return literal_table(run.spark, summary, SUMMARY_SCHEMA)


def summarize_entries(run: CollectionRun, summary: DataFrame) -> DataFrame:
    """Summarize how many catalog entries yielded rows and what the run saved, per selected source with entries.

    A direct source delivers all its series at once, so all its entries count as successful if it produced any rows.
    """

    def read_saved_rows(source: str) -> DataFrame:
        if source in run.sources and run.snapshots.find(source, run.snapshot_id):
            return run.snapshots.read(source, run.snapshot_id).withColumnRenamed(
                "series_id", "symbol"
            )
        return literal_table(run.spark, [], "symbol string, date date")

    plan = run.plan.filter(F.col("source").isin(run.sources))
    outcomes = compute_entry_outcomes(
        plan, {source: read_saved_rows(source) for source in CATALOG_SOURCES}, run.as_of
    )
    entry_counts = (
        with_standard_columns(run.catalog)
        .groupBy(lake_source(F.col("source")).alias("source"))
        .count()
    )
    direct = entry_counts.join(
        summary.filter(F.col("source").isin(*DIRECT_SOURCES)), "source"
    )
    outcomes = outcomes.unionByName(
        direct.selectExpr("source", "count as entries", "row_count > 0 as has_data"),
        True,
    )
    return count_outcomes_by_source(outcomes).join(
        summary.drop("status", "snapshot_id"), "source"
    )
