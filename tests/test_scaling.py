"""Test that code paths for large inputs give the same results and that physical plans remain scalable."""

import random
import re
from datetime import date, datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    write_landed_table,
    rows,
    settings,
)
from tests.test_queries_match_sql import QUERIES, STATEMENTS
from tidewell.operators import joins
from tidewell.plans.collection import CollectionRun
from tidewell.session import literal_table, materialize, shared_folder

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, sample_folder, capsys, monkeypatch):
    """Return a function that captures a query's physical plan, with repartitioning of small inputs disabled."""
    monkeypatch.setattr(joins, "BYTES_PER_TASK", 0)

    def explain(name):
        QUERIES[name](spark, sample_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 2)
    keys = ["hot"] * 90 + [None] * 40 + ["warm"] * 30 + ["unlisted"] * 20 + ["cold"]
    facts_df = literal_table(
        spark, [(key, i % 7) for i, key in enumerate(keys)], "key string, number int"
    )
    lookup_df = literal_table(
        spark,
        [("hot", 1), ("hot", 2), ("warm", 3), ("cold", 4), (None, 5)],
        "key string, label int",
    )
    assert_rows_equal(
        joins.join_salted(facts_df, lookup_df, ["key"], ["number"], how, 10),
        rows(facts_df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize(
    "spread_by", ["id", "key"], ids=["different rows", "exact copies"]
)
def test_salted_join_distributes_skewed_key_across_partitions(spark, spread_by):
    facts_df = spark.range(30_000, numPartitions=60).selectExpr(
        "id", "if(id % 3 = 0, 0, id) as key"
    )
    lookup_df = spark.range(30_000).toDF("key")
    with settings(
        spark,
        NO_BROADCAST
        | {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "20"},
    ):
        joined_df = joins.join_salted(
            facts_df, lookup_df, ["key"], [spread_by], "inner", 200
        )
        partition_sizes = [
            count
            for _, count in rows(joined_df.groupBy(F.spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3_000


def test_small_file_with_large_expanded_size_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "TINY_ESTIMATE_BYTES", 0)
    compressed_df = materialize(
        spark.range(1000).withColumn("text", F.lit("x" * 1000)), "test"
    )
    assert joins.fits_broadcast(compressed_df)
    assert not joins.fits_broadcast(
        compressed_df.selectExpr("*", "explode(sequence(1, 100))")
    )


def test_keys_above_row_limit_are_not_inlined(spark):
    keys_df = spark.range(10)
    assert joins.inline_if_small(keys_df, max_rows=9) is keys_df
    assert_rows_equal(joins.inline_if_small(keys_df, max_rows=10), rows(keys_df))


@pytest.mark.parametrize(
    "name",
    [
        "combine_sources_long",
        "workbook_history_merge",
        "farm_indicators_long",
        "sheet_to_records",
        "sheet_standardize",
        "snapshot_diff",
        "snapshot_archive_write",
        "newest_rows_preview",
        "renamed_series_groups",
    ],
)
def test_queries_match_reference_sql_with_salted_joins(
    spark, sample_folder, monkeypatch, name
):
    monkeypatch.setattr(joins, "BYTES_PER_TASK", 0)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 20)
    with settings(spark, NO_BROADCAST):
        assert_matches_sql(
            QUERIES[name](spark, sample_folder), sample_folder, STATEMENTS[name]
        )


def test_long_revision_histories_match_reference_sql(spark, tmp_path):
    rng = random.Random(1)
    timestamps = [datetime(2025, 5, 1) + timedelta(hours=5 * i) for i in range(200)]
    snapshot_rows = [
        (
            f"S{weight}",
            "fred",
            "value",
            date(2024, 1, 1),
            rng.choice([1.0] * weight + [2.0]),
            *[None] * 4,
            snapshot_at,
        )
        for weight in (0, 1, 5, 40)
        for snapshot_at in rng.choices(timestamps, k=150)
    ]
    write_landed_table(tmp_path, "snapshot_rows", snapshot_rows)
    assert_matches_sql(
        QUERIES["revision_history"](spark, str(tmp_path)),
        tmp_path,
        STATEMENTS["revision_history"],
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("options_volume_collect", 0),
        ("options_volume_totals_check", 0),
        ("download_link_resolution", 0),
        ("price_bars_collect", 0),
        ("latest_snapshot_read", 0),
        ("rig_counts_collect", 0),
        ("farm_income_collect", 0),
        ("snapshot_diff", 1),
        ("index_earnings_collect", 1),
        ("month_end_panel", 2),
        ("outlier_clipping", 2),
    ],
)
def test_number_of_shuffles(plan_of, name, shuffles):
    assert len(re.findall(r"(?m)^\(\d+\) Exchange", plan_of(name))) == shuffles


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(series_id,POLRATE1D\).*LessThanOrEqual\(date",
        plan_of("series_slice"),
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date,2025-03-30\)",
        plan_of("trailing_month_summary"),
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(snapshot_at,2025",
        plan_of("latest_snapshot_read"),
    )
    assert "ReadSchema: struct<symbol:string,date:date>" in plan_of("series_coverage")


@pytest.mark.parametrize(
    "name", ["econ_series_collect", "price_bars_collect", "newest_rows_preview"]
)
def test_date_filters_are_pushed_down(plan_of, name):
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(date,", plan_of(name))


@pytest.mark.parametrize("source", ["fred", "yahoo"])
def test_one_week_load_pushes_date_filters_through_salted_join(
    spark, sample_folder, plan_of, capsys, source
):
    run = CollectionRun(
        spark,
        sample_folder,
        "unused",
        date(2025, 6, 30),
        datetime.min,
        start=date(2025, 6, 24),
    )
    with settings(spark, NO_BROADCAST):
        run.collect(source).rows.explain("formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date,2025-06-24.*LessThan",
        capsys.readouterr().out,
    )


@pytest.mark.parametrize(
    "name", ["monthly_price_bars", "year_over_year_change", "lake_as_known_at"]
)
def test_latest_row_selection_avoids_sort_aggregate(plan_of, name):
    assert "SortAggregate" not in plan_of(name)


def test_latest_values_sort_only_rows_after_cutoff(plan_of):
    assert re.search(
        r"Sort \(\d+\)\n.*Project.*\n.*BroadcastHashJoin",
        plan_of("latest_value_per_symbol"),
    )


def test_collection_run_reads_sheet_cells_in_one_query(
    spark, sample_folder, monkeypatch
):
    inputs_per_write = []
    original_write = DataFrameWriter.parquet

    def spy_on_write(writer, *args, **kwargs):
        inputs_per_write.append(" ".join(writer._df.inputFiles()))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on_write)
    with settings(spark, NO_BROADCAST):
        summary_df = QUERIES["raw_collection_run"](
            spark, sample_folder, "baker,finra,sp500,usda"
        )
    assert_rows_equal(summary_df.select("status"), [("ok",)] * 4)
    assert sum("sheet_cells" in inputs for inputs in inputs_per_write) == 1


def test_intermediate_tables_are_written_to_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert all(
                str(tmp_path) in file
                for file in materialize(spark.range(3), "test").inputFiles()
            )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
