"""Tests for the built-in queries on the sample tables, using reference SQL or held-out accuracy."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql
from tidewell.llm import queries, queries_sql
from tidewell.sources.tables import table_path


@pytest.mark.parametrize(
    "name", ["exact_copy_groups", "near_copy_components", "target_likeness"]
)
def test_query_matches_reference_sql(spark, sample_folder, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_folder),
        sample_folder,
        getattr(queries_sql, name.upper()),
    )


@pytest.mark.parametrize(
    "query, table, is_right, accuracy",
    [
        (queries.document_languages, "documents", "lang_pred = lang", 0.98),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.96),
        (queries.quality_scores, "labels", "kept = (quality = 1)", 0.98),
    ],
)
def test_held_out_accuracy(spark, sample_folder, query, table, is_right, accuracy):
    labeled_df = query(spark, sample_folder).join(
        spark.read.parquet(table_path(sample_folder, table)), "doc_id"
    )
    assert (
        labeled_df.filter("held_out")
        .agg(F.avg(F.expr(is_right).cast("int")))
        .first()[0]
        >= accuracy
    )
