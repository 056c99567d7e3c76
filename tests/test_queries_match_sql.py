"""Test that built-in queries match their reference SQL on sample, dirty and empty tables."""

from importlib import import_module

import pytest

from tests.dirty_tables import write_dirty_tables
from tests.support import assert_matches_sql, write_landed_table
from tidewell.queries.collection_sql import COLLECTED_TABLE_SIZES
from tidewell.queries.index import all_queries
from tidewell.sources.tables import SCHEMAS

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def dirty_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("dirty")
    write_dirty_tables(folder, seed=1)
    return str(folder)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_landed_table(folder, name, [])
    write_landed_table(
        folder,
        "symbol_catalog",
        [("UNSEEN", "FRED", None, None, None, "2020-01-01", None)],
    )
    return str(folder)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["sample_folder", "dirty_folder", "empty_folder"])
def test_query_matches_reference_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(QUERIES[name](spark, folder), folder, STATEMENTS[name])


@pytest.mark.parametrize("tables", ["sample_folder", "dirty_folder", "empty_folder"])
def test_table_validation_counts_match_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    validation_df = QUERIES["collected_table_validation"](spark, folder)
    counts_df = validation_df.selectExpr(
        "source", "verdict = 'empty' as is_empty", "row_count", "null_fields"
    )
    assert_matches_sql(counts_df, folder, COLLECTED_TABLE_SIZES)


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - STATEMENTS.keys() - {"collected_table_validation"})
)
def test_query_without_reference_sql_handles_dirty_and_empty_tables(
    spark, dirty_folder, empty_folder, name
):
    dirty_result, empty_result = (
        QUERIES[name](spark, folder).toArrow()
        for folder in (dirty_folder, empty_folder)
    )
    assert dirty_result.schema.types == empty_result.schema.types
    assert empty_result.num_rows == 0
