"""Test the corpus pipeline end to end on synthetic documents that target each stage."""

import corpus_pipeline
from tests.llm.corpora import (
    SYLLABLES,
    apply_random_edits,
    junk,
    prose,
    add_conflicting_columns,
)
from tidewell.llm.queries import read_documents
from tidewell.session import literal_table, materialize
from tidewell.sources.tables import table_path


def write_corpus_tables(spark, output_dir, doc_rows, quality_labels):
    records = [
        (doc_id, text, lang, lang and "site", text and len(text))
        for doc_id, text, lang in doc_rows
    ]
    df = literal_table(
        spark,
        records,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    conflicting_df = add_conflicting_columns(
        df, "label score kept rejected digest text_hash component_id length"
    )
    conflicting_df.coalesce(2).write.parquet(table_path(output_dir, "documents"))
    literal_table(spark, quality_labels, "doc_id long, quality int").coalesce(
        1
    ).write.parquet(table_path(output_dir, "labels"))


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    languages = list(SYLLABLES)
    clean = [
        (doc_id, prose(doc_id, 150, languages[doc_id % 3]), languages[doc_id % 3])
        for doc_id in range(60)
    ]
    valid_edge_cases = [(60, prose(60, 20_000), None), (None, prose(61, 150), "north")]
    low_quality = [(100 + i, junk(i, 150), "north") for i in range(24)] + [
        (130, None, None),
        (131, " ", None),
    ]
    no_language = [(200, "?", None)]
    exact_duplicates = [(300, *clean[0][1:]), clean[1]]
    near_duplicates = [(400, apply_random_edits(clean[2][1], 1, 1), clean[2][2])]
    quality_labels = [(doc_id, 1) for doc_id in (*range(40), 60, 200)] + [
        (100 + i, 0) for i in range(16)
    ]
    write_corpus_tables(
        spark,
        str(tmp_path),
        clean
        + valid_edge_cases
        + low_quality
        + no_language
        + exact_duplicates
        + near_duplicates,
        quality_labels,
    )

    docs = read_documents(spark, str(tmp_path))
    expected_ids = [row.doc_id for row in docs.collect()]
    expected_dtypes = docs.dtypes
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[row[0] for row in low_quality], [200], [0, 1], [400]]
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs.dtypes == expected_dtypes
        assert sorted(str(row.doc_id) for row in docs.collect()) == sorted(
            map(str, expected_ids)
        ), name
    plan = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {row.doc_id for row in plan} == set(expected_ids) and max(
        row.offset + row.length for row in plan
    ) == 2048


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    write_corpus_tables(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
