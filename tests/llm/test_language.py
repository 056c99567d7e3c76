"""Test compression-based language identification."""

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    add_conflicting_columns,
)
from tidewell.llm.language import fit_language_dictionaries, identify_languages
from tidewell.session import literal_table

EXAMPLE_SCHEMA = "doc_id long, text string, lang string"
LANGUAGES = list(SYLLABLES)


@pytest.fixture(scope="module")
def dictionaries(spark):
    examples = [
        (doc_id, prose(doc_id, 200, LANGUAGES[doc_id % 3]), LANGUAGES[doc_id % 3])
        for doc_id in range(150)
    ]
    examples += [
        (900, prose(900, 50), None),
        (901, None, "mute"),
        (902, "12345", "digits"),
        examples[0],
    ]
    return fit_language_dictionaries(
        add_conflicting_columns(
            literal_table(spark, examples, EXAMPLE_SCHEMA), "label turn"
        ),
        dictionary_bytes=20_000,
    )


def test_dictionaries_respect_size_limit_and_use_only_labeled_texts_with_letters(
    dictionaries,
):
    assert list(dictionaries) == LANGUAGES
    assert all(
        10_000 < len(dictionary) <= 20_000 for dictionary in dictionaries.values()
    )


def test_identifies_held_out_texts_case_insensitively(spark, dictionaries):
    texts = [prose(1000 + doc_id, 25, LANGUAGES[doc_id % 3]) for doc_id in range(90)]
    predictions = identify_languages(
        documents(spark, texts + [text.upper() for text in texts]), dictionaries
    ).collect()
    assert all(
        row.lang_pred == LANGUAGES[row.doc_id % 3]
        and row.score > 0.9
        and not row.rejected
        for row in predictions
    )


def test_scores_full_text_and_rejects_evenly_mixed_languages(spark, dictionaries):
    mostly_west = prose(1, 3000, "south") + " " + prose(2, 30_000, "west")
    evenly_mixed = prose(3, 2000, "south") + " " + prose(4, 2000, "west")
    predictions = sorted(
        identify_languages(
            documents(spark, [mostly_west, evenly_mixed]), dictionaries, min_margin=0.1
        ).collect()
    )
    assert (predictions[0].lang_pred, predictions[0].rejected) == ("west", False)
    assert predictions[1].rejected and predictions[1].lang_pred in ("south", "west")


def test_returns_prediction_for_every_edge_case_row(spark, dictionaries):
    edge_case_df = documents(spark, [*EDGE_CASE_TEXTS, (3, "x"), (None, prose(1, 30))])
    predictions = identify_languages(
        add_conflicting_columns(edge_case_df, "verdict score lang_pred"), dictionaries
    ).collect()
    assert len(predictions) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = {
        (row.doc_id, row.score, row.rejected)
        for row in predictions
        if row.lang_pred == "und"
    }
    assert undetermined == {(doc_id, 0, True) for doc_id in (0, 1, 2, 4)}


def test_tie_selects_first_language_and_single_language_has_full_confidence(spark):
    df = documents(spark, [prose(1, 40)])
    dictionary = prose(2, 400).encode()
    assert identify_languages(df, {"b": dictionary, "a": dictionary}).first()[1:] == (
        "b",
        0.5,
        0.0,
        True,
    )
    assert identify_languages(df, {"a": b" x "}).first()[1:] == ("a", 1.0, 1.0, False)


def test_empty_tables(spark, dictionaries):
    assert fit_language_dictionaries(literal_table(spark, [], EXAMPLE_SCHEMA)) == {}
    assert (
        identify_languages(documents(spark, ["some words"]), {}).first().lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), dictionaries).collect() == []
