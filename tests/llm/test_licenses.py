"""Test the license scan against a brute-force search over every word position."""

import math
import random
import re

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns
from tests.support import assert_rows_equal
from tidewell.llm.licenses import LICENSE_TEMPLATES, LicenseTemplate, scan_licenses


def reference_license_scan(records):
    tokenized_docs = [
        re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode())
        for _, text in records
    ]
    vocabulary = {
        word for template in LICENSE_TEMPLATES for word, _ in template.words()
    }
    word_sets = list(map(set, tokenized_docs))
    idf = {
        word: 1
        + math.log(
            (1 + len(word_sets)) / (1 + sum(word in word_set for word_set in word_sets))
        )
        for word in vocabulary
    }
    for (doc_id, _), words, unique_words in zip(records, tokenized_docs, word_sets):
        matches, word_by_position = [], dict(enumerate(words))
        for template in LICENSE_TEMPLATES:
            terms = template.words()
            if all(word in unique_words for word, required in terms if required):
                for start in range(-len(terms), len(words)):
                    missing_terms = [
                        term
                        for offset, term in enumerate(terms)
                        if word_by_position.get(start + offset) != term[0]
                    ]
                    if not any(required for _, required in missing_terms):
                        penalty = sum(idf[word] for word, _ in missing_terms) / sum(
                            idf[word] for word, _ in terms
                        )
                        matches.append((template, start, 1 - penalty))
        starts = [start for template, start, _ in matches if template.base]
        base_labels = ",".join(
            sorted({template.label for template, *_ in matches if template.base})
        )
        all_labels = ",".join(sorted({template.label for template, *_ in matches}))
        match_stats = len(starts), min(starts, default=None), max(starts, default=None)
        yield doc_id, len(words), *match_stats, base_labels, all_labels, max(
            [0.0, *(score for *_, score in matches)]
        )


def test_notices_match_hand_computed_results(spark):
    texts = [
        "MIT-LICENSE mit\nlicense; see the Apache License, Version 2.0",
        "the GNU Lesser General Public License",
        "permit license, mit licensed, MİT license, general license public",
        "Licensed under CC BY-NC 4.0. All rights reserved.",
    ]
    expected = [
        (0, 11, 3, 0, 6, "apache,mit", "apache,apache-2.0,mit", 1.0),
        (1, 6, 1, 3, 3, "gpl", "gpl,lgpl", 1.0),
        (2, 9, 0, None, None, "", "", 0.0),
        (3, 10, 0, None, None, "", "all-rights-reserved,cc-by-nc", 1.0),
    ]
    assert_rows_equal(scan_licenses(documents(spark, texts)), expected)


def test_corrupted_notices_and_edge_cases_match_reference(spark):
    rng = random.Random(4)
    texts = [*EDGE_CASE_TEXTS, prose(1, 20_000) + " mit license", "mit license " * 2000]
    # Generate synthetic notices with words randomly dropped or replaced.
    for _ in range(150):
        words = [
            word
            for template in rng.sample(LICENSE_TEMPLATES, 2)
            for word, _ in template.words()
        ]
        texts.append(
            " ".join(
                word.title() if rng.random() < 0.85 else "x"
                for word in words[rng.randrange(3) :]
            )
        )
    records = [*enumerate(texts), (20, texts[20]), (None, "Apache License")]
    actual_df = scan_licenses(
        add_conflicting_columns(
            documents(spark, records), "word count score labels n_words"
        )
    )
    assert_rows_equal(actual_df, reference_license_scan(records))
    assert not re.search(
        "Python|Arrow|Pandas", actual_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_table_and_template_without_key_phrase(spark):
    assert_rows_equal(scan_licenses(documents(spark, [])), [])
    with pytest.raises(ValueError):
        LicenseTemplate("vague", "some {licence}")
