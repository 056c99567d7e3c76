"""Licence notice detection with a positional inverted index of rare words, using native Spark expressions.

The first pass computes the document frequency of each template word. The rarest mandatory words of each template (its
anchors) are indexed, with postings that record the template and word offset. The second pass looks up each document's
words in the index. Each hit implies a start position for a template, and where two postings imply the same start, the
template's key phrases are verified. Common words are never looked up, and the second pass needs no shuffle.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Number of indexed words per template. All of them must imply the same start position.
ANCHORS_PER_TEMPLATE = 2

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence notice template. Words in braces are key phrases that must match at their offsets; others may differ.

    A ``base`` template is a bare licence name whose occurrences are also counted.
    """

    label: str
    wording: str
    base: bool = False

    def __post_init__(self) -> None:
        if sum(mandatory for _, mandatory in self.words()) < ANCHORS_PER_TEMPLATE:
            raise ValueError(
                f"A template needs at least {ANCHORS_PER_TEMPLATE} words in braces: {self.wording}"
            )

    def words(self) -> list[tuple[str, bool]]:
        """Tokenize the template into ``(word, mandatory)`` pairs."""
        segments = re.split("[{}]", self.wording.translate(_TO_LOWER))
        return [
            (word, i % 2 == 1)
            for i, segment in enumerate(segments)
            for word in re.findall(WORD_PATTERN, segment)
        ]


# Common licence names and the standard wording of their notices.
LICENSE_TEMPLATES = (
    LicenseTemplate("mit", "{MIT License}", base=True),
    LicenseTemplate("apache", "{Apache License}", base=True),
    LicenseTemplate("gpl", "{General Public License}", base=True),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person {obtaining a copy}",
    ),
    LicenseTemplate("apache-2.0", "Licensed under the {Apache License, Version 2.0}"),
    LicenseTemplate("gpl-2.0", "under the {GNU General Public License, version 2}"),
    LicenseTemplate("gpl-3.0", "under the {GNU General Public License, version 3}"),
    LicenseTemplate(
        "gpl-2.0",
        "{GNU General Public License} as published by the Free Software Foundation either {version 2}",
    ),
    LicenseTemplate(
        "gpl-3.0",
        "{GNU General Public License} as published by the Free Software Foundation either {version 3}",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the GNU {Lesser General Public License}"
    ),
    LicenseTemplate(
        "agpl", "under the terms of the GNU {Affero General Public License}"
    ),
    LicenseTemplate("mpl", "subject to the terms of the {Mozilla Public License}"),
    LicenseTemplate("epl", "under the terms of the {Eclipse Public License}"),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification",
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify, and/or distribute} this software for any purpose",
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    LicenseTemplate("cc0", "{CC0 1.0} Universal"),
    LicenseTemplate("cc-by", "Licensed under {CC BY 4.0}"),
    LicenseTemplate("cc-by", "{Creative Commons Attribution 4.0} International"),
    LicenseTemplate("cc-by-sa", "Licensed under {CC BY-SA} 4.0"),
    LicenseTemplate(
        "cc-by-sa", "{Creative Commons Attribution-ShareAlike} 4.0 International"
    ),
    LicenseTemplate("cc-by-nc", "Licensed under {CC BY-NC} 4.0"),
    LicenseTemplate(
        "cc-by-nc", "{Creative Commons Attribution-NonCommercial} 4.0 International"
    ),
    LicenseTemplate("cc-by-nd", "Licensed under {CC BY-ND} 4.0"),
    LicenseTemplate("all-rights-reserved", "{All rights reserved}"),
)


def compute_idf(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES
) -> dict[str, float]:
    """Compute the smoothed inverse document frequency (IDF) of each template word across all documents."""
    vocabulary = sorted(
        {word for template in templates for word, _ in template.words()}
    )
    matched_words = F.array_intersect(_tokenize(F.col("text")), F.lit(vocabulary))
    # Append an empty-string sentinel to each document to get the total document count in the same pass.
    occurrences = documents.select(
        F.explode(F.array_append(matched_words, "")).alias("word")
    )
    doc_freq = dict(occurrences.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + doc_freq.get("", 0)) / (1 + doc_freq.get(word, 0)))
        for word in vocabulary
    }


def scan_licenses(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES
) -> DataFrame:
    """Detect licence notices, returning one row per input row, including rows with duplicate or null ids.

    Null text is treated as empty. ``n_words`` is the word count. ``n_base`` is the number of base template matches;
    ``first_word`` and ``last_word`` are their minimum and maximum zero-based start positions, or null if there are none.
    ``base_labels`` and ``labels`` list the matched base templates and all matched templates: distinct, sorted,
    comma-separated, and empty if nothing matches. Overlapping matches are all counted. ``score`` is the highest
    IDF-weighted fraction of a matched template's words found at their expected offsets, or 0 if nothing matches.
    """
    idf = compute_idf(documents, templates)
    postings = _build_inverted_index(templates, idf)
    template_structs = F.array(
        *(_template_to_struct(template, idf) for template in templates)
    )

    def scan_document(words: Column) -> Column:
        notices = F.transform(
            _find_candidates(words, postings),
            lambda candidate: _verify_candidate(words, candidate, template_structs),
        )
        return _evaluate_once(
            F.filter(notices, lambda notice: notice["complete"]),
            lambda matches: _summarize_notices(words, matches),
        )

    return documents.select(
        "doc_id",
        F.inline(F.transform(F.array(_tokenize(F.col("text"))), scan_document)),
    )


def _tokenize(text: Column) -> Column:
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if it is referenced in higher-order functions."""
    return F.transform(F.array(value), func)[0]


def _build_inverted_index(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> dict[str, list[Column]]:
    """Map anchor words to postings. Only mandatory words are indexed, so a complete match contains all its anchors."""
    postings = defaultdict(list)
    for template_idx, template in enumerate(templates):
        mandatory_words = [
            (-idf[word], offset, word)
            for offset, (word, mandatory) in enumerate(template.words())
            if mandatory
        ]
        for _, offset, word in sorted(mandatory_words)[:ANCHORS_PER_TEMPLATE]:
            postings[word].append(
                F.expr(f"named_struct('template', {template_idx}, 'offset', {offset})")
            )
    return postings


def _template_to_struct(template: LicenseTemplate, idf: Mapping[str, float]) -> Column:
    total_idf = sum(idf[word] for word, _ in template.words())
    slots_sql = ", ".join(
        f"named_struct('word', '{word}', 'mandatory', {mandatory}, 'weight', {idf[word] / total_idf}d)"
        for word, mandatory in template.words()
    )
    fields = {
        "label": F.lit(template.label),
        "base": F.lit(template.base),
        "slots": F.expr(f"array({slots_sql})"),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _find_candidates(words: Column, postings: Mapping[str, list[Column]]) -> Column:
    """Return the ``template, start`` pairs for which all of the template's anchors occur at their expected offsets."""
    index = F.map_from_arrays(
        F.lit(list(postings)),
        F.array(*(F.array(*posting_list) for posting_list in postings.values())),
    )
    hits = F.array_compact(
        F.transform(
            words, lambda word, position: F.when(word.isin(*postings), position)
        )
    )

    def infer_starts(position: Column) -> Column:
        return F.transform(
            index[words[position]],
            lambda posting: F.struct(
                posting["template"].alias("template"),
                (position - posting["offset"]).alias("start"),
            ),
        )

    def filter_by_anchor_count(candidates: Column) -> Column:
        return F.filter(
            candidates,
            lambda candidate, i: candidate
            == F.get(candidates, i + (ANCHORS_PER_TEMPLATE - 1)),
        )

    return _evaluate_once(
        F.sort_array(F.flatten(F.transform(hits, infer_starts))), filter_by_anchor_count
    )


def _verify_candidate(
    words: Column, candidate: Column, template_structs: Column
) -> Column:
    template = template_structs[candidate["template"]]
    start = candidate["start"]

    def score_match(unmatched_slots: Column) -> Column:
        return F.struct(
            template["label"].alias("label"),
            template["base"].alias("base"),
            start.cast("long").alias("start"),
            (~F.exists(unmatched_slots, lambda slot: slot["mandatory"])).alias(
                "complete"
            ),
            F.aggregate(
                unmatched_slots, F.lit(1.0), lambda acc, slot: acc - slot["weight"]
            ).alias("share"),
        )

    unmatched_slots = F.filter(
        template["slots"],
        lambda slot, offset: ~slot["word"].eqNullSafe(F.get(words, start + offset)),
    )
    return _evaluate_once(unmatched_slots, score_match)


def _summarize_notices(words: Column, notices: Column) -> Column:
    base_notices = F.filter(notices, lambda notice: notice["base"])
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["start"]).alias("first_word"),
        F.array_max(base_notices["start"]).alias("last_word"),
        _concat_distinct_labels(base_notices["label"]).alias("base_labels"),
        _concat_distinct_labels(notices["label"]).alias("labels"),
        F.coalesce(F.array_max(notices["share"]), F.lit(0.0)).alias("score"),
    )


def _concat_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
