"""Small test corpora. All texts, languages and insults are synthetic."""

import random

from pyspark.sql import functions as F

from tidewell.session import literal_table

SYLLABLES = {
    "north": "th ing er an wh ble sh ea ly nd".split(),
    "south": "ción ar ue ll ez ña os rr ie ta".split(),
    "west": "eau oi è qu ment eux ç ai ré vi".split(),
}

# Edge-case inputs that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "123 456 !!!",
    "Ünï çödé İstanbul ΟΔΟΣ 漢字かな 🙂 é  nbsp  ▁low",
    "nul\0inside  two  spaces\r\nand a tab\t",
    "a" * 30_000,
    "again and " * 20_000,
]


def prose(seed, words, language="north"):
    """Generate sentences in a synthetic language, with a few frequent words and many rare ones."""
    rng = random.Random(f"{seed}{language}")
    syllables = SYLLABLES[language]
    sampled_words = (
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(words)
    )
    return " ".join(word + "." * (rng.random() < 0.08) for word in sampled_words)


def apply_random_edits(text, seed, n_edits):
    """Randomly replace, insert or delete words in ``text``."""
    rng, words = random.Random(seed), text.split()
    for edit_idx in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"new{seed}x{edit_idx}"
        ] * rng.randint(len(words) < 2, 1)
    return " ".join(words)


def junk(seed, words):
    """Generate low-quality text that is all caps, symbol-heavy or a single repeated word."""
    clean_words = prose(seed, words).split()
    return [
        "!! ".join(clean_words).upper(),
        " | ".join(clean_words),
        "$$$ ".join(clean_words),
        " ".join(clean_words[:1] * words),
    ][seed % 4]


def documents(spark, texts, partitions=3):
    """Build a DataFrame from ``(doc_id, text)`` tuples or plain texts, which use their list index as the ID."""
    records = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return literal_table(spark, records, "doc_id long, text string").repartition(
        partitions
    )


def labels(spark, records):
    return literal_table(spark, records, "doc_id long, label int")


def add_conflicting_columns(df, column_names):
    """Add dummy columns whose names collide with those an operator uses."""
    return df.withColumns({name: F.lit("clash") for name in column_names.split()})
