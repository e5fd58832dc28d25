"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from depotlake.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *"bucket copy count document fingerprint ids key learn length lines node owner position rank root row".split(),
    *"runs score tile a.b".split(),
)


def prose(
    random_source: random.Random,
    words: int,
    syllables: str = "ta re on mi lo ke su an di po",
) -> str:
    """Generate sentences of random pseudo-words."""
    syllable_list, sentences = syllables.split(), []
    while words > 0:
        length = min(words, random_source.randint(5, 14))
        sentence = " ".join(
            "".join(random_source.choices(syllable_list, k=random_source.randint(1, 4)))
            for _ in range(length)
        )
        sentences.append(sentence.capitalize() + ".")
        words -= length
    return " ".join(sentences)


def junk(random_source: random.Random, words: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, menu-like, or a single repeated word."""
    clean_words = prose(random_source, words).split()
    variants = [
        "!! ".join(clean_words).upper(),
        "### ".join(clean_words),
        " | ".join(clean_words),
        f"{clean_words[0]} " * words,
    ]
    return random_source.choice(variants)


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return edge-case document rows.

    Covers null, empty, blank, one-word, non-ASCII and very long texts, a duplicate row, a duplicate ID and a null ID.
    """
    rng = random.Random(99)
    duplicate_text = prose(rng, 30)
    texts = [
        None,
        "",
        " \n\t ",
        "word",
        "Größe 数据 😀 ÉTÉ\r\n x",
        prose(rng, 60_000),
        "z" * 50_000,
        duplicate_text,
    ]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[-1], (rows[-1][0], prose(rng, 30)), (None, prose(rng, 30))]


def make_documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame from ``rows``, with extra columns that must not affect the operators."""
    conflicting_columns = [lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    notes = create_map(lit("kind"), lit(None).cast("string")).alias("notes")
    return (
        create_small_dataframe(spark, rows, schema)
        .repartition(3)
        .select("*", *conflicting_columns, notes)
    )
