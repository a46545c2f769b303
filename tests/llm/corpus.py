"""Helpers for generating synthetic text and small document DataFrames."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

SYLLABLES = "ba ce di fo gu ha je ki lo mu ña pé qui ro su ta ve wi".split()
STOP_WORDS = "a an at by in of on the to".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block bucket component_id digest features held_out id ids key layout pack rank row score shard size start trusted"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` words of synthetic text, deterministic for a given seed."""
    rng = random.Random(seed)
    words = []
    sentence_ended = True
    for _ in range(n_words):
        word = (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        word = word.capitalize() if sentence_ended else word
        sentence_ended = rng.random() < 0.1
        words.append(word + "." * sentence_ended)
    return " ".join(words)


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at ``positions`` in ``text`` with placeholders."""
    return " ".join(
        f"other{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns named after the operators' internal columns to expose name collisions."""
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence[object]], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame from ``(doc_id, text)`` rows, with conflicting columns added."""
    return with_conflicting_columns(
        frame(spark, "doc_id long, text string", rows).repartition(partitions)
    )
