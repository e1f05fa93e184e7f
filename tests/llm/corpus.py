"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from pathlib import Path
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_dataframe

EDGE_CASE_TEXTS = (None, "", " \t\n", "a", "😀 é́ 字 \x00", "x" * 300, "ab " * 30_000)
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = "score key checksum doc spans node count ids host rule page row verdict digest stays".split()


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


class TextGenerator:
    """Generates synthetic prose with a heavily skewed word frequency distribution."""

    def __init__(self, seed: int = 0) -> None:
        vocab_rng = random.Random(0)
        self.vocabulary = [
            "".join(vocab_rng.choices(ascii_lowercase, k=vocab_rng.randint(2, 8)))
            for _ in range(3000)
        ]
        self.random = random.Random(seed)

    def words(self, count: int) -> list[str]:
        return [
            self.vocabulary[int(len(self.vocabulary) ** self.random.random()) - 1]
            for _ in range(count)
        ]

    def prose(self, n_words: int) -> str:
        words = self.words(n_words)
        return " ".join(
            " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
        )

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split(" ")
        for _ in range(n_edits):
            i = self.random.randrange(len(words))
            words[i : i + self.random.randint(0, 1)] = self.words(
                self.random.randint(0, 1)
            )
        return " ".join(words)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with multiple partitions."""
    return make_dataframe(spark, "doc_id bigint, text string", rows).repartition(3)


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case texts, an exact duplicate, a duplicate ID with different text, and two null IDs."""
    generator = TextGenerator(99)
    duplicate_row = (first_id - 1, generator.prose(60))
    extra_rows = [
        (first_id - 1, generator.prose(60)),
        (None, generator.prose(60)),
        (None, None),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        *extra_rows,
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    values = {
        name: name if i % 2 else None for i, name in enumerate(CONFLICTING_COLUMN_NAMES)
    }
    return df.withColumns(
        {name: lit(value).cast("string") for name, value in values.items()}
    )
