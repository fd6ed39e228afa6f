"""Synthetic text generation for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba ko mi ra tu len sor vin da pe lu ñe zö qui ar es".split()

# Column names that the operators use internally.
_CLASHING_COLUMNS = "document original row id digest node path seed spans content window words score ids kept payload".split()


class TextGenerator:
    """Seeded random text generator whose long n-grams are unlikely to repeat by chance."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def words(self, count: int) -> list[str]:
        """Return a list of `count` random words."""
        return [
            "".join(self.random.choices(_SYLLABLES, k=self.random.randint(1, 4)))
            for _ in range(count)
        ]

    def text(self, num_words: int) -> str:
        """Return `num_words` random words separated by spaces."""
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        """Return the text with `num_edits` randomly chosen words replaced."""
        words = text.split()
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = "".join(self.words(3))
        return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(2)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit(name) for name in _CLASHING_COLUMNS})
