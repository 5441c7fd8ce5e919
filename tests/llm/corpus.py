"""Small synthetic corpora, and the edge-case rows that every operator must handle."""

import os
import random
from collections.abc import Callable, Sequence
from itertools import combinations
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources.tables import create_small_dataframe

LONG_TEXT = " ".join(f"w{i % 977}x{i % 13}" for i in range(30_000))
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (903, LONG_TEXT),
    (904, "one row that is there twice"),
    (904, "one row that is there twice"),
    (904, "another text under the same id"),
    (None, "a row without any id at all"),
    (905, "Ünïcödé 文字 🙂 \x00 text"),
]
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = "id key row count score kept n_tokens digest locator identity page shared word _metadata".split()


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def documents(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame from `rows`, with extra columns whose names collide with the operators' own."""
    df = create_small_dataframe(spark, rows, schema)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    ).coalesce(2)


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri po"
) -> str:
    """Generate a text of random words with one to four syllables each."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def brute_force_components(rows: Sequence[tuple], is_match: Callable) -> list[tuple]:
    """Compare all pairs of (id, content) rows and return (id, degree, smallest id in its connected component) per row."""
    degrees = [0] * len(rows)
    components = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if is_match(rows[left][1], rows[right][1]):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    member_ids = [
        [rows[i][0] for i in component if rows[i][0] is not None]
        for component in components
    ]
    return [
        (row[0], degree, min(ids, default=None))
        for row, degree, ids in zip(rows, degrees, member_ids)
    ]
