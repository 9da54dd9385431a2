"""Test data helpers for the corpus operators. All texts and vectors are synthetic."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from lapwise.sources.constants import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VECTOR_SCHEMA = "vec_id long, embedding array<float>"

# Column names the operators use internally, which may collide with a caller's columns.
CONFLICTING_COLUMNS = "id row size key gram block count lot table guess origin number address judged node vector start ids".split()

_SYLLABLES = "ba de ki lo mu ny pa re si to vu za é ßo".split()


def words(count: int, seed: int, syllables: Iterable[str] = _SYLLABLES) -> list[str]:
    """Generate random words from the given syllables."""
    rng, syllables = random.Random(seed), list(syllables)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(count: int, seed: int, syllables: Iterable[str] = _SYLLABLES) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(count, seed, syllables))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame with an extra column for each name in CONFLICTING_COLUMNS."""
    df = create_literal_df(spark, list(rows), schema).repartition(3)
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def reference_components(neighbours: Mapping[int, Iterable[int]]) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    component_ids = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids
