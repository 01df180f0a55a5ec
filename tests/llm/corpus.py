"""Synthetic text generators and pure-Python reference implementations for the tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

LONG_TEXT_WORDS = 120_000
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(
    seed: object, n_words: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    ]


def random_text(
    seed: object, n_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(random_words(seed, n_words, alphabet))


def apply_random_edits(words: list[str], n_edits: int, seed: object) -> str:
    edited = list(words)
    for index in random.Random(str(seed)).sample(range(len(words)), n_edits):
        edited[index] = f"edit{seed}x{index}"
    return " ".join(edited)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = words_of((text or "").translate(_ASCII_LOWERCASE_TABLE))
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a string column to `df` for each of `names`, plus one with a dot in its name."""
    return df.selectExpr(
        "*", *(f"'clutter' AS `{name}`" for name in (*names, "odd.name"))
    )
