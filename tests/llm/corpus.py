"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SCHEMA = "doc_id bigint, text string, source string"

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    *"row digest size place tie group slice position epoch score scan band start".split(),
    *"component label count found shingles family part layout file progress".split(),
    "a.b",
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.3)) % 5000}" for _ in range(num_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0 and a single source."""
    return make_df(
        spark, SCHEMA, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n", "a"),
    (4, generate_text(4, 60), None),
    (4, generate_text(4, 60), None),
    (None, generate_text(5, 60), "b"),
    (6, "é \U0001f600 漢字", "b"),
    (7, generate_text(7, 150_000), "a"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, blank and very long texts, a duplicate row and extra columns."""
    return with_conflicting_columns(make_df(spark, SCHEMA, EDGE_CASE_ROWS))
