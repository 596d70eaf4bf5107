"""Natural and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

PROJECT_KEY = ["project_num", "fiscal_year"]

HAS_PROJECT_KEY = "project_num IS NOT NULL AND fiscal_year IS NOT NULL"


def build_surrogate_key(*columns: str) -> Column:
    """Return the hex MD5 of the columns joined by underscores, treating nulls as empty strings.

    ``A_B, C`` and ``A, B_C`` collide, but the format can't change because stored keys depend on it.
    """
    key_parts = ", ".join(f"coalesce(string({column}), '')" for column in columns)
    return expr(f"md5(concat_ws('_', {key_parts}))")
