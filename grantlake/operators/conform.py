"""Conform external data to a declared schema."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from grantlake.functions.dates import lenient_date


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], skip: Collection[str] = ()
) -> DataFrame:
    """Select the ``schema`` columns in order, casting each to its type unless it is in ``skip``.

    Values that cannot be cast become null, and strings are parsed to dates with ``lenient_date``.
    A missing column raises ValueError, since it indicates the wrong input rather than dirty data.
    """
    actual_types = dict(df.dtypes)
    if missing := [name for name in schema if name not in actual_types]:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    columns = []
    for name, data_type in schema.items():
        if name in skip or actual_types[name] == data_type:
            columns.append(name)
        elif (actual_types[name], data_type) == ("string", "date"):
            columns.append(lenient_date(col(name)).alias(name))
        else:
            columns.append(col(name).try_cast(data_type).alias(name))
    return df.select(*columns)
