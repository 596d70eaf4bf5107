"""Run flags: ``control_flags/<layer>/<job>/flag.json`` says when a job last filled a layer.

A flag also copies the time at which its source layer was last filled, so a reader can tell how
fresh the data behind it is. Flags are advisory: trouble with one is logged and fails no job.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    create_map,
    expr,
    format_string,
    lit,
    map_filter,
    map_from_arrays,
    regexp_extract,
    to_json,
    to_variant_object,
    transform_keys,
    when,
)

from grantlake.control.store import write_files
from grantlake.functions.json_text import (
    member_map_sql,
    merge_maps,
    parse_json_members,
    cast_variant,
)
from grantlake.session import create_literal_df
from grantlake.sources import files
from grantlake.sources.lake import Lake

log = logging.getLogger(__name__)

JOB_NAME = "awards"

_SOURCE_LAYER = {"bronze": "landing", "silver": "bronze"}
_FLAG_PATH_TEMPLATE = "control_flags/%s/%s/flag.json"
_FLAG_PATH_PATTERN = r"^control_flags/([^/]+)/([^/]+)/flag\.json\z"
_SOURCES_EXPR = "try_cast(flag['sources_last_updated_at'] AS map<string, variant>)"


def record_run(
    lake: Lake,
    layer: str,
    years: Sequence[int],
    run_time: datetime,
    job: str = JOB_NAME,
    source_jobs: Sequence[str] | None = None,
) -> None:
    """Create or update the flag for ``job`` after it loads ``layer``.

    ``source_jobs`` lists the upstream jobs in the source layer and defaults to just ``job``.
    """
    with _warn_on_failure(f"the {layer} flag of {job}"):

        def read_flag_text(flag_layer: str, name: str) -> str | None:
            return files.read_text(
                lake.spark, lake.path(_FLAG_PATH_TEMPLATE % (flag_layer, name))
            )

        source_texts = {
            name: read_flag_text(_SOURCE_LAYER[layer], name)
            for name in source_jobs or [job]
        }
        row = {
            "job_name": job,
            "source_texts": source_texts,
            "file_text": read_flag_text(layer, job),
        }
        schema = dict.fromkeys(row, "string") | {"source_texts": "map<string, string>"}
        job_flags_df = create_literal_df(lake.spark, [row], schema)
        write_files(
            lake, build_updated_flags(job_flags_df, layer, years, run_time).collect()
        )


def refresh_layer_flags(
    lake: Lake,
    latest_files_df: DataFrame,
    layer: str,
    years: Sequence[int],
    run_time: datetime,
) -> DataFrame:
    """Refresh the ``layer`` flag of every job whose source flag has an update time.

    ``latest_files_df`` holds the latest version of each control file. Returns the layer's flag
    files after the update, with ``refreshed`` marking those that were written.
    """
    file_layer = regexp_extract("file_path", _FLAG_PATH_PATTERN, 1)
    job_flags_df = (
        latest_files_df.filter(file_layer.isin(layer, _SOURCE_LAYER[layer]))
        .groupBy(regexp_extract("file_path", _FLAG_PATH_PATTERN, 2).alias("job_name"))
        .agg(
            F.max(when(file_layer != layer, col("file_text"))).alias("source_text"),
            F.max(when(file_layer == layer, col("file_text"))).alias("file_text"),
        )
    )
    needs_refresh = expr(f"{_last_updated_sql('source_text')} IS NOT NULL")
    to_refresh_df = job_flags_df.filter(needs_refresh).withColumn(
        "source_texts", create_map("job_name", "source_text")
    )
    refreshed_df = build_updated_flags(to_refresh_df, layer, years, run_time)
    # Safe to iterate on the driver: there is one small file per job, regardless of data volume.
    for flag in refreshed_df.toLocalIterator():
        with _warn_on_failure(flag.file_path):
            write_files(lake, [flag])
    unchanged_df = job_flags_df.filter(~needs_refresh).select(
        _build_flag_path(layer), "file_text", lit(False).alias("refreshed")
    )
    return refreshed_df.withColumn("refreshed", lit(True)).unionByName(unchanged_df)


def build_updated_flags(
    job_flags_df: DataFrame, layer: str, years: Sequence[int], run_time: datetime
) -> DataFrame:
    """Build the updated flag file for each ``job_name`` from its existing ``file_text``.

    ``source_texts`` maps each upstream job to its flag JSON. Fields and source entries unrelated
    to this run are preserved. A missing or malformed flag is treated as empty.
    """
    source_layer = _SOURCE_LAYER[layer]
    source_timestamps = expr(
        f"transform_values(source_texts, (job, it) -> {_last_updated_sql('it')}::variant)"
    )
    new_entries = transform_keys(
        map_filter(source_timestamps, lambda _, timestamp: timestamp.isNotNull()),
        lambda job, _: concat(lit(f"{source_layer}_"), job),
    )
    updates = {
        "job_name": col("job_name"),
        "source_layer": lit(source_layer),
        "target_layer": lit(layer),
        "batch_to_process": lit(list(years)).cast("array<int>"),
        "last_updated_at": lit(run_time.isoformat()),
        "sources_last_updated_at": to_variant_object(
            merge_maps(_SOURCES_EXPR, "new_entries")
        ),
    }
    values = array(*[value.cast("variant") for value in updates.values()])
    return (
        job_flags_df.withColumns(
            {"flag": parse_json_members("file_text"), "new_entries": new_entries}
        )
        .withColumn("updates", map_from_arrays(lit(list(updates)), values))
        .select(
            _build_flag_path(layer),
            to_json(merge_maps("flag", "updates")).alias("file_text"),
        )
    )


def explode_flag_sources(flag_files_df: DataFrame) -> DataFrame:
    """Explode each flag file into one row per source, passing through any extra columns."""
    extra_columns = [
        name for name in flag_files_df.columns if name not in ("file_path", "file_text")
    ]
    return (
        flag_files_df.withColumn("flag", parse_json_members("file_text"))
        .selectExpr("*", f"explode({_SOURCES_EXPR}) AS (source_key, source_time)")
        .select(
            regexp_extract("file_path", _FLAG_PATH_PATTERN, 2).alias("job_name"),
            "source_key",
            cast_variant("source_time", "string").alias("source_updated_at"),
            cast_variant("flag['batch_to_process']", ["int"]).alias("batch_to_process"),
            *extra_columns,
        )
    )


def _build_flag_path(layer: str) -> Column:
    return format_string(_FLAG_PATH_TEMPLATE, lit(layer), "job_name").alias("file_path")


def _last_updated_sql(flag_text: str) -> str:
    return (
        f"try_cast({member_map_sql(flag_text, 'variant')}['last_updated_at'] AS string)"
    )


@contextmanager
def _warn_on_failure(what: str) -> Iterator[None]:
    try:
        yield
    except Exception:
        log.warning("could not update %s", what, exc_info=True)
