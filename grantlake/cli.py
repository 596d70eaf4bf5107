"""Run the lake's jobs and reports."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from grantlake.arguments import (
    DEFAULT_YEARS,
    parse_years,
    get_scheduled_years,
    resolve_utc_time,
)
from grantlake.bronze.load import load_bronze
from grantlake.gold.build import build_star_schema, build_table_report
from grantlake.landing.ingest import land_pages
from grantlake.landing.zone import stream_lines
from grantlake.operators.merge import Replace
from grantlake.plans.runs import backfill, refresh, ingest_new_files
from grantlake.session import build_session
from grantlake.silver.entities import ALL_ENTITIES
from grantlake.silver.load import follow_bronze, load_silver
from grantlake.silver.sync import sync_children
from grantlake.sources.catalog import BRONZE_TABLE, TABLES
from grantlake.sources.lake import Lake
from grantlake.streaming.loads import stream_bronze

_QUERY_PACKAGES = (
    "plans landing bronze silver control gold analytics quality streaming learning"
)

_OPTIONS = {
    "--lake": {"required": True, "help": "the lake's root folder"},
    "--seed": {"help": "a folder of existing <name>.parquet tables to start from"},
    "--pages": {"required": True, "help": "the Parquet log of API requests"},
    "--years": {
        "type": parse_years,
        "help": "such as 2024,2023 or [2024, 2023] or 2019-2022",
    },
    "--entities": {"nargs": "+", "choices": ALL_ENTITIES, "default": ALL_ENTITIES},
    "--files-per-batch": {
        "type": int,
        "help": "commit a long backlog in steps of this many files",
    },
    "--data": {
        "required": True,
        "help": "a folder of <name>.parquet tables, or a lake",
    },
    "--output": {
        "help": "write the result as Parquet into this new folder instead of showing it"
    },
    "--show": {
        "type": int,
        "default": 50,
        "help": "how many rows of the result to show",
    },
    "--before": {
        "type": datetime.fromisoformat,
        "help": "read the tables as of this UTC time",
    },
    "entity": {
        "choices": ALL_ENTITIES,
        "help": "an entity that is a list in the record",
    },
    "name": {"help": "a name that the list command prints"},
    "statement": {"help": "Spark SQL in which every table goes by its name"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and show or write its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("grantlake").setLevel(logging.INFO)
    result_df = args.run(spark or build_session(), args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=60)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"grantlake.{package}.queries")
        for package in _QUERY_PACKAGES.split()
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _refresh(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """land API pages, then load bronze and silver; by default for this year and last"""
    years = given.years or get_scheduled_years(resolve_utc_time().date())
    return refresh(
        _open_lake(spark, given), _read_api_pages(spark, given), years, given.entities
    )


def _update(spark: SparkSession, given: argparse.Namespace) -> None:
    """incrementally load new files into bronze and silver; by default for this year and last"""
    years = given.years or get_scheduled_years(resolve_utc_time().date())
    print(ingest_new_files(_open_lake(spark, given), years, given.entities))


def _land(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """write API pages into the landing zone and list the new files"""
    return land_pages(
        _read_api_pages(spark, given), _open_lake(spark, given).landing, given.years
    ).files()


def _bronze(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """merge the landing files into bronze"""
    result = load_bronze(_open_lake(spark, given), given.years or DEFAULT_YEARS)
    return (
        result.rows.groupBy("fiscal_year", "action")
        .count()
        .orderBy("fiscal_year", "action")
    )


def _silver(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """merge bronze into the silver tables"""
    return load_silver(
        _open_lake(spark, given), given.years or DEFAULT_YEARS, given.entities
    ).counts()


def _sync(spark: SparkSession, given: argparse.Namespace) -> None:
    """merge bronze into one child table and propagate upstream deletes"""
    sync_children(_open_lake(spark, given), given.entity)


def _gold(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """assign IDs to new grants and rebuild the star schema"""
    return build_table_report(build_star_schema(_open_lake(spark, given)))


def _backfill(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """load the given years' landing files into bronze and silver, even if already processed"""
    if not given.years:
        raise SystemExit("a backfill needs --years")
    return backfill(_open_lake(spark, given), given.years, given.entities)


def _catch_up(spark: SparkSession, given: argparse.Namespace) -> None:
    """stream only the files landed since the last catch-up into bronze and silver"""
    lake = _open_lake(spark, given)
    stream_bronze(lake, stream_lines(spark, lake.landing, given.files_per_batch))
    if lake.table(BRONZE_TABLE).exists:
        follow_bronze(lake, names=given.entities, replace=Replace.IF_GREATER)


def _sql(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """run SQL on the lake's tables"""
    lake = _open_lake(spark, given)
    if given.before:
        return lake.query_before(given.statement, given.before)
    lake.publish_names()
    return spark.sql(given.statement)


def _query(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """run a predefined query on a directory of tables or a lake"""
    queries = discover_queries()
    if given.name not in queries:
        raise SystemExit(
            f"unknown query {given.name!r}; the list command prints them all"
        )
    return queries[given.name](spark, given.data)


def _open_lake(spark: SparkSession, given: argparse.Namespace) -> Lake:
    return Lake(spark, given.lake, given.seed)


def _read_api_pages(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    return spark.read.schema(TABLES["api_pages"].schema).parquet(given.pages)


def _build_parser() -> argparse.ArgumentParser:
    commands = {
        "refresh": (_refresh, "--lake --seed --pages --years --entities"),
        "update": (_update, "--lake --seed --years --entities"),
        "land": (_land, "--lake --seed --pages --years"),
        "bronze": (_bronze, "--lake --seed --years"),
        "silver": (_silver, "--lake --seed --years --entities"),
        "sync": (_sync, "entity --lake --seed"),
        "gold": (_gold, "--lake --seed"),
        "backfill": (_backfill, "--lake --seed --years --entities"),
        "catch-up": (_catch_up, "--lake --seed --entities --files-per-batch"),
        "sql": (_sql, "statement --lake --seed --before"),
        "query": (_query, "name --data"),
    }
    parser = argparse.ArgumentParser(prog="grantlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in [*options.split(), "--output", "--show"]:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("list", help="print the ready-made queries")
    return parser
