"""Mappings from source record fields to silver tables.

An entity only specifies where to find its rows in the record. Columns, types and keys come from
its table spec in ``sources.catalog``, so a new entity needs two declarations and no new logic.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from grantlake.bronze.versions import VERSION_ORDER_COLUMNS, parse_latest_records
from grantlake.functions.json_text import Shape
from grantlake.functions.keys import PROJECT_KEY, build_surrogate_key
from grantlake.operators.conform import conform_to_schema
from grantlake.operators.latest import get_latest_records
from grantlake.sources.catalog import TABLES, TableSpec
from grantlake.sources.records import (
    RECORD_SCHEMA,
    select_record_schema,
    with_parsed_record,
)
from grantlake.sources.table import Partitions, Table


@dataclass(frozen=True)
class Entity:
    """Mapping from part of a source record to a silver table.

    ``source`` is the object or array field to extract, or None for the record itself. Rows
    whose ``required`` column is null are dropped. ``renamed`` maps column names to their JSON
    field names, and ``hashed`` maps surrogate key columns to the fields hashed to build them.
    """

    name: str
    source: str | None = None
    required: str | None = None
    renamed: Mapping[str, str] = field(default_factory=dict)
    hashed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def table(self) -> str:
        """The name of the entity's table."""
        return f"silver_{self.name}"

    @property
    def spec(self) -> TableSpec:
        """The catalog spec of the entity's table."""
        return TABLES[self.table]

    @property
    def fields(self) -> list[str]:
        """The top-level record fields that the entity reads."""
        if self.source:
            return [*PROJECT_KEY, self.source]
        names = [self.renamed.get(column, column) for column in self.spec.columns]
        return [name for name in names if name in RECORD_SCHEMA]

    def rows(self, records: DataFrame) -> DataFrame:
        """Extract the entity's rows and conform them to the table schema, without deduplicating.

        ``records`` must have ``source_date`` and a column for each of ``fields``.
        """
        item_col = self.source
        if item_col and isinstance(RECORD_SCHEMA[item_col], list):
            records, item_col = (
                records.selectExpr("*", f"explode({item_col}) AS item"),
                "item",
            )
        column_types = {
            n: data_type
            for n, data_type in self.spec.columns.items()
            if n != "ingestion_datetime"
        }
        selected_df = records.select(
            *[self._column(name, item_col) for name in column_types]
        )
        entity_df = conform_to_schema(selected_df, column_types)
        return (
            entity_df.filter(f"{self.required} IS NOT NULL")
            if self.required
            else entity_df
        )

    def distinct_rows(self, records: DataFrame) -> DataFrame:
        """Extract and deduplicate the entity's rows, keeping the latest per key."""
        return get_latest_records(self.rows(records), self.spec.keys)

    def _column(self, name: str, item_col: str | None) -> Column | str:
        if name in (*PROJECT_KEY, "source_date"):
            return name
        if name in self.hashed:
            return build_surrogate_key(
                *[f"{item_col}.{part}" for part in self.hashed[name]]
            ).alias(name)
        path = self.renamed.get(name, name)
        if item_col:
            path = (
                item_col
                if RECORD_SCHEMA[self.source] == ["string"]
                else f"{item_col}.{path}"
            )
        return expr(f"{path} AS {name}")


_BUDGET_RENAMES = {"budget_start_date": "budget_start", "budget_end_date": "budget_end"}
_INSTITUTE_RENAMES = {
    "ic_code": "code",
    "ic_abbreviation": "abbreviation",
    "ic_name": "name",
}
_CATEGORY_RENAMES = {"category_name": "name"}
_ORG_KEY = {"org_key": ("org_name", "org_city", "org_state")}

_STANDARD_ENTITY_SPECS = [
    Entity("projects", renamed=_BUDGET_RENAMES),
    Entity("organizations", "organization", "org_name", hashed=_ORG_KEY),
    Entity("principal_investigators", "principal_investigators", "profile_id"),
    Entity("program_officers", "program_officers", "full_name"),
    Entity("publications", "publications", "pmid"),
    Entity("clinical_trials", "clinical_trials", "nct_id"),
    Entity("agencies_admin", "agency_ic_admin", "ic_code", _INSTITUTE_RENAMES),
    Entity("agencies_funding", "agency_ic_fundings", "ic_code", _INSTITUTE_RENAMES),
    Entity(
        "spending_categories", "spending_categories", "category_name", _CATEGORY_RENAMES
    ),
    Entity("terms", "terms", "term_text"),
    Entity(
        "study_sections",
        "full_study_section",
        "srg_code",
        {"study_section_name": "name"},
    ),
]

# organizations keeps only one project per organization; this bridge table keeps them all.
_PROJECT_ORGS = Entity("project_orgs", "organization", "org_name", hashed=_ORG_KEY)

_ENTITIES_BY_NAME = {
    entity.name: entity for entity in [*_STANDARD_ENTITY_SPECS, _PROJECT_ORGS]
}

STANDARD_ENTITIES = tuple(entity.name for entity in _STANDARD_ENTITY_SPECS)
ALL_ENTITIES = tuple(_ENTITIES_BY_NAME)


def entity_named(name: str) -> Entity:
    """Look up an entity by name, raising ValueError if it is unknown."""
    if name not in _ENTITIES_BY_NAME:
        raise ValueError(
            f"unknown entity {name!r}; choose from {', '.join(_ENTITIES_BY_NAME)}"
        )
    return _ENTITIES_BY_NAME[name]


def get_entities(names: Iterable[str]) -> list[Entity]:
    """Look up entities by name, ignoring duplicate names."""
    return [entity_named(name) for name in dict.fromkeys(names)]


def parse_current_records(
    bronze: Table,
    entities: Iterable[Entity],
    years: Partitions | None = None,
    keyed_only: bool = False,
) -> DataFrame:
    """Parse the latest bronze record per key for the given fiscal years (all by default).

    Partitions written by the lake's own merges already have one row per project. Skipping
    deduplication for them avoids shuffling the raw JSON, the largest data in the lake.
    ``keyed_only`` excludes rows with a null project number.
    """
    bronze_df = bronze.read(years)
    keyed_df = bronze_df.filter("project_num IS NOT NULL")
    if bronze.reads_seed(years):
        return parse_latest(keyed_df if keyed_only else bronze_df, entities)
    if keyed_only:
        return parse_all(keyed_df, entities)
    null_key_df = get_latest_records(
        bronze_df.filter("project_num IS NULL"), PROJECT_KEY, VERSION_ORDER_COLUMNS
    )
    return parse_all(keyed_df.unionByName(null_key_df), entities)


def parse_latest(bronze: DataFrame, entities: Iterable[Entity]) -> DataFrame:
    """Parse the latest bronze row per key once, extracting all fields that ``entities`` need."""
    parsed_df = parse_latest_records(bronze, _required_record_shape(entities))
    return parsed_df.select("source_date", "version_count", "record.*")


def parse_all(bronze: DataFrame, entities: Iterable[Entity]) -> DataFrame:
    """Parse every bronze row once, including older versions, for the fields ``entities`` need."""
    parsed_df = with_parsed_record(
        bronze, "data_object", _required_record_shape(entities)
    )
    return parsed_df.selectExpr("source_date", "1L AS version_count", "record.*")


def _required_record_shape(entities: Iterable[Entity]) -> dict[str, Shape]:
    return select_record_schema(
        *[name for entity in entities for name in entity.fields]
    )
