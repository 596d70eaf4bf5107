"""Fuzzy matching of organizations and grants across funders that share no identifiers."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, lit, size, struct

from grantlake.functions.keys import HAS_PROJECT_KEY, PROJECT_KEY
from grantlake.gold.funders import HOME, current_awards
from grantlake.operators.joins import splittable_join, tiled_join
from grantlake.operators.similar import find_similar_sets, find_similar_spellings
from grantlake.session import write_work_table

MAX_EDIT_DISTANCE = 2
MIN_TITLE_WORDS = 3
MIN_TITLE_SIMILARITY = Fraction(7, 10)

_ORG_COLUMNS = ["org_name", "org_city", "org_state"]


def link_organizations(awards: DataFrame, project_orgs: DataFrame) -> DataFrame:
    """Match each distinct recipient spelling in ``awards`` to the closest known organization.

    Names are compared case-insensitively within a state, using only ASCII letters and digits.
    Candidates are ranked by lowest edit distance, then matching city, then smallest ``org_key``.
    Unmatched recipients are retained.
    """
    normalized_cols = {
        "form": _normalize_text("org_name"),
        "city": _normalize_text("org_city"),
        "state": _normalize_text("org_state"),
    }
    recipients = write_work_table(
        awards.filter("org_name IS NOT NULL")
        .groupBy(*_ORG_COLUMNS)
        .agg(expr("sort_array(collect_set(funder)) AS funders"))
        .withColumns(normalized_cols)
    )
    known_orgs = (
        project_orgs.withColumns(normalized_cols)
        .select(*normalized_cols, "org_key")
        .filter("form != ''")
    )
    known_orgs = write_work_table(known_orgs.distinct())

    name_dfs = [
        df.select("state", "form").distinct() for df in (recipients, known_orgs)
    ]
    similar_names = find_similar_spellings(
        name_dfs[0].filter("form != ''"), name_dfs[1], ["state"], MAX_EDIT_DISTANCE
    )
    known_orgs = known_orgs.withColumnRenamed("form", "known_form")
    candidates = write_work_table(
        splittable_join(similar_names, known_orgs, ["state", "known_form"])
    )
    best_match = F.min(struct("edits", "org_key"))
    best_in_state = candidates.groupBy("state", "form").agg(
        best_match.alias("anywhere"), count_distinct("org_key").alias("candidates")
    )
    best_in_city = candidates.groupBy("state", "form", "city").agg(
        best_match.alias("in_city")
    )

    # Force sort-merge joins: the candidates compress so well that the planner would otherwise
    # broadcast far more data than fits in memory.
    linked_recipients = splittable_join(
        recipients, best_in_state.hint("merge"), ["state", "form"], "left"
    )
    return linked_recipients.join(
        best_in_city.hint("merge"), ["state", "form", "city"], "left"
    ).selectExpr(
        *_ORG_COLUMNS,
        "funders",
        "IF(in_city.edits = anywhere.edits, in_city, anywhere).org_key AS matched_org_key",
        "anywhere.edits AS edit_count",
        "nvl(candidates, 0) AS candidate_count",
    )


def find_overlapping_grants(awards: DataFrame, projects: DataFrame) -> DataFrame:
    """Return grant pairs from different funders in the same fiscal year with near-duplicate titles.

    Titles are tokenized into runs of ASCII letters and digits, ignoring case and word order. Each
    distinct token set is matched once, and grants are paired only across funders, so a title that
    one funder uses for a third of its awards adds no work.
    """
    columns = [*PROJECT_KEY, "project_title", "award_amount"]
    home_grants = projects.filter(HAS_PROJECT_KEY).select(
        lit(HOME).alias("funder"), *columns
    )
    external_grants = current_awards(
        awards.select(*home_grants.columns, "source_date", "record_id")
    )
    tokens_expr = "transform(regexp_extract_all(project_title, '[A-Za-z0-9]+', 0), word -> lower(word))"
    grants = write_work_table(
        home_grants.unionByName(external_grants.select(*home_grants.columns))
        .withColumn("words", expr(f"sort_array(array_distinct({tokens_expr}))"))
        .filter(size("words") >= MIN_TITLE_WORDS)
        .withColumn(
            "set_id", expr("unhex(sha2(concat_ws(' ', fiscal_year, words), 256))")
        )
        .select("funder", *PROJECT_KEY, "award_amount", "set_id", "words")
    )
    titles = grants.select("fiscal_year", "set_id", "words").distinct()
    title_funders = grants.select("set_id", "funder").distinct()
    matches = (
        find_similar_sets(titles, ["fiscal_year"], MIN_TITLE_SIMILARITY)
        .join(title_funders.toDF("set_id", "funder_a"), "set_id")
        .join(title_funders.toDF("other_id", "funder_b"), "other_id")
        .filter("funder_a < funder_b")
    )

    def select_join_side(suffix: str, set_id_alias: str) -> DataFrame:
        aliased_cols = [
            f"{name} AS {name}_{suffix}"
            for name in ("funder", "project_num", "award_amount")
        ]
        return grants.selectExpr(f"set_id AS {set_id_alias}", *aliased_cols)

    left_matches = write_work_table(
        splittable_join(
            select_join_side("a", "set_id"), matches, ["set_id", "funder_a"]
        )
    )
    return tiled_join(
        left_matches, select_join_side("b", "other_id"), ["other_id", "funder_b"]
    ).select(
        "fiscal_year",
        "funder_a",
        "project_num_a",
        "funder_b",
        "project_num_b",
        "similarity",
        "award_amount_a",
        "award_amount_b",
    )


def _normalize_text(column: str) -> Column:
    return expr(f"upper(regexp_replace(nvl({column}, ''), '[^A-Za-z0-9]', ''))")
