"""Approximate reports. Each task shuffles fixed-size sketches instead of raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, hll_sketch_agg, percentile_approx

from grantlake.functions.keys import HAS_PROJECT_KEY, PROJECT_KEY
from grantlake.operators.joins import null_safe_left_join, union_all

# 2^14 registers give a standard error of 0.8 percent, and exact counts for small sets.
_HLL_LG_CONFIG_K = 14

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2000
_MAX_SAFE_INTEGER = 2**53 - 1


def estimate_institute_reach(
    admin_agencies: DataFrame, investigators: DataFrame, publications: DataFrame
) -> DataFrame:
    """Estimate distinct investigator and publication counts per institute and fiscal year.

    A row with a null year is the rollup across all years. It merges the yearly HLL sketches, which
    counts each investigator once and avoids rescanning the tables.
    """
    projects = admin_agencies.filter(HAS_PROJECT_KEY).select(*PROJECT_KEY, "ic_code")
    profile_ids = investigators.select(*PROJECT_KEY, "profile_id")
    children = union_all([profile_ids, publications.select(*PROJECT_KEY, "pmid")])
    yearly_sketches = (
        union_all(
            [
                children.join(projects, PROJECT_KEY),
                projects.selectExpr("*", "1 AS project"),
            ]
        )
        .groupBy("ic_code", "fiscal_year")
        .agg(
            count("project").alias("projects"),
            hll_sketch_agg("profile_id", _HLL_LG_CONFIG_K).alias("people"),
            hll_sketch_agg("pmid", _HLL_LG_CONFIG_K).alias("articles"),
        )
    )
    grouping_sets = [["ic_code", "fiscal_year"], ["ic_code"]]
    return yearly_sketches.groupingSets(grouping_sets, "ic_code", "fiscal_year").agg(
        expr("sum(projects) AS project_count"),
        expr("hll_sketch_estimate(hll_union_agg(people)) AS investigator_count"),
        expr("hll_sketch_estimate(hll_union_agg(articles)) AS publication_count"),
    )


def estimate_award_quantiles(
    projects: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate award percentiles per year and activity code, with exact count, min and max.

    The sketch stores doubles, which lose precision for very large amounts. A quantile in that range
    is replaced by the smallest actual amount in the group that rounds to it.
    """
    group_cols = ["fiscal_year", "activity_code"]
    fractions = [pct / 100 for pct in percentiles]
    awards = projects.filter("award_amount IS NOT NULL")
    rounded = col("award_amount").cast("double").alias("rounded")
    summaries = awards.groupBy(*group_cols).agg(
        expr("count(*) AS award_count"),
        expr("min(award_amount) AS min_award"),
        expr("max(award_amount) AS max_award"),
        percentile_approx(rounded, fractions, _QUANTILE_ACCURACY).alias("cuts"),
    )
    exact_cols = summaries.columns[:-1]
    oversized = awards.filter(
        ~col("award_amount").between(-_MAX_SAFE_INTEGER, _MAX_SAFE_INTEGER)
    )
    lookup = oversized.groupBy(*group_cols, rounded).agg(
        expr("min(award_amount) AS amount")
    )
    quantiles = summaries.selectExpr(
        *exact_cols, "posexplode(cuts) AS (place, rounded)"
    )
    aggs = [
        expr(f"max(nvl(amount, bigint(rounded))) FILTER (WHERE place = {i}) AS p{pct}")
        for i, pct in enumerate(percentiles)
    ]
    return (
        null_safe_left_join(quantiles, lookup, [*group_cols, "rounded"])
        .groupBy(*exact_cols)
        .agg(*aggs)
    )


def estimate_frequent_terms(terms: DataFrame, support: float = 0.002) -> DataFrame:
    """Return every term with at least ``support`` of its year's rows, and none below half that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the rows. It is
    sized to keep that below ``support / 4``, and the threshold is midway between the two bounds.
    """
    num_counters = math.ceil(16 / support)
    max_terms = math.ceil(2 / support)
    yearly_top_terms = (
        terms.filter("fiscal_year IS NOT NULL")
        .groupBy("fiscal_year")
        .agg(
            expr(f"approx_top_k(term_text, {max_terms}, {num_counters}) AS heavy"),
            expr("count(*) AS year_rows"),
        )
    )
    return yearly_top_terms.selectExpr(
        "fiscal_year", "inline(heavy) AS (term_text, estimated_count)", "year_rows"
    ).filter(col("estimated_count") >= col("year_rows") * 0.75 * support)
