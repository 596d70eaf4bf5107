"""Reports on research terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr

from grantlake.analytics.funding import build_ranking_order, join_award_amounts
from grantlake.functions.keys import HAS_PROJECT_KEY, PROJECT_KEY
from grantlake.operators.joins import splittable_join
from grantlake.operators.numbering import top
from grantlake.operators.reach import find_top_partners


def get_top_terms(terms: DataFrame, projects: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top terms by project count. An award counts in full for each of its terms."""
    totals = (
        join_award_amounts(terms, projects)
        .groupBy("term_text")
        .agg(
            expr("count(*) AS project_count"),
            expr("sum(award_amount) AS total_funding"),
        )
    )
    return top(totals, build_ranking_order("project_count", "term_text"), limit)


def find_co_occurring_terms(terms: DataFrame, limit: int = 10) -> DataFrame:
    """Return each term's top co-occurring terms, requiring at least two shared projects.

    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    """
    occurrences = terms.filter(HAS_PROJECT_KEY).selectExpr(
        "term_text AS member", *PROJECT_KEY
    )
    project_count = occurrences.agg(count_distinct(*PROJECT_KEY)).scalar()
    term_counts = occurrences.groupBy("member").agg(expr("double(count(*))"))
    pairs = find_top_partners(occurrences, PROJECT_KEY, limit).join(
        term_counts.toDF("owner", "own"), "owner"
    )
    return splittable_join(pairs, term_counts.toDF("item", "other"), ["item"]).select(
        col("owner").alias("term_text"),
        col("item").alias("related_term"),
        "rank_no",
        col("shared").alias("shared_projects"),
        (expr("double(shared)") * project_count / expr("own * other")).alias("lift"),
    )
