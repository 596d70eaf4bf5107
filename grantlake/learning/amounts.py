"""Estimate a project's typical award amount from its categorical features.

Activity, award type, mechanism and institute each have a multiplicative effect on an award, so the
model is a ridge regression of the log amount on these features. It is trained by backfitting: each
feature's effects are fitted in turn to the partial residuals of the others. The effects are stored
in DataFrames, so features can have any cardinality. All sums use integer arithmetic, so estimates
are deterministic regardless of row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr, lit

from grantlake.analytics.funding import (
    REPORT_YEAR,
    filter_by_fiscal_year,
    with_institute,
)
from grantlake.operators.joins import splittable_join
from grantlake.session import checkpoint_to_shared_dir

FEATURE_COLUMNS = ["activity_code", "award_type", "funding_mechanism", "ic_code"]

# Shrinks each category's effect as if it had this many additional average awards.
RIDGE_PENALTY = 0.25
BACKFIT_ITERATIONS = 3

_LOG_SCALE_FACTOR = 10_000


def estimate_awards(
    projects: DataFrame, admin_agencies: DataFrame, fiscal_year: int = REPORT_YEAR
) -> DataFrame:
    """Estimate one fiscal year's awards by training on the positive awards of earlier years.

    Missing or unseen categories are treated as average (zero effect). Estimates are null if
    there is no training data.
    """
    features_df = with_institute(projects, admin_agencies)
    group_stats = checkpoint_to_shared_dir(
        features_df.filter(f"fiscal_year < {fiscal_year:d} AND award_amount > 0")
        .groupBy(*FEATURE_COLUMNS)
        .agg(
            expr("count(*) AS awards"),
            expr(
                f"sum(bigint(rint(ln(award_amount) * {_LOG_SCALE_FACTOR}))) AS log_sum"
            ),
        )
    )
    intercept = lit(
        group_stats.selectExpr("sum(log_sum) DIV sum(awards)").first()[0]
    ).cast("bigint")
    fitted = _backfit(
        group_stats.withColumn("log_sum", col("log_sum") - col("awards") * intercept)
    )

    scoring_df = filter_by_fiscal_year(features_df, fiscal_year).select(
        "project_num", "award_amount", *FEATURE_COLUMNS
    )
    for feature in FEATURE_COLUMNS:
        effects = fitted.select(feature, f"{feature}_effect").distinct()
        scoring_df = splittable_join(scoring_df, effects, [feature], "left")
    scaled_log_amount = sum(
        (expr(f"nvl({feature}_effect, 0)") for feature in FEATURE_COLUMNS), intercept
    )
    estimate = exp(scaled_log_amount / _LOG_SCALE_FACTOR).alias("estimated_amount")
    return scoring_df.select("project_num", "award_amount", estimate)


def _backfit(group_stats: DataFrame) -> DataFrame:
    """Fit and add a ``<feature>_effect`` column per feature. ``log_sum`` must be mean-centered."""
    group_stats = group_stats.withColumns(
        {f"{feature}_effect": lit(0) for feature in FEATURE_COLUMNS}
    )
    for feature in FEATURE_COLUMNS * BACKFIT_ITERATIONS:
        other_effects_sql = " + ".join(
            f"nvl({other}_effect, 0)" for other in FEATURE_COLUMNS if other != feature
        )
        effect_sql = f"sum(log_sum - awards * ({other_effects_sql})) / (sum(awards) + {RIDGE_PENALTY}D)"
        effects = group_stats.groupBy(feature).agg(
            expr(f"bigint(rint({effect_sql})) AS {feature}_effect")
        )
        refitted = splittable_join(
            group_stats.drop(f"{feature}_effect"), effects, [feature], "left"
        )
        group_stats = checkpoint_to_shared_dir(refitted)
    return group_stats
