"""Naive Bayes text classification of projects by institute and spending category.

The model is a table with one row per co-occurring token and label, so neither the vocabulary nor
the label set is limited in size. Scores are summed as integers, so they don't depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
)

from grantlake.analytics.funding import (
    REPORT_YEAR,
    filter_by_fiscal_year,
    with_institute,
)
from grantlake.bronze.versions import parse_latest_projects
from grantlake.functions.keys import PROJECT_KEY
from grantlake.operators.joins import splittable_join, union_all
from grantlake.session import checkpoint_to_shared_dir, write_work_table
from grantlake.sources.records import select_record_schema

# Weight of the corpus token distribution when interpolated with each label's own distribution.
SMOOTHING = 0.3

_LOG_SCALE_FACTOR = 10**6


def predict_institutes(
    projects: DataFrame, admin_agencies: DataFrame, fiscal_year: int = REPORT_YEAR
) -> DataFrame:
    """Predict the administering institute of one year's projects, training on earlier years."""
    examples = with_institute(projects, admin_agencies).select(
        *PROJECT_KEY,
        "ic_code",
        expr("array_compact(array(ic_code)) AS labels"),
        _tokenize("project_title", "abstract_text", "phr_text").alias("tokens"),
    )
    train_df = examples.filter(col("fiscal_year") < fiscal_year)
    return rank_labels(
        train_df, filter_by_fiscal_year(examples, fiscal_year), 1
    ).selectExpr(
        "project_num",
        "ic_code AS actual_ic_code",
        "get(best, 0).label AS predicted_ic_code",
        "nvl(get(best, 0).probability, 0) AS confidence",
    )


def suggest_categories(
    bronze: DataFrame, fiscal_year: int = REPORT_YEAR, top_k: int = 3
) -> DataFrame:
    """Suggest spending categories for one year's records, training on labelled earlier records."""
    schema = select_record_schema(
        "spending_categories", "terms", "project_title", "abstract_text"
    )
    records = checkpoint_to_shared_dir(
        parse_latest_projects(
            bronze.filter(col("fiscal_year") <= fiscal_year), schema
        ).selectExpr(*PROJECT_KEY, "record.*")
    )
    names_sql = "nvl(spending_categories.name, array())"
    # Prefix terms with '#' to distinguish them from the same word in the title or abstract.
    terms = expr(
        "transform(array_compact(nvl(terms, array())), term -> concat('#', term))"
    )
    examples = records.select(
        *PROJECT_KEY,
        expr(f"sort_array(array_distinct(array_compact({names_sql}))) AS labels"),
        concat(terms, _tokenize("project_title", "abstract_text")).alias("tokens"),
    )
    train_df = examples.filter(col("fiscal_year") < fiscal_year)
    return rank_labels(
        train_df, filter_by_fiscal_year(examples, fiscal_year), top_k
    ).selectExpr(
        "project_num",
        "labels AS actual_categories",
        "best.label AS suggested_categories",
    )


def rank_labels(train_df: DataFrame, target_df: DataFrame, top_k: int) -> DataFrame:
    """Train on ``tokens`` and ``labels``, then add each target's top predictions as ``best``.

    Each prediction includes its probability. Targets are keyed by ``project_num``. A label that
    shares no token with a target is scored on its prior alone, so only the ``top_k`` most frequent
    labels are needed as fallback candidates.
    """
    examples = train_df.selectExpr("explode(labels) AS label", "tokens")
    label_counts = write_work_table(examples.groupBy("label").count())
    total = label_counts.selectExpr("nvl(sum(`count`), 1)").first()[0]
    most_frequent = [
        row.label for row in label_counts.orderBy(desc("count"), "label").take(top_k)
    ]

    tokens = target_df.selectExpr(
        "project_num", "explode(array_distinct(tokens)) AS token"
    )
    fallbacks = explode(lit(most_frequent).cast("array<string>")).alias("label")
    matches = tokens.join(_compute_token_log_weights(examples), "token")
    evidence = (
        union_all([matches, target_df.select("project_num", fallbacks)])
        .groupBy("project_num", "label")
        .agg(expr(f"nvl(sum(evidence), 0) / {_LOG_SCALE_FACTOR} AS evidence"))
    )
    scored = splittable_join(evidence, label_counts, ["label"]).withColumn(
        "prior", col("count") / total
    )
    top_labels = _select_top_labels(
        scored.withColumn("score", expr("evidence + ln(prior)")), top_k
    )
    predictions = target_df.join(top_labels, "project_num", "left")
    return predictions.withColumn("best", expr("nvl(best, array())"))


def _compute_token_log_weights(examples: DataFrame) -> DataFrame:
    """Compute the smoothed log weight of each token-label pair seen in training."""
    pairs = examples.selectExpr("label", "explode(array_distinct(tokens)) AS token")
    counts = write_work_table(
        pairs.groupBy("label", "token").agg(expr("count(*) AS n"))
    )
    total = counts.selectExpr("nvl(sum(n), 1)").first()[0]
    joined = counts
    for key in ("label", "token"):
        marginal_counts = counts.groupBy(key).agg(expr(f"sum(n) AS {key}_n"))
        joined = splittable_join(joined, marginal_counts, [key])
    lift = expr(f"n / label_n / (token_n / {total})")
    evidence = F.round(
        log1p(lift * (1 - SMOOTHING) / SMOOTHING) * _LOG_SCALE_FACTOR
    ).cast("bigint")
    return write_work_table(joined.select("token", "label", evidence.alias("evidence")))


def _select_top_labels(scored: DataFrame, top_k: int) -> DataFrame:
    """Select the top labels by score, as all but one probability underflows to 0 on long texts."""
    rank_window = Window.partitionBy("project_num").orderBy(desc("score"), "label")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    odds = expr("exp(score - top)")
    unscored_odds = greatest(1 - F.sum("prior").over(full_window), lit(0)) * exp(
        -col("top")
    )
    ranked = sort_array(collect_list(struct("rank_no", "label", "probability")))
    return (
        scored.withColumn("top", F.max("score").over(full_window))
        .withColumn(
            "probability", odds / (F.sum(odds).over(full_window) + unscored_odds)
        )
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_k)
        .groupBy("project_num")
        .agg(ranked.alias("best"))
    )


def _tokenize(*text_cols: str) -> Column:
    """Split the text columns into lowercase Unicode word tokens, without truncation."""
    return regexp_extract_all(
        lower(concat_ws(" ", *text_cols)), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
