"""Evaluate the models on the holdout year and on sparse or edge-case inputs."""

import math
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import col, when

from grantlake.learning import queries
from grantlake.learning.amounts import estimate_awards
from grantlake.learning.labels import predict_institutes, suggest_categories
from grantlake.learning.topics import cluster_topics
from grantlake.sources.inputs import read_silver
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_bronze_row,
    collect_sorted_rows,
    run_sql,
    make_silver_row,
    make_table_df,
    write_tables,
)

PRIOR_YEARS_SQL = (
    "FROM silver_projects WHERE project_num IS NOT NULL AND fiscal_year < 2024"
)


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.1")


def mask_2024_labels(df, label_col):
    """Null out labels from the holdout year (2024) onward and repartition the rows."""
    masked_label = when(col("fiscal_year") < 2024, col(label_col))
    return df.withColumn(label_col, masked_label).repartition(5)


def test_institute_predictions_beat_majority_class_baseline(spark, data_dir):
    predictions = queries.predict_admin_institute(spark, data_dir).collect()
    majority_class_sql = f"""
        SELECT mode(ic_code) FROM ({PRIOR_YEARS_SQL})
        JOIN silver_agencies_admin USING (project_num, fiscal_year)"""
    (majority_class,) = run_sql(data_dir, majority_class_sql).fetchone()
    labelled = [row for row in predictions if row.actual_ic_code]
    accuracy = mean(row.predicted_ic_code == row.actual_ic_code for row in labelled)
    assert accuracy >= max(
        0.75, 4 * mean(row.actual_ic_code == majority_class for row in labelled)
    )
    assert all(0 <= row.confidence <= 1 for row in predictions)

    projects, admin_agencies = read_silver(
        spark, data_dir, "projects", "agencies_admin"
    )
    masked_predictions = predict_institutes(
        projects.repartition(3), mask_2024_labels(admin_agencies, "ic_code")
    )
    expected = [(row.project_num, None, *row[2:]) for row in predictions]
    assert_same_rows(masked_predictions.collect(), expected)


def test_category_suggestions_meet_top_1_accuracy_threshold(spark, data_dir):
    suggestions = queries.suggest_spending_categories(spark, data_dir).collect()
    assert all(len(set(row.suggested_categories)) == 3 for row in suggestions)
    labelled = [row for row in suggestions if row.actual_categories]
    assert (
        mean(row.suggested_categories[0] in row.actual_categories for row in labelled)
        >= 0.85
    )


def test_award_estimates_beat_median_baseline(spark, data_dir):
    estimates = queries.estimate_award_amount(spark, data_dir).collect()
    median_sql = f"SELECT median(award_amount) {PRIOR_YEARS_SQL} AND award_amount > 0"
    (median,) = run_sql(data_dir, median_sql).fetchone()
    labelled = [row for row in estimates if (row.award_amount or 0) > 0]
    error = mean(
        abs(math.log(row.estimated_amount / row.award_amount)) for row in labelled
    )
    assert error <= 0.45 * mean(
        abs(math.log(median / row.award_amount)) for row in labelled
    )

    projects, admin_agencies = read_silver(
        spark, data_dir, "projects", "agencies_admin"
    )
    masked_estimates = estimate_awards(
        mask_2024_labels(projects, "award_amount"), admin_agencies
    )
    assert collect_sorted_rows(masked_estimates) == sorted(
        (project_num, None, amount) for project_num, _, amount in estimates
    )


def test_topics_align_with_institutes_regardless_of_partitioning(spark, data_dir):
    assignments = queries.cluster_research_topics(spark, data_dir).collect()
    cluster_sizes = Counter(row.topic_id for row in assignments)
    assert (
        set(cluster_sizes) <= set(range(32))
        and max(cluster_sizes.values()) <= len(assignments) / 3
    )
    ic_counts_by_topic = defaultdict(Counter)
    for row in assignments:
        if row.ic_code:
            ic_counts_by_topic[row.topic_id][row.ic_code] += 1
    ic_totals = sum(ic_counts_by_topic.values(), Counter())
    assert sum(
        max(counts.values()) for counts in ic_counts_by_topic.values()
    ) >= 3 * max(ic_totals.values())

    terms, admin_agencies = read_silver(spark, data_dir, "terms", "agencies_admin")
    unlabelled_assignments = cluster_topics(
        terms.repartition(5), admin_agencies.limit(0)
    )
    assert_same_rows(
        unlabelled_assignments.collect(),
        [(*row[:3], None, row.topic_id) for row in assignments],
    )


def test_suggestions_use_training_labels_even_for_records_without_features(spark):
    rows = [
        make_bronze_row(
            "a", 1, year=2023, terms=["cell"], spending_categories=[{"name": "Bio"}]
        ),
        make_bronze_row(
            "b",
            1,
            year=2023,
            project_title="Stars",
            spending_categories=[{"name": "Sky"}],
        ),
        make_bronze_row(
            "c", 1, abstract_text="STARS!", spending_categories=[{"name": "New"}, {}]
        ),
        make_bronze_row("d", 1, "{made up and broken"),
        make_bronze_row("e", 1, year=2025, spending_categories=[{"name": "Future"}]),
    ]
    assert collect_sorted_rows(
        suggest_categories(make_table_df(spark, "bronze_projects", rows))
    ) == [
        ("c", ["New"], ["Sky", "Bio"]),
        ("d", [], ["Bio", "Sky"]),
    ]


def test_all_suggestions_are_ranked_correctly_for_long_texts(spark):
    def make_text(prefix, word_count):
        return " ".join(f"{prefix}{n}" for n in range(word_count))

    def make_training_row(category):
        fields = {
            "abstract_text": make_text(category, 3000),
            "spending_categories": [{"name": category}],
        }
        return make_bronze_row(category, 1, year=2023, **fields)

    holdout_row = make_bronze_row(
        "new", 1, abstract_text=" ".join(map(make_text, "abc", (10, 900, 3000)))
    )
    bronze_df = make_table_df(
        spark, "bronze_projects", [*map(make_training_row, "abc"), holdout_row]
    )
    assert collect_sorted_rows(suggest_categories(bronze_df)) == [
        ("new", [], ["c", "b", "a"])
    ]


def test_empty_training_set_yields_no_predictions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        silver_projects=[make_silver_row("A", award_amount=5)],
        silver_agencies_admin=[make_silver_row("A", ic_code="X")],
        bronze_projects=[make_bronze_row("A", 1)],
        silver_terms=[],
    )
    assert collect_sorted_rows(queries.predict_admin_institute(spark, data_dir)) == [
        ("A", "X", None, 0.0)
    ]
    assert collect_sorted_rows(
        queries.suggest_spending_categories(spark, data_dir)
    ) == [("A", [], [])]
    assert collect_sorted_rows(queries.estimate_award_amount(spark, data_dir)) == [
        ("A", 5, None)
    ]
    assert collect_sorted_rows(queries.cluster_research_topics(spark, data_dir)) == []


def test_models_fit_on_single_training_row(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        silver_projects=[
            make_silver_row("A", 1, 2023, award_amount=100),
            make_silver_row("B"),
        ],
        silver_agencies_admin=[make_silver_row("A", 1, 2023, ic_code="")],
        silver_terms=[make_silver_row("A", term_text="only")],
    )
    assert collect_sorted_rows(queries.predict_admin_institute(spark, data_dir)) == [
        ("B", None, "", 1.0)
    ]
    (estimate,) = queries.estimate_award_amount(spark, data_dir).collect()
    assert estimate.estimated_amount == pytest.approx(100, rel=1e-3)
    assert collect_sorted_rows(queries.cluster_research_topics(spark, data_dir)) == [
        ("A", 2024, 1, None, 0)
    ]


def test_every_edge_case_project_gets_a_prediction(spark, tmp_path):
    tables = generate_edge_case_tables()
    data_dir = write_tables(tmp_path, **tables)
    holdout_rows = [
        row for row in tables["silver_projects"] if row["fiscal_year"] == 2024
    ]
    project_nums = sorted(
        row["project_num"] for row in holdout_rows if row["project_num"] is not None
    )

    predictions = collect_sorted_rows(queries.predict_admin_institute(spark, data_dir))
    assert [row[0] for row in predictions if row[2] is not None] == project_nums
    estimates = collect_sorted_rows(queries.estimate_award_amount(spark, data_dir))
    assert [row[0] for row in estimates if 0 < row[2] < math.inf] == project_nums
    suggestions = queries.suggest_spending_categories(spark, data_dir).collect()
    assert suggestions and all(
        len(set(row.suggested_categories)) == 3 for row in suggestions
    )


def test_projects_with_the_same_terms_share_a_topic(spark):
    rows = [
        make_silver_row(f"{prefix}-{n}", term_text=term)
        for prefix in "ab"
        for n in range(60)
        for term in ("everywhere", f"field {n % 7}", f"detail {n}")
    ]
    empty_agencies = make_table_df(spark, "silver_agencies_admin", [])
    assignments = cluster_topics(
        make_table_df(spark, "silver_terms", rows), empty_agencies
    )
    topics = dict(collect_sorted_rows(assignments, "project_num", "topic_id"))
    assert all(topics[f"a-{n}"] == topics[f"b-{n}"] for n in range(60))


def test_award_estimates_handle_high_cardinality_activity_codes(spark):
    amounts = {f"code {n}": int(1000 * 1.007**n) for n in range(1000)}
    rows = [
        make_silver_row(code, 1, year, activity_code=code, award_amount=amount)
        for code, amount in amounts.items()
        for year in (2022, 2023, 2024)
    ]
    empty_agencies = make_table_df(spark, "silver_agencies_admin", [])
    estimates = collect_sorted_rows(
        estimate_awards(make_table_df(spark, "silver_projects", rows), empty_agencies)
    )
    error = mean(abs(math.log(estimate / amount)) for _, amount, estimate in estimates)
    assert error <= 0.15 * mean(
        abs(math.log(amounts["code 500"] / actual)) for actual in amounts.values()
    )


def test_institute_predictions_handle_high_cardinality_labels(spark):
    rows = [
        make_silver_row(
            f"P{n}", 1, year, project_title=f"word{n} field{n % 100}", ic_code=f"IC{n}"
        )
        for n in range(3000)
        for year in (2023, 2024)
    ]
    tables = [
        make_table_df(spark, f"silver_{name}", rows)
        for name in ("projects", "agencies_admin")
    ]
    predictions = predict_institutes(*tables).collect()
    assert (
        sum(row.predicted_ic_code == row.actual_ic_code for row in predictions) == 3000
    )
