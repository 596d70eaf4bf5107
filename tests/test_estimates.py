"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from itertools import pairwise

import pytest

from grantlake.analytics import estimates, queries
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    collect_sorted_rows,
    run_sql,
    make_silver_row,
    make_table_df,
    write_tables,
)

EXACT_REACH_SQL = """
SELECT ic_code, fiscal_year, count(DISTINCT (project_num, fiscal_year)),
       count(DISTINCT profile_id), count(DISTINCT pmid)
FROM silver_agencies_admin LEFT JOIN silver_principal_investigators USING (project_num, fiscal_year)
LEFT JOIN silver_publications USING (project_num, fiscal_year)
WHERE project_num IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY ic_code, ROLLUP (fiscal_year)
"""
SORTED_AWARDS_SQL = """
SELECT fiscal_year, activity_code, list(award_amount ORDER BY award_amount)
FROM silver_projects WHERE award_amount IS NOT NULL GROUP BY ALL
"""
TERM_COUNTS_SQL = """
SELECT fiscal_year, term_text, count(*), sum(count(*)) OVER (PARTITION BY fiscal_year)
FROM silver_terms WHERE fiscal_year IS NOT NULL GROUP BY fiscal_year, term_text
"""


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_root, tmp_path):
    if request.param == "sample":
        return str(data_root / "sf0.1")
    tables = generate_edge_case_tables()
    if request.param == "empty":
        tables = dict.fromkeys(tables, ())
    return write_tables(tmp_path, **tables)


def index_by_key(rows) -> dict:
    rows_by_key = {tuple(row[:2]): tuple(row[2:]) for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def check_frequent_terms(approx, exact):
    assert approx.keys() <= exact.keys()
    for key, (count, year_total) in exact.items():
        if key in approx:
            assert count >= 0.001 * year_total and approx[key][1] == year_total
            assert abs(approx[key][0] - count) <= 0.0005 * year_total
        else:
            assert count < 0.002 * year_total


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    approx = index_by_key(queries.approx_institute_reach(spark, data_dir).collect())
    exact = index_by_key(run_sql(data_dir, EXACT_REACH_SQL).fetchall())
    assert approx.keys() == exact.keys()
    for key, (project_count, *counts) in exact.items():
        assert approx[key][0] == project_count
        for estimate, count in zip(approx[key][1:], counts):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def test_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    approx = index_by_key(queries.approx_award_quantiles(spark, data_dir).collect())
    exact = index_by_key(run_sql(data_dir, SORTED_AWARDS_SQL).fetchall())
    assert approx.keys() == exact.keys()
    for key, (amounts,) in exact.items():
        count, min_amount, max_amount, *quantiles = approx[key]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert all(low <= high for low, high in pairwise(quantiles))
        for probability, quantile in zip((0.25, 0.5, 0.75, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(amounts, quantile) + 1, bisect_right(amounts, quantile) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_frequent_terms_are_complete_and_within_tolerance(spark, data_dir):
    approx = index_by_key(queries.approx_frequent_terms(spark, data_dir).collect())
    check_frequent_terms(
        approx, index_by_key(run_sql(data_dir, TERM_COUNTS_SQL).fetchall())
    )


def test_frequent_terms_stay_within_tolerance_beyond_sketch_capacity(spark):
    row_count = 600_000
    terms = spark.range(row_count, numPartitions=6).selectExpr(
        "2024 AS fiscal_year",
        "string(IF(id % 2 = 0, id, -int(pow(2000, pmod(hash(id), 9973) / 9973)))) AS term_text",
    )
    counts = terms.groupBy("fiscal_year", "term_text").count().filter("`count` > 1")
    exact = index_by_key(collect_sorted_rows(counts, "*", str(row_count)))
    approx = index_by_key(collect_sorted_rows(estimates.estimate_frequent_terms(terms)))
    assert len(approx) > 20
    check_frequent_terms(approx, exact)


def test_quantiles_preserve_amounts_beyond_double_precision(spark):
    low, high = -(2**53) - 1, 2**63 - 2
    rows = [
        make_silver_row("P", award_amount=amount)
        for amount in (low, 2**53 + 1, high, high)
    ]
    quantiles = estimates.estimate_award_quantiles(
        make_table_df(spark, "silver_projects", rows)
    )
    assert collect_sorted_rows(quantiles) == [
        (2024, None, 4, low, high, low, 2**53 + 1, high, high, high)
    ]
