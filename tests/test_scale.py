"""Check that physical plans are suitable for large and skewed tables."""

import random

import pytest

from grantlake.analytics import queries as analytics
from grantlake.bronze import queries as bronze
from grantlake.gold.matching import link_organizations
from grantlake.operators.joins import splittable_join
from grantlake.operators.numbering import number_rows, number_rows_per_group
from grantlake.operators.similar import find_similar_spellings
from grantlake.quality import queries as quality
from grantlake.session import cached, write_work_table
from tests.support import get_executed_plan, make_df, collect_sorted_rows, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.01")


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    names = [f"{n:x}" for n in random.Random(1).sample(range(10**6), 2000)]
    df = make_df(spark, "name string", zip(names)).repartition(5)
    with settings(spark, NO_PARTITION_COALESCING):
        numbered_df = number_rows(df, ["name"], "number", start=10**10)
    assert numbered_df.rdd.getNumPartitions() == 8
    assert collect_sorted_rows(numbered_df, "number", "name") == list(
        enumerate(sorted(names), 10**10)
    )


def test_fuzzy_matching_does_not_broadcast_join_keys(spark):
    spellings_df, reference_df = (
        write_work_table(make_df(spark, "state string, form string", rows))
        for rows in (
            [("NY", "ELKCOLEGE"), ("NY", "OAKCOLLEGE"), ("OH", "ELMCOLLEGE")],
            [("NY", "ELMCOLLEGE")],
        )
    )
    matches_df = find_similar_spellings(spellings_df, reference_df, ["state"], 2)
    assert "Broadcast" not in get_executed_plan(matches_df)
    assert collect_sorted_rows(matches_df) == [("NY", "ELKCOLEGE", "ELMCOLLEGE", 2)]


def test_organization_linking_does_not_broadcast_candidates(spark):
    org_schema = "org_name string, org_city string, org_state string"
    org_row = ("Elm College", "Ayr", "NY")
    links_df = link_organizations(
        make_df(spark, f"{org_schema}, funder string", [(*org_row, "Fund")]),
        make_df(spark, f"{org_schema}, org_key string", [(*org_row, "1")]),
    )
    assert "Broadcast" not in get_executed_plan(links_df)
    assert collect_sorted_rows(links_df) == [(*org_row, ["Fund"], "1", 0, 1)]


def test_per_group_row_numbers_are_consecutive_across_blocks(spark):
    positions = {"a": [-9, -1, 0, 3, 4, 5, 40], "b": [7]}
    df = make_df(
        spark,
        "g string, at int",
        [(group, pos) for group in positions for pos in positions[group]],
    )
    assert collect_sorted_rows(
        number_rows_per_group(df, ["g"], "at", "n", block_size=4)
    ) == [
        (group, pos, row_num)
        for group in positions
        for row_num, pos in enumerate(positions[group])
    ]


def test_cached_coalesces_small_dataframe_and_cleans_up_on_exit(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 200}):
        with cached(spark.range(1000).selectExpr("id % 500 AS n").distinct()) as df:
            assert df.selectExpr("spark_partition_id()").distinct().count() == 1
    assert not df.is_cached
    assert (
        spark.conf.get("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning")
        == "false"
    )


def test_skewed_key_is_split_when_joined_to_its_own_aggregate(spark):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    df = df.selectExpr("key", "IF(key = 0, sha2(string(id), 512), '') AS payload")
    low_skew_thresholds = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, NO_BROADCAST | low_skew_thresholds):
        plan = get_executed_plan(
            splittable_join(df, df.groupBy("key").count(), ["key"])
        )
    assert "skew=true" in plan


def test_latest_versions_uses_partial_aggregation_and_single_shuffle(spark, data_dir):
    plan = get_executed_plan(bronze.bronze_latest_versions(spark, data_dir))
    assert (
        plan.count("Exchange") == 1 and "partial_max" in plan and "Window" not in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.top_funded_organizations,
        analytics.top_research_terms,
        analytics.top_clinical_trial_projects,
    ],
)
def test_yearly_reports_prune_scans_and_do_not_force_broadcast(spark, data_dir, query):
    with settings(spark, NO_BROADCAST):
        plan = get_executed_plan(query(spark, data_dir))
    assert plan.count("EqualTo(fiscal_year,2024)") == plan.count("FileScan") == 2
    assert "abstract_text" not in plan and "Broadcast" not in plan
    assert "TakeOrderedAndProject" in plan


def test_reconciliation_does_not_read_json_column(spark, data_dir):
    assert "data_object" not in get_executed_plan(
        quality.bronze_silver_reconciliation(spark, data_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.spending_category_funding,
        analytics.institute_cofunding,
        analytics.program_officer_portfolios,
        bronze.award_change_history,
        quality.cast_failure_audit,
    ],
)
def test_raw_records_are_scanned_and_parsed_once(spark, data_dir, query):
    plan = get_executed_plan(query(spark, data_dir))
    assert plan.count("FileScan") == 1
    # The second parse of the full payload is the syntax check, which runs only on malformed records.
    assert (
        plan.count("from_json(StructField(seal_") == 2
        and plan.count("StructField(unused") == 1
    )
    assert "Join" not in plan and "Python" not in plan
