import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, lit

from grantlake.operators.joins import null_safe_left_join
from grantlake.operators.latest import get_latest_records
from grantlake.operators.merge import Replace, apply_upsert, plan_upsert
from tests.support import assert_same_rows, day, make_df, utc_datetime

SCHEMA = "name string, year int, value string, source_date date"
KEYS = ["name", "year"]
LOADED, NOW = utc_datetime(1), utc_datetime(20)

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from([None, "NULL", "", "a", "A"]),
        st.sampled_from([None, 0, 2024]),
        st.sampled_from([None, "", "x", "y"]),
        st.sampled_from([None, day(1), day(2), day(3)]),
    ),
    min_size=15,
    max_size=40,
)
few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def version(row):
    *_, value, source_date = row
    return (source_date is not None, source_date or 0, value is not None, value or "")


def get_latest_per_key(rows):
    return {row[:2]: row for row in sorted(rows, key=version)}


def compute_expected_merge(stored, batch, policy):
    result = {
        key: (*row, LOADED, "kept") for key, row in get_latest_per_key(stored).items()
    }
    for key, row in get_latest_per_key(batch).items():
        if key not in result:
            result[key] = (*row, NOW, "inserted")
            continue
        stored_row = result[key][:4]
        is_newer = (
            row[3] is not None and stored_row[3] is not None and row[3] > stored_row[3]
        )
        if is_newer or (
            policy is Replace.IF_GREATER and version(row) > version(stored_row)
        ):
            result[key] = (*row, NOW, "updated")
    return [(*row[:4], row[4].replace(tzinfo=None), row[5]) for row in result.values()]


def make_target_df(spark, rows):
    return make_df(spark, SCHEMA, rows).withColumn("ingestion_datetime", lit(LOADED))


def merge(target_df, batch_df, keys, run_time, policy):
    """Return the merged table with each key's upsert action and batch row count."""
    upsert_plan = plan_upsert(target_df, batch_df, keys, policy)
    merged_df = apply_upsert(
        get_latest_records(target_df, keys), upsert_plan, keys, run_time
    )
    actions_df = upsert_plan.select(*keys, "action", "batch_rows")
    return null_safe_left_join(merged_df, actions_df, keys).fillna({"action": "kept"})


@pytest.mark.parametrize("replace", Replace)
@few_examples
@given(stored=rows_strategy, batch=rows_strategy)
def test_merge_matches_row_by_row_upsert(spark, replace, stored, batch):
    merged_df = merge(
        make_target_df(spark, stored), make_df(spark, SCHEMA, batch), KEYS, NOW, replace
    )
    assert_same_rows(
        merged_df.drop("batch_rows").collect(),
        compute_expected_merge(stored, batch, replace),
    )


@pytest.mark.parametrize("replace", Replace)
@few_examples
@given(stored=rows_strategy, batch=rows_strategy)
def test_link_table_merge_matches_row_by_row_upsert(spark, replace, stored, batch):
    stored, batch = (
        [(*row[:2], None, row[3]) for row in rows] for rows in (stored, batch)
    )
    input_dfs = (
        make_target_df(spark, stored).drop("value"),
        make_df(spark, SCHEMA, batch).drop("value"),
    )
    expected = [
        row[:2] + row[3:] for row in compute_expected_merge(stored, batch, replace)
    ]
    assert_same_rows(
        merge(*input_dfs, KEYS, NOW, replace).drop("batch_rows").collect(), expected
    )


@pytest.mark.parametrize("replace", Replace)
@few_examples
@given(stored=rows_strategy, batch=rows_strategy)
def test_merge_is_idempotent(spark, replace, stored, batch):
    batch_df = make_df(spark, SCHEMA, batch)
    first_run = merge(make_target_df(spark, stored), batch_df, KEYS, NOW, replace)
    second_run = merge(
        first_run.drop("action", "batch_rows"),
        batch_df,
        KEYS,
        utc_datetime(21),
        replace,
    )
    assert {row.action for row in second_run.collect()} == {"kept"}


@few_examples
@given(rows=rows_strategy)
def test_get_latest_records_breaks_ties_by_remaining_columns(spark, rows):
    latest_df = get_latest_records(
        make_df(spark, SCHEMA, rows).repartition(3), KEYS, copies=count("*")
    )
    keys = [row[:2] for row in rows]
    expected = [
        (*row, keys.count(key)) for key, row in get_latest_per_key(rows).items()
    ]
    assert_same_rows(latest_df.collect(), expected)
