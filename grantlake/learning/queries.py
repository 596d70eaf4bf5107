"""Entry points that train and apply each model on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlake.learning.amounts import estimate_awards
from grantlake.learning.labels import predict_institutes, suggest_categories
from grantlake.learning.topics import cluster_topics
from grantlake.session import repartition_if_small
from grantlake.sources.catalog import BRONZE_TABLE
from grantlake.sources.inputs import read_silver, read_table


def predict_admin_institute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the administering institute of each new project from its text."""
    projects, admin_agencies = read_silver(
        spark, data_dir, "projects", "agencies_admin"
    )
    return predict_institutes(repartition_if_small(projects), admin_agencies)


def suggest_spending_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three spending categories for each new record from its terms and text."""
    return suggest_categories(read_table(spark, data_dir, BRONZE_TABLE))


def estimate_award_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate new projects' awards from similar projects, for imputation and outlier detection."""
    return estimate_awards(*read_silver(spark, data_dir, "projects", "agencies_admin"))


def cluster_research_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all projects into 32 research topics using only their terms."""
    return cluster_topics(*read_silver(spark, data_dir, "terms", "agencies_admin"))
