"""Research topics, found by clustering projects on their exact terms.

The centres are a table with a row per topic and term, so the vocabulary may have any size. The
starting points follow from the terms alone and all sums are of whole numbers, so the topics are the
same on every run and on every cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from grantlake.analytics.funding import with_institute
from grantlake.functions.keys import HAS_PROJECT_KEY, PROJECT_KEY
from grantlake.operators.joins import splittable_join, union_all
from grantlake.operators.numbering import top
from grantlake.session import write_work_table

KMEANS_ITERATIONS = 6

_WEIGHT_SCALE_FACTOR = 10_000
_CENTROID_SCALE_FACTOR = 10**9


def cluster_topics(
    terms: DataFrame, administering: DataFrame, topic_count: int = 32
) -> DataFrame:
    """Give every project a ``topic_id`` by spherical k-means on its terms.

    Terms are weighted by rarity, so that one which most projects carry doesn't pull them into
    one topic. A project that shares no term with any topic is in topic 0. The institute is added
    afterwards, only to judge the topics by.
    """
    terms = terms.filter(HAS_PROJECT_KEY).select(*PROJECT_KEY, "term_text")
    projects = terms.groupBy(*PROJECT_KEY).agg(
        expr("bit_xor(xxhash64(term_text)) AS term_set")
    )
    vectors = write_work_table(_build_unit_vectors(terms, projects.count()))

    one_per_set = projects.groupBy("term_set").agg(
        F.min(struct(*PROJECT_KEY)).alias("project")
    )
    seeds = top(one_per_set, ["term_set"], topic_count)
    topics = seeds.selectExpr("project.*", "rank_no - 1 AS topic_id")
    for _ in range(KMEANS_ITERATIONS):
        topics = _assign_nearest_centroid(
            vectors,
            write_work_table(_compute_centroids(vectors.join(topics, PROJECT_KEY))),
        )

    clustered = (
        union_all([terms, topics])
        .groupBy(*PROJECT_KEY)
        .agg(
            expr("count(term_text) AS term_count"),
            expr("nvl(max(topic_id), 0) AS topic_id"),
        )
    )
    judged = with_institute(clustered, administering)
    return judged.select(*PROJECT_KEY, "term_count", "ic_code", "topic_id")


def _build_unit_vectors(terms: DataFrame, project_count: int) -> DataFrame:
    # The small addition keeps a project whose terms are on every project from having no length.
    rarity = expr(
        f"bigint((ln({project_count} / count(*)) + 0.01) * {_WEIGHT_SCALE_FACTOR}) AS weight"
    )
    weighted = splittable_join(
        terms, terms.groupBy("term_text").agg(rarity), ["term_text"]
    )
    return _l2_normalize(weighted, PROJECT_KEY, _WEIGHT_SCALE_FACTOR)


def _compute_centroids(members: DataFrame) -> DataFrame:
    sums = members.groupBy("topic_id", "term_text").agg(expr("sum(weight) AS weight"))
    return _l2_normalize(sums, ["topic_id"], _CENTROID_SCALE_FACTOR).withColumnRenamed(
        "weight", "centre"
    )


def _assign_nearest_centroid(vectors: DataFrame, centres: DataFrame) -> DataFrame:
    return (
        vectors.join(centres, "term_text")
        .groupBy(*PROJECT_KEY, "topic_id")
        .agg(expr("sum(weight * centre) AS cosine"))
        .groupBy(*PROJECT_KEY)
        .agg(expr("max_by(topic_id, (cosine, -topic_id)) AS topic_id"))
    )


def _l2_normalize(entries: DataFrame, vector: list[str], units: int) -> DataFrame:
    squares = expr("sum(CAST(weight AS decimal(19)) * weight) AS squares")
    scaled = splittable_join(entries, entries.groupBy(*vector).agg(squares), vector)
    weight = expr(f"ceil(weight / sqrt(squares) * {units})")
    return scaled.withColumn("weight", weight).drop("squares")
