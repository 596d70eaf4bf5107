"""Queries that run the corpus operators on a data directory with the pipeline's settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    crc32,
    lit,
    map_values,
    sort_array,
    struct,
)

from grantlake.llm.columns import word_count
from grantlake.llm.exact_dedup import find_exact_duplicate_groups
from grantlake.llm.html_extraction import extract_main_text
from grantlake.llm.licenses import scan_licenses
from grantlake.llm.mixing import Mix, mix_sources, assign_schedules_round_robin
from grantlake.llm.near_dedup import cluster_near_duplicates
from grantlake.llm.packing import pack_documents, explode_pieces
from grantlake.llm.pii import pseudonymize
from grantlake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from grantlake.operators.joins import splittable_join, union_all
from grantlake.session import checkpoint_to_shared_dir, repartition_if_small
from grantlake.sources.catalog import table_path

# Weights at the start, middle and end of training, assigned to sources round-robin. Their means are
# 3, 1 and 2: the highest-weighted sources dominate early and are downweighted later.
CURRICULUM = ((4.0, 3.0, 2.0), (0.5, 0.75, 2.0), (1.5, 2.25, 2.0))
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

PSEUDONYM_KEY_CONF = "spark.grantlake.pseudonyms.secret"
# For demos only: anyone can reverse pseudonyms generated with this key.
PUBLIC_DEMO_KEY = "not a secret"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels must not be trained on."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the model on the documents and labels in ``data_dir``, excluding the holdout set."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir), train_labels)


def build_standard_mix(docs: DataFrame, size: Column | None = None) -> Mix:
    """Mix the documents according to ``CURRICULUM``."""
    return mix_sources(
        docs,
        assign_schedules_round_robin(docs, CURRICULUM),
        MIX_BUDGET,
        MAX_EPOCHS,
        size,
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and their positions."""
    return scan_licenses(repartition_if_small(read_corpus_table(spark, data_dir)))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir))


def curriculum_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir)
    doc_sizes = checkpoint_to_shared_dir(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix = build_standard_mix(doc_sizes, col("size"))
    occurrences = union_all([mix.placed.select("row.*", "position"), doc_sizes])
    doc_positions = occurrences.groupBy(
        "doc_id", struct("source").alias("origin"), "size"
    ).agg(sort_array(collect_list("position")).alias("positions"))
    sources = mix.sources.withColumn("origin", struct("source"))
    return splittable_join(doc_positions, sources, ["origin"]).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * cardinality(positions) AS taken",
        "source",
        "positions",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, toxic passages and holdout flag."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "passages"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token ID checksum."""
    return explode_pieces(
        pack_documents(read_corpus_table(spark, data_dir))
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "padded_length",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is kept."""
    return find_exact_duplicate_groups(read_corpus_table(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize each document using the key in the Spark config ``PSEUDONYM_KEY_CONF``."""
    docs = repartition_if_small(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    pseudonymized = pseudonymize(
        docs, spark.conf.get(PSEUDONYM_KEY_CONF, PUBLIC_DEMO_KEY)
    )
    num_replaced = aggregate(map_values("pii_counts"), lit(0), lambda acc, x: acc + x)
    return pseudonymized.select(
        "doc_id", "text", num_replaced.alias("n_replaced"), "pii_counts"
    )
