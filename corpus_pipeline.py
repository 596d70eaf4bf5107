"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py <directory with documents.parquet and labels.parquet> <output dir>

Each stage reads the previous stage's output and writes Parquet, so losing an executor only reruns
that executor's tasks. See each stage's operator for how it handles null, empty and very long
texts, duplicate rows, extra columns and empty tables. All stages except the last preserve the
input schema.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from grantlake.llm.exact_dedup import drop_exact_duplicates
from grantlake.llm.near_dedup import drop_near_duplicates
from grantlake.llm.packing import pack_documents, explode_pieces
from grantlake.llm.queries import (
    read_corpus_table,
    build_standard_mix,
    train_toxicity_model,
)
from grantlake.llm.stored_order import with_stored_order
from grantlake.llm.toxicity import drop_toxic
from grantlake.session import build_session, new_work_dir, write_work_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the first occurrence."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def in_curriculum_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target and sort into curriculum order."""
    return build_standard_mix(docs).rows


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the pieces with their IDs.

    Sequence IDs follow the documents' stored order, which is the curriculum order.
    """
    ordered = with_stored_order(docs, "doc_id", "text")
    return explode_pieces(pack_documents(ordered, progress=ordered.progress))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", in_curriculum_order),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the last stage's table.

    Each stage writes under ``output_dir``, by default a new directory in ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_work_dir(spark)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_work_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the table of each stage")
    given = parser.parse_args()
    run(build_session(), given.data, given.output)
