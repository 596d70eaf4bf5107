from collections import Counter

import pytest

import corpus_pipeline
from grantlake.llm.queries import read_corpus_table
from tests.llm.corpus import make_edge_case_documents
from tests.support import make_df


def test_each_stage_processes_previous_stage_output(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    pieces = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()

    docs_df = read_corpus_table(spark, data_dir)
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    raw, non_toxic, exact_deduped, near_deduped, mixed = (
        Counter(df.collect()) for df in (docs_df, *stage_dfs)
    )
    assert (
        set(raw) > set(non_toxic) > set(exact_deduped) > set(near_deduped) > set(mixed)
    )

    labels = dict(
        read_corpus_table(spark, data_dir, "labels").select("doc_id", "toxic").collect()
    )
    dropped_by_label = Counter(labels.get(doc.doc_id) for doc in raw - non_toxic)
    assert (
        dropped_by_label[1] > 0.85 * sum(labels.values()) and dropped_by_label[0] <= 2
    )
    assert len(exact_deduped) == len({" ".join(doc.text.split()) for doc in non_toxic})
    assert set(mixed.values()) == {1, 2}
    packed_copies = Counter(piece.doc_id for piece in pieces if piece.start == 0)
    assert packed_copies == {
        doc.doc_id: num_copies for doc, num_copies in mixed.items()
    }


@pytest.mark.parametrize("rows", [0, 100], ids=["empty", "odd"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, rows):
    make_edge_case_documents(spark).limit(rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels_df = make_df(spark, "doc_id bigint, toxic int", [(4, 0), (6, None)])
    labels_df.limit(rows).write.parquet(str(tmp_path / "labels.parquet"))
    packed_doc_ids = {
        piece.doc_id for piece in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert packed_doc_ids == ({None, 4, 6, 7} if rows else set())
