import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from grantlake.llm import queries, tokenizing
from grantlake.llm.packing import (
    SequenceFormat,
    first_fit_decreasing,
    pack_documents,
    explode_pieces,
)
from grantlake.llm.stored_order import with_stored_order
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizing.default_tokenizer_file())


def encode_text(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


def test_first_fit_decreasing_matches_linear_search():
    rng = random.Random(0)
    for count in range(70):
        sizes, bins = [rng.randint(1, 20) for _ in range(count)], []
        for item in sorted(range(count), key=lambda item: -sizes[item]):
            candidate_bins = [
                b for b in bins if sum(sizes[i] for i in b) + sizes[item] <= 20
            ]
            if candidate_bins:
                candidate_bins[0].append(item)
            else:
                bins.append([item])
        assert first_fit_decreasing(sizes, 20) == bins


def test_fast_encoder_matches_reference_tokenizer(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_STRETCH", 7)
    encoder = tokenizing.TokenEncoder(tokenizer.to_str())
    rng = random.Random(0)
    fragments = [*"   \n\t\xa0\x85\x1c.1é漢\U0001f600", "'s", "the", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert (
            unpack_token_ids(encoder.encode(text)) == encode_text(tokenizer, text)[:-1]
        )


def test_encoders_agree_on_unicode_character_classes(tokenizer):
    code_points = [*range(0xD800), *range(0xE000, 0x20000), *range(0x2A000, 0x34000, 7)]
    text = " ".join(f"{chr(code_point)}'s" for code_point in code_points)
    encoded = tokenizing.TokenEncoder(tokenizer.to_str()).encode(text)
    assert encoded == tokenizing.ids_to_bytes(encode_text(tokenizer, text)[:-1])


def test_packs_sample_corpus_losslessly_with_high_utilization(
    spark, data_root, tokenizer
):
    data_dir = str(data_root / "sf0.01")
    texts = collect_sorted_rows(
        queries.read_corpus_table(spark, data_dir), "doc_id", "text"
    )
    ids_by_doc = {doc_id: encode_text(tokenizer, text) for doc_id, text in texts}

    pieces = queries.packed_pieces(spark, data_dir).collect()

    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        doc_lengths[piece.doc_id] += piece.length
        token_ids = ids_by_doc[piece.doc_id][piece.start : doc_lengths[piece.doc_id]]
        assert piece.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4").tobytes())
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    docs_df = documents(spark, ["a b c d e", "a b c"])
    packed_df = pack_documents(docs_df, sequences=SequenceFormat(capacity=8, pad_id=9))
    suffixes = [
        (n_tokens, unpack_token_ids(ids)[n_tokens - 1 :])
        for _, n_tokens, ids, _ in collect_sorted_rows(packed_df)
    ]
    assert suffixes == [(6, [1, 9, 9]), (4, [1])]


def test_groups_are_random_balanced_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark, ["copy" if n % 3 == 0 else generate_text(n, 30) for n in range(600)]
    )
    pieces = collect_sorted_rows(
        explode_pieces(pack_documents(docs_df, group_bytes=20_000))
    )
    assert pieces == collect_sorted_rows(
        explode_pieces(pack_documents(docs_df.repartition(3), group_bytes=20_000))
    )
    group_sizes = Counter(piece[4] >> 32 for piece in pieces)
    assert len(group_sizes) > 3 and max(group_sizes.values()) < 1.5 * min(
        group_sizes.values()
    )


def test_sequence_ids_follow_stored_order(spark, tmp_path):
    docs_df = documents(spark, [generate_text(n, 30) for n in range(600)])
    partitioned_df = docs_df.repartitionByRange(3, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    partitioned_df.write.parquet(f"{tmp_path}/t")
    ordered_df = with_stored_order(
        spark.read.parquet(f"{tmp_path}/t"), "doc_id", "text"
    )
    assert collect_sorted_rows(ordered_df, "doc_id", "progress") == [
        (n, n / 600) for n in range(600)
    ]

    pieces_df = explode_pieces(
        pack_documents(ordered_df, progress=ordered_df.progress, group_bytes=20_000)
    )
    group_ids = [
        group_id
        for _, group_id in collect_sorted_rows(
            pieces_df, "doc_id", "shiftright(sequence_id, 32)"
        )
    ]
    assert group_ids == sorted(group_ids) and group_ids[-1] > 2


def test_handles_edge_case_rows(spark, tokenizer):
    docs_df = make_edge_case_documents(spark)
    actual = defaultdict(list)
    expected = defaultdict(list)
    for doc_id, _, ids in collect_sorted_rows(
        explode_pieces(pack_documents(docs_df)), "doc_id", "start", "ids"
    ):
        actual[doc_id] += unpack_token_ids(ids)
    for doc_id, text, _ in EDGE_CASE_ROWS:
        expected[doc_id] += encode_text(tokenizer, text)
    assert actual == expected
    assert pack_documents(docs_df.limit(0)).isEmpty()
