"""Tests for sequence packing, using the reference tokenizer, a brute-force sum-of-squares cost and a round trip."""

import os
import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import LONG_ID, REPEATED_ID, make_documents_df, generate_words
from tests.support import (
    assert_same_rows,
    group_rows_by,
    index_rows_by,
    collect_records,
)
from turnout.llm import packing, queries
from turnout.llm.tokenizing import Encoder

TEXTS = [
    "It's 1984, isn't it?",
    "é ́x J̌ ΟΔΟΣ İ",
    "a<|endoftext|>b <|ENDOFTEXT|>",
    " tabs\tand\xa0spaces \r\n",
    "😀" * 70,
    "control \x01 a\x01b",
    "",
    None,
    *(" ".join(generate_words(seed, seed)) for seed in range(40)),
]


def get_tokenizer_path(name=queries.TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=queries.TOKENIZER):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def assert_contiguous_pieces(pieces, capacity):
    for sequence_pieces in group_rows_by(pieces, "sequence_id").values():
        offsets, lengths = zip(
            *sorted((row["offset"], row["length"]) for row in sequence_pieces)
        )
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )


def test_encoder_fast_paths_match_reference_tokenizer():
    rng = random.Random(1)
    characters = [
        *map(chr, range(0x180)),
        *"aeSt'.,!  " * 20,
        "\u0301",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(characters, k=30)) for _ in range(5000)]
    ids, offsets = Encoder(
        Path(get_tokenizer_path()).read_text(encoding="utf-8")
    ).encode(pa.array(texts))
    assert [
        [*token_ids, 1] for token_ids in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts)


def test_each_placement_minimizes_sum_of_squares():
    def cost(levels):
        return sum(
            count**2 for level, count in Counter(levels).items() if 0 < level < 12
        )

    lengths, levels = random.Random(2).choices(range(1, 13), k=300), []
    for length, (sequence_id, offset) in zip(
        lengths, packing.pack_sum_of_squares(lengths, 12)
    ):
        levels = [*filter(None, levels), 0]
        candidates = [
            [*levels[:n], level + length, *levels[n + 1 :]]
            for n, level in enumerate(levels)
        ]
        assert offset == levels[sequence_id] <= 12 - length
        levels = candidates[sequence_id]
        assert cost(levels) == min(
            cost(candidate) for candidate in candidates if max(candidate) <= 12
        )


def test_packs_sample_documents(spark, medium_dir, sample):
    pieces = collect_records(queries.packed_sequences(spark, medium_dir))
    expected = [
        (doc_id, start, len(piece), zlib.crc32(np.array(piece, "<u4")), len(ids))
        for doc_id, ids in zip(
            sample, reference_token_ids(row["text"] for row in sample.values())
        )
        for start in range(0, len(ids), 2048)
        for piece in [ids[start : start + 2048]]
    ]
    assert sorted(tuple(row.values())[:5] for row in pieces) == sorted(expected)
    assert_contiguous_pieces(pieces, 2048)
    assert sum(row["length"] for row in pieces) > 0.95 * 2048 * len(
        group_rows_by(pieces, "sequence_id")
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_packing_round_trip_preserves_document_tokens(spark, name):
    plan_df = packing.pack_pieces(
        packing.tokenize_into_pieces(
            make_documents_df(spark, TEXTS), get_tokenizer_path(name), 64, 1
        ),
        64,
        20,
    )
    sequences = index_rows_by(
        collect_records(packing.assemble_sequences(plan_df, 64, pad_id=7)),
        "sequence_id",
    )
    reconstructed = [[] for _ in TEXTS]
    for piece in sorted(collect_records(plan_df), key=lambda row: row["start"]):
        sequence = sequences[piece["sequence_id"]]
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert ids[sequence["tokens"] :] == [7] * (64 - sequence["tokens"])
        reconstructed[piece["doc_id"]] += ids[piece["offset"] :][: piece["length"]]
    assert reconstructed == reference_token_ids(TEXTS, name)


def test_packing_plan_is_independent_of_partitioning(spark):
    assert_same_rows(
        *(
            collect_records(
                queries.build_packing_plan(
                    make_documents_df(spark, TEXTS, num_partitions)
                )
            )
            for num_partitions in (1, 4)
        )
    )


def test_duplicate_pieces_do_not_cause_skew(spark, split_heavy_keys):
    pieces_df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id",
        "0L AS start",
        "1 + id % 3 AS length",
        "'kept' AS _metadata",
    )
    placements = collect_records(packing.pack_pieces(pieces_df, 64, lane_pieces=300))
    assert len(placements) == 3000 and {row["_metadata"] for row in placements} == {
        "kept"
    }
    assert max(Counter(row["sequence_id"] % 10 for row in placements).values()) < 400
    assert_contiguous_pieces(placements, 64)


def test_handles_edge_case_documents(odd):
    pieces = collect_records(queries.build_packing_plan(odd))
    by_doc = group_rows_by(pieces, "doc_id")
    assert_contiguous_pieces(pieces, 2048)
    assert [row["doc_tokens"] for doc_id in (1, 2, 3) for row in by_doc[doc_id]] == [
        1,
        1,
        1,
    ]
    assert (len(by_doc[REPEATED_ID]), len(by_doc[None])) == (2, 1)
    assert (
        sum(row["length"] for row in by_doc[LONG_ID])
        == by_doc[LONG_ID][0]["doc_tokens"]
        > 200_000
    )


def test_handles_empty_input(odd):
    assert collect_records(queries.build_packing_plan(odd.limit(0))) == []
