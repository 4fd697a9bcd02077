"""Test byte-balanced sharding against a running-sum reference implementation in plain Python."""

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import make_documents_df
from tests.support import frame, group_rows_by, collect_records
from turnout.llm import queries
from turnout.llm.sharding import assign_shards, write_shards


def reference_shard_positions(sizes, num_shards):
    byte_offset = 0
    total_bytes = sum(sizes)
    row_counts = Counter()
    for size in sizes:
        shard = (2 * byte_offset + size) * num_shards // (2 * total_bytes)
        yield shard, row_counts[shard]
        byte_offset, row_counts[shard] = byte_offset + size, row_counts[shard] + 1


def test_sample_documents_match_reference(spark, medium_dir, sample, many_tasks):
    rows = sorted(
        tuple(row.values())
        for row in collect_records(queries.shard_manifest(spark, medium_dir))
    )
    texts = {doc_id: sample[doc_id]["text"].encode() for doc_id in sorted(sample)}
    sizes = [len(text) + 1 for text in texts.values()]
    assert rows == [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", *position, None)
        for (doc_id, text), position in zip(
            texts.items(), reference_shard_positions(sizes, 8)
        )
    ]
    for shard in range(8):
        assert abs(
            sum(row[1] for row in rows if row[4] == shard) - sum(sizes) / 8
        ) <= max(sizes)


def test_skewed_key_is_split_evenly_across_shards(spark, many_tasks):
    docs_df = frame(
        spark, [(1, "same")] * 900 + [(2, "last")] * 100, "doc_id long, text string"
    )
    rows_by_shard = group_rows_by(collect_records(assign_shards(docs_df, 4)), "shard")
    assert [
        sorted(row["slot"] for row in rows_by_shard[shard]) for shard in range(4)
    ] == [list(range(250))] * 4


def test_written_shards_preserve_corpus_order(spark, tmp_path, many_tasks):
    rng = random.Random(5)
    texts = ["é" * rng.randrange(200) for _ in range(300)]
    write_shards(
        assign_shards(make_documents_df(spark, texts), 3, order_by=["-doc_id"]),
        str(tmp_path / "out"),
    )
    files = sorted(tmp_path.glob("out/shard=*/*.parquet"))
    assert [
        text for path in files for text in pq.read_table(path)["text"].to_pylist()
    ] == texts[::-1]


def test_edge_case_rows(odd):
    sharded_df = assign_shards(odd, 8)
    rows = collect_records(sharded_df.drop("text"))
    assert sharded_df.columns == [*odd.columns, "slot"] and len(rows) == 10
    assert {row["size"] for row in rows} == {"kept"}
    assert [(row["shard"], row["slot"]) for row in rows if row["doc_id"] is None] == [
        (0, 0)
    ]
    for shard_rows in group_rows_by(rows, "shard").values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))


def test_accepts_empty_table_and_rejects_zero_shards(odd):
    assert collect_records(assign_shards(odd.limit(0), 8)) == []
    with pytest.raises(ValueError, match="at least 1"):
        assign_shards(odd, 0)
