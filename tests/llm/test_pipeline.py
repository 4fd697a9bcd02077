"""Test each stage of the corpus pipeline. The email address in the test data is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import LONG_ID, REPEATED_ID, replace_words, generate_words
from tests.support import (
    make_arrow_table,
    group_rows_by,
    index_rows_by,
    collect_records,
)
from turnout.llm.queries import read_table
from turnout.runtime import materialize_as_parquet

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_words(50, 30)


def write_corpus(folder, texts):
    rows = [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in enumerate(map(" ".join, texts))
    ]
    pq.write_table(
        make_arrow_table(rows, DOCUMENTS_SCHEMA), folder / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [" ".join(BENCHMARK_ITEM)]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_each_stage_drops_or_redacts_expected_documents(spark, tmp_path):
    original = generate_words(1, 3000)
    dirty_texts = [
        ["12", "+", "30"],
        original,
        replace_words(original, 9),
        generate_words(2, 90) + BENCHMARK_ITEM,
        [*generate_words(3, 90), "a@example.org"],
    ]
    folder = write_corpus(
        tmp_path,
        [original, *dirty_texts, *(generate_words(seed, 90) for seed in range(10, 30))],
    )
    docs_df = read_table(spark, folder)
    dropped_ids = []
    input_by_id = before = index_rows_by(collect_records(docs_df), "doc_id")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_as_parquet(stage(spark, docs_df, folder))
        after = index_rows_by(collect_records(docs_df), "doc_id")
        dropped_ids.append(before.keys() - after.keys())
        before = after
    assert dropped_ids == [{1}, {2, 3}, {4}, set()]
    assert [doc_id for doc_id in after if after[doc_id] != input_by_id[doc_id]] == [5]
    assert after[5]["text"].endswith(" [EMAIL]") and after[5]["n_chars"] == len(
        after[5]["text"]
    )
    assert (
        group_rows_by(
            collect_records(corpus_pipeline.run(spark, folder)), "doc_id"
        ).keys()
        == after.keys()
    )


def test_edge_case_rows(spark, odd, tmp_path):
    docs_df, folder = odd, write_corpus(tmp_path, [])
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == odd.columns
        docs_df = materialize_as_parquet(stage(spark, docs_df, folder))
    chunks_by_doc = group_rows_by(collect_records(docs_df), "doc_id")
    assert len(chunks_by_doc[REPEATED_ID]) == 1 < len(
        chunks_by_doc[LONG_ID]
    ) and not chunks_by_doc.keys() & {1, 2, 3, 4}


def test_empty_corpus(spark, tmp_path):
    assert collect_records(corpus_pipeline.run(spark, write_corpus(tmp_path, []))) == []
