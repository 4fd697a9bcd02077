"""Tests for the utilities shared by the corpus operators."""

import random
import re
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from tests.llm.corpora import plain_words
from tests.support import (
    frame,
    plan_text,
    collect_records,
    track_materialized_dataframes,
)
from turnout.llm import queries
from turnout.llm.common.components import EDGES_SCHEMA, find_connected_components
from turnout.llm.common.parcels import receive, pack_blocks
from turnout.llm.common.texts import hash_words, select_safe_texts, split_words
from turnout.llm.language import LanguageIdentifier
from turnout.llm.licenses import LicenseScanner
from turnout.llm.ngrams.lexicon import Lexicon
from turnout.llm.search import Rotation

LONGS = st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None, database=None)
@given(st.lists(st.text(" \t\n\v\f\r\x1c\x85\xa0aé")))
def test_splits_words_only_on_ascii_whitespace(texts):
    words, offsets = split_words(pa.array(["sliced off", *texts])[1:])
    assert [
        words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(plain_words, texts))


@settings(deadline=None, database=None)
@given(st.lists(st.text("a\0é", max_size=20)))
def test_word_hashes_are_distinct_and_independent_of_batch(words):
    words += [
        "a" * length + suffix for length in range(19) for suffix in ("", "b", "\0")
    ]
    hashes = hash_words(pa.array(["sliced off", *words])[1:]).tolist()
    assert hashes == [hash_words(pa.array([word]))[0] for word in words]
    assert len(set(hashes)) == len(set(words))


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.sampled_from([0, 3, 70_000]), LONGS, LONGS)))
def test_block_round_trip_preserves_records_and_order_per_destination(rows):
    destinations, *columns = np.array(rows, np.int64).reshape(-1, 3).T
    unpacked = receive(pack_blocks(destinations, columns)["parcel"], 2)
    assert unpacked.T.tolist() == [
        list(row[1:]) for row in sorted(rows, key=lambda row: row[0])
    ]


def test_connected_components_of_path_and_star_graphs(spark, split_heavy_keys):
    path_nodes = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (7, 7),
    ]
    actual = collect_records(
        find_connected_components(frame(spark, edges, EDGES_SCHEMA))
    )
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 1000) for node in [*range(1001, 1500), 2000]
    ]
    assert sorted((row["node"], row["parent"]) for row in actual) == expected


@pytest.mark.parametrize(
    "shipped", [LanguageIdentifier, LicenseScanner, Lexicon, Rotation]
)
def test_model_classes_unpickle_without_package_installed(shipped):
    unpickle_script = "import pickle, sys; sys.modules['turnout'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(shipped),
        check=True,
    )


@pytest.mark.parametrize(
    "query", [queries.shard_manifest, queries.personal_data, queries.benchmark_leaks]
)
def test_sql_operators_avoid_python_udfs_and_cross_joins(
    spark, small_dir, monkeypatch, query
):
    materialized = track_materialized_dataframes(spark, monkeypatch)
    result = query(spark, small_dir)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        "".join(map(plan_text, [*materialized, result])),
    )


def test_arrow_batch_size_is_bounded_for_large_texts(spark):
    docs = spark.range(40, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('x', 1000000) AS text"
    )
    sizes_df = select_safe_texts(docs).mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(b)]}) for b in batches), "n long"
    )
    assert max(row["n"] for row in collect_records(sizes_df)) < 10
