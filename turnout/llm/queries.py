"""Queries that run each corpus operator with its production settings on a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from turnout.functions.expressions import literal, with_columns
from turnout.llm.decontamination import find_contamination
from turnout.llm.language import LanguageIdentifier, fit_language_identifier
from turnout.llm.licenses import fit_license_scanner
from turnout.llm.ngrams import fit_ngram_model
from turnout.llm.packing import tokenize_into_pieces, pack_pieces
from turnout.llm.pii import fit_detector, made_up_examples
from turnout.llm.pii.detector import KIND_NAMES
from turnout.llm.pii.generators import UNAMBIGUOUS_GENERATORS
from turnout.llm.search import quantize, top_inner_products
from turnout.llm.sharding import TEXT_BYTES, assign_shards
from turnout.llm.simhash import near_duplicate_groups
from turnout.llm.substrings import find_repeated_passages

SHARDS = 8
SEQUENCE_TOKENS = 2048
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
# Documents held out of training. A document with a null id is in no fold and is also excluded from training.
_LANGUAGE_HOLDOUT = "crc32(string(doc_id)) % 4 = 2"
_SCORING_HOLDOUT = "crc32(string(doc_id)) % 5 = 1"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_language_identifier(docs: DataFrame) -> LanguageIdentifier:
    """Train a language identifier on the labels of a 75% split of the documents."""
    return fit_language_identifier(docs.filter(f"NOT ({_LANGUAGE_HOLDOUT})"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, and flag the documents that were held out of training."""
    docs = read_table(spark, data_dir)
    predictions_df = train_language_identifier(docs).identify(docs)
    return predictions_df.selectExpr(
        "doc_id", f"{_LANGUAGE_HOLDOUT} AS held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50 or more words that are near-duplicates of text in an earlier document."""
    return find_repeated_passages(read_table(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir))
    return with_columns(groups_df, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, in id order, to eight shards balanced by bytes, with each text's size and checksum.

    Shard boundaries are recomputed when the shard count changes, so ``grown_shard`` is always null.
    """
    checksums_df = read_table(spark, data_dir).selectExpr(
        "doc_id",
        f"{TEXT_BYTES} AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
    )
    return with_columns(
        assign_shards(checksums_df, SHARDS, size="size"), grown_shard="int(NULL)"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license family, or ``unknown``, and all license notices found in it."""
    docs = read_table(spark, data_dir)
    return fit_license_scanner(docs).scan(docs)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on 80% of the corpus, and with its unigram baseline."""
    docs = read_table(spark, data_dir)
    model = fit_ngram_model(docs.filter(f"NOT ({_SCORING_HOLDOUT})"))
    return model.score(docs).selectExpr(
        "doc_id",
        f"{_SCORING_HOLDOUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def _format_spans(spans: str) -> str:
    entry = f"struct(s.start, array_position({KIND_NAMES}, s.kind), concat_ws(':', s.kind, s.start, s.end) AS entry)"
    return f"array_join(sort_array(transform({spans}, s -> {entry})).entry, ',')"


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with counts and a digest of the unambiguous ones."""
    spans_df = fit_detector(made_up_examples(spark)).find(read_table(spark, data_dir))
    return spans_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = {literal(kind)}))) AS n_{kind}"
            for kind, *_ in UNAMBIGUOUS_GENERATORS
        ),
        f"sha2({_format_spans('filter(spans, s -> s.certain)')}, 256) AS base_sha256",
        f"{_format_spans('spans')} AS spans",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner-product neighbors of every 50th embedding, after quantizing to steps of 1/256."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), 256)
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents contaminated by a benchmark item, with the item and its position."""
    return find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences, replacing each piece's token ids with a checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    pieces = tokenize_into_pieces(docs, tokenizer_path, SEQUENCE_TOKENS, END_ID)
    checksums_df = pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return pack_pieces(checksums_df, SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sequence packing plan for the whole corpus."""
    return build_packing_plan(read_table(spark, data_dir))
