"""Fit and apply the trigram model. Shards are stored in a shared folder, and queries are shuffled by shard.

A token's probability is its unigram probability, computed from the exact word count, times the lift from its
context. The shard layout affects that lift only through quantization.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from turnout.functions.expressions import aggregate
from turnout.llm.common.arrays import is_run_start, owners, get_run_bounds, spread
from turnout.llm.common.joins import salted_join
from turnout.llm.common.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    choose_bucket_count,
    materialize_and_clean_shuffle,
    apply_per_bucket,
    receive,
    pack_blocks,
)
from turnout.llm.common.texts import (
    SAFE_TEXT,
    get_chunk_slices,
    iter_chunks,
    select_texts_with_id,
    limit_arrow_batch_size,
)
from turnout.llm.ngrams.lexicon import ID_SPACE_SIZE, NO_WORD, Lexicon, Tokens
from turnout.llm.ngrams.shards import (
    TRIGRAM_BLOCK_SCHEMA,
    Shard,
    build_shard,
    count_by_suffix,
    forward_to_shards,
    unpack_trigram_blocks,
    pack_trigram_blocks,
)
from turnout.llm.ngrams.trie import mmap_arrays, write_arrays
from turnout.runtime import new_scratch_path, materialize_as_parquet

_CHUNK_BYTES = 9 << 20
_SHUFFLE_BLOCK_BYTES = 3 << 20
_TOKENS_PER_REDUCER = 4_000_000
_MAX_COMMON_WORD_LENGTH = 64
_CONTEXTS_PER_SHARD = 4
_PSEUDO_COUNT = 0.5
# Logarithms are summed as fixed-point integers so that results do not depend on task order.
_FIXED_POINT_SCALE = 2**36
_WORD_COUNTS_SCHEMA = "word string, count long"
_SPLIT_TEXTS_SCHEMA = (
    "doc_id long, tokens long, known long, weight long, rare array<string>"
)


@dataclass(frozen=True)
class Smoothing:
    """The absolute ``discount`` applied to each n-gram count, and the model's layout settings.

    The ``common_words`` most frequent words get a short key and are sent to every task. Each shard is built from about
    ``shard_tokens`` training tokens, at roughly 200 bytes of memory per token; scale it with executor memory.
    """

    discount: float = 1.5
    common_words: int = 2**18
    shard_tokens: int = 1_000_000

    def __post_init__(self) -> None:
        if not (self.discount > 0 and 0 <= self.common_words <= ID_SPACE_SIZE // 2):
            raise ValueError(
                f"need a positive discount and at most {ID_SPACE_SIZE // 2} common words"
            )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        yield pa.record_batch(
            Tokens.of(chunk["text"]).words.value_counts().flatten(),
            names=["word", "count"],
        )


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        yield count_by_suffix(lexicon.trigrams(Tokens.of(chunk["text"])), lexicon)


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    run_starts = np.flatnonzero(is_run_start(keys[order]))
    return keys[order[run_starts]], np.add.reduceat(values[order], run_starts)


def _build_shards(texts: DataFrame, model: NgramModel, discount: float) -> None:
    folder = model.folder
    lexicon = model.lexicon
    total_mass = model.mass

    def write_shard(parcels: pa.Table) -> pa.RecordBatch:
        shard_id = parcels["address"][0].as_py()
        write_arrays(
            f"{folder}/shards/{shard_id}.arrow",
            build_shard(parcels, discount, _PSEUDO_COUNT, total_mass),
        )
        return pa.record_batch({"shard": [shard_id]})

    partial_counts = texts.mapInArrow(
        partial(_count_trigrams, lexicon=lexicon), TRIGRAM_BLOCK_SCHEMA
    )
    shard_placeholders = texts.sparkSession.range(lexicon.shards).selectExpr(
        "int(id)", "binary(NULL)", "binary(NULL)"
    )
    route_to_shards = partial(forward_to_shards, lexicon=lexicon, discount=discount)
    shard_blocks = apply_per_bucket(
        partial_counts, lexicon.shards, route_to_shards, TRIGRAM_BLOCK_SCHEMA
    ).union(shard_placeholders)
    materialize_and_clean_shuffle(
        apply_per_bucket(shard_blocks, lexicon.shards, write_shard, "shard long")
    )


def _split_unigrams(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    """Score each text's common words map-side, and list its rare words for the vocabulary join."""
    weights = np.append(
        0,
        np.rint(
            _FIXED_POINT_SCALE * np.log10(lexicon.counts / _PSEUDO_COUNT + 1)
        ).astype(np.int64),
    )
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        tokens = Tokens.of(chunk["text"])
        ranks = lexicon.ranks(tokens.words)
        rare_idx = np.flatnonzero(ranks == 0)
        rare_bounds = np.searchsorted(rare_idx, tokens.bounds)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "tokens": np.diff(tokens.bounds),
                "known": np.diff(tokens.bounds - rare_bounds),
                "weight": np.add.reduceat(weights[ranks], tokens.bounds[:-1]),
                "rare": pa.ListArray.from_arrays(
                    rare_bounds, tokens.words.take(rare_idx)
                ),
            }
        )


def _emit_trigram_queries(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        tokens = Tokens.of(chunk["text"])
        trigrams = lexicon.trigrams(tokens)
        doc_ids = chunk["doc_id"].to_numpy()[owners(tokens.bounds)]
        salted_idx = np.flatnonzero(lexicon.parts(trigrams[1]) > 1)
        queries = np.hstack([trigrams, trigrams[:, salted_idx]])
        queries[0, len(doc_ids) :] = NO_WORD
        yield pack_trigram_blocks(
            lexicon.shards_of(queries), queries, np.append(doc_ids, doc_ids[salted_idx])
        )


def _look_up_trigrams(
    batches: Iterator[pa.RecordBatch], folder: str, lexicon: Lexicon, collectors: int
) -> Iterator[pa.RecordBatch]:
    """Look up trigrams shard by shard and emit partial lift sums, hash-partitioned by document id."""
    for batch in batches:
        for start, end in pairwise(
            get_run_bounds(batch["address"].to_numpy()).tolist()
        ):
            shard = Shard(
                mmap_arrays(f"{folder}/shards/{batch['address'][start]}.arrow"), lexicon
            )
            blocks = batch[start:end]
            for chunk_slice in get_chunk_slices(blocks["parcel"], _SHUFFLE_BLOCK_BYTES):
                queries, query_doc_ids = unpack_trigram_blocks(blocks[chunk_slice], 1)
                doc_ids, lift_sums = _sum_by_key(
                    query_doc_ids,
                    np.rint(_FIXED_POINT_SCALE * shard.lifts(queries)).astype(np.int64),
                )
                yield pack_blocks(spread(doc_ids, collectors), [doc_ids, lift_sums])


def _sum_lifts_by_doc(parcels: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        list(_sum_by_key(*receive(parcels["parcel"], 2))), names=["doc_id", "lift"]
    )


@dataclass(frozen=True)
class NgramModel:
    """A fitted model stored in a folder, with its total and distinct training token counts."""

    folder: str
    lexicon: Lexicon
    tokens: int
    distinct_tokens: int

    @classmethod
    def load(cls, folder: str) -> NgramModel:
        """Load a model that ``fit_ngram_model`` has finished writing."""
        common_words, counts, sizes = mmap_arrays(f"{folder}/lexicon.arrow")
        num_shards, context_tokens, num_tokens, num_distinct_tokens = sizes.tolist()
        lexicon = Lexicon(
            pa.array(common_words, pa.string()), counts, num_shards, context_tokens
        )
        return cls(folder, lexicon, num_tokens, num_distinct_tokens)

    @property
    def mass(self) -> float:
        """The total token count, plus a pseudo-count for each distinct token and for the unknown token."""
        return self.tokens + _PSEUDO_COUNT * (self.distinct_tokens + 1)

    def _unigram_terms(self, split_texts: DataFrame) -> DataFrame:
        """Return partial sums of each text's tokens, known tokens and ``weight`` (score gain over unknown tokens)."""
        vocabulary = split_texts.sparkSession.read.schema(_WORD_COUNTS_SCHEMA).parquet(
            f"{self.folder}/vocabulary"
        )
        rare_words = salted_join(
            split_texts.selectExpr("doc_id", "explode(rare) AS word"),
            vocabulary,
            "word",
            spread_by="doc_id",
        )
        weight_expr = f"bigint(rint({_FIXED_POINT_SCALE} * log10(count / {_PSEUDO_COUNT}D + 1))) AS weight"
        return split_texts.drop("rare").union(
            rare_words.selectExpr("doc_id", "0L AS tokens", "1L AS known", weight_expr)
        )

    def _context_terms(self, texts: DataFrame, num_tokens: int) -> DataFrame:
        """Return each text's ``lift``. Any task can open any shard, so a hot shard is served by multiple tasks."""
        queries = texts.mapInArrow(
            partial(_emit_trigram_queries, lexicon=self.lexicon), TRIGRAM_BLOCK_SCHEMA
        )
        queries_by_shard = queries.hint("rebalance", "address").sortWithinPartitions(
            "address"
        )
        num_reducers = choose_bucket_count(
            texts.sparkSession, num_tokens, _TOKENS_PER_REDUCER
        )
        look_up = partial(
            _look_up_trigrams,
            folder=self.folder,
            lexicon=self.lexicon,
            collectors=num_reducers,
        )
        partial_lifts = queries_by_shard.mapInArrow(look_up, SHUFFLE_BLOCK_SCHEMA)
        return apply_per_bucket(
            partial_lifts, num_reducers, _sum_lifts_by_doc, "doc_id long, lift long"
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known``, the unigram ``base_score`` and the trigram ``score`` per ``doc_id``.

        Scores are log10 probabilities of the whole text, including the end token; a null or empty text consists
        of that token only. Rows that share an id, including duplicates, are summed as parts of one document.
        Rows with a null id are dropped, and empty input produces no rows.
        """
        texts = select_texts_with_id(docs)
        split_texts = materialize_as_parquet(
            texts.mapInArrow(
                partial(_split_unigrams, lexicon=self.lexicon), _SPLIT_TEXTS_SCHEMA
            )
        )
        num_tokens = split_texts.selectExpr("coalesce(sum(tokens), 0)").first()[0]
        terms = self._unigram_terms(split_texts).unionByName(
            self._context_terms(texts, num_tokens), allowMissingColumns=True
        )
        base_score_expr = f"sum(weight) / {_FIXED_POINT_SCALE}D + sum(tokens) * {math.log10(_PSEUDO_COUNT / self.mass)!r}D"
        return aggregate(
            terms.groupBy("doc_id"),
            n_tokens="sum(tokens)",
            n_known="sum(known)",
            base_score=base_score_expr,
            score=f"least({base_score_expr} + sum(lift) / {_FIXED_POINT_SCALE}D, 0D)",
        )


def fit_ngram_model(
    docs: DataFrame, folder: str | None = None, smoothing: Smoothing = Smoothing()
) -> NgramModel:
    """Count all words and trigrams in the ``text`` column and write the model to a new folder.

    The folder must be accessible to PyArrow from every executor; by default it is created in the shared scratch
    folder. Null texts count as empty, and rows are not deduplicated. A model fitted on no rows scores every text 0.
    """
    spark = docs.sparkSession
    texts = docs.selectExpr(f"{SAFE_TEXT} AS text")
    limit_arrow_batch_size(spark)
    folder = folder or new_scratch_path(spark, "ngrams")
    word_counts = aggregate(
        texts.mapInArrow(_count_words, _WORD_COUNTS_SCHEMA).groupBy("word"),
        count="sum(count)",
    )
    word_counts.write.parquet(f"{folder}/vocabulary", compression="zstd")
    vocabulary = spark.read.schema(_WORD_COUNTS_SCHEMA).parquet(f"{folder}/vocabulary")
    num_tokens, num_distinct_tokens = vocabulary.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()

    # Ties fall on the same side of the cutoff, so the count alone separates common words from rare ones.
    is_short = f"octet_length(word) <= {_MAX_COMMON_WORD_LENGTH}"
    count_histogram = aggregate(
        vocabulary.filter(is_short).groupBy("count"), words="count(*)"
    )
    cumulative_histogram = count_histogram.selectExpr(
        "count", "sum(words) OVER (ORDER BY count DESC) AS ahead"
    )
    cutoff = (
        cumulative_histogram.filter(f"ahead > {smoothing.common_words}")
        .selectExpr("coalesce(max(count), 0)")
        .first()[0]
    )
    is_common = f"count > {cutoff} AND {is_short}"
    common_words = (
        vocabulary.filter(is_common)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    lexicon = Lexicon(
        common_words["word"].combine_chunks(),
        common_words["count"].to_numpy(),
        shards=max(1, math.ceil(num_tokens / smoothing.shard_tokens)),
        context_tokens=math.ceil(smoothing.shard_tokens / _CONTEXTS_PER_SHARD),
    )

    model = NgramModel(folder, lexicon, num_tokens, num_distinct_tokens)
    _build_shards(texts, model, smoothing.discount)
    sizes = np.array(
        [lexicon.shards, lexicon.context_tokens, num_tokens, num_distinct_tokens]
    )
    write_arrays(f"{folder}/lexicon.arrow", [lexicon.common, lexicon.counts, sizes])
    return model
