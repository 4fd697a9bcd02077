"""Detect benchmark contamination with SimHash over item-sized sliding windows, using only DataFrame operations.

Texts are compared as multisets of word shingles, ignoring case and punctuation. Shingles that occur in more items
get lower weights. The benchmark's shingles form the vocabulary: out-of-vocabulary (OOV) shingles do not contribute
to fingerprints and count at full weight against similarity. Windows with too few in-vocabulary shingles to reach the
threshold are skipped.

A weighted SimHash is computed for each remaining window, at every item length. Fingerprints are split into blocks,
and any two within the Hamming radius must nearly match in at least one block (Norouzi et al., "Fast search in Hamming
space with multi-index hashing", 2012). Candidate pairs are verified using exact weighted Jaccard similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.expressions import (
    aggregate,
    create_literal_df,
    let,
    literal,
    with_columns,
)
from turnout.llm.common.joins import salted_join
from turnout.runtime import broadcast_if_small, materialize, get_shuffle_partitions

_MATCHES_SCHEMA = "doc_id long, text_hash long, item_id long, start_word int, end_word int, similarity double, distance int"
_SEPARATOR = literal(r"[^A-Z\p{L}\p{M}\p{N}]+")
_WORDS = f"array_remove(split(upper(text), {_SEPARATOR}), '')"
# A shingle is encoded as its hash, with its weight in the lowest three bits.
_MAX_WEIGHT = 7
# At two integers per row, the broadcast hash table takes a few hundred megabytes.
_MAX_BROADCAST_SHINGLES = 5_000_000
_MIN_TILE_SIZE = 256
_BLOCK_BIT_RANGES = list(pairwise((0, 13, 26, 39, 52, 64)))
# The SimHash counters for bits i and i + 32 are packed into one 64-bit integer.
_LANE_MASK = 1 | 1 << 32
_ZERO_COUNTERS = "array_repeat(0L, 33)"


@dataclass(frozen=True)
class OverlapConfig:
    """Matching parameters: words per shingle, minimum weighted similarity and maximum Hamming distance.

    At similarity 0.8, fingerprints differ by 7 bits on average and by at most 14 in about 99.8% of cases.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 14


def _hash_shingle(width: int) -> str:
    return f"xxhash64({', '.join(f'get(words, position + {offset})' for offset in range(width))}) & ~{_MAX_WEIGHT}L"


def _update_bit_counters(counters: str, code: str) -> str:
    """Build SQL that adds a shingle's weight to the counters of its set bits and to the total in the last counter."""
    increment = (
        f"IF(lane < 32, shiftrightunsigned(xxhash64({code}), lane) & {_LANE_MASK}, 1)"
    )
    return f"transform({counters}, (counter, lane) -> counter + ({code} & {_MAX_WEIGHT}) * {increment})"


def _compute_simhash(before: str, after: str) -> str:
    """Build SQL for the SimHash between two counter states, setting each bit that has over half the total weight."""
    low = f"bigint(votes & {2**32 - 1} > half)"
    high = "shiftleft(bigint(shiftright(votes, 32) > half), 32)"
    lanes = f"reverse(slice(zip_with({before}, {after}, (early, late) -> late - early), 1, 32))"
    bits = (
        f"aggregate({lanes}, 0L, (bits, votes) -> shiftleft(bits, 1) | {low} | {high})"
    )
    return let("half", f"({after}[32] - {before}[32]) DIV 2", bits)


def _weight(codes: str) -> str:
    return f"aggregate({codes}, 0L, (total, code) -> total + (code & {_MAX_WEIGHT}))"


def _encode_occurrences(codes: str) -> str:
    """Build SQL that rehashes shingles with their occurrence index, so set intersection works on multisets."""
    ordinal = "IF(code <=> get(ordered, place - 1), place + 1 - array_position(ordered, code), 0L)"
    rehashed = f"xxhash64(code, {ordinal}) & ~{_MAX_WEIGHT}L | code & {_MAX_WEIGHT}"
    return let(
        "ordered",
        f"sort_array({codes})",
        f"transform(ordered, (code, place) -> {rehashed})",
    )


def _block_keys() -> str:
    """Build SQL for one join key per fingerprint block, combining the window span, block index and block bits."""
    keys = (
        f"shiftleft(bigint(span), 20) | {block_idx << 16} | shiftright(fingerprint, {low}) & {2 ** (high - low) - 1}"
        for block_idx, (low, high) in enumerate(_BLOCK_BIT_RANGES)
    )
    return f"array({', '.join(keys)})"


def build_multi_index(items_df: DataFrame, radius: int) -> DataFrame:
    """Index each ``fingerprint`` by the ``key`` of every block value within the per-block Hamming radius."""
    max_flips = radius // len(_BLOCK_BIT_RANGES)
    flip_masks = (
        [
            sum(1 << bit for bit in bits)
            for n in range(max_flips + 1)
            for bits in combinations(range(high - low), n)
        ]
        for low, high in _BLOCK_BIT_RANGES
    )
    masks_expr = f"from_json({literal(str(list(flip_masks)))}, 'array<array<int>>')"
    blocks_df = items_df.selectExpr(
        "item_key",
        "fingerprint AS item_print",
        f"posexplode({_block_keys()}) AS (block, own)",
    )
    return blocks_df.selectExpr(
        "item_key",
        "item_print",
        f"explode(transform({masks_expr}[block], flip -> own ^ flip)) AS key",
    )


def join_within_radius(
    windows_df: DataFrame, index_df: DataFrame, radius: int
) -> DataFrame:
    """Join windows to indexed items with the same ``span`` and a ``fingerprint`` within the Hamming radius."""
    probes_df = with_columns(windows_df, key=f"explode({_block_keys()})")
    pairs_df = with_columns(
        probes_df.join(index_df, "key"), distance="bit_count(fingerprint ^ item_print)"
    )
    return (
        pairs_df.filter(f"distance <= {radius}")
        .drop("key", "fingerprint", "item_print")
        .distinct()
    )


def _build_tiles(
    docs_df: DataFrame,
    vocab_df: DataFrame,
    width: int,
    spans: list[int],
    threshold: float,
) -> DataFrame:
    """Group each text's in-vocabulary shingles into overlapping tiles so that every window fits in a single tile."""
    words_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", f"{_WORDS} AS words"
    )
    positions = (
        f"explode(IF(size(words) >= {width}, sequence(0, size(words) - {width}), NULL))"
    )
    shingles_df = with_columns(
        with_columns(words_df, position=positions), shingle=_hash_shingle(width)
    ).drop("words")
    matched_df = shingles_df.join(vocab_df, "shingle")
    tile_expr = f"position DIV {max(_MIN_TILE_SIZE, *spans)}"
    tiled_df = with_columns(
        matched_df, tile=f"explode(sequence(greatest({tile_expr} - 1, 0), {tile_expr}))"
    )
    tile_hits_df = aggregate(
        tiled_df.groupBy("doc_id", "text_hash", "tile"),
        hits="sort_array(collect_set(struct(position, code)))",
        origin="min(position)",
    )
    dense_tiles_df = tile_hits_df.filter(
        f"size(hits) >= {math.floor(threshold * min(spans))}"
    ).selectExpr(
        "doc_id",
        "text_hash",
        "origin",
        "transform(hits, hit -> hit.position - origin) AS places",
        "hits.code AS codes",
    )
    return with_columns(
        dense_tiles_df, content="unhex(md5(to_json(struct(places, codes))))"
    )


def _fingerprint_windows(
    tiles_df: DataFrame, spans: list[int], threshold: float
) -> DataFrame:
    """Compute the SimHash of the windows of each span from prefix sums of the bit counters.

    Windows only start at in-vocabulary shingles, since advancing a window to the first one never lowers similarity.
    """
    append_state = f"array_append(states, {_update_bit_counters('element_at(states, -1)', 'code')})"
    counters_df = with_columns(
        tiles_df,
        states=f"aggregate(codes, array({_ZERO_COUNTERS}), (states, code) -> {append_state})",
    )
    has_min_hits = (
        f"get(places, head + greatest(int({threshold} * span), 1) - 1) < start + span"
    )
    window_struct = (
        f"struct(span, head, tail, {_compute_simhash('states[head]', 'states[tail]')})"
    )
    window_expr = let(
        "tail", "size(filter(places, place -> place < start + span))", window_struct
    )
    windows_at_start = f"transform(filter(array({', '.join(map(str, spans))}), span -> {has_min_hits}), span -> {window_expr})"
    all_windows = f"flatten(transform(places, (start, head) -> {windows_at_start}))"
    return counters_df.selectExpr(
        "content", f"inline({all_windows}) AS (span, head, tail, fingerprint)"
    )


def _verify_candidates(
    candidates_df: DataFrame, tiles_df: DataFrame, items_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the best window per distinct tile and item, if its weighted Jaccard similarity meets the threshold."""
    windows_df = candidates_df.join(tiles_df, "content").selectExpr(
        *candidates_df.columns,
        "places[head] AS first_place",
        "places[tail - 1] AS last_place",
        "slice(codes, head + 1, tail - head) AS known",
    )
    weighted_df = with_columns(
        windows_df.join(items_df.select("item_key", "item_id", "bag"), "item_key"),
        shared=_weight(f"array_intersect({_encode_occurrences('known')}, bag)"),
        together=f"{_weight('known')} + (span - size(known)) * {_MAX_WEIGHT} + {_weight('bag')}",
    )
    matches_df = with_columns(
        weighted_df, similarity="shared / (together - shared)"
    ).filter(f"similarity >= {threshold}D")
    best_expr = (
        "max(struct(similarity, -first_place AS earliness, last_place, distance))"
    )
    return aggregate(matches_df.groupBy("content", "item_id"), best=best_expr).select(
        "content", "item_id", "best.*"
    )


def _find_matches_at_width(
    docs_df: DataFrame,
    items_df: DataFrame,
    width: int,
    spans: list[int],
    config: OverlapConfig,
) -> DataFrame:
    shingles_df = with_columns(
        items_df, position="explode(sequence(0, span - 1))"
    ).selectExpr("item_key", "item_id", "span", f"{_hash_shingle(width)} AS shingle")
    weight = f"greatest({_MAX_WEIGHT + 1} - length(bin(count(DISTINCT item_key))), 1)"
    vocab_df = broadcast_if_small(
        aggregate(shingles_df.groupBy("shingle"), code=f"shingle | {weight}"),
        _MAX_BROADCAST_SHINGLES,
    )
    by_item = shingles_df.join(vocab_df, "shingle").groupBy(
        "item_key", "item_id", "span"
    )
    encoded_df = aggregate(by_item, codes="collect_list(code)")
    counters_df = with_columns(
        encoded_df,
        state=f"aggregate(codes, {_ZERO_COUNTERS}, (state, code) -> {_update_bit_counters('state', 'code')})",
    )
    fingerprints_df = with_columns(
        counters_df,
        fingerprint=_compute_simhash(_ZERO_COUNTERS, "state"),
        bag=_encode_occurrences("codes"),
    )
    fingerprints_df = materialize(fingerprints_df.drop("codes", "state"))

    tiles_df = materialize(
        _build_tiles(docs_df, vocab_df, width, spans, config.similarity)
    )
    # Deduplicate tiles so that a passage shared by many documents is searched only once.
    unique_tiles_df = materialize(
        tiles_df.select("content", "places", "codes").distinct()
    )
    index_df = broadcast_if_small(build_multi_index(fingerprints_df, config.radius))
    # Repartition explicitly: tiles are small but explode into many windows, so Spark would use too few tasks.
    repartitioned_df = unique_tiles_df.repartition(
        get_shuffle_partitions(docs_df.sparkSession), "content"
    )
    candidates_df = join_within_radius(
        _fingerprint_windows(repartitioned_df, spans, config.similarity),
        index_df,
        config.radius,
    )
    matches_df = salted_join(
        tiles_df,
        _verify_candidates(
            candidates_df, unique_tiles_df, fingerprints_df, config.similarity
        ),
        "content",
        spread_by="doc_id",
    )
    doc_matches_df = with_columns(
        matches_df,
        earliness="earliness - origin",
        beyond=f"origin + last_place + {width}",
    )
    keys = ("doc_id", "text_hash", "item_id")
    return aggregate(
        doc_matches_df.groupBy(*keys),
        best="max(struct(similarity, earliness, beyond, distance))",
    ).selectExpr(
        *keys,
        "-best.earliness AS start_word",
        "best.beyond AS end_word",
        "best.similarity",
        "best.distance",
    )


def _find_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig
) -> DataFrame:
    tokenized_df = benchmark_df.selectExpr(
        "bigint(item_id) AS item_id", f"{_WORDS} AS words"
    ).filter("size(words) > 0")
    width = f"least(size(words), {config.shingle_words})"
    keyed_df = with_columns(
        tokenized_df.distinct(), item_key="xxhash64(item_id, words)", width=width
    )
    items_df = materialize(with_columns(keyed_df, span="size(words) - width + 1"))
    spans_by_width = aggregate(
        items_df.groupBy("width"), spans="sort_array(collect_set(span))"
    ).take(config.shingle_words)
    match_dfs = [
        _find_matches_at_width(
            docs_df, items_df.filter(f"width = {width}"), width, spans, config
        )
        for width, spans in spans_by_width
    ]
    return (
        reduce(DataFrame.union, match_dfs)
        if match_dfs
        else create_literal_df(docs_df.sparkSession, [], _MATCHES_SCHEMA)
    )


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the best matching window for each benchmark item found in each document.

    ``benchmark_df`` must have ``item_id`` and ``text`` columns. The output columns are ``doc_id``, ``item_id``,
    ``start_word``, ``end_word`` (exclusive), ``similarity`` and the Hamming ``distance``.

    Ties go to the earliest window. A window may extend past the end of a text, and the missing positions count as
    OOV shingles. An item shorter than one shingle must match in full. Null texts and texts without words never
    match, in either input. Null IDs are preserved, duplicate rows count once, and the result is empty if either
    input is empty.
    """
    return _find_matches(docs_df, benchmark_df, config).drop("text_hash")


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, preserving all columns."""
    contaminated_df = broadcast_if_small(
        _find_matches(docs_df, benchmark_df, config)
        .select("doc_id", "text_hash")
        .distinct()
    )
    join_condition = F.expr(
        "doc.doc_id <=> leak.doc_id AND xxhash64(doc.text) = leak.text_hash"
    )
    return docs_df.alias("doc").join(
        contaminated_df.alias("leak"), join_condition, "left_anti"
    )
