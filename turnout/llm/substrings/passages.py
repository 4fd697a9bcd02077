"""The jobs that turn proposed passages into verified ones, and cut those out of their documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from turnout.functions.expressions import aggregate, literal, with_columns
from turnout.llm.common.arrays import lengths_to_bounds, is_run_start, ranges
from turnout.llm.common.joins import salted_join, get_texts_by_id
from turnout.llm.common.parcels import materialize_and_clean_shuffle
from turnout.llm.common.texts import iter_chunks, select_texts_with_id, split_words
from turnout.llm.substrings.candidates import find_candidate_passages
from turnout.llm.substrings.holders import (
    build_shingle_index,
    build_uncovered_probes,
    find_candidate_sources,
)
from turnout.llm.substrings.verification import Verifier
from turnout.llm.substrings.windows import Repeats, shingle_hashes
from turnout.runtime import broadcast_if_small, materialize_as_parquet

_CHUNK_BYTES = 1 << 20
# How many holders of a shingle each further search meets. The last meets all.
_SOURCE_LIMITS_PER_PASS = (8, None)
_PASSAGE_COLUMNS = (
    "doc_id",
    "start_word",
    "end_word",
    "source_doc_id",
    "source_start_word",
    "source_end_word",
    "similarity",
)
# A finding is a verified passage, or a patchwork with its digest.
_MATCHES_SCHEMA = pa.schema(
    dict.fromkeys(_PASSAGE_COLUMNS, pa.int64())
    | {"similarity": pa.float64(), "digest": pa.int64(), "covered": pa.bool_()}
)
_WORD_WITH_SPACE_PATTERN = re.compile(r"(\S+\s*)", re.ASCII)


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], repeats: Repeats
) -> Iterator[pa.RecordBatch]:
    """Replace each source text by the words that its proposal needs."""
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        is_new = is_run_start(chunk["source_id"].to_numpy())
        words, bounds = split_words(chunk["text"].filter(is_new))
        text = np.cumsum(is_new) - 1
        starts = bounds[text] + chunk["source_start"].to_numpy()
        stops = np.minimum(
            bounds[text] + chunk["source_stop"].to_numpy() + repeats.min_words - 1,
            bounds[text + 1],
        )
        lengths = (stops - starts).clip(0)
        excerpts = pa.ListArray.from_arrays(
            lengths_to_bounds(lengths), words.take(ranges(starts, lengths))
        )
        yield chunk.drop_columns("text").append_column(
            "text", pc.binary_join(excerpts, " ")
        )


def _iter_verified_matches(
    chunk: pa.RecordBatch, repeats: Repeats, resumed: bool
) -> Iterator[tuple]:
    shingles, bounds = shingle_hashes(chunk["text"], repeats.shingle_words)
    *fields, excerpts = chunk["proposals"].flatten().flatten()
    source_shingles, source_bounds = shingle_hashes(excerpts, repeats.shingle_words)
    proposals = list(
        zip(
            *(field.to_pylist() for field in fields),
            np.split(source_shingles, source_bounds[1:-1]),
        )
    )
    owned = lengths_to_bounds(pc.list_value_length(chunk["proposals"]).to_numpy())
    overhang = repeats.shingle_words - 1
    for row, doc_id in enumerate(chunk["doc_id"].to_pylist()):
        verifier = Verifier(shingles[bounds[row] : bounds[row + 1]], repeats)
        marks_first = sorted(
            proposals[owned[row] : owned[row + 1]],
            key=lambda proposal: proposal[1] is not None,
        )
        for _, source_id, start, stop, offset, source in marks_first:
            if source_id is None:
                (verifier.covered if resumed else verifier.familiar)[start:stop] = True
                continue
            for match in verifier.check(start, stop, source):
                in_source = (
                    source_id,
                    offset + match.source_start,
                    offset + match.source_stop + overhang,
                )
                yield doc_id, match.start, match.stop + overhang, *in_source, match.similarity, None, None
        for start, digest, covered in verifier.patchworks():
            yield doc_id, start, start + repeats.min_words, None, None, None, None, digest, covered


def _verify_batches(
    batches: Iterator[pa.RecordBatch], repeats: Repeats, resumed: bool
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        if rows := list(_iter_verified_matches(chunk, repeats, resumed)):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=_MATCHES_SCHEMA)


def _verify_candidates(
    docs: DataFrame, proposals: DataFrame, repeats: Repeats, resumed: bool = False
) -> DataFrame:
    """Check stored proposals. Those without a source mark familiar passages or, if ``resumed``, explained shingles."""
    sourced = proposals.where("source_id IS NOT NULL")
    requests = salted_join(
        sourced,
        get_texts_by_id(docs, sourced.select("source_id")),
        "source_id",
        spread_by="doc_id",
    )
    excerpts = requests.mapInArrow(
        partial(_extract_excerpts, repeats=repeats), requests.schema
    )
    marks = with_columns(proposals.where("source_id IS NULL"), text="''")
    longest_first = "sort_array(collect_list(struct(start - stop, source_id, start, stop, source_start, text)))"
    by_document = excerpts.unionByName(marks).repartition("doc_id").groupBy("doc_id")
    gathered = aggregate(by_document, proposals=longest_first)
    cases = gathered.join(get_texts_by_id(docs, proposals.select("doc_id")), "doc_id")
    return materialize_as_parquet(
        cases.mapInArrow(
            partial(_verify_batches, repeats=repeats, resumed=resumed),
            from_arrow_schema(_MATCHES_SCHEMA),
        )
    )


def _match_composite_passages(patchworks: DataFrame) -> DataFrame:
    """Match passages whose parts were each first seen in another place, and merge those that follow one another.

    Their min-hashes lead to those places and not to each other, so they are compared by digest.
    """
    first = "min(struct(doc_id, start_word, end_word))"
    sources = aggregate(
        patchworks.groupBy("digest"), source=first, last_doc="max(doc_id)"
    )
    sources = sources.where("source.doc_id < last_doc")
    copies = salted_join(
        patchworks.where("NOT covered"), sources, "digest", spread_by="doc_id"
    )
    aligned = with_columns(
        copies.where("source.doc_id < doc_id"),
        source_doc_id="source.doc_id",
        shift="source.start_word - start_word",
    )
    run = "start_word - row_number() OVER (PARTITION BY doc_id, source_doc_id, shift ORDER BY start_word)"
    return aggregate(
        with_columns(aligned, run=run).groupBy(
            "doc_id", "source_doc_id", "shift", "run"
        ),
        start_word="min(start_word)",
        end_word="max(end_word)",
        source_start_word="min(source.start_word)",
        source_end_word="max(source.end_word)",
        similarity="1D",
    )


def find_repeated_passages(docs: DataFrame, repeats: Repeats = Repeats()) -> DataFrame:
    """List the passages that nearly repeat one in a document with a smaller id; first occurrences are the sources.

    The columns are ``doc_id``, ``start_word``, ``end_word`` (exclusive), the same three for the source, and their
    exact ``similarity``. Words are split at ASCII white space, ignoring ASCII case. A document's passages may
    overlap, but each covers words that those before it did not.

    Null and short texts have no passages, nor have repeats within one document. Repeated rows count once, and rows
    without an id are left out. If an id has several texts, only its greatest is reported on. An empty table gives
    no rows.
    """
    proposals = materialize_and_clean_shuffle(
        find_candidate_passages(select_texts_with_id(docs), repeats)
    )
    findings = _verify_candidates(
        docs, proposals.where("NOT is_shared").drop("is_shared"), repeats
    )
    patchworks = _match_composite_passages(findings.where("digest IS NOT NULL"))
    passages = (
        findings.where("digest IS NULL")
        .select(*_PASSAGE_COLUMNS)
        .union(materialize_as_parquet(patchworks.select(*_PASSAGE_COLUMNS)))
    )

    held = build_shingle_index(docs, proposals.where("is_shared"), repeats)
    overhang = repeats.shingle_words - 1
    as_shingles = ("doc_id", "start_word AS start", f"end_word - {overhang} AS stop")
    probes = build_uncovered_probes(held, passages.selectExpr(*as_shingles), repeats)
    # What the first holders of a shingle explain need not meet all the others.
    for first in _SOURCE_LIMITS_PER_PASS:
        if probes.isEmpty():
            break
        askers = broadcast_if_small(probes.select("doc_id").distinct())
        unsettled, marks = (
            rows.join(askers, "doc_id", "semi")
            for rows in (held, passages.selectExpr(*as_shingles))
        )
        probes = build_uncovered_probes(
            unsettled, marks, repeats, get_texts_by_id(docs, probes.select("doc_id"))
        )
        if probes.isEmpty():
            break
        further = materialize_and_clean_shuffle(
            find_candidate_sources(probes, held, repeats, first)
        )
        marks = marks.join(further.select("doc_id").distinct(), "doc_id", "left_semi")
        found = _verify_candidates(
            docs,
            materialize_as_parquet(
                further.unionByName(marks, allowMissingColumns=True)
            ),
            repeats,
            resumed=True,
        )
        passages = passages.union(found.select(*_PASSAGE_COLUMNS))
        probes = probes.where(f"holders > {literal(first)}")
    return passages


def _remove_spans(text: str | None, spans: list[list[int]] | None) -> str | None:
    if text is None or spans is None:
        return None
    lead, *rest = _WORD_WITH_SPACE_PATTERN.split(text)
    words = np.array(rest[::2], object)
    for start, end in spans:
        words[start:end] = ""
    return lead + "".join(words)


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Cut the given passages, each word with the white space after it, out of ``text``. All rows and columns stay."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_remove_spans, texts.to_pylist(), spans.to_pylist())), pa.string()
        )

    spans = aggregate(
        passages.groupBy("doc_id"), spans="collect_list(array(start_word, end_word))"
    )
    joined = docs.selectExpr("struct(*) AS doc").join(
        spans, F.expr("doc.doc_id = doc_id"), "left"
    )
    text = F.coalesce(
        cut(F.expr("IF(spans IS NULL, NULL, make_valid_utf8(doc.text))"), "spans"),
        "doc.text",
    )
    return joined.select(F.col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )
