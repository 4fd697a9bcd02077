"""Track ingested mutations so that duplicates are detected no matter how late they arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from turnout.functions.expressions import filter_by_keys, with_columns
from turnout.operators.cleaning import ADDRESS_RANK, cast_mutation_types
from turnout.operators.groups import first_per_key
from turnout.operators.sieve import BloomFilter
from turnout.operators.skew import KeyProfile, profile_keys
from turnout.runtime import materialize
from turnout.sources.schemas import CLEAN_TYPES, MUTATION_KEY, get_clean_schema_ddl
from turnout.sources.scopes import PartitionLayout, KeyFilter, dedupe_static_log
from turnout.sources.tables import MergedTable
from turnout.streaming.runner import StreamingTable


class IngestedMutations(StreamingTable):
    """The cleaned, append-only change log, deduplicated by keeping the first record received for each mutation."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._table = MergedTable(
            spark,
            f"{folder}/rows",
            get_clean_schema_ddl(CLEAN_TYPES),
            MUTATION_KEY,
            PartitionLayout(["seq"]),
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        incoming_df = cast_mutation_types(
            first_per_key(rows, MUTATION_KEY, [ADDRESS_RANK])
        )
        if not self._table.is_new():
            existing_keys = self._table.read_versions(
                KeyFilter(rows.select("seq"))
            ).selectExpr(*MUTATION_KEY)
            incoming_df = filter_by_keys(incoming_df, existing_keys, "left_anti")
        self._table.upsert(batch_id, incoming_df)

    def read(self) -> DataFrame:
        return self._table.read_versions().selectExpr(*CLEAN_TYPES)


class KnownMutations:
    """Selected columns of the cleaned mutations ingested so far.

    A later duplicate with a better address rank replaces the stored record, exactly as when cleaning the full log.
    """

    def __init__(
        self, spark: SparkSession, folder: str, columns: Sequence[str]
    ) -> None:
        key = ["appointment_id", "seq"]
        schema = f"{get_clean_schema_ddl(dict.fromkeys([*key, *columns]))}, address_rank string"
        self._table = MergedTable(
            spark, f"{folder}/known_mutations", schema, key, PartitionLayout(key)
        )

    def receive(self, raw_df: DataFrame, batch_id: int) -> DataFrame:
        """Ingest raw rows and return the new mutations, plus the records they supersede flagged ``is_deleted``."""
        if not self._table.has(batch_id):
            self._table.commit(batch_id, self._changes(raw_df))
        return self._table.changes(batch_id)

    def of_appointments(self, key_filter: KeyFilter) -> tuple[DataFrame, KeyProfile]:
        """Return all mutations of the given appointments and their key skew profile. Later steps reuse the shuffle."""
        versions = self._table.read_versions(key_filter)
        [profile] = profile_keys(versions.select("appointment_id"), ["appointment_id"])
        repartitioned_df = (
            versions.repartition("appointment_id", "seq")
            if profile.heavy
            else profile.gather(versions)
        )
        return (
            self._table.current(repartitioned_df).drop(
                "address_rank", "changed_in_batch"
            ),
            profile,
        )

    def appointments_where(
        self, condition: str, key_filter: KeyFilter | None = None
    ) -> DataFrame:
        """Scan for current or superseded mutations matching ``condition`` and return their appointment IDs."""
        return (
            self._table.read_versions(key_filter)
            .filter(condition)
            .select("appointment_id")
        )

    def _changes(self, raw_df: DataFrame) -> DataFrame:
        columns = self._table.columns
        ranked_df = with_columns(dedupe_static_log(raw_df), address_rank=ADDRESS_RANK)
        incoming_df = cast_mutation_types(ranked_df).selectExpr(
            *columns, "false AS is_deleted"
        )
        if self._table.is_new():
            return incoming_df
        existing_df = materialize(self._table.read(KeyFilter(raw_df.select("seq"))))
        bloom_filter = BloomFilter(existing_df.select("seq"), existing_df.count())
        incoming_df = with_columns(incoming_df, seq="bigint(seq)")
        candidates = with_columns(
            existing_df.selectExpr(*columns, "true AS is_deleted").union(
                bloom_filter.passing(incoming_df)
            ),
            wins="row_number() OVER (PARTITION BY seq ORDER BY address_rank, is_deleted DESC) = 1",
        )
        # Emit incoming rows that rank first or have no existing match, and the existing rows they supersede.
        return (
            candidates.filter("wins <> is_deleted")
            .drop("wins")
            .union(bloom_filter.failing(incoming_df))
        )
