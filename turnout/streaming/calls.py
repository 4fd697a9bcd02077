"""Streaming tables derived from the call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from turnout.operators.calls import change_requests, request_followups
from turnout.operators.suppression import reached_patients
from turnout.runtime import materialize
from turnout.sources.scopes import PartitionLayout, KeyFilter
from turnout.sources.tables import MergedTable
from turnout.streaming.mutations import KnownMutations
from turnout.streaming.runner import StreamingTable

_REQUEST_COLUMNS = ("call_id", "appointment_id", "call_date", "remark")


class ReachedPatients(StreamingTable):
    """The call suppression list. A streaming aggregation keeps one small state row per reached patient."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, call_patients: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._call_patients = call_patients
        schema = "patient_id string, reached_entries bigint, last_reached_date date, suppressed_until date"
        self._table = MergedTable(spark, f"{folder}/rows", schema, ["patient_id"])

    def follow(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start aggregating a stream of call entries. Each micro-batch contains the patients whose totals changed."""
        return super().follow(
            reached_patients(stream, self._call_patients), trigger_interval
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        # Even a replayed batch must be fully materialized, or the aggregation state is not committed.
        self._table.upsert(batch_id, materialize(rows))

    def read(self) -> DataFrame:
        return self._table.read().drop("changed_in_batch")


def combine_requests_and_mutations(
    call_entries: DataFrame, change_log: DataFrame
) -> DataFrame:
    """Union the call log's change requests with the change log to build the input for :class:`RequestFollowups`."""
    return change_log.unionByName(
        change_requests(call_entries).selectExpr(*_REQUEST_COLUMNS),
        allowMissingColumns=True,
    )


class RequestFollowups(StreamingTable):
    """Reschedule and cancellation requests, each joined to the clinic's follow-up once there is one.

    A stream-stream outer join would delay unmatched requests until the watermark passes, and
    drop late rows. Here either side may arrive first, at any time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._mutations = KnownMutations(
            spark, folder, ["mutation_ts", "mutation_type"]
        )
        schema = """
            call_id bigint, appointment_id bigint, call_date date, remark string, followup_seq bigint,
            followup_ts timestamp_ntz, followup_type string"""
        key = ["appointment_id", "call_id"]
        self._table = MergedTable(
            spark, f"{folder}/rows", schema, key, PartitionLayout(["appointment_id"])
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        if self._table.has(batch_id):
            return
        changes = self._mutations.receive(rows.filter("call_id IS NULL"), batch_id)
        new_requests = rows.filter("call_id IS NOT NULL").selectExpr(*_REQUEST_COLUMNS)
        affected_keys = KeyFilter.touched_by(
            changes.unionByName(new_requests, allowMissingColumns=True),
            "appointment_id",
        )
        requests = (
            self._table.read(affected_keys)
            .selectExpr(*_REQUEST_COLUMNS)
            .union(new_requests)
            .distinct()
        )
        mutations, _ = self._mutations.of_appointments(affected_keys)
        self._table.merge(
            batch_id, affected_keys, request_followups(requests, mutations)
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("changed_in_batch")
