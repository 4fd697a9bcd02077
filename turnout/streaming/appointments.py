"""Streaming tables derived from the change log."""

from __future__ import annotations

from abc import abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from turnout.functions.codes import (
    NO_SHOW,
    IS_CANCELLATION,
    IS_RESCHEDULE,
    unused_slot_outcome,
)
from turnout.functions.expressions import aggregate
from turnout.operators.agenda import STATE_COLUMNS, appointment_state
from turnout.operators.clinics import CLINIC_OR_NONE, assign_clinic
from turnout.operators.skew import KeyProfile
from turnout.operators.slots import (
    SLOT_KEY,
    dedupe_slots,
    depends_on_run_date,
    late_changes,
    slot_candidates,
    valid_slots,
)
from turnout.runtime import materialize
from turnout.sources.schemas import get_clean_schema_ddl
from turnout.sources.scopes import PartitionLayout, KeyFilter
from turnout.sources.tables import MergedTable, PartitionedTable
from turnout.streaming.mutations import KnownMutations
from turnout.streaming.runner import StreamingTable

_STEP_COLUMNS = (
    "patient_id",
    "mutation_ts",
    "mutation_type",
    "planned_date",
    "planned_ts",
    "duration",
    "code",
    "contact_type",
    "without_patient",
    "reason",
)


class _PerAppointmentTable(StreamingTable):
    """Base class for tables whose rows each depend on one appointment and are recomputed when it changes."""

    needs: tuple[str, ...]
    schema: str
    key: tuple[str, ...]
    layout = PartitionLayout(["appointment_id"])

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._mutations = KnownMutations(spark, folder, self.needs)
        self.table = MergedTable(
            spark, f"{folder}/rows", self.schema, self.key, self.layout
        )

    @abstractmethod
    def derive(self, mutations: DataFrame, key_profile: KeyProfile) -> DataFrame:
        """Compute the output rows for a set of appointments from their full mutation history."""

    def affected_by(self, changes: DataFrame) -> KeyFilter:
        """Return a key filter for the appointments that the changed mutations may affect."""
        return KeyFilter.touched_by(changes, "appointment_id")

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        if not self.table.has(batch_id):
            affected_keys = self.affected_by(self._mutations.receive(rows, batch_id))
            self.table.merge(
                batch_id,
                affected_keys,
                self.derive(*self._mutations.of_appointments(affected_keys)),
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("changed_in_batch")


class AppointmentState(_PerAppointmentTable):
    """The current state of each appointment. Older mutations that arrive late are counted but never overwrite it."""

    needs = STATE_COLUMNS
    schema = f"appointment_id bigint, last_seq bigint, {get_clean_schema_ddl(STATE_COLUMNS)}, mutations bigint, moves bigint"
    key = ("appointment_id",)

    def derive(self, mutations: DataFrame, key_profile: KeyProfile) -> DataFrame:
        return appointment_state(mutations)


class LateChangeAlerts(_PerAppointmentTable):
    """Short-notice reschedules and cancellations. Any later-arriving mutation can raise, update or retract an alert."""

    needs = _STEP_COLUMNS
    schema = """
        seq bigint, appointment_id bigint, patient_id string, mutation_ts timestamp_ntz, mutation_type string,
        reason string, vacated_ts timestamp_ntz, notice_hours double"""
    key = ("appointment_id", "seq")

    def affected_by(self, changes: DataFrame) -> KeyFilter:
        # Include superseded duplicates so that any alerts they raised are retracted.
        may_alert = f"({IS_CANCELLATION} OR {IS_RESCHEDULE}) AND {unused_slot_outcome('0')} = '{NO_SHOW}'"
        return super().affected_by(
            self._mutations.appointments_where(may_alert, super().affected_by(changes))
        )

    def derive(self, mutations: DataFrame, key_profile: KeyProfile) -> DataFrame:
        return key_profile.apply(mutations, late_changes)


_MOMENT_SCHEMA = "patient_id string, slot_ts timestamp_ntz"
_DETAILS_SCHEMA = """
    appointment_id bigint, seq bigint, kind string, action_ts timestamp_ntz, outcome string, lead_days int"""
_SLOT_SCHEMA = f"{_MOMENT_SCHEMA}, {_DETAILS_SCHEMA}"


class _SlotCandidates(_PerAppointmentTable):
    needs = (
        *_STEP_COLUMNS,
        "slot_date",
        "slot_time",
        "slot_ts",
        "entry_date",
        "outcome",
        "arrival_time",
    )
    schema = f"{_SLOT_SCHEMA}, arrival_time string"
    key = (*SLOT_KEY, "appointment_id", "seq", "kind")
    layout = PartitionLayout(["appointment_id", "slot_ts"])

    def __init__(self, spark: SparkSession, folder: str, run_date: date) -> None:
        super().__init__(spark, folder)
        self._run_date = run_date

    def stored_run_date(self) -> date | None:
        """Return the run date of the latest batch, or None if no batch has been committed."""
        batch_id = self.table.last_batch()
        return (
            None if batch_id is None else date.fromisoformat(self.table.note(batch_id))
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            return
        stale_ids = self._mutations.receive(rows, batch_id).select("appointment_id")
        prev_date = self.stored_run_date()
        if prev_date not in (None, self._run_date):
            stale_ids = stale_ids.union(
                self._mutations.appointments_where(
                    depends_on_run_date(prev_date, self._run_date)
                )
            )
        affected_keys = KeyFilter.touched_by(stale_ids, "appointment_id")
        candidates = self.derive(*self._mutations.of_appointments(affected_keys))
        self.table.merge(
            batch_id, affected_keys, candidates, note=self._run_date.isoformat()
        )

    def derive(self, mutations: DataFrame, key_profile: KeyProfile) -> DataFrame:
        return valid_slots(slot_candidates(mutations, key_profile, self._run_date))


class SlotTable(StreamingTable):
    """Slots as of a run date, each with the ID of the batch that last changed it.

    Only slot keys whose candidates changed are recomputed, so a new mutation for the placeholder
    patient does not rebuild that patient's other slots. If the table is opened with a different run date,
    the next batch also recomputes the appointments affected by the date change.
    """

    def __init__(self, spark: SparkSession, folder: str, run_date: date) -> None:
        super().__init__(spark, folder)
        self._candidates = _SlotCandidates(spark, f"{folder}/candidates", run_date)
        self._slots = MergedTable(
            spark,
            f"{folder}/rows",
            _SLOT_SCHEMA,
            SLOT_KEY,
            PartitionLayout(["slot_ts"]),
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        if self._slots.has(batch_id):
            return
        self._candidates.apply(rows, batch_id)
        changes = self._candidates.table.changes(batch_id)
        if self._candidates.table.holds_only(batch_id):
            self._slots.upsert(batch_id, dedupe_slots(changes))
        else:
            affected_keys = KeyFilter.touched_by(changes, *SLOT_KEY)
            self._slots.merge(
                batch_id,
                affected_keys,
                dedupe_slots(self._candidates.table.read(affected_keys)),
            )

    def read(self) -> DataFrame:
        return self._slots.read()

    def stored_run_date(self) -> date | None:
        """Return the run date of the stored slots, or None if no batch has been committed."""
        return self._candidates.stored_run_date()

    def changes(self, batch_id: int) -> DataFrame:
        """Return each slot changed by a batch with its new values, or its old values if ``change`` is 'delete'."""
        value_columns = [name for name in self._slots.columns if name not in SLOT_KEY]
        changed_slots = aggregate(
            self._slots.changes(batch_id).groupBy(*SLOT_KEY),
            change="CASE WHEN every(is_deleted) THEN 'delete' WHEN any(is_deleted) THEN 'update' ELSE 'insert' END",
            slot=f"min_by(struct({', '.join(value_columns)}), is_deleted)",
        )
        return changed_slots.selectExpr(*SLOT_KEY, "change", "slot.*")


class SlotJournal:
    """A slot table updated incrementally across run dates, with a persisted log of each run's changes."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        schema = f"run_date date, {_MOMENT_SCHEMA}, change string, {_DETAILS_SCHEMA}"
        self.changes = PartitionedTable(spark, f"{folder}/changes", schema, "run_date")

    def run(self, rows: DataFrame, run_date: date) -> SlotTable:
        """Ingest new change log rows, if any, and advance to ``run_date``. Each date is processed only once."""
        table = SlotTable(self._spark, self._folder, run_date)
        batch_id = run_date.toordinal()
        table.apply(rows, batch_id)
        self.changes.append(run_date, table.changes(batch_id))
        return table


class ClinicActivity(StreamingTable):
    """Daily mutation, reschedule and cancellation counts per clinic. Late mutations count toward their event date."""

    _KEY = ("mutation_date", "clinic")
    _COUNTED = {
        "mutations": "true",
        "moves": IS_RESCHEDULE,
        "cancellations": IS_CANCELLATION,
    }

    def __init__(
        self, spark: SparkSession, folder: str, clinic_settings: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._clinic_settings = clinic_settings
        self._mutations = KnownMutations(
            spark, folder, ["mutation_ts", "mutation_type", "agenda", "subagenda"]
        )
        schema = "mutation_date date, clinic string, mutations bigint, moves bigint, cancellations bigint"
        self._counts = MergedTable(spark, f"{folder}/rows", schema, self._KEY)

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        if self._counts.has(batch_id):
            return
        changes = assign_clinic(
            self._mutations.receive(rows, batch_id), self._clinic_settings
        ).selectExpr(
            "date(mutation_ts) AS mutation_date",
            f"{CLINIC_OR_NONE} AS clinic",
            *(
                f"IF({condition}, IF(is_deleted, -1, 1), 0) AS {name}"
                for name, condition in self._COUNTED.items()
            ),
        )
        increments = materialize(self._add_up(changes))
        existing_counts = self._counts.read(
            KeyFilter(increments.selectExpr(*self._KEY))
        ).drop("changed_in_batch")
        self._counts.upsert(
            batch_id, self._add_up(existing_counts.unionByName(increments))
        )

    def read(self) -> DataFrame:
        return self._counts.read().filter("mutations > 0").drop("changed_in_batch")

    def _add_up(self, counts: DataFrame) -> DataFrame:
        return aggregate(
            counts.groupBy(*self._KEY),
            **{name: f"sum({name})" for name in self._COUNTED},
        )
