"""Reporting queries for attendance and the call service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import audit, calls, refills, reports
from turnout.operators.agenda import agenda_at_call_moment
from turnout.operators.clinics import assign_clinic
from turnout.operators.history import with_call_timestamp
from turnout.operators.population import add_eligibility_verdict
from turnout.operators.selection import make_call_decisions
from turnout.operators.slots import build_slots, slot_candidates
from turnout.operators.suppression import opted_out_patients
from turnout.plans import stages
from turnout.queries import DEFAULT_SETTINGS
from turnout.runtime import materialize
from turnout.settings import Settings
from turnout.sources.readers import Sources


def eligibility_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the slots excluded by each eligibility rule, per clinic."""
    sources = Sources.in_folder(spark, data_dir)
    slots = assign_clinic(stages.all_slots(sources, settings), sources.clinics)
    return reports.eligibility_funnel(add_eligibility_verdict(slots, sources.clinics))


def absence_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate absences and lost consultation time by clinic and month, with totals."""
    sources = Sources.in_folder(spark, data_dir)
    mutations = stages.enriched_mutations(sources)
    return reports.absence_rates(
        build_slots(mutations, sources.profile.appointments, settings.run_date)
    )


def rebooking_chains(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Trace each missed appointment through its rebookings, counting the slots and days until the patient attended."""
    sources = Sources.in_folder(spark, data_dir)
    columns = ("slot_date", "moved", "outcome", "agenda", "subagenda")
    slots = assign_clinic(
        stages.flagged_slots(sources, settings, columns), sources.clinics
    )
    return sources.profile.patients.apply(slots, reports.rebooking_chains)


def caller_worklist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group each call list by patient, with all the appointments that the caller must mention."""
    sources = Sources.in_folder(spark, data_dir)
    slots = assign_clinic(
        with_call_timestamp(stages.all_slots(sources, settings)), sources.clinics
    )
    return calls.caller_worklist(
        sources["call_entries"], sources["call_patients"], slots
    )


def divide_call_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute each day's patients evenly among the callers on duty."""
    sources = Sources.in_folder(spark, data_dir)
    return calls.assign_callers(sources["call_entries"], sources["call_patients"])


def contact_corrections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return patients whose contact details need correcting, with the next visit at which to ask them."""
    sources = Sources.in_folder(spark, data_dir)
    candidates = slot_candidates(
        sources.mutations, sources.profile.appointments, settings.run_date
    )
    return calls.contact_corrections(
        sources["call_entries"], sources["call_patients"], candidates
    )


def call_reach_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients per call date who were reached, had forgotten their appointment or had wrong contact details."""
    sources = Sources.in_folder(spark, data_dir)
    return calls.reach_report(sources["call_entries"], sources["call_patients"])


def addressed_change_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reschedule or cancellation request recorded by a caller, with the responsible clinic."""
    sources = Sources.in_folder(spark, data_dir)
    requests = calls.change_requests(sources["call_entries"])
    routed_requests = calls.route_change_requests(
        requests, sources.extract(requests).mutations, sources.clinics
    )
    return routed_requests.select(
        "call_date", "clinic", "appointment_id", "patient_id", "remark", "note"
    )


def clinic_change_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each clinic's end-of-day digest of patients who asked a caller to reschedule or cancel."""
    return calls.clinic_digests(addressed_change_requests(spark, data_dir))


def audit_call_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past calls to patients who had opted out, were admitted, were recently reached or had no appointment due."""
    sources = Sources.in_folder(spark, data_dir)
    entries = calls.get_dated_entries(
        sources["call_entries"].filter("reached_status IS NOT NULL"),
        sources["call_patients"],
    )
    columns = ("call_id", "patient_id", "appointment_id", "call_date", "reached_status")
    attempts = materialize(entries.filter("patient_id IS NOT NULL").select(*columns))
    mutations, profile = sources.extract(attempts)
    agenda = profile.appointments.apply(mutations, agenda_at_call_moment)
    return audit.audit_calls(
        attempts,
        sources["admissions"],
        opted_out_patients(sources["opt_out_documents"]),
        agenda,
    )


def freed_slot_refills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the notice period of each reschedule or cancellation and how much of the freed time was rebooked."""
    sources = Sources.in_folder(spark, data_dir)
    return refills.freed_slot_refills(sources.mutations, sources.profile.appointments)


def call_effect(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare attendance per clinic across patients who were reached, not reached or never called."""
    sources = Sources.in_folder(spark, data_dir)
    eligible_slots = stages.rate_scored_slots(sources, settings, "call_ts", "kind")
    return calls.call_effect(
        eligible_slots, sources["call_entries"], sources["call_patients"]
    )


def trial_effect(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare missed days in each treatment arm of the randomised trial with controls, per listing strategy."""
    scored_days = stages.rate_scored_days(Sources.in_folder(spark, data_dir), settings)
    return calls.trial_effect(make_call_decisions(scored_days, settings.listing))
