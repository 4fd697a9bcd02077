"""Pipeline stages that transform the raw change log into model-ready rows."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame

from turnout.functions.call_calendar import get_call_window
from turnout.functions.codes import IS_CANCELLATION, IS_RESCHEDULE
from turnout.functions.expressions import with_columns
from turnout.operators import context, history, suppression
from turnout.operators.cleaning import SLOT_TIMESTAMP
from turnout.operators.clinics import (
    get_patient_appointment_ids,
    assign_clinic,
    cohort_appointments,
    fill_missing_reasons,
    candidate_cohort_appointments,
)
from turnout.operators.groups import WindowGroups
from turnout.operators.packed import PackedTable
from turnout.operators.population import (
    ELIGIBILITY_COLUMNS,
    filter_due_for_call,
    eligible_slots,
)
from turnout.operators.selection import patient_day_risk
from turnout.operators.sieve import BloomFilter
from turnout.operators.skew import LogProfile, Step
from turnout.operators.slots import (
    SLOT_KEY,
    build_slots,
    dedupe_slots,
    mark_shared,
    build_appointment_slots,
)
from turnout.runtime import materialize_as_parquet
from turnout.settings import DateRange, Settings
from turnout.sources.readers import Extract, Sources
from turnout.sources.schemas import MUTATIONS

DATASET_COLUMNS = (*SLOT_KEY, "appointment_id", "slot_date", "clinic", "label")
_RATE_SCORING_COLUMNS = ("appointment_id", "slot_date", "agenda", *ELIGIBILITY_COLUMNS)
_SLOT_DETAIL_COLUMNS = ("postcode", "age", "consult_type", "agenda", "subagenda")
_UNUSED_TEXT_COLUMNS = ("planned_time", "agenda", "matched_on")


def mutations_with_clinic(sources: Sources) -> DataFrame:
    """Return the cleaned mutations with their assigned clinic."""
    return assign_clinic(sources.mutations, sources.clinics)


def enriched_mutations(sources: Sources) -> DataFrame:
    """Return the cleaned mutations with their clinic, filling missing reasons from the radiology source."""
    return fill_missing_reasons(
        mutations_with_clinic(sources),
        sources["radiology_reasons"],
        sources.profile.appointments,
    )


def cohort(
    sources: Sources,
    settings: Settings,
    period: DateRange,
    prune: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Extract:
    """Extract the enriched mutations needed to compute features for a period.

    Filtered scans of the raw log find candidate appointments. Only those are cleaned and checked against the exact
    criteria. ``prune`` runs after clinic assignment and can be used to reduce the shuffle size.
    """
    history_days = settings.history_days
    mutations, profile = sources.rough_extract(
        candidate_cohort_appointments(sources.scan(MUTATIONS), period, history_days)
    )
    with_clinic = assign_clinic(mutations, sources.clinics)
    cohort_ids = cohort_appointments(
        with_clinic, profile.patients, period, history_days, settings.any_clinic
    )
    packed = PackedTable(prune(with_clinic), "appointment_id", slot_ts=SLOT_TIMESTAMP)
    cohort_mutations = packed.unpack(
        profile.appointments.join(packed.rows, cohort_ids, "left_semi", spread_by="seq")
    )
    return Extract(
        fill_missing_reasons(
            cohort_mutations, sources["radiology_reasons"], profile.appointments
        ),
        profile,
    )


def all_slots(sources: Sources, settings: Settings) -> DataFrame:
    """Build slots from the full log as of the run date."""
    return build_slots(
        sources.mutations, sources.profile.appointments, settings.run_date
    )


def _prune_columns(slots: DataFrame, columns: Collection[str]) -> DataFrame:
    """Drop columns unused downstream. Catalyst cannot prune them when a skewed key makes a step materialize its input."""
    return slots.selectExpr(
        *(name for name in slots.columns if name in SLOT_KEY or name in columns)
    )


def _with_outcome_flags(
    slots: DataFrame, profile: LogProfile, columns: Collection[str], *steps: Step
) -> DataFrame:
    pruned = _prune_columns(slots, {*columns, *history.FLAGGED_COLUMNS})
    return _prune_columns(
        profile.appointments.apply(pruned, history.outcome_flags, *steps), columns
    )


def flagged_slots(
    sources: Sources, settings: Settings, columns: Collection[str], *steps: Step
) -> DataFrame:
    """Flag outcomes for all slots, apply the per-appointment ``steps``, and select the slot key and ``columns``."""
    return _with_outcome_flags(
        all_slots(sources, settings), sources.profile, columns, *steps
    )


def _with_rolling_counts(
    slots: DataFrame, profile: LogProfile, settings: Settings, columns: Collection[str]
) -> DataFrame:
    flagged = _with_outcome_flags(slots, profile, {*history.COUNTED_COLUMNS, *columns})
    return profile.patients.apply(
        flagged, partial(history.rolling_counts, history_days=settings.history_days)
    )


def slots_with_rolling_counts(
    sources: Sources, settings: Settings, *columns: str
) -> DataFrame:
    """Return all slots with per-patient rolling counts and the requested extra columns."""
    return _with_rolling_counts(
        all_slots(sources, settings), sources.profile, settings, columns
    )


def covered(slots: DataFrame, sources: Sources) -> DataFrame:
    """Assign clinics, then filter to and label the slots eligible for the reminder service."""
    return eligible_slots(assign_clinic(slots, sources.clinics), sources.clinics)


def _plans_for_due_days(sources: Sources, settings: Settings) -> DataFrame:
    window = get_call_window(settings.run_date, settings.call_period_days)
    in_window = (
        f"{window.covers('slot_date')} OR {window.covers_text('planned_date')}"
        if window
        else "false"
    )
    return sources.scan(MUTATIONS).filter(in_window)


def due_slots(sources: Sources, settings: Settings) -> DataFrame:
    """Return eligible slots due for a call on the run date, using only appointments ever scheduled in the call window."""
    mutations, profile = sources.extract(_plans_for_due_days(sources, settings))
    slots = build_slots(mutations, profile.appointments, settings.run_date)
    return filter_due_for_call(
        covered(slots, sources), settings.run_date, settings.call_period_days
    )


def rate_scored_slots(sources: Sources, settings: Settings, *columns: str) -> DataFrame:
    """Return eligible slots with the patient's historical no-show rate as a model-free baseline ``score``."""
    with_counts = slots_with_rolling_counts(
        sources, settings, *_RATE_SCORING_COLUMNS, *columns
    )
    return with_columns(covered(with_counts, sources), score="absence_rate")


def rate_scored_calls(sources: Sources, settings: Settings) -> DataFrame:
    """Return the subset of :func:`rate_scored_slots` that qualifies for a call on the run date.

    Cleaning and counting are limited to the appointments of patients with a booking in the call window.
    """
    appointment_ids = get_patient_appointment_ids(
        _plans_for_due_days(sources, settings), sources.scan(MUTATIONS)
    )
    mutations, profile = sources.extract(appointment_ids)
    slots = build_slots(mutations, profile.appointments, settings.run_date)
    eligible = covered(
        _with_rolling_counts(slots, profile, settings, _RATE_SCORING_COLUMNS), sources
    )
    return with_columns(
        filter_callable_slots(eligible, sources, settings), score="absence_rate"
    )


def rate_scored_days(sources: Sources, settings: Settings) -> DataFrame:
    """Return the highest-risk eligible slot per patient and day, scored by historical no-show rate."""
    return patient_day_risk(rate_scored_slots(sources, settings))


def _history_plan(
    settings: Settings, columns: Collection[str]
) -> tuple[set[str], Step, list[Step]]:
    """Return the required columns, the per-appointment step and the per-patient steps."""
    history_days = settings.history_days
    required_columns = {
        *columns,
        *history.COUNTED_COLUMNS,
        *history.RECENCY_COLUMNS,
        *history.VISIT_COLUMNS,
        "postcode",
    }
    patient_steps = [
        partial(history.rolling_counts, history_days=history_days),
        history.latest_before_call,
    ]
    for step, output_columns in (
        (history.known_at_call, history.KNOWN_AT_CALL),
        (history.past_visits, history.PAST_VISITS),
    ):
        if required_columns.intersection(output_columns):
            required_columns.add("kind")
            patient_steps.append(partial(step, history_days=history_days))
    patient_steps.append(
        lambda df, _: history.appointments_per_day(
            history.add_punctuality_features(df, history_days)
        )
    )
    return (
        required_columns,
        partial(history.running_changes, include_current=settings.include_current_move),
        patient_steps,
    )


def _with_history(
    slots: DataFrame, profile: LogProfile, settings: Settings, columns: Collection[str]
) -> DataFrame:
    required_columns, count_changes, patient_steps = _history_plan(settings, columns)
    return profile.patients.apply(
        _with_outcome_flags(slots, profile, required_columns, count_changes),
        *patient_steps,
    )


def _with_context(
    slots: DataFrame, profile: LogProfile, postcodes: DataFrame, settings: Settings
) -> DataFrame:
    return context.add_calendar_features(
        context.add_distance_to_site(slots, postcodes, profile.postcodes, settings.site)
    )


def with_features(
    slots: DataFrame,
    profile: LogProfile,
    postcodes: DataFrame,
    settings: Settings,
    columns: Collection[str],
) -> DataFrame:
    """Add history, distance and calendar features, using one shuffle by appointment and one by patient.

    ``postcodes`` is the postcode dimension, and ``columns`` lists the output columns the caller needs.
    """
    return _with_context(
        _with_history(slots, profile, settings, columns), profile, postcodes, settings
    )


def build_slots_with_history(
    extract: Extract, settings: Settings, columns: Collection[str]
) -> DataFrame:
    """Build slots with history features from an extract; ``columns`` lists the output columns the caller needs.

    The per-timestamp, per-appointment and per-patient steps reuse a single shuffle by patient. Separate shuffles are
    only needed for skewed patient keys and for patients who share an appointment with another patient.
    """
    mutations, profile = extract
    if profile.appointments.heavy:
        slots = build_slots(mutations, profile.appointments, settings.run_date)
        return _with_history(slots, profile, settings, columns)
    required_columns, count_changes, patient_steps = _history_plan(settings, columns)

    def apply_appointment_steps(slots: DataFrame, patients: WindowGroups) -> DataFrame:
        appointments = patients.within("appointment_id")
        return _prune_columns(
            count_changes(
                history.outcome_flags(dedupe_slots(slots), appointments), appointments
            ),
            required_columns,
        )

    slots = build_appointment_slots(
        mutations, profile.appointments, settings.run_date, mark_shared
    )
    slots = materialize_as_parquet(
        _prune_columns(
            slots,
            {*required_columns, *history.FLAGGED_COLUMNS, "kind", "seq", "is_shared"},
        )
    )
    fallback_slots = slots.filter(profile.patients.is_heavy)
    regular_slots = slots.filter(f"NOT {profile.patients.is_heavy}")
    shared_patient_ids = regular_slots.filter("is_shared").select("patient_id")
    if shared_count := shared_patient_ids.count():
        bloom = BloomFilter(shared_patient_ids, shared_count)
        fallback_slots = fallback_slots.union(bloom.passing(regular_slots))
        regular_slots = bloom.failing(regular_slots)
    packed = PackedTable(regular_slots, "patient_id", slot_ts=SLOT_TIMESTAMP)
    steps = (lambda df, _: packed.unpack(df), apply_appointment_steps, *patient_steps)
    features = profile.patients.apply_to_ordinary(packed.rows, *steps)
    if shared_count or profile.patients.heavy:
        return features.unionByName(
            _with_history(dedupe_slots(fallback_slots), profile, settings, columns)
        )
    return features


def _nullify_unused_columns(
    mutations: DataFrame,
    settings: Settings,
    period: DateRange,
    columns: Collection[str],
) -> DataFrame:
    """Set slot detail columns to null for mutations that can only contribute history to the period.

    Text columns that are not needed to build slots are dropped unless requested in ``columns``.
    """
    may_be_eligible = f"(clinic IS NOT NULL OR {settings.any_clinic}) AND ({period.covers('slot_date')} OR {IS_RESCHEDULE})"
    return with_columns(
        mutations,
        mutation_type=f"IF({IS_RESCHEDULE} OR {IS_CANCELLATION}, mutation_type, NULL)",
        **{
            name: f"IF({may_be_eligible}, {name}, NULL)"
            for name in _SLOT_DETAIL_COLUMNS
        },
    ).drop(*(name for name in _UNUSED_TEXT_COLUMNS if name not in columns))


def build_dataset(
    sources: Sources,
    settings: Settings,
    period: DateRange,
    postcodes: DataFrame | None = None,
    described_by: tuple[str, ...] = DATASET_COLUMNS,
) -> DataFrame:
    """Return the eligible slots in a period with their label and model features.

    ``postcodes`` is a stored postcode dimension; if omitted, it is derived from the address points.
    """
    columns = list(dict.fromkeys(described_by + settings.inputs))
    prune = partial(
        _nullify_unused_columns, settings=settings, period=period, columns=columns
    )
    extract = cohort(sources, settings, period, prune)
    if postcodes is None:
        postcodes = context.postcode_dimension(sources["postcodes"])
    in_period = build_slots_with_history(
        extract, settings, {*columns, *ELIGIBILITY_COLUMNS}
    ).filter(period.covers("slot_date"))
    eligible = eligible_slots(in_period, sources.clinics, settings.any_clinic)
    features = _with_context(eligible, extract.profile, postcodes, settings)
    if "is_holiday" in columns:
        features = context.add_holiday_flag(features, sources["school_holidays"])
    return features.selectExpr(*columns)


def exclude_suppressed_patients(
    df: DataFrame, sources: Sources, settings: Settings
) -> DataFrame:
    """Filter out patients who must not be called on the run date."""
    return suppression.suppress_patients(
        df,
        suppression.recently_reached(
            sources.scan("call_entries"),
            sources.scan("call_patients"),
            settings.run_date,
        ),
        suppression.admitted_patients(sources.scan("admissions"), settings.run_date),
        suppression.opted_out_patients(sources["opt_out_documents"]),
    )


def filter_callable_slots(
    eligible: DataFrame, sources: Sources, settings: Settings
) -> DataFrame:
    """Filter to slots due for a call on the run date, excluding suppressed patients."""
    return exclude_suppressed_patients(
        filter_due_for_call(eligible, settings.run_date, settings.call_period_days),
        sources,
        settings,
    )
