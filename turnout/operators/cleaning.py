"""Turn the raw change log into typed mutations, and report what is wrong with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from turnout.functions.clock import at_time, strict_date, strict_time, strict_timestamp
from turnout.functions.codes import ABSENCE, SHOW
from turnout.functions.expressions import aggregate, finite, with_columns
from turnout.operators.groups import Groups, first_per_key, previous
from turnout.operators.skew import LogProfile

# Sorts the copies of a mutation: real postcodes in order, then the empty one, then the missing one.
ADDRESS_RANK = "CASE WHEN postcode <> '' THEN concat('0', postcode) WHEN postcode = '' THEN '1' ELSE '2' END"
SLOT_MOMENT = at_time("slot_date", "slot_time")

_ORDINARY_COPIES = 1_000
_PROBLEMS = {
    "repeated": "copies > 1",
    "two_addresses": "addresses_differ",
    "no_plan": "planned_date IS NULL OR planned_ts IS NULL",
    "no_slot_ts": "slot_ts IS NULL",
    "no_entry_date": "entry_date IS NULL",
    "entered_late": "entry_date >= slot_date",
    "unknown_outcome": f"outcome NOT IN ('{SHOW}', '{ABSENCE}')",
    "unknown_postcode": "postcode IS NOT NULL AND lon IS NULL",
    "time_reversed": "mutation_ts < prev_mutation_ts",
}


def blank_to_null(df: DataFrame) -> DataFrame:
    """Replace empty text by null in every column. Nothing is trimmed."""
    text_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return with_columns(
        df, **{name: f"IF(`{name}` = '', NULL, `{name}`)" for name in text_columns}
    )


def dedupe_mutations(log: DataFrame) -> DataFrame:
    """Keep one raw row per mutation. The source repeats a mutation for each address of the patient."""
    return first_per_key(log, ["seq"], [ADDRESS_RANK])


def type_mutations(log: DataFrame) -> DataFrame:
    """Parse the dates and times of raw rows; whatever is unreadable becomes null.

    A cancelled appointment has no present date or time, so those fall back on the mutation's plan.
    """
    parsed = with_columns(
        blank_to_null(log),
        planned_date=strict_date("planned_date"),
        planned_ts=strict_timestamp("planned_ts"),
        slot_time="coalesce(slot_time, planned_time)",
        age=finite("age"),
    )
    filled = with_columns(
        parsed,
        slot_date="coalesce(slot_date, planned_date)",
        **{
            name: strict_time(name)
            for name in ("planned_time", "slot_time", "arrival_time")
        },
    )
    return with_columns(filled, slot_ts=SLOT_MOMENT)


def clean_mutations(log: DataFrame) -> DataFrame:
    """Give one typed row per mutation. Columns beyond the declared ones pass through."""
    return type_mutations(dedupe_mutations(log))


def copies_are_ordinary(log: DataFrame) -> bool:
    """Check, on two narrow columns, that each mutation has few copies and that they name the same appointment."""
    copies = aggregate(
        log.groupBy("seq"),
        copies="count(*)",
        disagree="min(appointment_id) < max(appointment_id)",
    )
    return copies.filter(f"disagree OR copies > {_ORDINARY_COPIES}").count() == 0


def clean_by_appointment(log: DataFrame) -> DataFrame:
    """Clean the log inside the shuffle by appointment that most steps need anyway, saving a shuffle of all of it.

    This equals :func:`clean_mutations` if :func:`copies_are_ordinary`, and suits logs without a
    heavy appointment.
    """
    return type_mutations(
        first_per_key(
            log.repartition("appointment_id"), ["appointment_id", "seq"], [ADDRESS_RANK]
        )
    )


def _previous_moment(mutations: DataFrame, appointments: Groups) -> DataFrame:
    return appointments.fold(
        mutations, ["seq"], prev_mutation_ts=previous("mutation_ts")
    )


def find_problems(
    log: DataFrame, postcodes: DataFrame, profile: LogProfile
) -> DataFrame:
    """List the defects that would silently drop or distort slots, one row per mutation and problem."""
    address = "nullif(postcode, '')"
    repeats = aggregate(
        log.groupBy("seq"),
        copies="count(*)",
        addresses_differ=f"min({address}) <> max({address})",
    )
    mutations = clean_mutations(log).join(repeats.filter("copies > 1"), "seq", "left")
    located = profile.postcodes.join(mutations, postcodes, "left", spread_by="seq")
    tests = ", ".join(
        f"IF({test}, '{problem}', NULL)" for problem, test in _PROBLEMS.items()
    )
    return (
        profile.appointments.apply(located, _previous_moment)
        .selectExpr(
            "seq", f"explode(array({tests})) AS problem", "patient_id", "appointment_id"
        )
        .filter("problem IS NOT NULL")
    )
