"""Reminder call scheduling. Calls are due three business days before the appointment, ignoring holidays."""

from __future__ import annotations

from datetime import date, timedelta

from turnout.functions.clock import WeekdayLag
from turnout.settings import DateRange

# Calendar days from the reminder call to the appointment, indexed by appointment weekday (Monday first).
CALL_LEAD = WeekdayLag((5, 5, 5, 3, 3, 3, 4))
CALL_HOUR = 17


def at_call_hour(call_date: str) -> str:
    """Return the cutoff timestamp by which the calls on a date have been made."""
    return f"(CAST({call_date} AS timestamp_ntz) + INTERVAL {CALL_HOUR} HOURS)"


def call_timestamp(appointment_date: str) -> str:
    """Return the timestamp at which the reminder for an appointment date is due."""
    return at_call_hour(
        f"date_sub({appointment_date}, {CALL_LEAD.days(appointment_date)})"
    )


def get_call_window(run_date: date, period_days: int = 1) -> DateRange | None:
    """Return the range of appointment dates due for a call on ``run_date``, or None on weekends.

    A ``period_days`` greater than one starts the window earlier, to catch up on missed runs.
    """
    dates_by_lead = {lead: run_date + timedelta(lead) for lead in CALL_LEAD.by_weekday}
    due_dates = [
        day
        for lead, day in dates_by_lead.items()
        if CALL_LEAD.by_weekday[day.weekday()] == lead
    ]
    if not due_dates:
        return None
    return DateRange(min(due_dates) - timedelta(period_days - 1), max(due_dates))
