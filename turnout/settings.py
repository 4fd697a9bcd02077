"""Configuration for the reminder service."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import Any

from turnout.functions.expressions import literal

# Default features, in model input order.
NUMERIC_FEATURES = (
    "distance_m",
    "age",
    "appts_that_day",
    "median_minutes_early",
    "lead_days",
    "days_since_show",
    "appt_patient_moves",
    "prior_absences",
    "prior_patient_moves",
    "prior_shows",
    "days_since_absence",
)
CATEGORICAL_FEATURES = ("previous_outcome", "weekday", "month_name", "consult_type")

HISTORY_DAYS = 365
SEED = 42


@dataclass(frozen=True)
class DateRange:
    """A date range with inclusive bounds."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range {self.first} to {self.last} ends before it starts"
            )

    def covers(self, date_expr: str) -> str:
        """Build a SQL predicate that checks whether a date expression is within the range."""
        return f"{date_expr} BETWEEN {literal(self.first)} AND {literal(self.last)}"

    def covers_text(self, date_expr: str) -> str:
        """Build a pushdown-friendly predicate for ``yyyy-MM-dd`` strings. Some malformed values also match."""
        return f"{date_expr} BETWEEN '{self.first.isoformat()}' AND '{self.last.isoformat()}'"

    def with_history(self, days: int) -> DateRange:
        """Return a copy of the range that starts ``days`` days earlier."""
        return DateRange(self.first - timedelta(days), self.last)


@dataclass(frozen=True)
class SiteLocation:
    """Hospital coordinates in WGS-84 degrees."""

    lon: float = 4.5301190909178
    lat: float = 51.955118652773


@dataclass(frozen=True)
class CallListSettings:
    """Call list size and randomised trial design.

    Attributes:
        list_share: Fraction of each day's patients selected for the call list.
        per_clinic_share: Fraction of patients ranked within their clinic rather than hospital-wide.
        called_share: Fraction of listed patients who are called; the rest form the control group.
        call_centre_share: Fraction of calls assigned to the call centre; the rest go to the student team.
        seed: Seed for all random assignments.
    """

    list_share: float = 0.20
    per_clinic_share: float = 0.5
    called_share: float = 0.65
    call_centre_share: float = 0.5
    seed: int = SEED

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if name.endswith("_share") and not 0 <= value <= 1:
                raise ValueError(f"{name} must lie between 0 and 1, not {value}")


@dataclass(frozen=True)
class Settings:
    """Job configuration, excluding data locations.

    Attributes:
        run_date: Logical date of the run. Jobs never read the system clock.
        train_range: Appointment date range of the training set.
        holdout_range: Appointment date range of the holdout set.
        history_days: Lookback window for history features, in days.
        call_period_days: Number of appointment days a run covers; values above 1 backfill earlier days.
        inputs: Feature columns that are stored and passed to the models.
        any_clinic: Whether datasets also include slots outside the active clinics.
        include_current_move: Whether an appointment's reschedule count includes the slot's own reschedule.
        rows_per_patient: Number of training rows sampled per patient.
        balance_labels: Whether the minority no-show class gets the same total training weight as the show class.
        seed: Random seed for the training sample and the models.
    """

    run_date: date = field(default_factory=date.today)
    train_range: DateRange = DateRange(date(2020, 1, 1), date(2022, 1, 1))
    holdout_range: DateRange = DateRange(date(2022, 1, 1), date(2022, 6, 1))
    history_days: int = HISTORY_DAYS
    call_period_days: int = 1
    inputs: tuple[str, ...] = NUMERIC_FEATURES + CATEGORICAL_FEATURES
    any_clinic: bool = False
    include_current_move: bool = True
    rows_per_patient: int = 10
    balance_labels: bool = False
    seed: int = SEED
    site: SiteLocation = SiteLocation()
    listing: CallListSettings = CallListSettings()

    def __post_init__(self) -> None:
        for name, minimum in (
            ("history_days", 7),
            ("call_period_days", 1),
            ("rows_per_patient", 1),
        ):
            if getattr(self, name) < minimum:
                raise ValueError(f"{name} must be at least {minimum}")

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON. Missing keys use their defaults and unknown keys raise an error."""

        def parse_date_range(bounds: list[str]) -> DateRange:
            return DateRange(*map(date.fromisoformat, bounds))

        parsers = {
            "run_date": date.fromisoformat,
            "train_range": parse_date_range,
            "holdout_range": parse_date_range,
            "inputs": tuple,
            "site": lambda site: SiteLocation(**site),
            "listing": lambda listing: CallListSettings(**listing),
        }
        return cls(
            **{
                key: parsers[key](value) if key in parsers else value
                for key, value in config.items()
            }
        )
