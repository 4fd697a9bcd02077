"""Tests for row-level functions: literals, timestamps, the call calendar, holidays, random draws and distances."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from dateutil.easter import easter
from hypothesis import given
from hypothesis import strategies as st

from tests.support import column, day, frame, parse_timestamp, collect_records
from turnout.functions import clock
from turnout.functions.call_calendar import call_timestamp, get_call_window
from turnout.functions.draws import uniform
from turnout.functions.expressions import create_literal_df, literal
from turnout.functions.geodesy import (
    EQUATORIAL_RADIUS,
    FLATTENING,
    geodesic_distance_metres,
)
from turnout.functions.holidays import easter_sunday, is_public_holiday
from turnout.settings import DateRange, SiteLocation


def evaluate(spark, expression, values, data_type="string"):
    df = frame(spark, enumerate(values), f"id int, value {data_type}")
    return column(df.selectExpr("id", f"{expression} AS result"), "result", "id")


def test_literals_round_trip_through_sql_parser(spark):
    # The last string simulates a SQL injection attempt.
    values = [
        "",
        "Diëtetiek",
        "a\\b",
        "${env:HOME}",
        "line\nbreak",
        "x' OR '1'='1",
        2**62,
        -0.1,
        1e-300,
        True,
    ]
    values += [day("0001-01-01"), parse_timestamp("2021-03-28 02:30:00.000001")]
    literals_df = spark.range(1).selectExpr(
        *(f"{literal(value)} AS c{n}" for n, value in enumerate(values))
    )
    assert list(collect_records(literals_df)[0].values()) == values


def test_empty_literal_df_preserves_schema(spark):
    df = create_literal_df(spark, [], "name string, share double")
    assert (df.dtypes, df.count()) == ([("name", "string"), ("share", "double")], 0)


def test_date_parsing_is_strict(spark):
    valid = ["2020-02-29", "0001-01-01", "1582-10-10"]
    invalid = ["2021-02-29", "0000-01-01", "2021-1-05", "2021-01-05\n"]
    invalid += [" 2021-01-05", "2021-01-05 10:00:00", "٢٠٢١-01-05", "", None]
    assert evaluate(spark, clock.parse_strict_date("value"), valid + invalid) == [
        *map(day, valid),
        *[None] * len(invalid),
    ]


def test_timestamp_parsing_is_strict(spark):
    valid = ["2021-03-28 02:30:00", "9999-12-31 23:59:59"]
    invalid = [
        "2021-03-28 24:00:00",
        "2021-03-28 10:00:60",
        "2021-03-28T10:00:00",
        "2021-03-28 10:00:00.5",
        "2021-03-28",
    ]
    assert evaluate(spark, clock.parse_strict_timestamp("value"), valid + invalid) == [
        *map(parse_timestamp, valid),
        *[None] * len(invalid),
    ]


def test_hours_between_ignores_dst_transitions(spark):
    hours_expr = clock.hours_between(
        literal(parse_timestamp("2021-03-27 02:30")), "value"
    )
    end_timestamps = [
        parse_timestamp("2021-03-28 02:30"),
        parse_timestamp("2021-03-28 04:00"),
        parse_timestamp("2021-03-27 02:29:59.9964"),
    ]
    assert evaluate(
        spark, hours_expr, end_timestamps, "timestamp_ntz"
    ) == pytest.approx([24, 25.5, -1e-6])


def test_call_window_for_each_day_of_week():
    windows = [
        get_call_window(day("2022-06-13") + timedelta(offset)) for offset in range(7)
    ]
    assert [window and (window.first.day, window.last.day) for window in windows] == [
        (16, 16),
        (17, 17),
        (18, 20),
        (21, 21),
        (22, 22),
        None,
        None,
    ]


def test_longer_call_period_starts_earlier():
    assert get_call_window(day("2022-06-15"), period_days=3) == DateRange(
        day("2022-06-16"), day("2022-06-20")
    )


@given(st.dates(date(1900, 1, 1), date(2200, 1, 1)))
def test_every_date_is_covered_by_exactly_one_run(slot_date):
    windows = [get_call_window(slot_date - timedelta(offset)) for offset in range(10)]
    assert (
        sum(window.first <= slot_date <= window.last for window in windows if window)
        == 1
    )


def test_call_timestamp_is_inverse_of_call_window(spark):
    slot_dates = [day("2021-03-29") + timedelta(offset) for offset in range(7)]
    for slot_date, call_ts in zip(
        slot_dates, evaluate(spark, call_timestamp("value"), slot_dates, "date")
    ):
        window = get_call_window(call_ts.date())
        assert call_ts.hour == 17 and window.first <= slot_date <= window.last


def test_easter_sunday_matches_dateutil(spark):
    years = range(1583, 4100)
    assert evaluate(spark, easter_sunday("value"), years, "int") == [
        easter(year) for year in years
    ]


def test_public_holidays_when_kings_day_falls_on_sunday(spark):
    dates = [day("2025-01-01") + timedelta(offset) for offset in range(365)]
    flags = evaluate(spark, is_public_holiday("value"), dates, "date")
    holidays = " ".join(
        f"{holiday:%m-%d}" for holiday, flag in zip(dates, flags) if flag
    )
    assert (
        holidays
        == "01-01 04-18 04-20 04-21 04-26 05-05 05-29 05-30 06-08 06-09 12-05 12-25 12-26"
    )


def test_random_draws_are_uniform_and_independent(spark):
    draws_df = spark.range(50_000).selectExpr(
        f"{uniform(1, 'a', 'id')} AS a", f"{uniform(1, 'b', 'id')} AS b", "id"
    )
    summary_df = draws_df.selectExpr(
        "min(a)", "max(a)", "avg(a)", "corr(a, b)", "corr(a, id)"
    )
    minimum, maximum, mean, corr_between_draws, corr_with_id = summary_df.first()
    assert 0 <= minimum and maximum < 1
    assert (mean, corr_between_draws, corr_with_id) == pytest.approx(
        (0.5, 0, 0), abs=0.02
    )


def compute_distances(spark, site, points):
    df = frame(
        spark,
        [(point_id, *point) for point_id, point in enumerate(points)],
        "id int, lon double, lat double",
    )
    return column(
        df.selectExpr(
            "id", f"{geodesic_distance_metres(site, 'lon', 'lat')} AS metres"
        ),
        "metres",
        "id",
    )


def integrate_geodesics(site, azimuths, lengths, num_steps=4_000):
    """Integrate the geodesic equations from the site using RK4 and return the (lon, lat) endpoints."""
    eccentricity_sq = FLATTENING * (2 - FLATTENING)

    def compute_derivative(state):
        lat, _, azimuth = state
        curvature_term = 1 - eccentricity_sq * np.sin(lat) ** 2
        normal_radius = EQUATORIAL_RADIUS / np.sqrt(curvature_term)
        dlon_ds = np.sin(azimuth) / (normal_radius * np.cos(lat))
        return np.array(
            [
                np.cos(azimuth)
                * curvature_term
                / (normal_radius * (1 - eccentricity_sq)),
                dlon_ds,
                dlon_ds * np.sin(lat),
            ]
        )

    state = np.radians([[site.lat] * len(lengths), [site.lon] * len(lengths), azimuths])
    step_size = np.array(lengths) / num_steps
    for _ in range(num_steps):
        k1 = compute_derivative(state)
        k2 = compute_derivative(state + step_size / 2 * k1)
        k3 = compute_derivative(state + step_size / 2 * k2)
        state = state + step_size / 6 * (
            k1 + 2 * k2 + 2 * k3 + compute_derivative(state + step_size * k3)
        )
    return [
        ((math.degrees(lon) + 180) % 360 - 180, math.degrees(lat))
        for lat, lon, _ in state.T
    ]


def test_distance_matches_integrated_geodesics(spark):
    rng = random.Random(3)
    lengths = [
        1.0,
        250.0,
        8e3,
        9e4,
        2e6,
        1e7,
        1.7e7,
        1.85e7,
        1.95e7,
        1.99e7,
        1.996e7,
        1.998e7,
    ] * 6
    azimuths = [rng.choice([1, -1]) * rng.uniform(20, 160) for _ in lengths]
    assert compute_distances(
        spark, SiteLocation(), integrate_geodesics(SiteLocation(), azimuths, lengths)
    ) == pytest.approx(lengths, abs=0.001)


@pytest.mark.parametrize(
    ("site", "point", "metres"),
    [
        (SiteLocation(), (SiteLocation().lon, SiteLocation().lat), 0.0),
        (
            SiteLocation(),
            (SiteLocation().lon - 180, -SiteLocation().lat),
            20_003_931.459,
        ),
        (SiteLocation(0.0, 0.0), (90.0, 0.0), EQUATORIAL_RADIUS * math.pi / 2),
        (SiteLocation(0.0, 0.0), (0.0, 90.0), 10_001_965.729),
        (SiteLocation(179.5, 0.0), (-179.5, 0.0), EQUATORIAL_RADIUS * math.pi / 180),
        (SiteLocation(0.0, -30.0), (179.8, 29.9), 19_989_832.828),
    ],
    ids=[
        "site",
        "antipode",
        "equator",
        "pole",
        "date line",
        "Karney's nearly antipodal example",
    ],
)
def test_known_distances(spark, site, point, metres):
    assert compute_distances(spark, site, [point]) == pytest.approx([metres], abs=0.001)
