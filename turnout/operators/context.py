"""Location and date features for slots: travel distance, date parts and holidays."""

from __future__ import annotations

from pyspark.sql import DataFrame

from turnout.functions.expressions import aggregate, literal, with_columns
from turnout.functions.geodesy import geodesic_distance_metres
from turnout.functions.holidays import is_public_holiday
from turnout.operators.skew import KeyProfile
from turnout.operators.slots import SLOT_KEY
from turnout.settings import SiteLocation

SCHOOL_REGION = "middle"


def postcode_dimension(address_points: DataFrame) -> DataFrame:
    """Return the westernmost valid point per postcode, with the key in the change log's format (``1234 AB``)."""
    valid_df = address_points.filter(
        "postcode <> '' AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90"
    )
    formatted_df = with_columns(
        valid_df, postcode="concat(left(postcode, 4), ' ', right(postcode, 2))"
    )
    return aggregate(
        formatted_df.groupBy("postcode"), point="min(struct(lon, lat))"
    ).selectExpr("postcode", "point.*")


def add_distance_to_site(
    slots: DataFrame, postcode_dim: DataFrame, postcodes: KeyProfile, site: SiteLocation
) -> DataFrame:
    """Add ``distance_m``, computed once per postcode. The distance is null for unknown postcodes."""
    # Repartition because the formula is expensive and Spark would otherwise process this small table in one task.
    repartitioned_df = postcode_dim.repartition(
        postcode_dim.sparkSession.sparkContext.defaultParallelism
    )
    distances_df = repartitioned_df.selectExpr(
        "postcode", f"{geodesic_distance_metres(site, 'lon', 'lat')} AS distance_m"
    )
    return postcodes.join(slots, distances_df, "left", spread_by=", ".join(SLOT_KEY))


def add_calendar_features(slots: DataFrame) -> DataFrame:
    """Add the ISO weekday as a string ('1' is Monday), the English month name and the hour of day."""
    return with_columns(
        slots,
        weekday="string(weekday(slot_date) + 1)",
        month_name="date_format(slot_date, 'MMMM')",
        slot_hour="double(hour(slot_ts))",
    )


def _mark_holidays(
    df: DataFrame, date_column: str, school_holidays: DataFrame, region: str
) -> DataFrame:
    holiday_ranges_df = school_holidays.filter(
        f"school_region = {literal(region)} AND start_date <= end_date"
    )
    holiday_dates_df = holiday_ranges_df.selectExpr(
        f"explode(sequence(start_date, end_date)) AS {date_column}"
    ).distinct()
    joined_df = df.join(
        with_columns(holiday_dates_df, is_school="true"), date_column, "left"
    )
    return with_columns(
        joined_df,
        is_public=is_public_holiday(date_column),
        is_school="is_school IS NOT NULL",
    )


def holiday_calendar(
    df: DataFrame, school_holidays: DataFrame, region: str = SCHOOL_REGION
) -> DataFrame:
    """Return the public and school holidays for every year that appears in ``slot_date``."""
    years_df = (
        df.filter("slot_date IS NOT NULL")
        .selectExpr("year(slot_date) AS year")
        .distinct()
    )
    dates_df = years_df.selectExpr(
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS holiday_date"
    )
    flagged_df = _mark_holidays(dates_df, "holiday_date", school_holidays, region)
    return flagged_df.filter("is_public OR is_school").selectExpr(
        "holiday_date", "is_public", "is_school"
    )


def add_holiday_flag(
    slots: DataFrame, school_holidays: DataFrame, region: str = SCHOOL_REGION
) -> DataFrame:
    """Add ``is_holiday``: whether the slot falls on a public or school holiday."""
    flagged_df = _mark_holidays(slots, "slot_date", school_holidays, region)
    return with_columns(flagged_df, is_holiday="is_public OR is_school").drop(
        "is_public", "is_school"
    )
