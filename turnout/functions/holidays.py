"""Dutch public holidays, computed for any Gregorian year."""

# (month, day) of New Year's Day, Liberation Day, Saint Nicholas' Eve, Christmas Day and Boxing Day.
FIXED_HOLIDAYS = ((1, 1), (5, 5), (12, 5), (12, 25), (12, 26))
# Day offsets from Easter Sunday for Good Friday, Easter, Ascension Day and the Friday after, and Pentecost.
EASTER_OFFSETS = (-2, 0, 1, 39, 40, 49, 50)
_SUNDAY = 6


def easter_sunday(year: str) -> str:
    """Compute the date of Easter Sunday using Gauss's algorithm as amended by Lichtenberg (1997)."""
    century = f"({year} DIV 100)"
    cycle_year = f"pmod({year}, 19)"
    lunar_shift = f"15 + (3 * {century} + 3) DIV 4 - (8 * {century} + 13) DIV 25"
    full_moon_offset = f"pmod(19 * {cycle_year} + {lunar_shift}, 30)"
    corrected_offset = (
        f"int({full_moon_offset} - ({full_moon_offset} + {cycle_year} DIV 11) DIV 29)"
    )
    return f"next_day(date_add(make_date({year}, 3, 21), {corrected_offset}), 'Sunday')"


def is_public_holiday(date_expr: str) -> str:
    """Check whether a date is a public holiday. King's Day is 27 April, or the day before if that is a Sunday."""
    year = f"year({date_expr})"
    kings_birthday = f"make_date({year}, 4, 27)"
    is_fixed = " OR ".join(
        f"month({date_expr}) = {month} AND day({date_expr}) = {day}"
        for month, day in FIXED_HOLIDAYS
    )
    return f"""({is_fixed}
        OR {date_expr} = date_sub({kings_birthday}, int(weekday({kings_birthday}) = {_SUNDAY}))
        OR datediff({date_expr}, {easter_sunday(year)}) IN {EASTER_OFFSETS})"""
