"""Geodesic distance on the WGS-84 ellipsoid as a native Spark expression.

Vincenty's inverse method (1975) maps the path to a great circle on an auxiliary sphere and solves
for the longitude difference on that sphere. Its fixed-point iteration gains over two digits per
step but diverges near the antipode, so the same equation is solved by bisection there.
"""

import math

from turnout.functions.expressions import let, literal
from turnout.settings import SiteLocation

# WGS-84 semi-major axis in metres, and flattening.
EQUATORIAL_RADIUS = 6_378_137.0
FLATTENING = 1 / 298.257223563

_FIXED_POINT_STEPS = 6
_BISECTION_STEPS = 48
_BISECT_FROM_DEGREES = 150
_ANTIPODAL_SINE = 1e-7

_F = literal(FLATTENING)


def _solve_great_circle(site: SiteLocation, delta_lon: str) -> str:
    """Compute the great circle from the site to ``point`` for a trial longitude difference.

    The struct holds the angular distance (``arc``), the sine (``heading``) and squared cosine (``tilt``)
    of the equatorial azimuth, and the cosine of twice the arc from the equator to the midpoint (``mid``).
    For antipodal points on the sphere the azimuth is indeterminate, so it is derived from the longitude
    difference on the ellipsoid.
    """
    reduced_lat = math.atan((1 - FLATTENING) * math.tan(math.radians(site.lat)))
    sin_site = literal(math.sin(reduced_lat))
    cos_site = literal(math.cos(reduced_lat))
    arc = f"""named_struct(
        'sine', hypot(point.cosine * sin({delta_lon}),
                      {cos_site} * point.sine - {sin_site} * point.cosine * cos({delta_lon})),
        'cosine', {sin_site} * point.sine + {cos_site} * point.cosine * cos({delta_lon}))"""
    antipode_offset = f"((pi() - point.gap) / ({_F} * pi()))"
    sin_azimuth = f"""CASE
        WHEN span.cosine < 0 AND span.sine < {literal(_ANTIPODAL_SINE)}
            THEN {antipode_offset} / (1 - {_F} / 4 * (1 - pow({antipode_offset}, 2)))
        ELSE coalesce(try_divide({cos_site} * point.cosine * sin({delta_lon}), span.sine), 0)
    END"""
    circle = f"""named_struct(
        'arc', atan2(span.sine, span.cosine), 'sine', span.sine, 'cosine', span.cosine,
        'heading', heading, 'tilt', 1 - heading * heading,
        'mid', coalesce(span.cosine - try_divide(2 * {sin_site} * point.sine, 1 - heading * heading), 0))"""
    return let("span", arc, let("heading", sin_azimuth, circle))


def _refine_longitude(site: SiteLocation) -> str:
    """Apply one iteration to ``guess``, a struct of the trial longitude difference and the bisection step size."""
    coefficient = f"{_F} / 16 * circle.tilt * (4 + {_F} * (4 - 3 * circle.tilt))"
    implied_lon = f"""point.gap + (1 - c) * {_F} * circle.heading * (circle.arc + c * circle.sine
        * (circle.mid + c * circle.cosine * (2 * circle.mid * circle.mid - 1)))"""
    next_guess = f"""named_struct(
        'longitude', IF(point.gap < radians({_BISECT_FROM_DEGREES}), implied,
                        guess.longitude + IF(implied > guess.longitude, guess.step, -guess.step)),
        'step', guess.step / 2)"""
    circle = _solve_great_circle(site, "guess.longitude")
    return let(
        "implied", let("circle", circle, let("c", coefficient, implied_lon)), next_guess
    )


def _arc_to_metres() -> str:
    """Convert the arc of ``circle`` to metres on the ellipsoid."""
    polar_radius = EQUATORIAL_RADIUS * (1 - FLATTENING)
    scale = f"sqrt(1 + circle.tilt * {literal((EQUATORIAL_RADIUS / polar_radius) ** 2 - 1)})"
    distance = f"""{literal(polar_radius)} * (1 + k * k / 4) / (1 - k) * (circle.arc - b * circle.sine * (
        circle.mid + b / 4 * (circle.cosine * (2 * pow(circle.mid, 2) - 1)
            - b / 6 * circle.mid * (4 * pow(circle.sine, 2) - 3) * (4 * pow(circle.mid, 2) - 3))))"""
    return let(
        "k",
        f"({scale} - 1) / ({scale} + 1)",
        let("b", "k * (1 - 3 * k * k / 8)", distance),
    )


def geodesic_distance_metres(site: SiteLocation, lon: str, lat: str) -> str:
    """Return the geodesic distance in metres from the site to a point given in degrees."""
    reduced_lat = f"atan((1 - {_F}) * tan(radians({lat})))"
    delta_lon_degrees = f"abs({lon} - {literal(site.lon)})"
    point = f"""named_struct('sine', sin({reduced_lat}), 'cosine', cos({reduced_lat}),
        'gap', radians(least({delta_lon_degrees}, 360 - {delta_lon_degrees})))"""
    bracket_width = f"least({_F} * pi(), pi() - point.gap)"
    use_fixed_point = f"point.gap < radians({_BISECT_FROM_DEGREES})"
    distance = f"""aggregate(
        sequence(1, IF({use_fixed_point}, {_FIXED_POINT_STEPS}, {_BISECTION_STEPS})),
        named_struct('longitude', point.gap + IF({use_fixed_point}, 0, {bracket_width} / 2), 'step', {bracket_width} / 4),
        (guess, attempt) -> {_refine_longitude(site)},
        guess -> {let("circle", _solve_great_circle(site, "guess.longitude"), _arc_to_metres())})"""
    at_site = f"{lon} = {literal(site.lon)} AND {lat} = {literal(site.lat)}"
    return f"IF({at_site}, 0, {let('point', point, distance)})"
