"""Independent reference implementations for validating the library's geodesy functions."""

from __future__ import annotations

import cmath
import math

Position = tuple[float, float]

_SEMI_MAJOR_AXIS_M = 6_378_137.0
_ECCENTRICITY_SQUARED = 0.00669437999014


def great_circle_m(start: Position, end: Position) -> float:
    delta_lat, delta_lon = (math.radians(b - a) for a, b in zip(start, end))
    cos_lat_product = math.cos(math.radians(start[0])) * math.cos(math.radians(end[0]))
    haversine = (
        math.sin(delta_lat / 2) ** 2 + cos_lat_product * math.sin(delta_lon / 2) ** 2
    )
    return 2 * 6_371_008.8 * math.asin(math.sqrt(min(max(haversine, 0), 1)))


def geodesic_m(start: Position, end: Position) -> float:
    """Approximate a short ellipsoidal distance using the radii of curvature at the mid-latitude."""
    delta_lat, delta_lon = (math.radians(b - a) for a, b in zip(start, end))
    mid_lat = math.radians(start[0] + end[0]) / 2
    w = math.sqrt(1 - _ECCENTRICITY_SQUARED * math.sin(mid_lat) ** 2)
    meridional_term = (
        delta_lat
        * math.cos(delta_lon / 2 * math.sin(mid_lat))
        * (1 - _ECCENTRICITY_SQUARED)
        / w**3
    )
    return _SEMI_MAJOR_AXIS_M * math.hypot(
        meridional_term, 2 * math.sin(delta_lon / 2) * math.cos(mid_lat) / w
    )


def project_to_svy21(latitude: float, longitude: float) -> tuple[float, float]:
    """Project to EPSG:3414 metres by analytically continuing the meridian arc to complex latitude."""
    target = _isometric_latitude(math.radians(latitude)) + 1j * math.radians(
        longitude - (103 + 50 / 60)
    )
    phi = complex(math.radians(latitude))
    for _ in range(8):
        derivative = (1 - _ECCENTRICITY_SQUARED) / (
            (1 - _ECCENTRICITY_SQUARED * cmath.sin(phi) ** 2) * cmath.cos(phi)
        )
        phi -= (_isometric_latitude(phi) - target) / derivative
    offset_m = _meridian_arc(phi) - _meridian_arc(math.radians(1 + 22 / 60))
    return offset_m.imag + 28_001.642, offset_m.real + 38_744.572


def _isometric_latitude(phi: complex) -> complex:
    e = math.sqrt(_ECCENTRICITY_SQUARED)
    return cmath.atanh(cmath.sin(phi)) - e * cmath.atanh(e * cmath.sin(phi))


def _meridian_arc(phi: complex, steps: int = 32) -> complex:
    simpson_weights = [1, *[4, 2] * (steps // 2 - 1), 4, 1]
    radii = (
        (1 - _ECCENTRICITY_SQUARED * cmath.sin(phi * i / steps) ** 2) ** -1.5
        for i in range(steps + 1)
    )
    return (
        _SEMI_MAJOR_AXIS_M
        * (1 - _ECCENTRICITY_SQUARED)
        * phi
        / (3 * steps)
        * sum(w * r for w, r in zip(simpson_weights, radii))
    )
