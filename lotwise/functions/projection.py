"""Convert transverse Mercator coordinates in metres to WGS84 latitude and longitude.

Uses Krüger's series to the fourth order (Karney 2011, "Transverse Mercator with an accuracy of
a few nanometers"). The error is well under a millimetre thousands of kilometres from the origin.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotwise.functions.geodesy import WGS84


@dataclass(frozen=True)
class TransverseMercator:
    origin_latitude: float
    origin_longitude: float
    scale: float
    false_easting: float
    false_northing: float


# EPSG:3414, the coordinate reference system used by the car park feeds.
SVY21 = TransverseMercator(1 + 22 / 60, 103 + 50 / 60, 1.0, 28_001.642, 38_744.572)

_N = WGS84.flattening / (2 - WGS84.flattening)
_RECTIFYING_RADIUS_M = WGS84.semi_major_m / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)

# Coefficients of sin 2θ, sin 4θ, etc. for three series expansions in the third flattening.
_GEODETIC_TO_RECTIFYING = (
    -3 / 2 * _N + 9 / 16 * _N**3,
    15 / 16 * _N**2 - 15 / 32 * _N**4,
    -35 / 48 * _N**3,
    315 / 512 * _N**4,
)
_PLANE_TO_SPHERE = (
    1 / 2 * _N - 2 / 3 * _N**2 + 37 / 96 * _N**3 - 1 / 360 * _N**4,
    1 / 48 * _N**2 + 1 / 15 * _N**3 - 437 / 1440 * _N**4,
    17 / 480 * _N**3 - 37 / 840 * _N**4,
)
_CONFORMAL_TO_GEODETIC = (
    2 * _N - 2 / 3 * _N**2 - 2 * _N**3 + 116 / 45 * _N**4,
    7 / 3 * _N**2 - 8 / 5 * _N**3 - 227 / 45 * _N**4,
    56 / 15 * _N**3 - 136 / 35 * _N**4,
    4279 / 630 * _N**4,
)

# Valid projected coordinates are within half the Earth's circumference of the origin.
_MAX_COORDINATE_M = 20_000_000


def unproject(df: DataFrame, projection: TransverseMercator = SVY21) -> DataFrame:
    """Replace `easting` and `northing` with `latitude` and `longitude`.

    Both outputs are null if either input is null or out of bounds.
    """
    radius = projection.scale * _RECTIFYING_RADIUS_M
    in_bounds = (
        f"abs(easting) < {_MAX_COORDINATE_M} AND abs(northing) < {_MAX_COORDINATE_M}"
    )
    origin_xi = _rectifying_latitude(math.radians(projection.origin_latitude))
    xi_sql = f"(northing - {projection.false_northing}D) / {radius}D + {origin_xi}D"
    return (
        df.selectExpr(
            "* EXCEPT (easting, northing)",
            f"if({in_bounds}, {xi_sql}, NULL) AS xi",
            f"(easting - {projection.false_easting}D) / {radius}D AS eta",
        )
        .selectExpr(
            "* EXCEPT (xi, eta)",
            f"xi - {_series_sql(_PLANE_TO_SPHERE, 'sin({k} * xi) * cosh({k} * eta)')} AS north",
            f"eta - {_series_sql(_PLANE_TO_SPHERE, 'cos({k} * xi) * sinh({k} * eta)')} AS east",
        )
        .selectExpr("*", "asin(sin(north) / cosh(east)) AS chi")
        .selectExpr(
            "* EXCEPT (north, east, chi)",
            f"degrees(chi + {_series_sql(_CONFORMAL_TO_GEODETIC, 'sin({k} * chi)')}) AS latitude",
            f"{projection.origin_longitude}D + degrees(atan2(sinh(east), cos(north))) AS longitude",
        )
    )


def _series_sql(coefficients: tuple[float, ...], term_template: str) -> str:
    terms = (
        f"{c}D * {term_template.format(k=2 * order)}"
        for order, c in enumerate(coefficients, 1)
    )
    return f"({' + '.join(terms)})"


def _rectifying_latitude(latitude: float) -> float:
    return latitude + sum(
        c * math.sin(2 * order * latitude)
        for order, c in enumerate(_GEODETIC_TO_RECTIFYING, 1)
    )
