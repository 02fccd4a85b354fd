"""A 3D grid index over ECEF coordinates that turns a proximity join into an equi-join."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.geodesy import ECEF_COLUMNS, MEAN_RADIUS_M

# Upper bound, in radians, on the angle between the ellipsoid normal and the geocentric direction.
_MAX_TILT = 0.004


@dataclass(frozen=True)
class Grid:
    """Spatial index for radius joins. Apply `home` to one side and `cover` to the other, and every
    pair of points within the radius shares exactly one `cell` join key.

    The key is a hash of the cell's three indexes. Hash collisions only add candidate pairs, which
    the distance filter then removes.
    """

    side_m: float

    @classmethod
    def for_radius(cls, radius_m: float) -> Grid:
        """Return the finest grid on which a sphere of this radius overlaps at most eight cells."""
        if radius_m <= 0:
            raise ValueError(f"a radius must be positive, not {radius_m}")
        return cls(2.0 * radius_m)

    def home(self, points_df: DataFrame, output_col: str = "cell") -> DataFrame:
        """Add the key of the cell that contains each point."""
        return points_df.selectExpr(
            "*", f"xxhash64({', '.join(map(self.index, ECEF_COLUMNS))}) AS {output_col}"
        )

    def cover(self, points_df: DataFrame, radius_m: float) -> DataFrame:
        """Explode each point into one row per cell that may contain a neighbour within `radius_m`.

        Neighbours lie on the Earth's surface, so the search area is a nearly flat disc. Its extent
        along an axis shrinks as that axis approaches the local vertical.
        """
        curvature_margin = _MAX_TILT + radius_m / MEAN_RADIUS_M
        for axis in ECEF_COLUMNS:
            horizontal_factor = f"sqrt(1 - {axis} * {axis} / (x * x + y * y + z * z))"
            extent = (
                f"{radius_m}D * least(1, {horizontal_factor} + {curvature_margin}D)"
            )
            min_index, max_index = (
                self.index(f"{axis} {sign} {extent}") for sign in "-+"
            )
            points_df = points_df.selectExpr(
                "*", f"explode(sequence({min_index}, {max_index})) AS cube_{axis}"
            )
        index_cols = ", ".join(f"cube_{axis}" for axis in ECEF_COLUMNS)
        return points_df.selectExpr(
            f"* EXCEPT ({index_cols})", f"xxhash64({index_cols}) AS cell"
        )

    def index(self, coordinate: str) -> str:
        """Return SQL for the cell index of a coordinate along its axis."""
        return f"floor(({coordinate}) / {self.side_m}D)"


def bounding_box() -> list[Column]:
    """Return aggregate expressions for the bounding box of a group of points."""
    return [
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in ECEF_COLUMNS
        for agg in ("min", "max")
    ]


def min_squared_distance_to_box(point_alias: str, box_alias: str) -> Column:
    """Return the minimum squared distance from a point to a box, given their DataFrame aliases."""
    return _sum_of_squares(
        "greatest({b}.min_{a} - {p}.{a}, {p}.{a} - {b}.max_{a}, 0)",
        point_alias,
        box_alias,
    )


def max_squared_distance_to_box(point_alias: str, box_alias: str) -> Column:
    """Return the maximum squared distance from a point to a box, given their DataFrame aliases."""
    return _sum_of_squares(
        "greatest({p}.{a} - {b}.min_{a}, {b}.max_{a} - {p}.{a})", point_alias, box_alias
    )


def _sum_of_squares(delta_template: str, point_alias: str, box_alias: str) -> Column:
    deltas = [
        delta_template.format(p=point_alias, b=box_alias, a=axis)
        for axis in ECEF_COLUMNS
    ]
    return F.expr(" + ".join(f"{delta} * {delta}" for delta in deltas))
