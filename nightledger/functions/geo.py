"""Geospatial helpers for a spherical Earth model.

Distances are compared as 3D chord lengths. These rank pairs exactly as great-circle distances
do, and need no special handling at the poles or the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000.0
AXES = ("x", "y", "z")

_STEPS_PER_METRE = 2.0**30


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are in range; null and NaN do not pass."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def to_cartesian() -> list[Column]:
    """Return Earth-centred ``x``, ``y`` and ``z`` in metres, rounded to about a nanometre."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    unit_vector = (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )
    return [
        (
            F.rint(component * (EARTH_RADIUS_METRES * _STEPS_PER_METRE))
            / _STEPS_PER_METRE
        ).alias(axis)
        for axis, component in zip(AXES, unit_vector)
    ]


def chord_length(metres: float) -> float:
    """Convert a great-circle distance in metres to the corresponding chord length."""
    angle = min(metres / EARTH_RADIUS_METRES, math.pi)
    return 2 * EARTH_RADIUS_METRES * math.sin(angle / 2)
